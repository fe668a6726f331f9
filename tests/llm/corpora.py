"""Small test corpora. All texts and addresses are synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENT_SCHEMA = "doc_id long, text string, source string"

SCHEMAS = {
    "documents": {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()},
    "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "embeddings": {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float32()),
        "label": pa.int32(),
    },
    "pages": {"page_id": pa.int64(), "url": pa.string()},
}

# Names that collide with the jobs' internal columns, plus one that requires quoting.
CLASHING_COLUMNS = [
    *"address candidates content copies count cues document document_key held_out host kept key label length".split(),
    *"node position row rule score secrets Size start token weight window word words a.b".split(),
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate random sentences of synthetic words. Texts from different seeds share almost no n-grams."""
    rng = random.Random(seed)
    syllables = "ba ce di fo gu ha ke li mo nu pa re si to vu".split()
    words = [
        "".join(rng.choices(syllables, k=rng.choice([1, 2, 3, 3])))
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 25]).capitalize() + "."
        for start in range(0, n_words, 25)
    )


def get_doc_language(doc_id: int | None) -> str | None:
    """Derive a document's language code from its ID."""
    return None if doc_id is None else ["en", "en", "de", ""][doc_id % 4]


def write_corpus(
    data_dir: Path, extra_columns: list[str] = (), **tables: list[tuple]
) -> str:
    """Write each corpus table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, columns in SCHEMAS.items():
        rows = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        table = pa.Table.from_pylist(rows, pa.schema(columns))
        if name == "documents":
            table = table.append_column(
                "lang",
                pa.array(
                    [get_doc_language(row["doc_id"]) for row in rows], pa.string()
                ),
            )
        for column in (column for column in extra_columns if column not in columns):
            table = table.append_column(
                column, pa.array([f"own {column}"] * len(rows), pa.string())
            )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def read_rows(data_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_corpus_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def build_edge_case_tables() -> dict[str, list[tuple]]:
    """Build tables with nulls in every column, empty and very long texts, ties, duplicate rows and duplicate IDs."""
    benchmark_text = generate_text(100, 30)
    documents = [
        (1, generate_text(1, 80), "web"),
        (1, generate_text(1, 80), "web"),
        (2, generate_text(1, 80).replace(" ", " \t"), "books"),
        (3, generate_text(1, 80) + " more", "web"),
        (4, None, "web"),
        (5, "", None),
        (6, " \t\n\v\f\r", "blank"),
        (7, generate_text(7, 40), None),
        (7, generate_text(8, 40), "web"),
        (None, generate_text(9, 40), "web"),
        (None, generate_text(7, 40), "Web"),
        (None, None, None),
        (-8, "x", "ünï"),
        (9, "X", "web"),
        (
            10,
            f"{generate_text(10, 60)} {benchmark_text.upper()} {generate_text(11, 60)}",
            "books",
        ),
        (11, f"{generate_text(12, 30_000)} {benchmark_text}", "books"),
        (12, "É é İ K     😀 naïve\x00nul short-item, Two words", "ünï"),
        (13, "na " * 500, "web"),
        (14, "y" * 100_000, "web"),
        (2**63 - 1, f"{generate_text(13, 30)} you stupid, worthless idiot", "web"),
    ]
    labels = [
        (1, 1, 0),
        (1, 0, 1),
        (3, None, None),
        (4, 0, 0),
        (7, 1, 0),
        (10, 1, 0),
        (11, 1, 0),
        (13, 0, 0),
    ]
    labels += [(None, 1, 1), (99, 1, 1), (2**63 - 1, 1, 1), (2**63 - 1, 1, 1)]
    benchmark = [
        (10, benchmark_text),
        (9, benchmark_text),
        (9, benchmark_text),
        (2, "two WORDS!"),
        (3, "x"),
        (4, ""),
        (5, None),
        (6, "?!"),
    ]
    benchmark += [(None, "short item"), (7, "na " * 14), (7, "é é")]
    urls = [
        None,
        "",
        "example.org/es/",
        "http://example.org",
        "http://EXAMPLE.org/es/",
        "http://example.org/ES/",
        "http://a.b.example.org/en/123?x=/es/#top",
        "http://example.org/en/21",
        "http://notexample.org/es/1",
        "http://example.org:80/es/",
        "http://example.org?next=http://shop.com/de/",
        "ftp://com/de/",
        "http://shop.com/de",
        "http://shop.com/fr/a\nb",
        "http://line\nbreak.com/de/",
        "http://É.com/de/" + "long/" * 20_000,
        "http://shop.comx/de/",
        "://",
        "http:///example.org/es/",
    ]
    pages = [
        *enumerate(urls),
        (4, urls[4]),
        (4, urls[5]),
        (None, urls[4]),
        (None, None),
    ]
    return {
        "documents": documents,
        "labels": labels,
        "benchmark": benchmark,
        "pages": pages,
    }
