"""Test that each pipeline stage drops exactly the expected documents and handles edge-case rows."""

from collections import Counter

import corpus_pipeline
from tests.llm.corpora import CLASHING_COLUMNS, generate_text, write_corpus

FILTER_STAGES = [name for name, _ in corpus_pipeline.STAGES[:-1]]


def test_each_stage_drops_expected_documents(spark, tmp_path):
    benchmark_text = generate_text(500, 30)
    texts = {i: generate_text(i, 150) for i in range(120)}
    # The insults, both English and nonsense words, are synthetic test data.
    texts |= {
        i: f"{generate_text(i, 150)} zorkmak zorkmul zorkm{i}" for i in range(200, 230)
    }
    texts |= {
        i: f"{generate_text(i, 150)} you stupid, worthless idiot"
        for i in range(230, 240)
    }
    texts |= {300: texts[1], 301: texts[2].replace(" ", "", 3)}
    texts |= {400: texts[3] + " and more", 401: texts[3].upper()}
    texts |= {
        500: f"{generate_text(501, 100)} {benchmark_text}",
        501: f"{generate_text(502, 2000)} {benchmark_text}",
    }
    data_dir = write_corpus(
        tmp_path / "input",
        documents=[
            (doc_id, text, "small" if doc_id % 10 == 0 else "large")
            for doc_id, text in texts.items()
        ],
        labels=[
            (doc_id, 1, int(200 <= doc_id < 240)) for doc_id in texts if doc_id % 2
        ],
        benchmark=[(1, benchmark_text)],
    )

    mix = corpus_pipeline.run(spark, data_dir, f"{tmp_path}/stages").collect()

    remaining_ids = set(texts)
    for name, dropped_ids in zip(
        FILTER_STAGES, [range(200, 240), [300, 301], [400, 401], [500]], strict=True
    ):
        remaining_ids -= set(dropped_ids)
        stage_rows = spark.read.parquet(f"{tmp_path}/stages/{name}").collect()
        assert sorted((row.doc_id, row.text) for row in stage_rows) == [
            (doc_id, texts[doc_id]) for doc_id in sorted(remaining_ids)
        ]
    copies = Counter(row.doc_id for row in mix)
    assert copies.keys() < remaining_ids
    assert {copies[doc_id] for doc_id in remaining_ids if doc_id % 10 == 0} == {3}
    assert len({(row.doc_id, row.epoch) for row in mix}) == len(mix)


def test_handles_edge_case_rows_and_preserves_extra_columns(
    spark, odd_corpus, tmp_path
):
    documents = spark.read.parquet(f"{odd_corpus}/documents.parquet")
    mix = corpus_pipeline.run(spark, odd_corpus, str(tmp_path)).collect()

    before = Counter(documents.collect())
    for name in FILTER_STAGES:
        stage_df = spark.read.parquet(f"{tmp_path}/{name}")
        assert stage_df.schema == documents.schema
        assert (after := Counter(stage_df.collect())) < before
        before = after
    assert Counter(row.doc_id for row in before.elements()) == Counter(
        [2, 6, 7, 7, None, 11, 14]
    )
    passthrough_columns = [
        name for name in CLASHING_COLUMNS if name not in ("Size", "copies")
    ]
    assert mix and all(
        row[name] == f"own {name}" for row in mix for name in passthrough_columns
    )


def test_downstream_stages_handle_edge_case_rows_in_isolation(spark, odd_corpus):
    documents = spark.read.parquet(f"{odd_corpus}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    ids_by_stage = {
        name: Counter(
            row.doc_id for row in stages[name](spark, documents, odd_corpus).collect()
        )
        for name in ("near_dedup", "decontamination", "mixing")
    }
    assert ids_by_stage["near_dedup"] == Counter(
        [1, 4, 7, 7, None, -8, 10, 11, 12, 13, 14, 2**63 - 1]
    )
    assert ids_by_stage["decontamination"] == Counter(
        [1, 1, 2, 3, 4, 5, 6, 7, 7, None, None, None, 11, 14, 2**63 - 1]
    )
    assert ids_by_stage["mixing"][1] == 6 and not ids_by_stage["mixing"].keys() & {
        4,
        5,
        6,
    }


def test_empty_corpus_produces_empty_mix(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).count() == 0
