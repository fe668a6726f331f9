"""Test line deduplication against reference SQL, and incremental updates to the line index."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, to_binary

from liftgauge.llm import lines
from liftgauge.llm.definitions import LINE_DUPLICATES_SQL
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    DOCUMENT_SCHEMA,
    generate_text,
    run_corpus_sql,
    write_corpus,
)
from tests.support import assert_same_rows

BOILERPLATE_LINE = "This notice stands under many of the made-up texts."


def test_line_duplicates_match_reference_sql(spark, corpus):
    assert_same_rows(
        lines.line_duplicates(spark, corpus),
        run_corpus_sql(corpus, LINE_DUPLICATES_SQL),
    )


def test_common_line_is_kept_only_for_max_doc_id(scattered, tmp_path, monkeypatch):
    rare_line = "é" * 40
    short_line = "é" * 39
    null_id_line = "Only rows without an id hold this line, and all keep it."
    documents = [
        (i, f"{rare_line}\n{short_line}\n{rare_line}", "web") for i in range(4)
    ]
    documents += [
        (
            4,
            f"{short_line}\n \t{BOILERPLATE_LINE.upper()}\r\nown\n{BOILERPLATE_LINE}\n",
            "web",
        ),
        (5, BOILERPLATE_LINE, "web"),
        (6, None, "web"),
    ]
    documents += [(7, f"{BOILERPLATE_LINE}\n{BOILERPLATE_LINE}", "web")] * 2 + [
        (None, f"{null_id_line}\n{BOILERPLATE_LINE}", None)
    ] * 5
    documents += [(-1, f"{BOILERPLATE_LINE}\nx\n" * 30_000, "web")]
    data_dir = write_corpus(
        tmp_path,
        [*CLASHING_COLUMNS, "lines", "dropped", "batch_no"],
        documents=documents,
    )
    documents_df = scattered.read.parquet(f"{data_dir}/documents.parquet")

    monkeypatch.setattr(lines, "MAX_BROADCAST_ROWS", 0)
    result = lines.drop_common_lines(documents_df, n_batches=3).collect()
    assert Counter(row.document for row in result) == Counter(documents_df.collect())
    assert {
        row.document.doc_id: (row.dropped_lines, row.kept_text) for row in result
    } == {
        **{i: ([], f"{rare_line}\n{short_line}\n{rare_line}") for i in range(4)},
        4: ([1, 3], f"{short_line}\nown\n"),
        5: ([0], ""),
        6: ([], ""),
        7: ([], f"{BOILERPLATE_LINE}\n{BOILERPLATE_LINE}"),
        None: ([1], null_id_line),
        -1: (list(range(0, 60_000, 2)), "x\n" * 30_000),
    }


def test_index_compacts_sorted_runs_across_restarts(spark, scattered, tmp_path, capsys):
    rng = random.Random(0)
    line_pool = [generate_text(i, 12) for i in range(40)]
    texts = [rng.sample(line_pool, 3) for _ in range(50)]
    rows = [(i, "\n".join(text), None) for i, text in enumerate(texts)]
    hashed_df = lines.hash_lines(
        scattered.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(1)
    ).cache()

    # The index must ignore partial output from an interrupted batch.
    spark.range(1).write.parquet(f"{tmp_path}/runs/1-2/first")
    lines.open_line_index(spark, str(tmp_path), fanout=2)
    live_run_sizes = []
    for batch_no in (0, 1, 1, 2, 3, 4):
        index = lines.open_line_index(scattered, str(tmp_path))
        index.add_batch(hashed_df.filter(col("doc_id") % 5 == batch_no), batch_no)
        live_run_sizes.append([len(run) for run in index.live_runs()])
    assert live_run_sizes == [[1], [2], [2], [2, 1], [4], [4, 1]]
    with pytest.raises(ValueError, match="can't come before batch 5"):
        index.add_batch(hashed_df, 6)

    doc_ids_per_line = [
        [i for i, text in enumerate(texts) if line in text] for line in line_pool
    ]
    expected = sorted((len(ids), max(ids)) for ids in doc_ids_per_line if ids)
    assert (
        sorted((row.documents, row.last_id) for row in index.common_lines(1).collect())
        == expected
    )

    # Only the batch is shuffled, and only once, regardless of how many runs it is joined against.
    batch = scattered.range(9).select(
        to_binary(col("id").cast("string"), lit("utf-8")).alias("line_hash")
    )
    index.unknown(
        batch.repartition(index.n_buckets, "line_hash"), index.live_runs()
    ).explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("SortMergeJoin"),
        plan.count("LeftAnti"),
        plan.count("Exchange"),
    ) == (2, 2, 1)
    hashed_df.unpersist()
