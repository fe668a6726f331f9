"""Test source mixing against iterative budget reallocation and a full sort of each source."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, repeat, when, xxhash64

from liftgauge.llm import mixing
from tests.llm.corpora import read_rows, write_corpus
from tests.support import assert_same_rows


def compute_reference_targets(sizes: dict) -> dict:
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: 1 + i % 3 for i, name in enumerate(names)}
    capped = {}
    while True:
        uncapped_weight = sum(
            weight for name, weight in weights.items() if name not in capped
        )
        remaining_budget = sum(sizes.values()) - sum(capped.values())
        allocations = {
            name: remaining_budget * weight / uncapped_weight
            for name, weight in weights.items()
            if name not in capped
        }
        newly_capped = {
            name: 3 * sizes[name]
            for name, allocation in allocations.items()
            if allocation > 3 * sizes[name]
        }
        if not newly_capped:
            return capped | allocations
        capped |= newly_capped


def test_sampled_size_is_close_to_target_for_every_source(spark, corpus):
    documents = [
        (row["doc_id"], row["source"], len((row["text"] or "").encode().split()))
        for row in read_rows(corpus)
    ]
    sizes = Counter()
    for _, source, size in documents:
        sizes[source] += size
    result = mixing.source_mix(spark, corpus).collect()

    assert Counter((row.doc_id, row.source, row.size) for row in result) == Counter(
        documents
    )
    for source, target in compute_reference_targets(sizes).items():
        rows = [row for row in result if row.source == source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in rows
        )
        max_tie_size = max(row.size * count for row, count in Counter(rows).items())
        assert abs(sum(row.taken for row in rows) - target) <= max_tie_size / 2 + 1e-6
        epochs = target // max(sizes[source], 1)
        assert all(
            epochs <= row.copies <= min(epochs + 1, 3) for row in rows if row.size
        )


def test_sample_matches_full_sort_and_favours_high_quality(scattered):
    documents = scattered.range(3000, numPartitions=5).select(
        col("id").alias("doc_id"),
        repeat(lit("word "), (1 + col("id") % 7).cast("int")).alias("text"),
        when(col("id") < 2700, "large")
        .when(col("id") < 2900, "small")
        .otherwise("other")
        .alias("source"),
        when(col("id") % 2 == 0, 1.0).otherwise(0.2).alias("grade"),
    )
    weights = scattered.createDataFrame(
        [("large", 2.0), ("small", 1.0), ("absent", 5.0)], ["source", "weight"]
    )
    plan = mixing.plan_mix(
        documents, weights, quality=col("grade"), budget_share=0.3, seed=4
    )
    rows = plan.withColumn("draw", xxhash64(lit(4), "doc_id", "text")).collect()

    by_source = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: -math.log((row.draw % 2**64 + 1) / 2**64) / row.grade
    ):
        by_source[row.source].append(row)
    assert {row.source: row.target for row in rows} == pytest.approx(
        {"large": 2398.8, "small": 1199.4, "other": 0}
    )
    for source_rows in by_source.values():
        epochs, remainder = divmod(source_rows[0].target, source_rows[0].source_size)
        for row in source_rows:
            assert row.copies == epochs + (row.size / 2 <= remainder)
            remainder -= row.size
    sampled = Counter(row.grade for row in by_source["large"] if row.copies)
    assert 3 < sampled[1.0] / sampled[0.2] < 6


def test_mix_is_deterministic_regardless_of_partitioning(
    spark, scattered, small_dir, monkeypatch
):
    expected = mixing.source_mix(spark, small_dir).toArrow()
    monkeypatch.setattr(mixing, "MAX_BROADCAST_ROWS", 0)
    assert_same_rows(mixing.source_mix(scattered, small_dir), expected)


def test_low_quality_text_is_sampled_less_often_than_prose(spark, medium_dir, tmp_path):
    labels = [
        (row["doc_id"], row["quality"], 0) for row in read_rows(medium_dir, "labels")
    ]
    good_ids = {doc_id for doc_id, quality, _ in labels if quality}
    documents = [(row["doc_id"], row["text"], "b") for row in read_rows(medium_dir)]
    good_texts = [
        " ".join(text.split()[:60]) + "."
        for doc_id, text, _ in documents
        if doc_id in good_ids
    ][:100]
    # The low-quality texts are synthetic test data.
    text_groups = [good_texts, ["spam " * 60] * 100, ["€€€ ÄÄÄ ☃☃☃ " * 20] * 100]
    injected_rows = [
        (-1 - i, text, "a")
        for i, text in enumerate(text for group in text_groups for text in group)
    ]
    write_corpus(tmp_path, documents=documents + injected_rows, labels=labels)
    documents_df = spark.read.parquet(f"{tmp_path}/documents.parquet")

    quality = mixing.learn_quality_score(
        documents_df, spark.read.parquet(f"{tmp_path}/labels.parquet")
    )
    weights = spark.createDataFrame([("a", 1.0)], ["source", "weight"])
    plan = mixing.plan_mix(
        documents_df.filter(col("source") == "a"), weights, quality, budget_share=0.3
    )
    sampled_per_group = Counter(
        (-1 - row.doc_id) // 100 for row in plan.collect() if row.copies
    )
    assert sampled_per_group[0] > 5 * max(sampled_per_group[1], sampled_per_group[2], 1)
