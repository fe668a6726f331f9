"""Test exact and near-duplicate detection against reference SQL and brute-force pairwise comparison."""

import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, input_file_name

from liftgauge.llm import duplicates
from liftgauge.llm.definitions import EXACT_DUPLICATES_SQL
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    generate_text,
    read_rows,
    run_corpus_sql,
    write_corpus,
)
from tests.support import assert_same_rows


def brute_force_duplicate_clusters(rows: list[dict]) -> Counter:
    shingle_counts = []
    for row in rows:
        words = (row["text"] or "").lower().encode().split()
        shingle_counts.append(
            Counter(
                tuple(words[start : start + 5])
                for start in range(max(1, len(words) - 4))
            )
        )
    clusters = [{i} for i in range(len(rows))]
    for a, b in itertools.combinations(range(len(rows)), 2):
        overlap = sum(
            min(shingle_counts[a][shingle], shingle_counts[b][shingle])
            for shingle in shingle_counts[a].keys() & shingle_counts[b].keys()
        )
        if 5 * overlap >= 4 * (
            shingle_counts[a].total() + shingle_counts[b].total() - overlap
        ):
            merged = clusters[a] | clusters[b]
            for i in merged:
                clusters[i] = merged
    ids = [row["doc_id"] for row in rows]
    return Counter(
        (doc_id, min({ids[i] for i in members} - {None}, default=None), len(members))
        for doc_id, members in zip(ids, clusters)
    )


def mutate_text(text: str, seed: int, n_changes: int) -> str:
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), n_changes):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def test_exact_duplicates_match_reference_sql(spark, corpus):
    assert_same_rows(
        duplicates.exact_duplicates(spark, corpus),
        run_corpus_sql(corpus, EXACT_DUPLICATES_SQL),
    )


def test_merges_duplicate_groups_across_partitions(scattered, tmp_path, monkeypatch):
    # Half of the rows share one text, and others differ from it only in their last bytes.
    prefix = generate_text(0, 40)
    texts = [prefix + " " * (i % 3) for i in range(300)]
    texts += [f"{prefix} {i % 20}" for i in range(150)] + [
        generate_text(i % 70, 20) for i in range(150)
    ]
    random.Random(0).shuffle(texts)
    data_dir = write_corpus(
        tmp_path, documents=[(i, text, "web") for i, text in enumerate(texts)]
    )
    monkeypatch.setattr(
        duplicates, "new_run_folder", lambda spark, job: str(tmp_path / "sorted")
    )

    assert_same_rows(
        duplicates.exact_duplicates(scattered, data_dir),
        run_corpus_sql(data_dir, EXACT_DUPLICATES_SQL),
    )
    rows_per_task = (
        scattered.read.parquet(str(tmp_path / "sorted"))
        .groupBy(input_file_name())
        .count()
    )
    assert rows_per_task.agg(F.max("count")).first()[0] < 150


def test_sorts_by_content_despite_shared_prefix_and_null_id_skew(
    scattered, tmp_path, monkeypatch
):
    prefix = generate_text(0, 200)
    documents = [
        (i, f"{prefix} {generate_text(i % 300, 5)}", "web") for i in range(600)
    ]
    data_dir = write_corpus(
        tmp_path, documents=documents + [(None, f"{prefix} flood", "web")] * 600
    )
    monkeypatch.setattr(
        duplicates, "new_run_folder", lambda spark, job: str(tmp_path / "sorted")
    )
    scattered.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")

    assert_same_rows(
        duplicates.exact_duplicates(scattered, data_dir),
        run_corpus_sql(data_dir, EXACT_DUPLICATES_SQL),
    )
    by_task = scattered.read.parquet(str(tmp_path / "sorted")).groupBy(
        input_file_name()
    )
    task_stats = by_task.agg(
        count("*").alias("rows"), count("content").alias("compared_again")
    ).collect()
    assert (
        max(stats.rows for stats in task_stats) < 400
        and max(stats.compared_again for stats in task_stats) <= 2
    )


def test_hot_key_is_partially_aggregated_before_shuffle(scattered, tmp_path, capsys):
    scattered.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = [(None, generate_text(0, 30), f"mirror {i % 9}") for i in range(200)] + [
        (1, generate_text(1, 30), "web")
    ]
    documents = scattered.read.parquet(
        f"{write_corpus(tmp_path, documents=rows)}/documents.parquet"
    )
    groups = duplicates.group_exact_duplicates(documents)

    deduped_df = duplicates.deduplicate_documents(documents, groups)
    deduped_df.explain()
    assert re.search(
        r"Exchange hashpartitioning\(document_key.*\n.*partial_min_by",
        capsys.readouterr().out,
    )
    deduped_rows = deduped_df.collect()
    assert Counter(row.doc_id for row in deduped_rows) == Counter([None, 1])
    assert set(
        duplicates.deduplicate_documents(documents.repartition(5), groups).collect()
    ) == set(deduped_rows)


def test_near_duplicates_match_brute_force(spark, corpus):
    result = duplicates.near_duplicates(spark, corpus).collect()
    assert Counter(row[:3] for row in result) == brute_force_duplicate_clusters(
        read_rows(corpus)
    )
    assert all(row.doc_id == row.class_id for row in result if row.kept)


def test_large_lsh_buckets_cause_no_false_negatives_or_positives(scattered, tmp_path):
    original = generate_text(1, 200)
    boilerplate = generate_text(2, 150)
    texts = [mutate_text(original, seed, 1 + seed % 5) for seed in range(60)]
    # These pairs match only each other, but share buckets with every other text containing the boilerplate.
    for seed in range(100, 140):
        texts += [
            f"{boilerplate} {generate_text(seed, 20 + seed % 20)}",
            f"{boilerplate} {generate_text(seed, 20 + seed % 20)} end",
        ]
    # A transitive chain: each text is a near-duplicate of the next, but the first and last do not overlap.
    words = generate_text(3, 500).split()
    texts += [" ".join(words[start : start + 100]) for start in range(0, 400, 8)]
    data_dir = write_corpus(
        tmp_path, documents=[(i, text, "web") for i, text in enumerate(texts)]
    )

    result = duplicates.near_duplicates(scattered, data_dir).collect()
    assert Counter(row[:3] for row in result) == brute_force_duplicate_clusters(
        read_rows(data_dir)
    )


def test_threshold_is_inclusive_and_counts_repeated_shingles(spark):
    words = generate_text(4, 104).split()
    texts = [words, words[:84], ["la"] * 104, ["la"] * 83]
    documents = spark.createDataFrame(
        [(i, " ".join(text), None) for i, text in enumerate(texts)], DOCUMENT_SCHEMA
    )
    result = duplicates.group_near_duplicates(documents).orderBy("doc_id").collect()
    assert [row.class_id for row in result] == [0, 0, 2, 3]


def test_prefix_filter_skips_boilerplate_and_same_component_pairs(spark, tmp_path):
    common_shingles = list(range(85))
    rows = [
        (node, node, common_shingles + [1000 * node + offset for offset in range(15)])
        for node in range(1, 41)
    ]
    rows += [(node, 100, [*range(-100, 0), 1000 * node]) for node in range(100, 140)]
    rows += [(200, 200, rows[0][2] + [200_000])]
    nodes_df = spark.createDataFrame(
        rows, "node long, component long, shingles array<long>"
    )
    pairs = duplicates.find_cross_component_candidates(
        nodes_df.drop("shingles"), nodes_df.drop("component"), 0.8, f"{tmp_path}/pairs"
    )
    assert [(row.node, row.other) for row in pairs.collect()] == [(200, 1)]


@pytest.mark.parametrize(
    ("n_elements", "scale"), [(3, 0.01), (3, 5000.0), (200, 1.0), (20_000, 3.0)]
)
def test_minhash_collision_rate_matches_weighted_jaccard(n_elements, scale):
    weights = scale * np.random.default_rng(n_elements).exponential(
        size=(2, n_elements)
    )
    rows = np.repeat([0, 1], n_elements)
    elements = np.tile(np.arange(n_elements, dtype=np.uint64), 2)
    signatures = duplicates.compute_dart_minhash(rows, elements, weights.ravel(), 4000)

    similarity = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert (signatures[0] == signatures[1]).mean() == pytest.approx(
        similarity, abs=0.03
    )
    single_row_signatures = duplicates.compute_dart_minhash(
        rows[:n_elements], elements[:n_elements], weights[0], 4000
    )
    assert (single_row_signatures[0] == signatures[0]).all()


def test_connected_components_converges_quickly_on_long_paths(spark, tmp_path):
    edges = (
        spark.range(600)
        .toDF("node")
        .filter(col("node") != 299)
        .withColumn("other", col("node") + 1)
    )
    components = duplicates.connected_components(edges, str(tmp_path))
    node_ranges = (
        components.groupBy("component")
        .agg(F.min("node"), F.max("node"), count("*"))
        .collect()
    )
    assert sorted(row[1:] for row in node_ranges) == [(0, 299, 300), (300, 600, 301)]
    assert len(list(tmp_path.glob("parents-*"))) <= 15
