"""Deduplicate documents: exact duplicates by sorting the texts, near duplicates by weighted MinHash signatures.

A single duplicate group may cover a large part of the corpus, so per-group statistics are aggregated and joined back,
never computed in a window. Adaptive query execution splits a skewed join key only if both sides come directly from a
shuffle, hence the ``rebalance`` hints on the aggregates.
"""

import bisect
import itertools
import math
import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    arrow_udf,
    asc,
    asc_nulls_last,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    replace,
    row_number,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from liftgauge.llm.texts import (
    MAX_SLICE_ROWS,
    iter_bounded_slices,
    document_key,
    split_words,
)
from liftgauge.workspace import new_run_folder, write_scratch

WHITE_SPACE = " \t\n\v\f\r"

# Texts sampled per range partition. Splitters are broadcast, so they are downsampled if they exceed the byte limit.
OVERSAMPLING = 32
MAX_SPLITTER_BYTES = 32 << 20

# Shingle hashes leave the high bits free for the row index within a slice, so a single 64-bit sort orders by both.
SHINGLE_BITS = 64 - (MAX_SLICE_ROWS - 1).bit_length()

# CDF of the Poisson distribution with mean 1, scaled to the 64-bit hash range.
POISSON_THRESHOLDS = np.cumsum(
    [2.0**64 / math.e / math.factorial(k) for k in range(16)]
).astype(np.uint64)


def sample_splitters(contents: DataFrame, n_ranges: int) -> list[bytes]:
    """Return ascending splitters that divide the ``content`` column into about ``n_ranges`` evenly sized ranges.

    Each splitter is the shortest prefix of a sampled text that sorts after the previous sample, so it is only as long
    as shared prefixes require. A very frequent text appears in full, as several equal splitters.
    """

    def select_splitters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = (text.as_py() for batch in batches for text in batch["content"])
        for prev_text, text in itertools.islice(
            itertools.pairwise(texts), OVERSAMPLING // 2, None, OVERSAMPLING
        ):
            yield pa.record_batch(
                {"splitter": [text[: len(os.path.commonprefix([prev_text, text])) + 1]]}
            )

    sample = contents.sample(
        min(1.0, OVERSAMPLING * n_ranges / max(contents.count(), 1)), seed=0
    ).select("content")
    sample = write_scratch(sample, "sampled_texts").repartitionByRange(
        math.ceil(n_ranges / 256), "content"
    )
    candidates = write_scratch(
        sample.sortWithinPartitions("content").mapInArrow(
            select_splitters, "splitter binary"
        ),
        "splitters",
    )
    splitter_counts = candidates.groupBy("splitter").count()
    downsample_factor = math.ceil(
        (splitter_counts.agg(F.sum(F.length("splitter"))).first()[0] or 1)
        / MAX_SPLITTER_BYTES
    )
    splitter_rows = splitter_counts.where(
        pmod(xxhash64("splitter"), lit(downsample_factor)) == 0
    ).collect()
    return [
        splitter
        for text, count in sorted(splitter_rows)
        for splitter in [bytes(text)] * count
    ]


def range_partition_id(spark: SparkSession, splitters: list[bytes]) -> Column:
    """Return the range partition ID for each row's ``content``.

    A text equal to one or more splitters is spread across all the partitions they bound. Its rows are distributed by
    ``document_key``, and round-robin when that key is also equal. The round-robin assignment may change on a task
    retry, but those rows are indistinguishable.
    """
    splitters_bc = spark.sparkContext.broadcast(splitters)

    @arrow_udf("int")
    def find_partition(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        key_counts = Counter()
        task_offset = TaskContext.get().partitionId()
        for prefixes, keys in batches:
            partition_ids = []
            for prefix, key in zip(prefixes.to_pylist(), keys.to_pylist()):
                first = bisect.bisect_left(splitters_bc.value, prefix)
                last = bisect.bisect_right(splitters_bc.value, prefix)
                if last > first:
                    key_counts[key] += 1
                    first += (int.from_bytes(key) + task_offset + key_counts[key]) % (
                        last - first + 1
                    )
                partition_ids.append(first)
            yield pa.array(partition_ids, pa.int32())

    # A prefix one byte longer than the longest splitter gives the same comparison results as the full text.
    return find_partition(
        substring("content", 1, 1 + max(map(len, splitters), default=0)), "document_key"
    )


def mark_equal_neighbours(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Group sorted rows into runs of equal content by comparing each row's full content with the previous row's.

    The first and last run of a batch may continue in another batch or partition. These boundary runs get an ID in
    ``open_run``, and their first row retains its content so they can be merged later.
    """
    for batch in filter(len, batches):
        content = batch["content"]
        is_first = np.concatenate(
            [
                [True],
                pc.not_equal(content[1:], content[:-1]).to_numpy(zero_copy_only=False),
            ]
        )
        run_ids = np.cumsum(is_first) - 1
        first_row = np.flatnonzero(is_first)[run_ids]
        is_boundary_run = pa.array((run_ids == 0) | (run_ids == run_ids[-1]))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "keep_id": batch["doc_id"].take(first_row),
                "group_size": np.bincount(run_ids)[run_ids],
                "kept": is_first,
                "text_sha256": batch["text_sha256"],
                "document_key": batch["document_key"],
                "length": batch["length"],
                "open_run": pc.if_else(
                    is_boundary_run, batch["position"].take(first_row), None
                ),
                "content": pc.if_else(
                    pc.and_(is_boundary_run, is_first), content, None
                ),
            }
        )


def group_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Group documents whose texts are identical after removing ASCII whitespace.

    The normalised bytes are range-partitioned on sampled splitters and sorted, which makes equal texts adjacent;
    equality never relies on a hash. A very large duplicate group is spread across many partitions, regardless of its
    IDs. Even when texts share long prefixes, at most two rows per batch reach the step that merges boundary runs.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` (of the normalised text) and
    ``document_key`` for every input row. Exactly one row per group is kept, even among fully identical rows: the one
    with the longest original text, then the smallest ID (nulls last). Null, empty and whitespace-only texts form one
    group, and long texts are compared in full. Other columns are ignored, and empty input returns no rows.
    """
    spark = documents.sparkSession
    text = coalesce("text", lit(""))
    normalised = text
    for char in WHITE_SPACE:
        normalised = replace(normalised, lit(char))
    priority_order = [desc("length"), asc_nulls_last("doc_id"), asc("document_key")]

    contents = documents.select(
        col("doc_id").cast("long"),
        document_key().alias("document_key"),
        F.length(text).alias("length"),
        normalised.cast("binary").alias("content"),
    )
    splitters = sample_splitters(
        contents, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )

    scratch_dir = new_run_folder(spark, "exact_copies")
    (
        # Pass the columns through a generator so they are evaluated once, not recomputed for the partition lookup.
        contents.select(inline(array(struct("*"))))
        .withColumn("range_no", range_partition_id(spark, splitters))
        .repartitionById(len(splitters) + 1, "range_no")
        .sortWithinPartitions("content", *priority_order)
        .withColumns(
            {
                "position": monotonically_increasing_id(),
                "text_sha256": sha2("content", 256),
            }
        )
        .mapInArrow(
            mark_equal_neighbours,
            "doc_id long, keep_id long, group_size long, kept boolean, text_sha256 string, document_key binary, "
            "length int, open_run long, content binary",
        )
        .write.parquet(scratch_dir)
    )
    marked = spark.read.parquet(scratch_dir)

    content_window = Window.partitionBy("content").orderBy(*priority_order)
    full_window = content_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    merged_runs = marked.where(col("content").isNotNull()).select(
        "open_run",
        F.first("doc_id").over(full_window).alias("keep_id"),
        F.sum("group_size").over(full_window).alias("group_size"),
        (row_number().over(content_window) == 1).alias("holds_best"),
    )
    columns = ["doc_id", "keep_id", "group_size", "kept", "text_sha256", "document_key"]
    return (
        marked.drop("keep_id", "group_size")
        .join(merged_runs, "open_run")
        .withColumn("kept", col("kept") & col("holds_best"))
        .select(columns)
        .unionByName(marked.where(col("open_run").isNull()).select(columns))
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the document to keep from that group."""
    return group_exact_duplicates(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    ).drop("document_key")


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers using the SplitMix64 constants."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def enumerate_repeats(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Repeat each index by its count and number the repeats: [2, 0, 1] gives [0, 0, 2] and [0, 1, 0]."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return indices, np.arange(len(indices)) - (np.cumsum(counts) - counts)[indices]


def count_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, hash and count of each distinct shingle in a slice of texts.

    A text with fewer than ``shingle_words`` words is treated as a single shingle.
    """
    vocabulary, codes, rows = split_words(pc.utf8_lower(texts))
    lengths = np.bincount(rows, minlength=len(texts))

    # Zero-pad after each text so that short texts fill a shingle and no shingle spans two texts.
    words = np.zeros(len(codes) + (len(texts) + 1) * shingle_words, np.uint64)
    word_hashes = pd.util.hash_array(
        vocabulary.to_numpy(zero_copy_only=False), categorize=False
    )
    words[np.arange(len(codes)) + rows * shingle_words] = word_hashes[codes]
    hashes = np.zeros(len(words) - shingle_words, np.uint64)
    for offset in range(shingle_words):
        hashes = splitmix64(hashes + words[offset : offset + len(hashes)])

    text_starts = np.cumsum(lengths + shingle_words) - lengths - shingle_words
    rows, positions = enumerate_repeats(np.maximum(lengths - shingle_words + 1, 1))
    packed = (rows.astype(np.uint64) << SHINGLE_BITS) | (
        hashes[text_starts[rows] + positions] >> (64 - SHINGLE_BITS)
    )
    packed, counts = np.unique(packed, return_counts=True)
    return (
        (packed >> SHINGLE_BITS).astype(np.int64),
        packed & np.uint64(2**SHINGLE_BITS - 1),
        counts,
    )


def generate_darts(
    elements: np.ndarray, weights: np.ndarray, rank_limits: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the element index, hash and rank of every dart below an element's weight and rank limit.

    An element's darts are a unit-rate Poisson point process over the (weight, rank) quadrant. Their positions depend
    only on hashes, so all sets containing the element get the same darts. The quadrant is divided into regions that
    double in size along both axes, and each region into unit-area cells. Only cells that start below both bounds are
    visited.
    """
    for weight_level in range(math.ceil(math.log2(weights.max() + 1))):
        min_weight = 2**weight_level - 1
        active = np.flatnonzero(weights > min_weight)
        for rank_level in itertools.count():
            min_rank = 2**rank_level - 1
            active = active[rank_limits[active] > min_rank]
            if not len(active):
                break
            cell_width = 2.0 ** (weight_level - rank_level)
            x_limits = (weights[active] - min_weight) / cell_width
            y_limits = (rank_limits[active] - min_rank) * cell_width

            element_idx, cell_x = enumerate_repeats(
                np.minimum(np.ceil(x_limits), 2**rank_level).astype(np.int64)
            )
            column_idx, cell_y = enumerate_repeats(
                np.minimum(np.ceil(y_limits), 2**weight_level).astype(np.int64)[
                    element_idx
                ]
            )
            element_idx = element_idx[column_idx]
            cell_x = cell_x[column_idx]
            region_hashes = splitmix64(
                splitmix64(elements[active]) + np.uint64(64 * weight_level + rank_level)
            )
            cell_hashes = splitmix64(
                region_hashes[element_idx]
                + ((cell_x << weight_level) + cell_y).astype(np.uint64)
            )

            cell_idx, dart_idx = enumerate_repeats(
                np.searchsorted(POISSON_THRESHOLDS, cell_hashes)
            )
            darts = splitmix64(cell_hashes[cell_idx] + dart_idx.astype(np.uint64))
            element_idx = element_idx[cell_idx]
            x = cell_x[cell_idx] + (darts >> 32) / 2.0**32
            y = cell_y[cell_idx] + (darts & np.uint64(2**32 - 1)) / 2.0**32
            hits = np.flatnonzero(
                (x < x_limits[element_idx]) & (y < y_limits[element_idx])
            )
            yield active[element_idx[hits]], darts[hits], min_rank + y[
                hits
            ] / cell_width


def compute_dart_minhash(
    rows: np.ndarray, elements: np.ndarray, weights: np.ndarray, length: int
) -> np.ndarray:
    """Compute a DartMinHash signature (Christiani, 2020) per weighted set, given as (row, element, weight) entries.

    Darts are hashed to signature coordinates, and each coordinate keeps its lowest-ranked dart. Two signatures then
    match in a coordinate with probability equal to the weighted Jaccard similarity. Only about the first
    ``length * log(length)`` darts of a set are generated, rather than one per element and coordinate. A set that still
    has an empty coordinate is retried with twice as many.
    """
    total_weights = np.bincount(rows, weights)
    signatures = np.zeros(len(total_weights) * length, np.uint64)
    min_ranks = np.full(len(signatures), np.inf)
    darts_per_set = length * (math.log(length) + 2)
    while len(rows):
        for entry_idx, darts, ranks in generate_darts(
            elements, weights, darts_per_set / total_weights[rows]
        ):
            coordinates = rows[entry_idx] * length + (
                splitmix64(darts) % np.uint64(length)
            ).astype(np.int64)
            np.minimum.at(min_ranks, coordinates, ranks)
            is_min_rank = ranks == min_ranks[coordinates]
            signatures[coordinates[is_min_rank]] = darts[is_min_rank]
        needs_retry = np.isinf(min_ranks).reshape(-1, length).any(axis=1)[rows]
        rows = rows[needs_retry]
        elements = elements[needs_retry]
        weights = weights[needs_retry]
        darts_per_set *= 2
    return signatures.reshape(-1, length)


def meets_jaccard_threshold(
    overlap: Column, size: Column, other_size: Column, threshold: float
) -> Column:
    """Check whether two sets with the given sizes and overlap meet the Jaccard threshold, within rounding error."""
    return overlap * (1 + threshold) >= (size + other_size) * threshold - 1e-6


def verify_pairs(pairs: DataFrame, shingles: DataFrame, threshold: float) -> DataFrame:
    """Filter (``node``, ``other``) pairs to those whose exact Jaccard similarity meets the threshold."""
    overlap = F.size(array_intersect("shingles", "other_shingles"))
    return (
        pairs.join(
            shingles.withColumnsRenamed(
                {"node": "other", "shingles": "other_shingles"}
            ),
            "other",
        )
        .join(shingles, "node")
        .where(
            meets_jaccard_threshold(
                overlap, F.size("shingles"), F.size("other_shingles"), threshold
            )
        )
        .select(pairs.columns)
    )


def find_cross_component_candidates(
    nodes: DataFrame, shingles: DataFrame, threshold: float, scratch_dir: str
) -> DataFrame:
    """Use prefix filtering to find all pairs of the given nodes that span components and could meet the threshold.

    With shingles ordered from rare to common, the overlap of two texts is bounded by the shorter of their suffixes
    starting at the first shared shingle. A similar pair must therefore share a rare shingle, which prunes texts that
    only share boilerplate. Nodes are joined to per-component bounds first, so pairs within a component are never built.
    """
    occurrences = shingles.join(nodes, "node", "left_semi").select(
        "node", F.size("shingles").alias("size"), explode("shingles").alias("shingle")
    )
    shared_shingles = occurrences.groupBy("shingle").count().where(col("count") > 1)
    frequency_window = Window.partitionBy("node").orderBy(desc("count"), "shingle")
    size = col("size")
    remaining = col("remaining")
    (
        occurrences.join(shared_shingles.hint("rebalance"), "shingle")
        .select(
            "node",
            "size",
            "shingle",
            row_number().over(frequency_window).alias("remaining"),
        )
        .where(meets_jaccard_threshold(remaining, size, size * threshold, threshold))
        .join(nodes, "node")
        .write.parquet(scratch_dir)
    )
    prefixes = nodes.sparkSession.read.parquet(scratch_dir)

    # The smaller text of a pair must share a larger fraction of its shingles, so a shorter prefix is enough.
    short_prefixes = prefixes.where(
        meets_jaccard_threshold(remaining, size, size, threshold)
    ).withColumnsRenamed(
        {
            "node": "other",
            "component": "other_component",
            "size": "other_size",
            "remaining": "other_remaining",
        }
    )
    component_bounds = short_prefixes.groupBy("shingle", "other_component").agg(
        F.min("other_size").alias("other_size"),
        F.max("other_remaining").alias("other_remaining"),
    )
    can_meet_threshold = (col("other_size") <= size) & meets_jaccard_threshold(
        least(remaining, "other_remaining"), size, col("other_size"), threshold
    )
    return (
        prefixes.join(component_bounds.hint("rebalance"), "shingle")
        .where((col("component") != col("other_component")) & can_meet_threshold)
        .drop("other_size", "other_remaining")
        .join(short_prefixes, ["shingle", "other_component"])
        .where(can_meet_threshold)
        .select("node", "other", "component", "other_component")
        .distinct()
    )


def connected_components(edges: DataFrame, scratch_dir: str) -> DataFrame:
    """Label each endpoint of the (``node``, ``other``) edges with a ``component``, identified by one of its nodes.

    Each iteration contracts every node into the lowest-hashed node among itself and its neighbours, which shrinks the
    graph geometrically. Each hash order is used for two iterations, the number needed to collapse a star graph.
    """
    spark = edges.sparkSession
    parent_mappings = []
    for iteration in itertools.count():
        edges.write.parquet(f"{scratch_dir}/links-{iteration}")
        edges = spark.read.schema(edges.schema).parquet(
            f"{scratch_dir}/links-{iteration}"
        )
        if edges.isEmpty():
            break
        endpoints = ["node", "other"]
        min_endpoint = least(
            *[
                struct(xxhash64(name, lit(iteration // 2)), col(name).alias("id"))
                for name in endpoints
            ]
        )
        parents = (
            edges.select(
                explode(array(*endpoints)).alias("node"),
                min_endpoint.alias("first_end"),
            )
            .groupBy("node")
            .agg(F.min("first_end")["id"].alias("parent"))
        )
        parents.write.parquet(f"{scratch_dir}/parents-{iteration}")
        parents = spark.read.schema(parents.schema).parquet(
            f"{scratch_dir}/parents-{iteration}"
        )
        parent_mappings.append(parents)
        edges = (
            edges.join(parents, "node")
            .join(
                parents.withColumnsRenamed({"node": "other", "parent": "other_parent"}),
                "other",
            )
            .where(col("parent") != col("other_parent"))
            .select(
                least("parent", "other_parent").alias("node"),
                greatest("parent", "other_parent").alias("other"),
            )
            .distinct()
        )

    components = edges.withColumnRenamed("other", "component").limit(0)
    for parents in reversed(parent_mappings):
        components = parents.join(
            components.withColumnRenamed("node", "parent"), "parent", "left"
        ).select("node", coalesce("component", "parent").alias("component"))
    components.write.parquet(f"{scratch_dir}/components")
    return spark.read.schema(components.schema).parquet(f"{scratch_dir}/components")


def group_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 25,
    band_width: int = 5,
) -> DataFrame:
    """Cluster near-duplicate documents into the connected components of their similarity graph.

    Similarity is the count-weighted Jaccard index of lowercased word shingles. Distinct texts that match in a band of
    their DartMinHash signatures share an LSH bucket; with the defaults, one in 20,000 pairs exactly at the threshold
    shares no bucket. Buckets are neither capped nor expanded into all pairs. Each member is compared with the bucket's
    most central text, which resolves near-duplicate groups in linear time. Members of buckets that still span several
    components then go through an exact prefix filter. Every edge is verified against the full texts.

    Returns ``doc_id``, ``class_id`` (the smallest ID in the cluster), ``class_size``, ``kept`` and ``document_key`` for
    every input row. The document with the smallest ID is kept (nulls last, ties broken by key), and identical rows get
    identical results. A text shorter than one shingle matches only texts with the same words, so null, empty and
    whitespace-only texts form one cluster. Long texts are not truncated. Other columns are ignored, and empty input
    returns no rows.
    """
    spark = documents.sparkSession
    scratch_dir = new_run_folder(spark, "near_copies")

    @arrow_udf("array<long>")
    def compute_lsh_buckets(texts: pa.Array) -> pa.Array:
        signatures = np.zeros((len(texts), bands * band_width), np.uint64)
        for chunk in iter_bounded_slices(texts):
            signatures[chunk] = compute_dart_minhash(
                *count_shingles(texts[chunk], shingle_words), bands * band_width
            )
        buckets = signatures.reshape(-1, band_width).sum(axis=1).view(np.int64)
        return pa.ListArray.from_arrays(np.arange(len(texts) + 1) * bands, buckets)

    @arrow_udf("array<long>")
    def build_shingle_sets(texts: pa.Array) -> pa.Array:
        # Numbering each occurrence of a shingle makes the plain Jaccard index equal to the weighted one.
        arrays = [pa.array([], pa.list_(pa.int64()))]
        for chunk in iter_bounded_slices(texts):
            rows, hashes, counts = count_shingles(texts[chunk], shingle_words)
            entry_idx, repeat_idx = enumerate_repeats(counts)
            occurrence_hashes = splitmix64(hashes[entry_idx]) + repeat_idx.astype(
                np.uint64
            )
            offsets = np.concatenate([[0], np.cumsum(np.bincount(rows[entry_idx]))])
            arrays.append(
                pa.ListArray.from_arrays(offsets, occurrence_hashes.view(np.int64))
            )
        return pa.concat_arrays(arrays)

    # Identical texts map to a single node in the similarity graph, regardless of the number of duplicates.
    texts = documents.select(
        "doc_id",
        "text",
        document_key().alias("document_key"),
        unhex(substring(sha2(coalesce("text", lit("")), 256), 1, 32)).alias("node"),
    )
    texts.withColumn("buckets", compute_lsh_buckets("text")).drop("text").write.parquet(
        f"{scratch_dir}/signed"
    )
    hashed_docs = spark.read.parquet(f"{scratch_dir}/signed")

    node_buckets = (
        hashed_docs.select("node", "buckets")
        .distinct()
        .select("node", explode("buckets").alias("bucket"))
    )
    shared_buckets = (
        node_buckets.groupBy("bucket")
        .agg(F.count("*").alias("bucket_size"))
        .where(col("bucket_size") > 1)
    )
    (
        node_buckets.join(shared_buckets.hint("rebalance"), "bucket")
        .withColumn("centrality", F.sum("bucket_size").over(Window.partitionBy("node")))
        .write.parquet(f"{scratch_dir}/members")
    )
    bucket_members = spark.read.parquet(f"{scratch_dir}/members")

    # Deduplicate before the join so each task shuffles a given text only once.
    (
        texts.select("node", "text")
        .dropDuplicates(["node"])
        .join(bucket_members.select("node").distinct(), "node")
        .select("node", build_shingle_sets("text").alias("shingles"))
        .write.parquet(f"{scratch_dir}/shingles")
    )
    shingles = spark.read.parquet(f"{scratch_dir}/shingles")

    bucket_centres = bucket_members.groupBy("bucket").agg(
        F.max(struct("centrality", "node"))["node"].alias("other")
    )
    centre_pairs = (
        bucket_members.join(bucket_centres.hint("rebalance"), "bucket")
        .where(col("node") != col("other"))
        .select("node", "other")
        .distinct()
    )
    components = connected_components(
        verify_pairs(centre_pairs, shingles, threshold), f"{scratch_dir}/around_centres"
    )

    member_components = (
        bucket_members.where(col("bucket_size") > 2)
        .join(components, "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    mixed_buckets = (
        member_components.groupBy("bucket")
        .agg((F.min("component") != F.max("component")).alias("mixed"))
        .where(col("mixed"))
    )
    unresolved_nodes = (
        member_components.join(mixed_buckets.hint("rebalance"), "bucket")
        .select("node", "component")
        .distinct()
    )
    unresolved_nodes.write.parquet(f"{scratch_dir}/unsettled")
    unresolved_nodes = spark.read.parquet(f"{scratch_dir}/unsettled")
    candidates = find_cross_component_candidates(
        unresolved_nodes, shingles, threshold, f"{scratch_dir}/prefixes"
    )
    component_edges = verify_pairs(candidates, shingles, threshold).select(
        col("component").alias("node"), col("other_component").alias("other")
    )
    merged_components = connected_components(
        component_edges, f"{scratch_dir}/across_components"
    ).select(col("node").alias("component"), col("component").alias("class"))

    (
        hashed_docs.join(components, "node", "left")
        .withColumn("component", coalesce("component", "node"))
        .join(merged_components, "component", "left")
        .select("doc_id", "document_key", coalesce("class", "component").alias("class"))
        .write.parquet(f"{scratch_dir}/classified")
    )
    clustered_docs = spark.read.parquet(f"{scratch_dir}/classified")
    cluster_stats = clustered_docs.groupBy("class").agg(
        F.min(struct(col("doc_id").isNull(), "doc_id", "document_key")).alias("keeper"),
        F.count("*").alias("class_size"),
    )
    return clustered_docs.join(cluster_stats.hint("rebalance"), "class").select(
        "doc_id",
        col("keeper.doc_id").alias("class_id"),
        "class_size",
        (col("document_key") == col("keeper.document_key")).alias("kept"),
        "document_key",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using five-word shingles and a similarity threshold of 0.8."""
    return group_near_duplicates(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    ).drop("document_key")


def deduplicate_documents(documents: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep one row, with all its columns, per group from ``group_exact_duplicates`` or ``group_near_duplicates``.

    If several rows share the kept document's ID and text, a hash of their other columns breaks the tie
    deterministically. Any number of such duplicates are combined map-side, before the shuffle. Rows are wrapped in a
    struct to avoid column name collisions.
    """
    keys_to_keep = groups.where(col("kept")).select("document_key").distinct()
    return (
        documents.select(document_key().alias("document_key"), struct("*").alias("row"))
        .groupBy("document_key")
        .agg(
            min_by("row", xxhash64(col("row").dropFields("text").cast("string"))).alias(
                "row"
            )
        )
        .join(keys_to_keep, "document_key", "left_semi")
        .select("row.*")
    )
