"""Compress embeddings with product quantization, training the codebooks with ball k-means (Xia et al., 2020).

Components are converted to integers first, so distances and means are exact and codes do not depend on partitioning.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    broadcast,
    col,
    count,
    desc,
    expr,
    forall,
    format_string,
    inline,
    lit,
    posexplode,
    size,
    struct,
    transform,
    try_sum,
    when,
)
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from liftgauge.llm.blocks import SMALL_ROW_GROUP_OPTIONS, serialize_block, unpack
from liftgauge.workspace import MAX_BROADCAST_ROWS, new_run_folder, write_scratch

# Maximum vectors per block. With scaled components below the limit, per-block sums cannot overflow a long.
VECTORS_PER_BLOCK = 1 << 14
COMPONENT_LIMIT = 2.0**48


@dataclass
class ProductQuantization:
    """The ``codebooks``, indexed by subvector, centroid and dimension, and a DataFrame of the encoded vectors."""

    codebooks: np.ndarray
    coded: DataFrame


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the pairwise squared Euclidean distances between points and centroids."""
    return (
        (points * points).sum(axis=1)[:, None]
        - 2 * (points @ centroids.T)
        + (centroids * centroids).sum(axis=1)
    )


def find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, prev_codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest centroid and its squared distance, breaking ties by lowest index.

    The points previously assigned to a centroid form its ball. A point can only move to a centroid within twice its
    distance of its current one, so the ball's radius bounds the set of neighbouring centroids. Points less than halfway
    to the nearest neighbour are in the stable area and are skipped. A point in the k-th annulus only needs to check the
    k nearest neighbours. Annuli are grouped into bands of doubling width, with one matrix product per band.
    """
    # Doubles are exact while all sums stay below 2^53. Beyond that, fall back to Python's arbitrary-precision integers.
    max_abs = max(int(np.abs(points).max()), int(np.abs(centroids).max()))
    dtype = float if 16 * points.shape[1] * max_abs**2 < 2**53 else object
    points = points.astype(dtype)
    centroids = centroids.astype(dtype)
    centroid_distances = squared_distances(centroids, centroids)
    neighbour_order = np.argsort(centroid_distances, axis=1, kind="stable")

    codes = prev_codes.copy()
    errors = ((points - centroids[prev_codes]) ** 2).sum(axis=1)
    cluster_order = np.argsort(prev_codes, kind="stable")
    for members in np.split(
        cluster_order, 1 + np.flatnonzero(np.diff(prev_codes[cluster_order]))
    ):
        cluster = prev_codes[members[0]]
        search_bounds = 4 * errors[members]
        neighbours = neighbour_order[
            cluster, : (centroid_distances[cluster] <= search_bounds.max()).sum()
        ]
        # The neighbours include the cluster's own centroid, so annulus 0 is the stable area.
        annuli = (
            np.searchsorted(
                centroid_distances[cluster, neighbours], search_bounds, side="right"
            )
            - 1
        )
        bands = np.frexp(annuli)[1]
        for band in set(bands.tolist()) - {0}:
            band_members = members[bands == band]
            candidates = np.sort(neighbours[: 1 + annuli[bands == band].max()])
            distances = squared_distances(points[band_members], centroids[candidates])
            codes[band_members], errors[band_members] = candidates[
                distances.argmin(axis=1)
            ], distances.min(axis=1)
    return codes, errors if dtype is object else errors.astype(np.int64)


def lists_to_matrix(lists: pa.ChunkedArray, *shape: int) -> np.ndarray:
    """Convert an Arrow column of equal-length integer lists to a NumPy array with one row per list."""
    return (
        lists.combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.int64)
        .reshape(len(lists), *shape)
    )


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a NumPy array to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix[0].size, matrix.ravel()
    )


def encode_subvectors(
    block: pa.Table, codebooks: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's subvectors (by vector, subvector and dimension), new codes and per-vector squared errors."""
    n_subvectors, _, subvector_dim = codebooks.shape
    subvectors = lists_to_matrix(block["components"], n_subvectors, subvector_dim)
    prev_codes = lists_to_matrix(block["codes"], n_subvectors)
    assignments = [
        find_nearest_centroids(subvectors[:, i], codebooks[i], prev_codes[:, i])
        for i in range(n_subvectors)
    ]
    return (
        subvectors,
        np.column_stack([codes for codes, _ in assignments]),
        sum(errors for _, errors in assignments),
    )


def read_blocks(
    batches: Iterator[pa.RecordBatch], n_subvectors: int, scale: int
) -> Iterator[pa.Table]:
    """Yield stored blocks, or build them from raw vectors. Codes start at 0, as any initial code gives exact results."""
    for batch in filter(len, batches):
        if "block" in batch.schema.names:
            yield from map(unpack, batch["block"])
            continue
        for start in range(0, len(batch), VECTORS_PER_BLOCK):
            rows = batch.slice(start, VECTORS_PER_BLOCK)
            components = (
                np.floor(scale * rows["vector"].flatten().to_numpy())
                .astype(np.int64)
                .reshape(len(rows), -1)
            )
            codes = np.zeros((len(rows), n_subvectors), np.int32)
            yield pa.table(
                {
                    "carried": rows["carried"],
                    "components": matrix_to_lists(components),
                    "codes": matrix_to_lists(codes),
                }
            )


def run_kmeans_iteration(
    state_df: DataFrame, codebooks: np.ndarray, scale: int, output_dir: str
) -> tuple[DataFrame, np.ndarray]:
    """Write the blocks with their new codes, and update the centroid of each non-empty cluster to its mean."""
    n_subvectors, n_centroids, subvector_dim = codebooks.shape

    def assign_clusters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in read_blocks(batches, n_subvectors, scale):
            subvectors, codes, _ = encode_subvectors(block, codebooks)
            centroid_ids = codes + n_centroids * np.arange(n_subvectors)
            unique_ids, inverse, sizes = np.unique(
                centroid_ids, return_inverse=True, return_counts=True
            )
            sums = np.zeros((len(unique_ids), subvector_dim), np.int64)
            np.add.at(sums, inverse.ravel(), subvectors.reshape(-1, subvector_dim))
            cluster_stats = pa.StructArray.from_arrays(
                [unique_ids, sizes, matrix_to_lists(sums)], ["entry", "size", "sums"]
            )
            block = block.set_column(
                2, "codes", matrix_to_lists(codes.astype(np.int32))
            )
            yield pa.record_batch(
                {
                    "block": [serialize_block(block)],
                    "balls": pa.ListArray.from_arrays(
                        [0, len(cluster_stats)], cluster_stats
                    ),
                }
            )

    assigned_df = state_df.mapInArrow(
        assign_clusters,
        "block binary, balls array<struct<entry: long, size: long, sums: array<long>>>",
    )
    assigned_df.write.options(**SMALL_ROW_GROUP_OPTIONS).mode("overwrite").parquet(
        output_dir
    )
    assigned_df = state_df.sparkSession.read.schema(assigned_df.schema).parquet(
        output_dir
    )
    means = (
        assigned_df.select(inline("balls"))
        .select("entry", "size", posexplode("sums"))
        .groupBy("entry", "pos")
        .agg(
            F.sum(col("col").cast("decimal(28,0)")).alias("total"),
            F.sum("size").alias("size"),
        )
        .select(
            "entry", "pos", expr("(total - pmod(total, size)) div size").alias("mean")
        )
        .toArrow()
    )
    centroids = codebooks.reshape(-1, subvector_dim).copy()
    centroids[means["entry"].to_numpy(), means["pos"].to_numpy()] = means[
        "mean"
    ].to_numpy()
    return assigned_df.select("block"), centroids.reshape(codebooks.shape)


def quantize_vectors(
    embeddings: DataFrame,
    carried: tuple[str, ...] = ("vec_id",),
    n_subvectors: int = 4,
    n_centroids: int = 256,
    n_iterations: int = 4,
    scale: int = 1024,
) -> ProductQuantization:
    """Split ``embedding`` into ``n_subvectors`` equal subvectors, train a codebook for each, and encode every vector.

    Each component x is converted to floor(scale * x). The codebooks are initialized from the vectors with the smallest
    ``vec_id``, and every iteration uses all vectors. Only per-centroid sums are shuffled, so a heavily duplicated
    vector does not become a hot key. The output has a ``carried`` struct of the passthrough columns named by that
    argument, the ``codes``, and the squared ``error``, which is null if it overflows a long.

    A vector is dropped if it is null or empty, if a component is null, non-finite or scales to ``COMPONENT_LIMIT`` or
    more, or if its length is not the most common one divisible by ``n_subvectors`` (ties go to the shorter). Duplicate
    rows are kept and other columns are ignored. For initialization, equal IDs are ordered by vector and null IDs last.
    Fewer vectors than ``n_centroids`` give smaller codebooks, and empty input gives empty codebooks and no rows.
    """
    spark = embeddings.sparkSession
    length = size("vector")
    vectors_df = embeddings.select(
        col("vec_id").alias("vec_id"),
        struct(*carried).alias("carried"),
        col("embedding").cast("array<double>").alias("vector"),
    ).filter(
        forall("vector", lambda value: F.abs(value) < COMPONENT_LIMIT / scale)
        & (length > 0)
    )
    length_counts_df = (
        vectors_df.filter(length % n_subvectors == 0)
        .groupBy(length.alias("length"))
        .count()
    )
    most_common = length_counts_df.orderBy(desc("count"), "length").first()
    output_fields = [
        StructField("codes", ArrayType(IntegerType())),
        StructField("error", LongType()),
    ]
    schema = StructType([vectors_df.schema["carried"], *output_fields])
    if most_common is None:
        return ProductQuantization(
            np.zeros((n_subvectors, 0, 0), np.int64), spark.createDataFrame([], schema)
        )

    vectors_df = vectors_df.filter(length == most_common["length"])
    seeds = np.array(
        [
            row["vector"]
            for row in vectors_df.orderBy(asc_nulls_last("vec_id"), "vector").take(
                n_centroids
            )
        ]
    )
    codebooks = (
        np.floor(scale * seeds)
        .astype(np.int64)
        .reshape(len(seeds), n_subvectors, -1)
        .transpose(1, 0, 2)
    )

    # Each iteration reads only the previous one's output, so alternating between two directories is enough.
    state_df = vectors_df.drop("vec_id")
    run_dir = new_run_folder(spark, "vector_codes")
    for iteration in range(n_iterations):
        state_df, codebooks = run_kmeans_iteration(
            state_df, codebooks, scale, f"{run_dir}/{iteration % 2}"
        )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in read_blocks(batches, n_subvectors, scale):
            _, codes, errors = encode_subvectors(block, codebooks)
            errors = pa.array(
                [error if error < 2**63 else None for error in errors.tolist()],
                pa.int64(),
            )
            columns = [
                block["carried"].combine_chunks(),
                matrix_to_lists(codes.astype(np.int32)),
                errors,
            ]
            yield pa.record_batch(columns, schema.names)

    return ProductQuantization(
        codebooks, write_scratch(state_df.mapInArrow(encode, schema), "coded_vectors")
    )


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each embedding as four bytes, with its squared error, its label's total error and the codebook digest."""
    quantization = quantize_vectors(
        spark.read.parquet(f"{data_dir}/embeddings.parquet"), ("vec_id", "label")
    )
    digest = hashlib.sha256(
        ",".join(map(str, quantization.codebooks.ravel().tolist())).encode()
    ).hexdigest()

    # Wrap the join key in a struct to make the join null-safe.
    encoded_df = quantization.coded.withColumn("label", struct("carried.label"))
    is_exact = count("error") == count("*")
    label_errors_df = encoded_df.groupBy("label").agg(
        when(is_exact, try_sum("error")).alias("label_error")
    )
    label_errors_df = (
        broadcast(label_errors_df)
        if label_errors_df.count() <= MAX_BROADCAST_ROWS
        else label_errors_df.hint("rebalance")
    )
    return encoded_df.join(label_errors_df, "label").select(
        "carried.vec_id",
        array_join(
            transform("codes", lambda code: format_string("%02x", code)), ""
        ).alias("code"),
        "error",
        "label_error",
        lit(digest).alias("codebooks_sha256"),
    )
