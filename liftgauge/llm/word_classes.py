"""Distributed exchange clustering (Kneser and Ney, 1993) of vocabulary units by their bigram counts.

Units get IDs in descending order of frequency and are split into shards. A unit's *profile* holds the class counts of
its successors and predecessors. Each iteration computes all profiles, then every shard reassigns its units sequentially
against a local copy of the class counts, as in the distributed exchange algorithm of Uszkoreit and Brants (2008).

Neighbour lists and profiles are serialized as sparse vectors in bounded-size blocks, so a very frequent word only
produces more blocks. Class assignments are broadcast one page of units at a time, regardless of vocabulary size.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, posexplode, sequence, transform, when

from liftgauge.llm.blocks import (
    downcast_unsigned,
    serialize_block,
    iter_key_groups,
    divmod_keys,
    materialize_blocks,
    sum_by_key,
    unpack,
)

# Maximum entries per neighbour block, and the number of entries a task buffers before merging them.
BLOCK_ENTRIES = 1 << 15
MERGE_ENTRIES = 1 << 20

# Aggregating a single shard's profiles is too little work to justify a task.
SHARDS_PER_TASK = 6

# Maximum number of upstream tasks whose blocks one task aggregates.
FAN_IN = 256

# Each batch of reassigned units covers about this fraction of all tokens, too little to overfill a class.
MOVE_BATCH_FRACTION = 1 / 2000
MOVE_BATCH_UNITS = 128

NEIGHBOUR_SCHEMA = "page int, shard long, piece int, origin int, block binary"


@dataclass(frozen=True)
class ShardLayout:
    """Partitioning of units into shards, which tasks reassign, and pages, which are broadcast at two bytes per unit."""

    n_units: int
    shard_units: int = 4096
    page_shards: int = 4096

    @property
    def n_shards(self) -> int:
        return math.ceil(self.n_units / self.shard_units)

    @property
    def n_pages(self) -> int:
        return math.ceil(self.n_shards / self.page_shards)

    @property
    def page_units(self) -> int:
        return min(self.n_shards, self.page_shards) * self.shard_units


def pack_counts(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Serialize a sparse vector as a block with delta-encoded keys. The keys must be in ascending order."""
    return serialize_block(
        pa.table(
            {
                "gap": downcast_unsigned(np.diff(keys, prepend=0)),
                "count": downcast_unsigned(counts),
            }
        )
    )


def unpack_counts(block: pa.BinaryScalar) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize a block from ``pack_counts`` into its keys and counts."""
    deltas, counts = (
        column.to_numpy().astype(np.int64) for column in unpack(block).columns
    )
    return np.cumsum(deltas), counts


def build_neighbour_blocks(
    first: np.ndarray, second: np.ndarray, counts: np.ndarray, layout: ShardLayout
) -> pa.RecordBatch:
    """Index bigram counts by both of their units, as rows of ``NEIGHBOUR_SCHEMA``.

    A block holds one shard's neighbours within one page. Each key encodes the unit's offset in the shard, the direction
    (0 if the neighbour follows) and the neighbour's offset in the page. Long lists are split into numbered pieces.
    """
    pages, offsets = divmod_keys(np.concatenate([second, first]), layout.page_units)
    key_prefixes = pages * layout.n_shards * layout.shard_units * 2 + np.concatenate(
        [2 * first, 2 * second + 1]
    )
    keys, counts = sum_by_key(
        key_prefixes * layout.page_units + offsets, np.tile(counts, 2)
    )
    list_ids, keys = divmod_keys(keys, 2 * layout.shard_units * layout.page_units)

    rows = []
    origin = TaskContext.get().partitionId() // FAN_IN
    bounds = np.flatnonzero(np.diff(list_ids, prepend=-1, append=-1))
    for start, stop in itertools.pairwise(bounds):
        page, shard = divmod(int(list_ids[start]), layout.n_shards)
        for piece, chunk_start in enumerate(range(start, stop, BLOCK_ENTRIES)):
            chunk = slice(chunk_start, min(chunk_start + BLOCK_ENTRIES, stop))
            rows.append(
                (page, shard, piece, origin, pack_counts(keys[chunk], counts[chunk]))
            )
    types = pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.binary()
    columns = [
        pa.array([row[i] for row in rows], dtype) for i, dtype in enumerate(types)
    ]
    return pa.record_batch(columns, ["page", "shard", "piece", "origin", "block"])


def merge_neighbours(blocks: DataFrame) -> DataFrame:
    """Compact the blocks of each piece by summing the counts of duplicate keys, which speeds up every iteration."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (page, shard), rows in iter_key_groups(batches, "page", "shard"):
            pending, n_pending = [], 0
            for row in itertools.chain(rows, [None]):
                if row:
                    pending.append(unpack_counts(row["block"]))
                    n_pending += len(pending[-1][0])
                if pending and (n_pending >= MERGE_ENTRIES or not row):
                    keys, counts = sum_by_key(*map(np.concatenate, zip(*pending)))
                    chunks = [
                        slice(start, start + BLOCK_ENTRIES)
                        for start in range(0, len(keys), BLOCK_ENTRIES)
                    ]
                    merged = [
                        pack_counts(keys[chunk], counts[chunk]) for chunk in chunks
                    ]
                    pages = pa.array([page] * len(merged), pa.int32())
                    yield pa.record_batch(
                        {"shard": [shard] * len(merged), "block": merged, "page": pages}
                    )
                    pending, n_pending = [], 0

    n_partitions = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        blocks.repartition(n_partitions, "page", "shard", "piece", "origin")
        .sortWithinPartitions("page", "shard", "piece")
        .mapInArrow(merge, "shard long, block binary, page int")
    )


def x_log_x(counts: np.ndarray) -> np.ndarray:
    """Compute n log n for integer counts, with 0 log 0 defined as 0."""
    return counts * np.log(np.maximum(counts, 1))


def class_likelihood(transitions: np.ndarray) -> float:
    """Return the class-dependent part of the training log-likelihood."""
    return x_log_x(transitions).sum() - 2 * x_log_x(transitions.sum(axis=1)).sum()


def find_best_classes(
    class_profiles: np.ndarray, current_classes: np.ndarray, profiles: np.ndarray
) -> np.ndarray:
    """Return the class that maximizes the likelihood for each observed unit, holding all other units fixed.

    A class profile sums its units' profiles. Units move only for a gain, and class 0 is reserved for the end token.
    """
    rows, cols = np.nonzero(profiles)
    counts = profiles[rows, cols]
    row_starts = np.flatnonzero(np.diff(rows, prepend=-1))
    # Compute the logarithms once per distinct (count, column) pair.
    _, unique_idx, inverse = np.unique(
        counts * profiles.shape[1] + cols, return_index=True, return_inverse=True
    )
    totals = class_profiles.T[cols[unique_idx]]
    terms = (
        x_log_x(totals + counts[unique_idx, None])
        - x_log_x(class_profiles.T)[cols[unique_idx]]
    )
    class_totals = class_profiles.sum(axis=1)
    unit_totals = profiles.sum(axis=1)
    has_term = np.zeros((len(profiles), len(terms)))
    has_term[rows, inverse] = 1
    gains = (
        has_term @ terms
        + x_log_x(class_totals)
        - x_log_x(class_totals + unit_totals[:, None])
    )

    units = np.arange(len(current_classes))
    current_counts = class_profiles[current_classes[rows], cols]
    current_gains = np.add.reduceat(
        x_log_x(current_counts) - x_log_x(current_counts - counts), row_starts
    )
    gains[units, current_classes] = (
        current_gains
        - x_log_x(class_totals[current_classes])
        + x_log_x(class_totals[current_classes] - unit_totals)
    )
    best_classes = 1 + gains[:, 1:].argmax(axis=1)
    return np.where(
        gains[units, best_classes] > gains[units, current_classes] + 1e-6,
        best_classes,
        current_classes,
    )


def reassign_in_batches(
    transitions: np.ndarray,
    classes: np.ndarray,
    profiles: np.ndarray,
    is_movable: np.ndarray,
) -> np.ndarray:
    """Reassign a shard's movable units in sequential batches, updating the class profiles after each batch."""
    class_profiles = np.hstack([transitions, transitions.T])
    classes = classes.copy()
    unit_totals = profiles.sum(axis=1)
    units = np.flatnonzero(is_movable & (unit_totals > 0) & (classes > 0))
    batch_ids = (
        np.cumsum(unit_totals[units])
        // max(MOVE_BATCH_FRACTION * class_profiles.sum(), 1)
        + np.arange(len(units)) // MOVE_BATCH_UNITS
    )
    for batch in filter(len, np.split(units, 1 + np.flatnonzero(np.diff(batch_ids)))):
        best_classes = find_best_classes(
            class_profiles, classes[batch], profiles[batch]
        )
        has_moved = best_classes != classes[batch]
        np.subtract.at(
            class_profiles, classes[batch][has_moved], profiles[batch][has_moved]
        )
        np.add.at(class_profiles, best_classes[has_moved], profiles[batch][has_moved])
        classes[batch] = best_classes
    return classes


def get_page_classes(classes: DataFrame, layout: ShardLayout, page: int) -> np.ndarray:
    """Collect the class assignments of one page of units to the driver."""
    shards = (
        classes.filter(floor(col("shard") / layout.page_shards) == page)
        .toArrow()
        .sort_by("shard")
    )
    return shards["classes"].combine_chunks().flatten().to_numpy()


def count_profiles(
    neighbours: DataFrame, classes: DataFrame, layout: ShardLayout, n_classes: int
) -> DataFrame:
    """Return each ``shard`` with its ``classes``, a ``block`` of profiles, and class transition counts (``steps``)."""
    spark = neighbours.sparkSession
    n_cells = layout.shard_units * 2 * n_classes

    def count_page_profiles(page: int) -> DataFrame:
        class_lookup = spark.sparkContext.broadcast(
            get_page_classes(classes, layout, page)
        )

        def count_neighbour_classes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            origin = TaskContext.get().partitionId() // FAN_IN
            for (shard,), rows in iter_key_groups(batches, "shard"):
                cells = np.zeros(n_cells, np.int64)
                for row in rows:
                    keys, counts = unpack_counts(row["block"])
                    key_prefixes, offsets = divmod_keys(keys, layout.page_units)
                    np.add.at(
                        cells,
                        key_prefixes * n_classes + class_lookup.value[offsets],
                        counts,
                    )
                block = pack_counts(np.flatnonzero(cells), cells[cells > 0])
                yield pa.record_batch(
                    {"shard": [shard], "origin": [origin], "block": [block]}
                )

        page_df = neighbours.filter(col("page") == page).select("shard", "block")
        return page_df.mapInArrow(
            count_neighbour_classes, "shard long, origin long, block binary"
        )

    def aggregate_profiles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for (shard, origin), rows in iter_key_groups(batches, "shard", "origin"):
            cells = np.zeros(n_cells, np.int64)
            shard_classes = None
            for row in rows:
                if row["block"].is_valid:
                    keys, counts = unpack_counts(row["block"])
                    cells[keys] += counts
                if row["classes"].is_valid:
                    shard_classes = row["classes"].values.to_numpy()
            transitions = np.zeros((n_classes, n_classes), np.int64)
            if shard_classes is not None:
                np.add.at(
                    transitions,
                    shard_classes,
                    cells.reshape(-1, 2 * n_classes)[:, :n_classes],
                )
            yield pa.record_batch(
                {
                    "shard": [shard],
                    "origin": [origin // FAN_IN],
                    "block": [pack_counts(np.flatnonzero(cells), cells[cells > 0])],
                    "classes": pa.array([shard_classes], pa.list_(pa.int16())),
                    "steps": [transitions.ravel()],
                }
            )

    profiles = reduce(
        DataFrame.unionByName, map(count_page_profiles, range(layout.n_pages))
    )
    profiles = profiles.unionByName(
        classes.withColumn("origin", lit(0).cast("long")), allowMissingColumns=True
    )
    n_origins = neighbours.rdd.getNumPartitions() * layout.n_pages
    n_partitions = min(
        math.ceil(layout.n_shards / SHARDS_PER_TASK),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    while True:
        profiles = profiles.repartition(
            n_partitions, "shard", "origin"
        ).sortWithinPartitions("shard", "origin")
        profiles = profiles.mapInArrow(
            aggregate_profiles,
            "shard long, origin long, block binary, classes array<short>, steps array<long>",
        )
        n_origins = math.ceil(n_origins / FAN_IN)
        if n_origins <= 1:
            return materialize_blocks(profiles, "profiles")


def move_units(
    profiles: DataFrame, transitions: np.ndarray, share: float, seed: int
) -> DataFrame:
    """Run one exchange iteration on a random ``share`` of the units and return each ``shard``'s new ``classes``."""

    def reassign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (shard,), rows in iter_key_groups(batches, "shard"):
            row = next(rows)
            classes, (keys, counts) = row["classes"].values.to_numpy(), unpack_counts(
                row["block"]
            )
            profile_matrix = np.zeros((len(classes), 2 * len(transitions)))
            profile_matrix.flat[keys] = counts
            is_movable = (
                np.random.default_rng([seed, shard]).random(len(classes)) < share
            )
            yield pa.record_batch(
                {
                    "shard": [shard],
                    "classes": [
                        reassign_in_batches(
                            transitions, classes, profile_matrix, is_movable
                        )
                    ],
                }
            )

    reassigned_df = profiles.select("shard", "classes", "block").mapInArrow(
        reassign_shards, "shard long, classes array<short>"
    )
    return materialize_blocks(reassigned_df, "classes")


def run_exchange_clustering(
    blocks: DataFrame, layout: ShardLayout, n_classes: int, tolerance: float
) -> tuple[DataFrame, np.ndarray]:
    """Cluster units using the bigram blocks from ``build_neighbour_blocks``. Class 0 is reserved for unit 0.

    Class bigrams are recounted after every iteration. An iteration that lowers the likelihood is retried with half as
    many units. The search stops when an iteration gains less than ``tolerance`` nats per token of the sampled units.
    Returns the ``classes`` of each ``shard`` and the class bigram counts.
    """
    neighbours = materialize_blocks(merge_neighbours(blocks), "neighbours", "page")
    first_unit = col("id") * layout.shard_units
    round_robin_classes = transform(
        sequence(first_unit, first_unit + layout.shard_units - 1),
        lambda unit: when(unit == 0, 0)
        .otherwise(1 + (unit - 1) % (n_classes - 1))
        .cast("short"),
    )
    shards = blocks.sparkSession.range(layout.n_shards, numPartitions=layout.n_pages)
    trial_classes = shards.select(
        col("id").alias("shard"), round_robin_classes.alias("classes")
    )

    likelihood, share = -math.inf, 1.0
    for iteration in itertools.count():
        trial_profiles = count_profiles(neighbours, trial_classes, layout, n_classes)
        transition_counts = (
            trial_profiles.select(posexplode("steps"))
            .groupBy("pos")
            .agg(F.sum("col").alias("count"))
            .toArrow()
        )
        trial_transitions = (
            transition_counts.sort_by("pos")["count"]
            .to_numpy()
            .reshape(n_classes, n_classes)
            .astype(float)
        )
        gain = class_likelihood(trial_transitions) - likelihood
        if gain < 0:
            share /= 2
        else:
            classes = trial_classes
            profiles = trial_profiles
            transitions = trial_transitions
            likelihood = class_likelihood(trial_transitions)
            if gain <= tolerance * share * transitions.sum():
                return classes, transitions
            share = min(1.0, 2 * share)
        trial_classes = move_units(profiles, transitions, share, iteration)
