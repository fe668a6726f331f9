"""Prefilter one side of a join with a Bloom filter of the other side's keys to reduce shuffle size.

The filter is a narrow table, built with one aggregation and probed with a broadcast join, using only built-in
functions. It is a split block Bloom filter: each key hashes to one block (row) and sets one bit in each of its eight
words. It has no false negatives and a false positive rate of about 0.1%, so it must be followed by an exact join.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    lit,
    pmod,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import StructType

from liftgauge.workspace import MAX_BROADCAST_ROWS, new_run_folder

WORDS_PER_BLOCK = 8

# Equivalent to 16 bits per key.
KEYS_PER_BLOCK = 32

# A filter has at most MAX_BROADCAST_ROWS blocks. It can hold more keys than this, but the false positive rate rises.
FILTER_CAPACITY = KEYS_PER_BLOCK * MAX_BROADCAST_ROWS


def add_key_digest(df: DataFrame, key_schema: StructType) -> DataFrame:
    """Add ``filter_digest``, a null-safe hash of the key columns, so that equal keys get the same digest."""
    digest = xxhash64(
        *[col(field.name).try_cast(field.dataType) for field in key_schema]
    )
    # Use explode so that the hash is evaluated once. A plain column would be inlined into every bit test.
    return df.withColumn("filter_digest", explode(array(digest)))


def bloom_block_and_bits(n_blocks: int) -> tuple[Column, list[Column]]:
    """Return the block index and the per-word bit masks for a row's digest."""
    offsets = [
        shiftright(xxhash64("filter_digest"), 6 * word).bitwiseAND(63)
        for word in range(WORDS_PER_BLOCK)
    ]
    masks = [
        call_function("shiftleft", lit(1).cast("long"), offset.cast("int"))
        for offset in offsets
    ]
    return pmod("filter_digest", lit(n_blocks)), masks


@dataclass
class BloomKeyFilter:
    """A Bloom filter over join keys. Rows are probed on the columns named in the ``key`` schema."""

    key: StructType
    n_blocks: int
    blocks: DataFrame

    def passing(self, df: DataFrame) -> DataFrame:
        """Return all rows whose key is in the filter, plus any false positives."""
        return self._probe(df, "left_semi")

    def failing(self, df: DataFrame) -> DataFrame:
        """Return the complement of ``passing``: rows whose key is definitely not in the filter."""
        return self._probe(df, "left_anti")

    def _probe(self, df: DataFrame, how: str) -> DataFrame:
        block_index, masks = bloom_block_and_bits(self.n_blocks)
        bit_checks = [
            col(f"filter_word_{i}").bitwiseAND(mask) != 0
            for i, mask in enumerate(masks)
        ]
        join_condition = [block_index == col("filter_block"), *bit_checks]
        return (
            add_key_digest(df, self.key)
            .join(broadcast(self.blocks), join_condition, how)
            .drop("filter_digest")
        )


def build_key_filter(keys_df: DataFrame, n_keys: int | None = None) -> BloomKeyFilter:
    """Build a Bloom filter keyed on all columns of ``keys_df``, sized for ``n_keys`` (by default, the row count)."""
    n_keys = keys_df.count() if n_keys is None else n_keys
    n_blocks = max(1, min(math.ceil(n_keys / KEYS_PER_BLOCK), MAX_BROADCAST_ROWS))
    block_index, masks = bloom_block_and_bits(n_blocks)
    words = [bit_or(mask).alias(f"filter_word_{i}") for i, mask in enumerate(masks)]
    blocks = (
        add_key_digest(keys_df, keys_df.schema)
        .groupBy(block_index.alias("filter_block"))
        .agg(*words)
    )
    return BloomKeyFilter(keys_df.schema, n_blocks, blocks)


def filter_probable_matches(
    stored: DataFrame, incoming: DataFrame, key_cols: list[str], day_col: Column
) -> DataFrame:
    """Return the stored rows whose key is in ``incoming``, plus any false positives, without shuffling ``stored``.

    The key must determine ``day_col``, because only the days present in ``incoming`` are read. Input that exceeds one
    filter's capacity is split into batches of consecutive days. This keeps each filter small and its false positive
    rate low, and each stored day is read for only one filter.
    """
    day_batches, batch_sizes = [[]], [0]
    for day, size in sorted(
        incoming.groupBy(day_col).count().collect(),
        key=lambda row: (row[0] is None, row[0]),
    ):
        if day_batches[-1] and batch_sizes[-1] + size > FILTER_CAPACITY:
            day_batches.append([])
            batch_sizes.append(0)
        day_batches[-1].append(day)
        batch_sizes[-1] += size

    matches = []
    for days, size in zip(day_batches, batch_sizes):
        in_batch = day_col.isin([day for day in days if day is not None]) | (
            day_col.isNull() & lit(None in days)
        )
        matches.append(
            build_key_filter(incoming.filter(in_batch).select(*key_cols), size).passing(
                stored.filter(in_batch)
            )
        )
    if len(matches) == 1:
        return matches[0]

    # Materialize the batches sequentially so that only one filter needs to be in memory at a time.
    spark = stored.sparkSession
    scratch_dir = new_run_folder(stored.sparkSession, "probable_matches")
    for i, batch_df in enumerate(matches):
        batch_df.write.parquet(f"{scratch_dir}/{i}")
    return spark.read.schema(stored.schema).parquet(
        *[f"{scratch_dir}/{i}" for i in range(len(matches))]
    )
