"""Helpers for blocks: small Arrow tables serialized to one binary value, so that a Spark row holds thousands of records."""

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from liftgauge.workspace import new_run_folder

# Spark reads thousands of rows per batch, but never across row groups, so small row groups bound a batch's memory use.
SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": str(4 << 20),
    "parquet.page.size.row.check.min": "1",
}


def serialize_block(table: pa.Table) -> bytes:
    """Serialize a table to a block (a zstd-compressed Arrow IPC stream)."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table.combine_chunks())
    return sink.getvalue().to_pybytes()


def unpack(block: pa.BinaryScalar) -> pa.Table:
    """Deserialize a block created by ``serialize_block`` into an Arrow table."""
    return pa.ipc.open_stream(
        block.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest dtype that holds them."""
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order and the exact sum of the counts for each key."""
    count_bits = int(counts.max(initial=0)).bit_length()
    if int(keys.max(initial=0)) << count_bits < 2**63:
        # Bit-pack each key with its count, since a direct sort is several times faster than argsort.
        packed = np.sort(keys << count_bits | counts)
        keys = packed >> count_bits
        counts = packed & (1 << count_bits) - 1
    else:
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
    group_starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[group_starts], np.add.reduceat(counts, group_starts)


def divmod_keys(keys: np.ndarray, radix: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the quotient and remainder for a scalar divisor. Avoids ``np.divmod``, which is much slower than ``//``."""
    quotient = keys // radix
    return quotient, keys - quotient * radix


def iter_key_groups(
    batches: Iterable[pa.RecordBatch], *key_cols: str
) -> Iterator[tuple[tuple, Iterator[dict]]]:
    """Lazily group consecutive rows of the record batches by key, without holding a whole group in memory."""
    rows = (
        dict(zip(batch.schema.names, values))
        for batch in batches
        for values in zip(*batch.columns)
    )
    return itertools.groupby(
        rows, lambda row: tuple(row[name].as_py() for name in key_cols)
    )


def materialize_blocks(df: DataFrame, job_name: str, *partition_by: str) -> DataFrame:
    """Write a DataFrame of blocks to a new scratch table and read it back."""
    path = new_run_folder(df.sparkSession, job_name)
    df.write.options(**SMALL_ROW_GROUP_OPTIONS).partitionBy(*partition_by).parquet(
        path, compression="zstd"
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)
