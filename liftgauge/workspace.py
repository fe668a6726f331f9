"""Cluster utilities for the jobs: shared storage paths, broadcast limits and partition sizing."""

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Broadcast narrow lookup tables up to this many rows (tens of megabytes). Larger tables are shuffled.
MAX_BROADCAST_ROWS = 500_000

# Target row count per sort or aggregation task.
TASK_ROWS = 500_000

# Approximate size of a narrow row in compressed shuffle data. The same row is ten times larger in a hash table.
SHUFFLED_ROW_BYTES = 16

# Committed writes are detected by their _SUCCESS marker, so force it on for any write whose status is checked later.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

# Write options for tables that grow with traffic. Their rows are sorted by user and time, so Parquet v2 delta encoding
# stores the IDs and timestamps compactly, and zstd compresses the rest.
PARQUET_COMPRESSION_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


def require_shared_warehouse(spark: SparkSession, error_message: str) -> str:
    """Return the warehouse directory, raising ``ValueError`` if it is a local path on a cluster.

    Each node would resolve a local path to its own disk. If ``spark.checkpoint.dir`` is also a local path, local
    paths are assumed to be shared mounts and are allowed.
    """
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    has_shared_mount = (spark.conf.get("spark.checkpoint.dir", None) or "").startswith(
        ("file:", "/")
    )
    if (
        warehouse_dir.startswith("file:")
        and not has_shared_mount
        and spark.sparkContext.master.split("[")[0] != "local"
    ):
        raise ValueError(error_message)
    return warehouse_dir


def new_run_folder(spark: SparkSession, job: str) -> str:
    """Return a unique path for one job run's intermediate tables, on storage shared by all executors.

    The path is under ``spark.checkpoint.dir``, falling back to the warehouse's ``_scratch`` directory. Only
    temporary data is written there, so it is safe to apply an expiration policy.
    """
    scratch_root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not scratch_root:
        scratch_root = (
            require_shared_warehouse(
                spark, "Set spark.checkpoint.dir to a folder that all executors share."
            )
            + "/_scratch"
        )
    return f"{scratch_root.rstrip('/')}/{job}-{uuid.uuid4().hex}"


def new_output_path(spark: SparkSession, job: str) -> str:
    """Return a unique, persistent output path in the warehouse for a job with no explicit destination."""
    error_message = "Give the job a destination, or set spark.sql.warehouse.dir to a folder that all executors share."
    return f"{require_shared_warehouse(spark, error_message)}/{job}-{uuid.uuid4().hex}"


def write_scratch(rows: DataFrame, job: str) -> DataFrame:
    """Materialize ``rows`` in a new scratch table and read it back to avoid recomputation."""
    path = new_run_folder(rows.sparkSession, job)
    rows.write.options(**PARQUET_COMPRESSION_OPTIONS).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def estimate_task_count(spark: SparkSession, n_rows: int) -> int | None:
    """Return a task count that uses all cores with at most ``TASK_ROWS`` rows per task, or None if one task suffices."""
    return (
        max(math.ceil(n_rows / TASK_ROWS), spark.sparkContext.defaultParallelism)
        if n_rows > TASK_ROWS
        else None
    )


def spread_by(rows: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Repartition by ``keys`` for processing up to ``n_rows`` rows, scaling the partition count to bound task size.

    Adaptive query execution never adds partitions, and coalesces them by compressed size, which is a poor estimate of
    memory use once the rows are sorted, aggregated or exploded.
    """
    n_tasks = estimate_task_count(rows.sparkSession, n_rows)
    return rows.repartition(n_tasks, *keys) if n_tasks else rows.repartition(*keys)


@contextmanager
def sized_tasks(spark: SparkSession, n_rows: int) -> Iterator[None]:
    """Temporarily size scan and shuffle partitions for a table of ``n_rows`` rows.

    An aggregation builds one hash table per input split and one per partition of the shuffle that Spark inserts.
    ``spread_by`` controls neither, so this overrides the session config and restores it on exit.
    An input split is never smaller than a Parquet row group.
    """
    overrides = {}
    if n_tasks := estimate_task_count(spark, n_rows):
        for key in ("spark.sql.files.minPartitionNum", "spark.sql.shuffle.partitions"):
            overrides[key] = max(n_tasks, int(spark.conf.get(key, None) or 0))
        overrides["spark.sql.adaptive.advisoryPartitionSizeInBytes"] = (
            TASK_ROWS * SHUFFLED_ROW_BYTES
        )
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def list_matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths matching a path or glob pattern on any Hadoop-compatible file system."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    matches = path.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    ).globStatus(path)
    return [match.getPath().toString() for match in matches or []]


def list_committed_partitions(
    spark: SparkSession, table_path: str, column: str
) -> list[int]:
    """Return the values of the ``column=N`` partitions that have a ``_SUCCESS`` marker, in ascending order."""
    markers = list_matching_paths(spark, f"{table_path}/{column}=*/_SUCCESS")
    return sorted(
        int(marker.split("/")[-2].removeprefix(f"{column}=")) for marker in markers
    )
