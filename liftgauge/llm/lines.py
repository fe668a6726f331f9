"""Remove lines shared by many documents, such as licences and cookie notices, using an incremental index.

The index is a log-structured merge (LSM) tree of line hashes. A *run* is a table of the hashes first seen in a range of
batches, bucketed and sorted by hash. Each new batch is sort-merge anti-joined with the existing runs, which are read in
place without a shuffle, and the unmatched hashes form a new run. Leveled compaction keeps the number of runs small.
"""

import hashlib
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    greatest,
    lit,
    pmod,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    transform,
    when,
)

from liftgauge.llm.texts import iter_bounded_slices, document_key, join_on_document_key
from liftgauge.workspace import (
    SUCCESS_MARKER_OPTIONS,
    MAX_BROADCAST_ROWS,
    list_matching_paths,
    new_run_folder,
    write_scratch,
)

MIN_LENGTH = 40
MIN_DOCUMENTS = 5

# The number of documents containing a line, and their maximum id.
LINE_COUNT_SCHEMA = "line_hash binary, documents long, last_id long"


def hash_lines(documents: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Return one row per document and distinct normalized line, with its ``line_hash`` and ``line_numbers``.

    Lines are normalized by trimming ASCII whitespace and lowercasing A to Z. Normalized lines shorter than
    ``min_length`` code points are skipped.
    """

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_bounded_slices(batch["text"]):
                lines = pc.split_pattern(batch["text"][chunk].fill_null(""), "\n")
                normalized = pc.ascii_lower(pc.ascii_trim_whitespace(lines.flatten()))
                line_indices = np.flatnonzero(
                    pc.utf8_length(normalized).to_numpy() >= min_length
                )
                rows = pc.list_parent_indices(lines).to_numpy()[line_indices]
                encoded = normalized.take(line_indices).dictionary_encode()
                distinct, codes = (
                    encoded.dictionary.cast(pa.binary()).to_pylist(),
                    encoded.indices.to_numpy(),
                )
                hashes = pa.array(
                    [
                        hashlib.blake2b(line, digest_size=16).digest()
                        for line in distinct
                    ],
                    pa.binary(),
                )

                group_keys = rows * len(distinct) + codes
                order = np.argsort(group_keys, kind="stable")
                bounds = np.append(
                    np.flatnonzero(np.diff(group_keys[order], prepend=-1)), len(order)
                )
                first_indices = order[bounds[:-1]]
                line_numbers = line_indices - lines.offsets.to_numpy()[rows]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk].take(rows[first_indices]),
                        "document_key": batch["document_key"][chunk].take(
                            rows[first_indices]
                        ),
                        "line_hash": hashes.take(codes[first_indices]),
                        "line_numbers": pa.ListArray.from_arrays(
                            bounds, line_numbers[order].astype(np.int32)
                        ),
                    }
                )

    return documents.select(
        col("doc_id").cast("long").alias("doc_id"),
        document_key().alias("document_key"),
        col("text").alias("text"),
    ).mapInArrow(
        hash_batches,
        "doc_id long, document_key binary, line_hash binary, line_numbers array<int>",
    )


def aggregate_line_counts(counts: DataFrame) -> DataFrame:
    """Aggregate partial counts into one ``LINE_COUNT_SCHEMA`` row per line hash."""
    return counts.groupBy("line_hash").agg(
        F.sum("documents").alias("documents"), F.max("last_id").alias("last_id")
    )


@dataclass(frozen=True)
class LineIndex:
    """A line hash index stored in a folder; see ``open_line_index``. Concurrent writers are not supported.

    The folder ``runs/START-STOP`` covers batches START (inclusive) to STOP (exclusive). Its ``first`` table holds each
    hash's counts from the batch where it first appeared, so no hash is in two live runs. Its ``repeats`` table holds
    these batches' counts for previously indexed hashes, and is written last. Deleting runs superseded by compaction is
    left to a retention policy.
    """

    spark: SparkSession
    folder: str
    n_buckets: int
    fanout: int

    def live_runs(self) -> list[range]:
        """Return the batch range of each committed run that has not been superseded, oldest first."""
        markers = list_matching_paths(
            self.spark, f"{self.folder}/runs/*/repeats/_SUCCESS"
        )
        stops = dict(
            sorted(
                tuple(map(int, marker.split("/")[-3].split("-"))) for marker in markers
            )
        )
        runs, start = [], 0
        while start in stops:
            runs.append(range(start, stops[start]))
            start = stops[start]
        return runs

    def add_batch(self, lines: DataFrame, batch_no: int) -> None:
        """Index a batch of ``hash_lines`` rows. Batch numbers start at 0, and already indexed batches are skipped."""
        runs = self.live_runs()
        n_batches = runs[-1].stop if runs else 0
        if batch_no > n_batches:
            raise ValueError(
                f"Batch {batch_no} of {self.folder} can't come before batch {n_batches}."
            )
        if batch_no == n_batches:
            run = range(batch_no, batch_no + 1)
            counts = lines.select(
                "line_hash", lit(1).alias("documents"), col("doc_id").alias("last_id")
            )
            counts = aggregate_line_counts(counts).repartition(
                self.n_buckets, "line_hash"
            )
            self._write_first(self.unknown(counts, runs), run)
            self._write_repeats(
                self.unknown(counts, [run]) if runs else counts.limit(0), run
            )
        self.compact()

    def unknown(self, df: DataFrame, runs: list[range]) -> DataFrame:
        """Return the rows whose ``line_hash`` is in none of the runs, using one sort-merge anti-join per run."""
        for run in runs:
            df = df.join(
                self._read_first(run).select("line_hash").hint("merge"),
                "line_hash",
                "left_anti",
            )
        return df

    def compact(self) -> None:
        """After every ``fanout`` batches, merge their runs into the next level's single run.

        Level k grows by ``fanout ** k`` batches at a time and is merged into the level above once it is full.
        """
        runs = self.live_runs()
        stop, span = runs[-1].stop, self.fanout
        if stop % span:
            return
        while stop % span == 0:
            span *= self.fanout
        target = range(stop // span * span, stop)
        if runs[-1] != target:
            runs_to_merge = [run for run in runs if run.start >= target.start]
            hashes = reduce(DataFrame.unionByName, map(self._read_first, runs_to_merge))
            self._write_first(hashes.repartition(self.n_buckets, "line_hash"), target)
            self._write_repeats(
                aggregate_line_counts(self._read_repeats(runs_to_merge)), target
            )

    def common_lines(self, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
        """Return ``LINE_COUNT_SCHEMA`` rows for lines in at least ``min_documents`` documents across all batches."""
        runs = self.live_runs()
        repeats = aggregate_line_counts(self._read_repeats(runs)).repartition(
            self.n_buckets, "line_hash"
        )
        repeats = repeats.toDF("line_hash", "later_documents", "later_id").hint("merge")
        totals = [
            self._read_first(run)
            .join(repeats, "line_hash", "left")
            .select(
                "line_hash",
                (col("documents") + coalesce("later_documents", lit(0))).alias(
                    "documents"
                ),
                greatest("last_id", "later_id").alias("last_id"),
            )
            for run in runs
        ]
        return reduce(DataFrame.unionByName, totals, self._read_repeats([])).filter(
            col("documents") >= min_documents
        )

    def _path(self, run: range, table: str) -> str:
        return f"{self.folder}/runs/{run.start}-{run.stop}/{table}"

    # Spark only reads bucketing metadata from the catalog. Dropping an external table leaves its files in place.
    def _write_first(self, counts: DataFrame, run: range) -> None:
        name = f"line_run_{uuid.uuid4().hex}"
        writer = (
            counts.write.bucketBy(self.n_buckets, "line_hash")
            .sortBy("line_hash")
            .mode("overwrite")
        )
        writer.saveAsTable(name, format="parquet", path=self._path(run, "first"))
        self.spark.sql(f"drop table {name}")

    def _read_first(self, run: range) -> DataFrame:
        name = f"line_run_{uuid.uuid4().hex}"
        bucket_spec = f"clustered by (line_hash) sorted by (line_hash) into {self.n_buckets} buckets"
        statement = f"create table {name} ({LINE_COUNT_SCHEMA}) using parquet {bucket_spec} location :path"
        self.spark.sql(statement, {"path": self._path(run, "first")})
        table = self.spark.table(name)
        self.spark.sql(f"drop table {name}")
        return table

    def _write_repeats(self, counts: DataFrame, run: range) -> None:
        counts.write.options(**SUCCESS_MARKER_OPTIONS).mode("overwrite").parquet(
            self._path(run, "repeats")
        )

    def _read_repeats(self, runs: list[range]) -> DataFrame:
        return self.spark.read.schema(LINE_COUNT_SCHEMA).parquet(
            *[self._path(run, "repeats") for run in runs]
        )


def open_line_index(spark: SparkSession, folder: str, fanout: int = 3) -> LineIndex:
    """Open an index, or create one with one bucket per shuffle partition. Settings are fixed at creation."""
    if fanout < 2:
        raise ValueError(f"A level must merge at least two runs, not {fanout}.")
    if not list_matching_paths(spark, f"{folder}/settings/_SUCCESS"):
        values = {
            "n_buckets": lit(int(spark.conf.get("spark.sql.shuffle.partitions"))),
            "fanout": lit(fanout),
        }
        settings = spark.range(1, numPartitions=1).withColumns(values).drop("id")
        settings.write.options(**SUCCESS_MARKER_OPTIONS).mode("overwrite").parquet(
            f"{folder}/settings"
        )
    return LineIndex(spark, folder, *spark.read.parquet(f"{folder}/settings").first())


def drop_indexed_lines(
    documents: DataFrame, lines: DataFrame, common_lines: DataFrame
) -> DataFrame:
    """Drop an index's ``common_lines`` from documents, given their ``lines`` from ``hash_lines``.

    See ``drop_common_lines`` for the output columns.
    """
    common_lines = write_scratch(
        common_lines.select("line_hash", "last_id"), "common_lines"
    )
    if common_lines.count() <= MAX_BROADCAST_ROWS:
        common_lines = broadcast(common_lines)
    lines_to_drop = (
        lines.join(common_lines, "line_hash")
        .filter(~col("doc_id").eqNullSafe(col("last_id")))
        .groupBy("document_key")
        .agg(flatten(collect_set("line_numbers")).alias("dropped"))
    )
    kept_line_numbers = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    kept_text = array_join(
        transform(kept_line_numbers, lambda line_no: col("lines")[line_no]), "\n"
    )
    text = coalesce(col("document.text"), lit(""))
    return (
        join_on_document_key(documents, write_scratch(lines_to_drop, "dropped_lines"))
        # Use a generator so the text is split once. The optimizer could inline a plain column and re-split per line.
        .withColumn("lines", explode(array(split(text, "\n")))).select(
            "document",
            size("lines").cast("long").alias("n_lines"),
            sort_array(coalesce("dropped", array())).alias("dropped_lines"),
            when(col("dropped").isNull(), text).otherwise(kept_text).alias("kept_text"),
        )
    )


def drop_common_lines(
    documents: DataFrame,
    min_length: int = MIN_LENGTH,
    min_documents: int = MIN_DOCUMENTS,
    n_batches: int = 4,
) -> DataFrame:
    """Deduplicate long lines found in at least ``min_documents`` documents, keeping them in the one with the largest id.

    The corpus is loaded into a new index in ``n_batches`` batches; the batch count does not affect the result. Lines
    are compared by the 128-bit hash of their normalized text. A common line contributes one row per task to each
    shuffle, and only texts that lose a line are shuffled.

    Returns each input row as the struct ``document`` (to avoid column name collisions), with ``n_lines``, the
    zero-based line numbers in ``dropped_lines``, and ``kept_text``. A null or empty text is one empty line, and long
    texts are not truncated. Duplicate rows are each counted, and all rows with the largest id keep the line. Null ids
    sort lowest. Empty input returns no rows.
    """
    spark = documents.sparkSession
    folder = new_run_folder(spark, "line_dedup")
    lines = hash_lines(documents, min_length).withColumn(
        "batch_no", pmod(F.hash("document_key"), lit(n_batches))
    )
    lines.write.partitionBy("batch_no").parquet(f"{folder}/lines")
    lines = spark.read.schema(lines.schema).parquet(f"{folder}/lines")

    index = open_line_index(spark, f"{folder}/index")
    for batch_no in range(n_batches):
        index.add_batch(lines.filter(col("batch_no") == batch_no), batch_no)
    return drop_indexed_lines(documents, lines, index.common_lines(min_documents))


def line_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts, and the SHA-256 digest of its deduplicated text."""
    return drop_common_lines(
        spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    ).select(
        "document.doc_id",
        "n_lines",
        size("dropped_lines").cast("long").alias("n_dropped"),
        sha2("kept_text", 256).alias("kept_sha256"),
    )
