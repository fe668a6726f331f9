"""Measure vocabulary divergence between the sources of a corpus, and find each source's most distinctive terms.

Term frequencies are computed with single-pass in-memory indexing (Heinz and Zobel, 2003). Each task buffers postings up
to a limit, then spills them as a run that is sorted by term and split into hash shards and pages. Each shard's runs are
then heap-merged. A posting has a ``key`` (language, NUL, term), a ``source``, a ``count`` and a ``documents`` count.
"""

import heapq
import itertools
import math
import string
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from liftgauge.llm.blocks import (
    serialize_block,
    iter_key_groups,
    materialize_blocks,
    unpack,
)
from liftgauge.llm.texts import iter_bounded_slices, split_words
from liftgauge.workspace import write_scratch

# Per-task memory limits: postings per spill or comparison, postings per page, runs per merge, and cells per matrix.
SPILL_POSTINGS = 1 << 19
PAGE_POSTINGS = 1 << 12
FAN_IN = 256
MATRIX_CELLS = 1 << 18

# Probabilities are fixed-point integers in units of 1e-9, so all arithmetic is exact.
FIXED_POINT_SCALE = 10**9

# Lowercases A-Z and replaces non-letter ASCII bytes with spaces.
TERM_TRANSLATION_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte) in string.ascii_letters else 0x20
    for byte in range(256)
).lower()

PAGE_SCHEMA = "shard long, run long, first_key string, block binary"
FREQUENCY_SCHEMA = """
    lang string, shard long, n_terms long, n_postings long, sources array<string>, totals array<long>, block binary
"""


def build_postings(batch: pa.RecordBatch) -> pa.Table:
    """Build unsorted postings for a small batch of documents."""
    cleaned = [
        text.translate(TERM_TRANSLATION_TABLE)
        for text in batch["text"].cast(pa.binary()).to_pylist()
    ]
    terms, codes, rows = split_words(pa.array(cleaned, pa.binary()).cast(pa.string()))
    langs, sources = (
        batch[name].dictionary_encode().indices.to_numpy()
        for name in ("lang", "source")
    )
    _, first_rows, groups = np.unique(
        langs * len(batch) + sources, return_index=True, return_inverse=True
    )

    packed_keys, counts = np.unique(
        (groups[rows] * len(terms) + codes) * len(batch) + rows, return_counts=True
    )
    starts = np.flatnonzero(np.diff(packed_keys // len(batch), prepend=-1))
    groups, codes = np.divmod(packed_keys[starts] // len(batch), max(len(terms), 1))
    keys = pc.binary_join_element_wise(
        batch["lang"].take(first_rows[groups]), terms.take(codes), "\0"
    )
    return pa.table(
        {
            "key": keys,
            "source": batch["source"].take(first_rows[groups]),
            "count": np.add.reduceat(counts, starts),
            "documents": np.diff(starts, append=len(packed_keys)),
        }
    )


def aggregate_and_sort_postings(
    tables: list[pa.Table], n_shards: int = 1
) -> tuple[pa.Table, np.ndarray]:
    """Sum postings by key and source, and sort by hash shard, then key. Return the postings and their shard IDs."""
    postings = pa.concat_tables(tables).combine_chunks()
    keys, sources = (
        postings[name].chunk(0).dictionary_encode() for name in ("key", "source")
    )
    shards = np.zeros(len(keys.dictionary), np.int64)
    if n_shards > 1:
        shards[:] = (
            pd.util.hash_array(
                keys.dictionary.to_numpy(zero_copy_only=False), categorize=False
            )
            % n_shards
        )
    ranks = (
        shards * len(shards) + pc.rank(keys.dictionary).to_numpy().astype(np.int64) - 1
    )
    sort_keys = (
        ranks[keys.indices.to_numpy()] * len(sources.dictionary)
        + sources.indices.to_numpy()
    )

    order = np.argsort(sort_keys)
    starts = np.flatnonzero(np.diff(sort_keys[order], prepend=-1))
    merged = postings.select(["key", "source"]).take(order[starts])
    for name in ("count", "documents"):
        merged = merged.append_column(
            name, pa.array(np.add.reduceat(postings[name].to_numpy()[order], starts))
        )
    return merged, shards[keys.indices.to_numpy()[order[starts]]]


def paginate_postings(postings: pa.Table, shard: int, run: int) -> pa.RecordBatch:
    """Split a sorted segment of a run into pages, returned as ``PAGE_SCHEMA`` rows."""
    pages = [
        postings.slice(start, PAGE_POSTINGS)
        for start in range(0, len(postings), PAGE_POSTINGS)
    ]
    return pa.record_batch(
        {
            "shard": [shard] * len(pages),
            "run": [run] * len(pages),
            "first_key": [page["key"][0].as_py() for page in pages],
            "block": [serialize_block(page) for page in pages],
        }
    )


def spill_runs(texts: DataFrame, n_shards: int) -> DataFrame:
    """Index the texts in a single pass and return the pages of all spilled runs."""

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run_ids = itertools.count(TaskContext.get().partitionId() << 32)
        tables = (
            build_postings(batch[chunk])
            for batch in batches
            for chunk in iter_bounded_slices(batch["text"])
        )
        buffer = []
        for postings in itertools.chain(filter(len, tables), [None]):
            if postings is not None:
                buffer.append(postings)
            if buffer and (postings is None or sum(map(len, buffer)) >= SPILL_POSTINGS):
                (merged, shards), run = aggregate_and_sort_postings(
                    buffer, n_shards
                ), next(run_ids)
                buffer = []
                bounds = itertools.pairwise(
                    np.flatnonzero(np.diff(shards, prepend=-1, append=-1))
                )
                yield pa.concat_batches(
                    [
                        paginate_postings(merged[a:b], int(shards[a]), run)
                        for a, b in bounds
                    ]
                )

    return materialize_blocks(
        texts.mapInArrow(index_partition, PAGE_SCHEMA), "term_runs"
    )


def merge_pages(pages: Iterable[dict]) -> Iterator[pa.Table]:
    """K-way merge pages, ordered by first key, into sorted chunks. A key is never split across chunks.

    The heap orders open pages by their next unread key. Later pages cannot contain a key below the incoming page's
    first key, so those postings are safe to flush. After a flush, at most one page per run remains in memory.
    """
    heap, n_buffered = [], 0
    for page_idx, page in enumerate(itertools.chain(pages, [None])):
        boundary_key = page and page["first_key"].as_py()
        if page is None or n_buffered >= FAN_IN * PAGE_POSTINGS // 4:
            ready, n_buffered = [], 0
            while heap and (page is None or heap[0][0] < boundary_key):
                _, open_page_idx, postings = heapq.heappop(heap)
                n_ready = (
                    len(postings)
                    if page is None
                    else pc.sum(pc.less(postings["key"], boundary_key)).as_py()
                )
                ready.append(postings[:n_ready])
                if n_ready < len(postings):
                    heapq.heappush(
                        heap,
                        (
                            postings["key"][n_ready].as_py(),
                            open_page_idx,
                            postings[n_ready:],
                        ),
                    )
            if ready:
                yield aggregate_and_sort_postings(ready)[0]
        if page is not None:
            postings = unpack(page["block"])
            heapq.heappush(heap, (boundary_key, page_idx, postings))
            n_buffered += len(postings)


def term_frequencies(texts: DataFrame, n_shards: int, min_documents: int) -> DataFrame:
    """Compute per-source counts for the terms that occur in at least ``min_documents`` documents of a language.

    Each row has a ``lang``, a ``shard``, ``n_terms``, ``n_postings``, its ``sources`` and their ``totals``, and a
    ``block`` of ``term``, ``source`` and ``count``. A term is never split across blocks. The merge takes multiple
    passes when there are more than ``FAN_IN`` runs.
    """

    def merge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (shard, run), pages in iter_key_groups(batches, "shard", "run"):
            for postings in merge_pages(pages):
                yield paginate_postings(postings, shard, run)

    def merge_and_filter_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for (shard,), pages in iter_key_groups(batches, "shard"):
            for postings in merge_pages(pages):
                codes = (
                    postings["key"]
                    .combine_chunks()
                    .dictionary_encode()
                    .indices.to_numpy()
                )
                postings = postings.filter(
                    np.bincount(codes, postings["documents"].to_numpy())[codes]
                    >= min_documents
                )
                key_parts = pc.split_pattern(
                    postings["key"], "\0", max_splits=1, reverse=True
                )
                langs = pc.list_element(key_parts, 0)
                postings = postings.select(["source", "count"]).append_column(
                    "term", pc.list_element(key_parts, 1)
                )
                for lang in langs.unique():
                    lang_postings = postings.filter(pc.equal(langs, lang))
                    totals = lang_postings.group_by(
                        "source", use_threads=False
                    ).aggregate([("count", "sum")])
                    yield pa.record_batch(
                        {
                            "lang": [lang.as_py()],
                            "shard": [shard],
                            "n_terms": [len(lang_postings["term"].unique())],
                            "n_postings": [len(lang_postings)],
                            "sources": [totals["source"].to_pylist()],
                            "totals": [totals["count_sum"].to_pylist()],
                            "block": [serialize_block(lang_postings)],
                        }
                    )

    pages = spill_runs(texts, n_shards)
    n_runs = pages.select("run").distinct().count()
    while n_runs > FAN_IN:
        n_runs = math.ceil(n_runs / FAN_IN)
        pages = pages.withColumn("run", pmod(xxhash64("run"), lit(n_runs))).repartition(
            n_shards, "shard", "run"
        )
        pages = pages.sortWithinPartitions("shard", "run", "first_key").mapInArrow(
            merge_runs, PAGE_SCHEMA
        )

    pages = pages.repartitionById(
        n_shards, col("shard").cast("int")
    ).sortWithinPartitions("shard", "first_key")
    return materialize_blocks(
        pages.mapInArrow(merge_and_filter_terms, FREQUENCY_SCHEMA), "term_frequencies"
    )


def smoothed_frequencies(
    counts: np.ndarray, totals: np.ndarray, n_terms: int
) -> np.ndarray:
    """Compute 1 + floor(FIXED_POINT_SCALE * (count + 2) / (total + 2 * n_terms)). Long division avoids overflow."""
    quotients, remainders = np.divmod(counts + 2, totals + 2 * n_terms)
    for _ in range(3):
        digits, remainders = np.divmod(1000 * remainders, totals + 2 * n_terms)
        quotients = 1000 * quotients + digits
    return 1 + quotients


def triangular_discrimination(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Return each term's contribution to the triangular discrimination between two distributions."""
    return (p - q) ** 2 // (p + q)


def compare_terms(
    postings: pa.Table, row: dict, top_terms: int
) -> Iterator[pa.RecordBatch]:
    """Yield each source's top terms and pairwise divergence corrections for a chunk of one language's terms.

    A pair's baseline is the value it would have if neither source used any term. Only terms used by at least one of the
    two need a correction, so the cost scales with the postings rather than with vocabulary size times source pairs.
    """
    postings = postings.sort_by("term")
    n_terms = row["vocabulary"].as_py()
    sources = row["groups"].values.field("source")
    totals = row["groups"].values.field("total").to_numpy()
    terms = postings["term"].combine_chunks().dictionary_encode()
    term_ids = terms.indices.to_numpy()
    source_ids = pc.index_in(postings["source"], sources).to_numpy()
    counts = postings["count"].to_numpy()
    p = smoothed_frequencies(counts, totals[source_ids], n_terms)
    p_unseen = smoothed_frequencies(np.zeros_like(totals), totals, n_terms)

    def build_result_batch(
        part: str, source_indices: np.ndarray, items: pa.Array, values: np.ndarray
    ) -> pa.RecordBatch:
        labels = (
            pa.repeat(row["lang"], len(values)),
            sources.take(source_indices),
            pa.repeat(part, len(values)),
        )
        return pa.record_batch(
            [*labels, items, values], ["lang", "source", "part", "item", "value"]
        )

    starts = np.flatnonzero(np.diff(term_ids, prepend=-1))
    q = smoothed_frequencies(np.add.reduceat(counts, starts), totals.sum(), n_terms)[
        term_ids
    ]
    scores = triangular_discrimination(p, q)
    overused = np.flatnonzero(p > q)
    ranked = overused[
        np.lexsort((term_ids[overused], -scores[overused], source_ids[overused]))
    ]
    top_idx = ranked[
        np.arange(len(ranked)) - np.searchsorted(source_ids[ranked], source_ids[ranked])
        < top_terms
    ]
    yield build_result_batch(
        "term",
        source_ids[top_idx],
        terms.dictionary.take(term_ids[top_idx]),
        scores[top_idx],
    )

    bounds = np.append(starts[:: max(1, MATRIX_CELLS // len(sources))], len(postings))
    for chunk in itertools.starmap(slice, itertools.pairwise(bounds)):
        rows = term_ids[chunk] - term_ids[chunk.start]
        columns = source_ids[chunk]
        matrix = np.tile(p_unseen, (rows[-1] + 1, 1))
        is_used = np.zeros((rows[-1] + 1, len(sources)), bool)
        matrix[rows, columns], is_used[rows, columns] = p[chunk], True
        for source in np.unique(columns):
            submatrix = matrix[is_used[:, source]]
            deltas = triangular_discrimination(
                submatrix[:, [source]], submatrix
            ) - triangular_discrimination(p_unseen[source], p_unseen)
            # Avoid double counting: a term used by both sources is handled by the one with the lower index.
            deltas[:, :source][is_used[is_used[:, source], :source]] = 0
            corrections = deltas.sum(axis=0)
            others = np.flatnonzero(corrections)
            pairs = np.stack([np.full_like(others, source), others])
            yield build_result_batch(
                "pair",
                pairs.ravel(),
                sources.take(pairs[::-1].ravel()),
                np.tile(corrections[others], 2),
            )


def compute_source_divergence(
    documents: DataFrame, min_documents: int = 10, top_terms: int = 10
) -> DataFrame:
    """Compare each ``source``'s term frequencies with the other sources of its ``lang`` and with the whole language.

    Terms are sequences of ASCII letters and non-ASCII characters, with A-Z lowercased. A language's vocabulary contains
    the terms found in at least ``min_documents`` of its documents. Frequencies use add-2 smoothing and units of 1e-9,
    and the divergence between ``p`` and ``q`` is floor((p - q)^2 / (p + q)). Postings are pre-aggregated per run, which
    limits merge skew from frequent terms and large sources.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. Rows with part 'pair' hold the divergence
    from each other source, summed over all terms. Rows with part 'term' hold the ``top_terms`` terms overrepresented in
    the source relative to its language. Ranks are by descending value, with ties broken by item.

    Null texts, languages and sources are treated as empty strings. Long texts are not truncated, duplicate rows are
    counted, and other columns are ignored. A source with no terms is still compared, a language with no terms has pair
    values of 0, and empty input returns no rows.
    """
    n_shards = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = documents.select(
        *[coalesce(name, lit("")).alias(name) for name in ("lang", "source", "text")]
    )
    frequencies = term_frequencies(texts, n_shards, min_documents)

    totals = frequencies.select(
        "lang", inline(arrays_zip("sources", "totals")).alias("source", "total")
    )
    source_stats = (
        totals.unionByName(texts.select("lang", "source", lit(0).alias("total")))
        .groupBy("lang", "source")
        .agg(F.sum("total").alias("total"))
        .join(
            frequencies.groupBy("lang").agg(F.sum("n_terms").alias("vocabulary")),
            "lang",
            "left",
        )
        .fillna({"vocabulary": 0})
        .withColumn(
            "unused",
            expr(
                f"1 + {2 * FIXED_POINT_SCALE}L div greatest(total + 2 * vocabulary, 1)"
            ),
        )
    )
    source_stats = write_scratch(source_stats, "source_totals")
    # The collected list is small relative to the output, which has a row for every pair of a language's sources.
    source_list = collect_list(struct("source", "total", "unused"))
    lang_stats = source_stats.groupBy("lang", "vocabulary").agg(
        source_list.alias("groups")
    )

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, rows in iter_key_groups(batches, "lang"):
            buffer = []
            for row in rows:
                buffer.append(unpack(row["block"]))
                if sum(map(len, buffer)) >= SPILL_POSTINGS:
                    yield from compare_terms(pa.concat_tables(buffer), row, top_terms)
                    buffer = []
            if buffer:
                yield from compare_terms(pa.concat_tables(buffer), row, top_terms)

    # Each comparison emits rows for every source pair, so combine shards into buckets that fill the postings buffer.
    n_buckets = min(
        math.ceil(
            (frequencies.agg(F.sum("n_postings")).first()[0] or 1) / SPILL_POSTINGS
        ),
        n_shards,
    )
    lang_buckets = lang_stats.withColumn(
        "load", explode(sequence(lit(0).cast("long"), lit(n_buckets - 1)))
    )
    partial_scores = (
        frequencies.select("lang", (col("shard") % n_buckets).alias("load"), "block")
        .join(lang_buckets.hint("merge"), ["lang", "load"])
        .mapInArrow(
            compare_partition,
            "lang string, source string, part string, item string, value long",
        )
    )
    baseline_scores = (
        source_stats.join(
            lang_stats.select("lang", explode("groups").alias("other")), "lang"
        )
        .where(col("source") != col("other.source"))
        .select(
            "lang",
            "source",
            lit("pair").alias("part"),
            col("other.source").alias("item"),
            expr(
                "(unused - other.unused) * (unused - other.unused) div (unused + other.unused) * vocabulary"
            ),
        )
    )
    rank_window = Window.partitionBy("lang", "source", "part").orderBy(
        desc("value"), "item"
    )
    return (
        partial_scores.union(baseline_scores)
        .groupBy("lang", "source", "part", "item")
        .agg(F.sum("value").alias("value"))
        .withColumn("rank", row_number().over(rank_window))
        .where((col("part") == "pair") | (col("rank") <= top_terms))
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's divergence from the other sources of its language, and its ten most distinctive terms."""
    return compute_source_divergence(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    )
