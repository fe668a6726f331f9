"""Score texts with a class-based bigram model (Brown et al., 1992), using exchange clustering to learn the classes.

    P(word | previous word) = P(class of word | class of previous word) * P(word | its class)

A text is tokenized into ASCII-lowercased words followed by one end token, which is also the context of the first word.
"""

import hashlib
import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    crc32,
    create_map,
    desc,
    expr,
    lit,
    log10,
    monotonically_increasing_id,
    posexplode,
    shiftright,
    spark_partition_id,
    struct,
)

from liftgauge.llm.blocks import divmod_keys, materialize_blocks
from liftgauge.llm.texts import iter_bounded_slices, split_words
from liftgauge.llm.word_classes import (
    NEIGHBOUR_SCHEMA,
    ShardLayout,
    get_page_classes,
    run_exchange_clustering,
    build_neighbour_blocks,
)
from liftgauge.workspace import MAX_BROADCAST_ROWS, new_run_folder, write_scratch

# Additive smoothing constant, added to every count before it is converted to a probability.
SMOOTHING = 0.1

# Clustering assigns classes to units. Unit 0 is the end token, the next SUFFIX_UNITS units group rare and unseen words
# by suffix hash, and each remaining unit is dedicated to one frequent word.
SUFFIX_UNITS = 512

# Longer words are replaced by their digest, which bounds the lookup table in bytes as well as in rows.
MAX_WORD_BYTES = 64

# Size of the single-hash Bloom filter of words that have a dedicated unit but do not fit in the broadcast lookup.
WORD_FILTER_BITS = 1 << 26

# Approximate batch size for counting bigrams within a task.
BATCH_BIGRAMS = 1 << 19

# A bigram count with provisional units. A non-null word field marks a word that may still resolve to a dedicated unit.
UNRESOLVED_BIGRAM_TYPE = pa.struct(
    dict.fromkeys(["first", "second", "count"], pa.int64())
    | dict.fromkeys(["first_word", "second_word"], pa.string())
)
BUCKET_SCHEMA = """
    bucket int, pairs array<struct<first: long, second: long, count: long, first_word: string, second_word: string>>
"""


@dataclass
class ClassBigramModel:
    """A fitted class-based bigram model.

    ``vocabulary`` holds every training ``word`` and its ``count``. ``lookup`` broadcasts the most frequent words with
    their ``unit``. ``classes`` maps those units and the suffix units to classes. ``joined_classes`` holds the
    ``class_no`` of each word that has a dedicated unit but is not in the lookup. ``transitions`` holds the class bigram
    counts, and ``class_types`` the number of distinct tokens in each class.
    """

    vocabulary: DataFrame
    lookup: Broadcast
    classes: np.ndarray
    joined_classes: DataFrame
    transitions: np.ndarray
    class_types: np.ndarray


def hash_words(words: pa.Array, n_slots: int) -> np.ndarray:
    """Hash words uniformly into ``n_slots`` slots. The hash is deterministic across processes."""
    return (
        pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False)
        % n_slots
    ).astype(np.int64)


def hash_suffix_units(words: pa.Array) -> np.ndarray:
    """Return each word's fallback suffix unit, hashed from its last two characters."""
    suffixes = pc.utf8_slice_codeunits(words, -2).dictionary_encode()
    return (
        1 + hash_words(suffixes.dictionary, SUFFIX_UNITS)[suffixes.indices.to_numpy()]
    )


def tokenize_texts(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Lowercase the texts and apply ``split_words``, replacing each long word with its digest and suffix.

    The two are separated by a space, so the replacement cannot collide with a real word.
    """
    distinct, codes, rows = split_words(pc.ascii_lower(texts))
    is_long = pc.greater(pc.binary_length(distinct), MAX_WORD_BYTES)
    long_words = distinct.filter(is_long).to_pylist()
    digests = [
        f"{hashlib.blake2b(word.encode(), digest_size=20).hexdigest()} {word[-2:]}"
        for word in long_words
    ]
    return (
        pc.replace_with_mask(distinct, is_long, pa.array(digests, distinct.type)),
        codes,
        rows,
    )


def look_up_words(
    words: pa.Array, lookup: pd.DataFrame
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's unit and training count, defaulting to its suffix unit and 0 if it is not in the lookup.

    The lookup is indexed by word. Each worker builds the index's hash table once and reuses it across batches.
    """
    indices = lookup.index.get_indexer(
        pd.Index(words.to_numpy(zero_copy_only=False), dtype=object)
    )
    units = hash_suffix_units(words)
    counts = np.zeros(len(words), np.int64)
    is_found = indices >= 0
    units[is_found], counts[is_found] = (
        lookup[name].to_numpy()[indices[is_found]] for name in ("unit", "count")
    )
    return units, counts


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate word counts within each batch to reduce the rows shuffled for frequent words."""
    for batch in filter(len, batches):
        partial_counts = []
        for chunk in iter_bounded_slices(batch["text"]):
            distinct, codes, _ = tokenize_texts(batch["text"][chunk])
            partial_counts.append(
                pa.table({"word": distinct, "count": np.bincount(codes)})
            )
        totals = (
            pa.concat_tables(partial_counts)
            .group_by("word", use_threads=False)
            .aggregate([("count", "sum")])
        )
        yield from pa.table(
            {"word": totals["word"], "count": totals["count_sum"]}
        ).to_batches()


def broadcast_word_filter(words: DataFrame) -> Broadcast:
    """Build and broadcast a single-hash Bloom filter of the ``word`` column, with ``WORD_FILTER_BITS`` bits."""
    slot = arrow_udf(
        lambda batch: pa.array(hash_words(batch, WORD_FILTER_BITS)), "long"
    )("word")
    bitmasks = (
        words.select(slot.alias("slot"))
        .groupBy(shiftright("slot", 6).alias("place"))
        .agg(expr("bit_or(shiftleft(1L, int(slot & 63)))").alias("bits"))
        .toArrow()
    )
    bits = np.zeros(WORD_FILTER_BITS // 64, np.int64)
    bits[bitmasks["place"].to_numpy()] = bitmasks["bits"].to_numpy()
    return words.sparkSession.sparkContext.broadcast(bits)


def bucket_bigrams(pairs: pa.StructArray, side: str, n_buckets: int) -> pa.RecordBatch:
    """Group unresolved bigrams into ``BUCKET_SCHEMA`` rows by the hash of their word on ``side``.

    Bigrams with a null word on that side are distributed by their units to avoid skew.
    """
    words = pairs.field(f"{side}_word")
    fallback_buckets = (
        pairs.field("first").to_numpy() + pairs.field("second").to_numpy()
    ) % n_buckets
    buckets = np.where(
        words.is_null(), fallback_buckets, hash_words(words.fill_null(""), n_buckets)
    ).astype(np.int32)
    order = np.argsort(buckets, kind="stable")
    bucket_ids, starts = np.unique(buckets[order], return_index=True)
    pair_lists = pa.ListArray.from_arrays(
        np.append(starts, len(order)), pairs.take(order)
    )
    return pa.record_batch({"bucket": bucket_ids, "pairs": pair_lists})


def resolve_bigram_side(
    batches: Iterator[pa.RecordBatch], side: str
) -> Iterator[pa.StructArray]:
    """Replace each bigram's unit on ``side`` with its word's dedicated unit, if there is one.

    The bucket's word rows must precede its bigram rows.
    """
    words, units, word_units = [], [], None
    for batch in batches:
        word_rows = batch.filter(batch["word"].is_valid())
        words += word_rows["word"].to_pylist()
        units += word_rows["unit"].to_pylist()
        all_pairs = batch["pairs"].flatten()
        for start in range(0, len(all_pairs), BATCH_BIGRAMS):
            word_units = (
                pd.Series(units, pd.Index(words, dtype=object), np.int64)
                if word_units is None
                else word_units
            )
            fields = dict(
                zip(
                    UNRESOLVED_BIGRAM_TYPE.names,
                    all_pairs.slice(start, BATCH_BIGRAMS).flatten(),
                )
            )
            side_words = pd.Index(
                fields[f"{side}_word"].to_numpy(zero_copy_only=False), dtype=object
            )
            indices = word_units.index.get_indexer(side_words)
            resolved = fields[side].to_numpy().copy()
            resolved[indices >= 0] = word_units.to_numpy()[indices[indices >= 0]]
            yield pa.StructArray.from_arrays(
                list((fields | {side: resolved}).values()),
                fields=UNRESOLVED_BIGRAM_TYPE,
            )


def count_bigrams(
    texts: DataFrame, lookup: Broadcast, overflow_words: DataFrame, layout: ShardLayout
) -> DataFrame:
    """Count the unit bigrams in the texts, returning blocks in the format of ``build_neighbour_blocks``.

    ``overflow_words`` holds the ``unit`` of each ``word`` that has a dedicated unit but is not in the lookup. A bigram
    that may contain such a word is unresolved: it is pre-aggregated within its slice of texts, emitted with the word
    strings, and resolved by one bucketed hash join per side. The overflow words are therefore never broadcast,
    regardless of their number. All other bigrams go directly into blocks.
    """
    n_units = layout.n_units
    word_filter = broadcast_word_filter(overflow_words)
    n_overflow = overflow_words.count()
    n_tasks = min(
        int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        n_overflow // layout.shard_units + 1,
    )
    n_buckets = max(n_tasks, math.ceil(n_overflow / max(MAX_BROADCAST_ROWS, 1)))

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        resolved, unresolved = [], []

        def flush() -> pa.RecordBatch:
            pairs, counts = np.unique(np.concatenate(resolved), return_counts=True)
            blocks = build_neighbour_blocks(
                *divmod_keys(pairs, n_units), counts, layout
            ).to_struct_array()
            buckets = bucket_bigrams(
                pa.concat_arrays(unresolved), "first", n_buckets
            ).to_struct_array()
            resolved.clear()
            unresolved.clear()
            return pa.record_batch(
                {
                    "blocks": pa.concat_arrays(
                        [blocks, pa.nulls(len(buckets), blocks.type)]
                    ),
                    "open": pa.concat_arrays(
                        [pa.nulls(len(blocks), buckets.type), buckets]
                    ),
                }
            )

        for batch in batches:
            for chunk in iter_bounded_slices(batch["text"]):
                distinct, codes, rows = tokenize_texts(batch["text"][chunk])
                units, counts = look_up_words(distinct, lookup.value)
                is_unresolved = counts == 0
                slots = hash_words(distinct.filter(is_unresolved), WORD_FILTER_BITS)
                is_unresolved[counts == 0] = (
                    word_filter.value[slots >> 6] >> (slots & 63) & 1
                )

                # The end token uses the first dictionary code after the word codes.
                units, is_unresolved = np.append(units, 0), np.append(
                    is_unresolved, False
                )
                tokens = np.full(
                    1 + len(codes) + chunk.stop - chunk.start, len(distinct)
                )
                tokens[1 + np.arange(len(codes)) + rows] = codes
                first, second = tokens[:-1], tokens[1:]
                needs_join = is_unresolved[first] | is_unresolved[second]
                resolved.append((units[first] * n_units + units[second])[~needs_join])

                pairs, counts = np.unique(
                    (first * len(units) + second)[needs_join], return_counts=True
                )
                sides = divmod_keys(pairs, len(units))
                words = [
                    distinct.take(pa.array(side, mask=~is_unresolved[side]))
                    for side in sides
                ]
                columns = [units[sides[0]], units[sides[1]], counts, *words]
                unresolved.append(
                    pa.StructArray.from_arrays(columns, fields=UNRESOLVED_BIGRAM_TYPE)
                )
                if sum(map(len, resolved + unresolved)) >= BATCH_BIGRAMS:
                    yield flush()
        if resolved:
            yield flush()

    def resolve_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            bucket_bigrams(pairs, "second", n_buckets)
            for pairs in resolve_bigram_side(batches, "first")
        )

    def resolve_second(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pairs in resolve_bigram_side(batches, "second"):
            yield build_neighbour_blocks(
                *(field.to_numpy() for field in pairs.flatten()[:3]), layout
            )

    bucket_udf = arrow_udf(
        lambda words: pa.array(hash_words(words, n_buckets), pa.int32()), "int"
    )
    bucketed_words = write_scratch(
        overflow_words.withColumn("bucket", bucket_udf("word")), "bucketed_words"
    )

    def copartition_with_words(buckets: DataFrame) -> DataFrame:
        combined = bucketed_words.unionByName(buckets, allowMissingColumns=True)
        return combined.repartitionById(n_buckets, "bucket").sortWithinPartitions(
            col("word").isNull()
        )

    schema = f"blocks struct<{NEIGHBOUR_SCHEMA}>, open struct<{BUCKET_SCHEMA}>"
    scanned = materialize_blocks(texts.mapInArrow(count_pairs, schema), "bigrams")
    buckets = scanned.where(col("open").isNotNull()).select("open.*")
    buckets = copartition_with_words(buckets).mapInArrow(resolve_first, BUCKET_SCHEMA)
    joined_blocks = copartition_with_words(buckets).mapInArrow(
        resolve_second, NEIGHBOUR_SCHEMA
    )
    return (
        scanned.where(col("blocks").isNotNull())
        .select("blocks.*")
        .unionByName(joined_blocks)
    )


def fit_class_model(
    documents: DataFrame,
    n_classes: int = 64,
    min_count: int = 20,
    lookup_words: int = 250_000,
    tolerance: float = 0.005,
) -> ClassBigramModel:
    """Fit a class-based bigram model on all words and bigrams in the documents.

    Words with at least ``min_count`` occurrences are clustered individually. Rarer words would overfit their few
    contexts, so they are clustered in groups by suffix, which also gives unseen words a class. Every word keeps its
    own count. Up to ``lookup_words`` words are broadcast; the rest stay in tables and are joined.

    A null text is treated as empty and yields one end token. Long texts and words are not truncated, duplicate rows
    are each counted, and other columns are ignored. With no documents, all classes are equally likely.
    """
    spark = documents.sparkSession
    folder = new_run_folder(spark, "class_model")
    texts = documents.select(col("text").alias("text"))
    (
        texts.mapInArrow(count_words, "word string, count long")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
        .write.parquet(f"{folder}/vocabulary")
    )
    vocabulary = spark.read.parquet(f"{folder}/vocabulary")

    # N tokens have at most sqrt(2N) distinct counts, so the histogram is safe to collect to find the lookup's cutoff.
    histogram = vocabulary.groupBy("count").agg(count("*").alias("words")).toArrow()
    histogram = histogram.sort_by([("count", "descending")])
    exceeds_limit = np.cumsum(histogram["words"].to_numpy()) > lookup_words
    max_excluded_count = int(
        histogram["count"].to_numpy()[exceeds_limit].max(initial=0)
    )
    frequent = vocabulary.where(col("count") > max_excluded_count).toArrow()
    frequent = frequent.sort_by([("count", "descending"), ("word", "ascending")])

    n_dedicated = int((frequent["count"].to_numpy() >= min_count).sum())
    n_lookup_units = 1 + SUFFIX_UNITS + n_dedicated
    units = hash_suffix_units(frequent["word"].combine_chunks())
    units[:n_dedicated] = np.arange(n_lookup_units - n_dedicated, n_lookup_units)
    index = pd.Index(frequent["word"].to_numpy(), dtype=object)
    lookup = spark.sparkContext.broadcast(
        pd.DataFrame({"unit": units, "count": frequent["count"].to_numpy()}, index)
    )

    # Words that reach min_count but overflow the lookup get the next unit ids, using one offset per sorted partition.
    (
        vocabulary.where(col("count").between(min_count, max_excluded_count))
        .orderBy(desc("count"), "word")
        .select(
            "word",
            spark_partition_id().alias("part"),
            monotonically_increasing_id().alias("position"),
        )
        .write.parquet(f"{folder}/ranked_words")
    )
    ranked = spark.read.parquet(f"{folder}/ranked_words")
    n_units, offsets = n_lookup_units, []
    for partition_id, start, size in sorted(
        ranked.groupBy("part").agg(F.min("position"), count("*")).collect()
    ):
        offsets += [lit(partition_id), lit(n_units - start)]
        n_units += size
    offset = create_map(*offsets).cast("map<int, long>")[col("part")]
    overflow_words = ranked.select("word", (col("position") + offset).alias("unit"))

    layout = ShardLayout(n_units)
    blocks = count_bigrams(texts, lookup, overflow_words, layout)
    shards, transitions = run_exchange_clustering(blocks, layout, n_classes, tolerance)

    pages = [
        get_page_classes(shards, layout, page)
        for page in range(math.ceil(n_lookup_units / layout.page_units))
    ]
    classes = np.concatenate(pages)[:n_lookup_units].astype(np.int64)
    unit_classes = shards.select("shard", posexplode("classes")).select(
        (col("shard") * layout.shard_units + col("pos")).alias("unit"),
        col("col").cast("long").alias("class_no"),
    )
    joined = write_scratch(
        overflow_words.join(unit_classes, "unit").drop("unit"), "joined_classes"
    )
    joined_classes = (
        broadcast(joined) if n_units - n_lookup_units <= MAX_BROADCAST_ROWS else joined
    )

    suffix_class_udf = arrow_udf(
        lambda words: pa.array(classes[hash_suffix_units(words)]), "long"
    )
    excluded_words = vocabulary.where(col("count") <= max_excluded_count)
    word_classes = excluded_words.where(col("count") < min_count).select(
        suffix_class_udf("word").alias("class_no")
    )
    class_types = np.bincount(classes[units], minlength=n_classes)
    class_types[0] = transitions.any()
    for class_no, n_types in (
        word_classes.union(joined.select("class_no"))
        .groupBy("class_no")
        .count()
        .collect()
    ):
        class_types[class_no] += n_types
    return ClassBigramModel(
        vocabulary, lookup, classes, joined_classes, transitions, class_types
    )


def score_documents(documents: DataFrame, model: ClassBigramModel) -> DataFrame:
    """Score each document with the class model and with a unigram baseline built from the same counts.

    Transitions and emissions are smoothed by adding ``SMOOTHING`` to each count; every class except the end token's
    has an extra slot for unseen words. One scan resolves the counts and classes of frequent words. Only rare words are
    then joined to the full vocabulary, so no common word, however long, becomes a hot key. Adaptive query execution
    handles skew from words that are rare in training but common in these texts.

    Returns one row per input row, including duplicates and null ids, with ``doc_id``, ``n_tokens``, ``n_known`` (tokens
    seen in training), ``train_tokens``, the log10 probabilities ``base_score`` (unigram) and ``score``, and
    ``perplexity``. A null or blank text is one end token, and long texts are not truncated. Other columns are ignored,
    and empty input returns no rows.
    """
    spark = documents.sparkSession
    lookup = model.lookup
    classes = model.classes
    class_sizes = model.transitions.sum(axis=1)
    n_ends = int(class_sizes[0])
    train_tokens = int(class_sizes.sum())
    slots = np.append(1, model.class_types[1:] + 1)
    # Class transition log probabilities, with the denominator of the following emission folded in.
    log_transitions = np.log10(
        (model.transitions + SMOOTHING)
        / (class_sizes[:, None] + SMOOTHING * len(class_sizes))
        / (class_sizes + SMOOTHING * slots)
    )

    # A path is a text's sequence of token classes. Until the join, a rare word is marked by its negated suffix class.
    path_dtype = np.min_scalar_type(-len(class_sizes))

    def score_frequent_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_bounded_slices(batch["text"]):
                n_texts = chunk.stop - chunk.start
                distinct, codes, rows = tokenize_texts(batch["text"][chunk])
                units, counts = look_up_words(distinct, lookup.value)
                n_tokens = np.bincount(rows, minlength=n_texts) + 1
                paths = np.zeros(n_tokens.sum(), path_dtype)
                paths[np.arange(len(codes)) + rows] = np.where(
                    counts > 0, classes[units], -classes[units]
                )[codes]
                log_counts = np.where(counts > 0, np.log10(counts + SMOOTHING), 0)
                is_rare = counts[codes] == 0
                rare_offsets = np.searchsorted(rows[is_rare], np.arange(n_texts + 1))
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk],
                        "n_tokens": n_tokens,
                        "path": [
                            path.tobytes()
                            for path in np.split(paths, np.cumsum(n_tokens)[:-1])
                        ],
                        "log_counts": np.bincount(rows, log_counts[codes], n_texts)
                        + math.log10(n_ends + SMOOTHING),
                        "rare_words": pa.ListArray.from_arrays(
                            rare_offsets, distinct.take(codes[is_rare])
                        ),
                    }
                )

    @arrow_udf("double")
    def score_transitions(paths: pa.Array, joined_classes: pa.Array) -> pa.Array:
        sums = np.zeros(len(paths))
        for chunk in iter_bounded_slices(paths):
            # Paths can be concatenated because each ends in class 0, which is also the next one's initial context.
            path = np.frombuffer(
                b"".join([bytes(path_dtype.itemsize), *paths[chunk].to_pylist()]),
                path_dtype,
            )
            lengths = pc.binary_length(paths[chunk]).to_numpy() // path_dtype.itemsize
            starts = np.cumsum(lengths) - lengths
            rare_positions = np.flatnonzero(path < 0)
            path = np.abs(path)
            first_rare = np.searchsorted(rare_positions, starts + 1)
            n_joined = (
                pc.list_value_length(joined_classes[chunk]).fill_null(0).to_numpy()
            )
            rare_indices, word_classes = (
                field.to_numpy() for field in joined_classes[chunk].flatten().flatten()
            )
            path[rare_positions[np.repeat(first_rare, n_joined) + rare_indices]] = (
                word_classes
            )
            sums[chunk] = np.add.reduceat(log_transitions[path[:-1], path[1:]], starts)
        return pa.array(sums)

    folder = new_run_folder(spark, "partial_scores")
    (
        documents.select(
            col("doc_id").cast("long").alias("doc_id"), col("text").alias("text")
        )
        .mapInArrow(
            score_frequent_words,
            "doc_id long, n_tokens long, path binary, log_counts double, rare_words array<string>",
        )
        .withColumn("row_no", monotonically_increasing_id())
        .write.parquet(folder)
    )
    partial_scores = spark.read.parquet(folder)
    rare_words = partial_scores.select(
        "row_no", posexplode("rare_words").alias("rare_no", "word")
    )
    rare_word_stats = (
        rare_words.join(model.vocabulary.hint("shuffle_hash"), "word", "left")
        .groupBy("row_no")
        .agg(
            count_if(col("count").isNull()).alias("n_unseen"),
            F.sum(log10(coalesce("count", lit(0)) + SMOOTHING)).alias(
                "rare_log_counts"
            ),
        )
    )
    # List aggregation is slow, so collect only the few words that have a dedicated unit.
    joined = rare_words.join(model.joined_classes, "word").groupBy("row_no")
    joined = joined.agg(collect_list(struct("rare_no", "class_no")).alias("joined"))

    n_tokens = col("n_tokens")
    log_counts = col("log_counts") + coalesce("rare_log_counts", lit(0.0))
    log_total_count = math.log10(
        train_tokens + SMOOTHING * (int(model.class_types.sum()) + 1)
    )
    return (
        partial_scores.join(rare_word_stats, "row_no", "left")
        .join(joined, "row_no", "left")
        .select(
            "doc_id",
            "n_tokens",
            (n_tokens - coalesce("n_unseen", lit(0)) - int(n_ends == 0)).alias(
                "n_known"
            ),
            lit(train_tokens).cast("long").alias("train_tokens"),
            (log_counts - n_tokens * log_total_count).alias("base_score"),
            (log_counts + score_transitions("path", "joined")).alias("score"),
        )
        .withColumn("perplexity", F.pow(10, -col("score") / n_tokens))
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model trained on 90% of them, holding out 10% for unbiased evaluation."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = (crc32(col("doc_id").cast("string")) % 10).eqNullSafe(0)
    scores = score_documents(documents, fit_class_model(documents.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])
