"""URL filtering against site rules, and contamination detection against benchmark items.

Both jobs index their blocklist by the tokens that are rarest in the corpus, so that few candidates need an exact check.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    array_union,
    asc_nulls_first,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count_distinct,
    explode,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    row_number,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    translate,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from liftgauge.llm.texts import document_key, join_on_document_key
from liftgauge.operators.key_filters import build_key_filter
from liftgauge.workspace import MAX_BROADCAST_ROWS, new_run_folder, write_scratch

# Default site rules, as (verdict, host, path).
SITE_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"

# A rule token is only guaranteed to be a complete URL token if it has literal separators on both sides.
ENCLOSED_TOKEN_PATTERN = r"(?<=[^A-Za-z0-9*])[A-Za-z0-9]++(?=[^*])"

WORD_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Matches the words that WORD_SEPARATOR_PATTERN delimits, but in text that has not been lowercased.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Start positions per chunk. Candidates are verified by chunk, so that no row holds all positions of a long text.
CHUNK_WORDS = 64


def compile_rules(rules: DataFrame) -> DataFrame:
    """Compile each rule into a name, a regex over host and path, and the tokens that any matching URL must contain."""
    host = translate(
        coalesce("host", lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    host = when(host == "", "*").otherwise(host)
    path = coalesce("path", lit(""))
    host_pattern, path_pattern = [
        replace(
            regexp_replace(part, r"[\p{Punct}&&[^*]]", r"\\$0"),
            lit("*"),
            lit(wildcard_regex),
        )
        for part, wildcard_regex in [(host, "[^/]*"), (path, ".*")]
    ]
    tokens = regexp_extract_all(
        concat(lit("."), host, lit("/"), path), lit(ENCLOSED_TOKEN_PATTERN), 0
    )
    return rules.filter(col("verdict").isNotNull()).select(
        concat(host, path).alias("rule"),
        "verdict",
        concat(
            lit(r"(?s)^(?:[^/]*\.)?"), host_pattern, lit("(?![^/])"), path_pattern
        ).alias("pattern"),
        # Rules with no tokens are indexed under the empty token, which is added to every URL.
        when(size(tokens) > 0, array_distinct(tokens))
        .otherwise(array(lit("")))
        .alias("tokens"),
    )


def match_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Find the longest rule that matches each page's ``url``.

    A rule has a ``verdict``, a ``host`` and a ``path``. It matches that host and its subdomains if its path is a prefix
    of the URL's path. ``*`` is a wildcard, as is a null or empty host or path. Each rule is indexed under its token
    that occurs in the fewest URLs. URLs are joined to the index on their tokens, and the regex is evaluated only for
    those candidates. Ties on length go to ``block`` over ``allow``, then to the rule name that sorts last.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``url`` for every input row, including duplicates
    and null ids. If no rule matches, ``rule`` is null and the verdict is ``default``. A URL that is null or lacks
    ``://`` has an empty host and path, and long URLs are not truncated. Extra columns and rules with a null verdict
    are ignored. The result is empty if ``pages`` is empty.
    """
    spark = pages.sparkSession
    url = coalesce("url", lit(""))
    parsed_urls = pages.select(
        # Use a struct as a null-safe join key: structs with null fields compare equal, unlike bare nulls.
        struct("page_id", "url").alias("page"),
        translate(
            regexp_extract(url, HOST_AND_PATH_PATTERN, 1),
            string.ascii_uppercase,
            string.ascii_lowercase,
        ).alias("host"),
        regexp_extract(url, HOST_AND_PATH_PATTERN, 2).alias("path"),
    ).withColumn("address", concat("host", "path"))
    url_tokens = parsed_urls.select(
        "page",
        "address",
        explode(array_union(split("address", "[^A-Za-z0-9]+"), array(lit("")))).alias(
            "token"
        ),
    )

    rule_tokens = (
        compile_rules(rules).withColumn("token", explode("tokens")).drop("tokens")
    )
    # Rules vary in length, so estimate the broadcast size as one row per 64 bytes of pattern.
    estimated_rows = (
        rule_tokens.agg(F.sum(ceil(octet_length("pattern") / 64))).first()[0] or 0
    )
    can_broadcast = estimated_rows <= MAX_BROADCAST_ROWS
    candidate_tokens = rule_tokens.select("token")
    token_frequencies = (
        url_tokens.join(
            broadcast(candidate_tokens) if can_broadcast else candidate_tokens,
            "token",
            "left_semi",
        )
        .groupBy("token")
        .count()
    )
    index_path = new_run_folder(spark, "rule_index")
    (
        rule_tokens.join(token_frequencies, "token", "left")
        .groupBy("rule", "verdict", "pattern")
        .agg(F.min(struct(coalesce("count", lit(0)), "token"))["token"].alias("token"))
        .write.parquet(index_path)
    )
    rule_index = spark.read.parquet(index_path)

    best_matches = (
        url_tokens.join(broadcast(rule_index) if can_broadcast else rule_index, "token")
        .filter(regexp_like("address", col("pattern")))
        .groupBy("page")
        .agg(
            F.max(
                struct(F.length("rule"), col("verdict") == "block", "rule", "verdict")
            ).alias("winner")
        )
    )
    # Force a shuffle on this side too, so that AQE can split skewed join partitions when a page has many duplicates.
    return parsed_urls.join(best_matches.hint("rebalance"), "page", "left").select(
        "page.page_id",
        "host",
        "path",
        "winner.rule",
        coalesce("winner.verdict", lit(default)).alias("verdict"),
        "page.url",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page according to ``SITE_RULES``. Pages that match no rule are allowed."""
    rules = spark.createDataFrame(
        SITE_RULES, "verdict string, host string, path string"
    )
    return match_url_rules(spark.read.parquet(f"{data_dir}/pages.parquet"), rules)


def normalize_words(text: Column) -> Column:
    """Tokenize text into words, ignoring ASCII case and punctuation so that reformatted passages still match."""
    lowercased = translate(
        coalesce(text, lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    return array_remove(split(lowercased, WORD_SEPARATOR_PATTERN), "")


def build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each distinct sliding ``window`` of words per ``item_id``, with a content hash as its ``window_id``."""
    last_start = greatest(size("words") - window_words + 1, lit(1))
    return (
        benchmark.select(
            col("item_id").cast("string"), normalize_words(col("text")).alias("words")
        )
        .filter(size("words") > 0)
        .withColumn("start", explode(sequence(lit(1), last_start)))
        .select("item_id", F.slice("words", "start", window_words).alias("window"))
        .distinct()
        .withColumn(
            "window_id", unhex(substring(sha2(array_join("window", " "), 256), 1, 32))
        )
    )


def find_candidate_matches(
    documents: DataFrame, windows: DataFrame, shingle_words: int
) -> DataFrame:
    """Return the ``document_key``, ``start`` and ``window_id`` of each candidate match, using prefix filtering.

    A substituted word affects at most ``width`` shingles. Any match of a window therefore contains one of its
    ``changes * width + 1`` rarest shingles (its prefix), and only those are joined. The shingle's offset then
    determines the window's start position, and candidates that extend outside the document are dropped.

    The corpus is prefiltered with a Bloom filter of the benchmark's shingles, and only prefix shingle occurrences are
    shuffled for the join. This holds for any benchmark size, and a shingle that is frequent in both is only counted.
    """
    length, width = size("window"), col("width")
    window_shingles = (
        windows.withColumn(
            "width",
            least(floor(length / (col("changes") + 1)), lit(shingle_words)).cast("int"),
        )
        .withColumn("offset", explode(sequence(lit(0), length - width)))
        .withColumn("shingle", xxhash64(F.slice("window", col("offset") + 1, width)))
        .select(
            "window_id", length.alias("length"), "changes", "width", "offset", "shingle"
        )
    )
    shingle_counts_by_width = dict(
        window_shingles.groupBy("width").agg(count_distinct("shingle")).collect()
    )

    # Scan the corpus once for benchmark shingles, and reuse the occurrences for both frequencies and candidates.
    document_shingles = (
        documents.select(
            document_key().alias("document_key"),
            normalize_words(col("text")).alias("words"),
        )
        .withColumn(
            "width", explode(lit(sorted(shingle_counts_by_width)).cast("array<int>"))
        )
        .withColumn(
            "position",
            explode(sequence(lit(0), greatest(size("words") - width, lit(0)))),
        )
        .select(
            "document_key",
            "position",
            size("words").alias("n_words"),
            xxhash64(F.slice("words", col("position") + 1, width)).alias("shingle"),
        )
    )
    benchmark_filter = build_key_filter(
        window_shingles.select("shingle"), sum(shingle_counts_by_width.values())
    )
    occurrences = write_scratch(
        benchmark_filter.passing(document_shingles), "shingle_occurrences"
    )

    rarest_first = Window.partitionBy("window_id").orderBy(
        asc_nulls_first("count"), "offset"
    )
    prefixes = write_scratch(
        window_shingles.join(
            occurrences.groupBy("shingle").count().hint("rebalance"), "shingle", "left"
        )
        .withColumn("rarity_rank", row_number().over(rarest_first))
        .filter(
            (col("rarity_rank") <= col("changes") * width + 1)
            & col("count").isNotNull()
        )
        .select("shingle", "window_id", "offset", "length"),
        "window_prefixes",
    )
    n_prefixes = prefixes.count()
    return (
        build_key_filter(prefixes.select("shingle"), n_prefixes)
        .passing(occurrences)
        .join(
            broadcast(prefixes) if n_prefixes <= MAX_BROADCAST_ROWS else prefixes,
            "shingle",
        )
        .withColumn("start", col("position") - col("offset"))
        .filter(
            (col("length") <= col("n_words"))
            & col("start").between(0, col("n_words") - col("length"))
        )
        .select("document_key", "start", "window_id")
        .distinct()
    )


def verify_candidate_matches(
    documents: DataFrame, candidates: DataFrame, windows: DataFrame, window_words: int
) -> DataFrame:
    """Verify candidates word by word and return matches with their ``length``. Shuffles only chunks with candidates."""
    candidates = candidates.withColumn(
        "stretch", floor(col("start") / CHUNK_WORDS).cast("int")
    )
    texts = documents.select(
        document_key().alias("document_key"), col("text").alias("text")
    )
    chunks = (
        build_key_filter(candidates.select("document_key").distinct())
        .passing(texts)
        .select("document_key", normalize_words(col("text")).alias("words"))
        .withColumn(
            "stretch",
            explode(sequence(lit(0), floor(size("words") / CHUNK_WORDS).cast("int"))),
        )
        .withColumn(
            "words",
            F.slice(
                "words", col("stretch") * CHUNK_WORDS + 1, CHUNK_WORDS + window_words
            ),
        )
    )
    chunks = (
        build_key_filter(candidates.select("document_key", "stretch").distinct())
        .passing(chunks)
        .distinct()
    )

    passage = F.slice("words", col("start") % CHUNK_WORDS + 1, size("window"))
    mismatches = zip_with(
        passage, "window", lambda actual, expected: ~actual.eqNullSafe(expected)
    )
    return (
        candidates.join(windows, "window_id")
        .join(chunks, ["document_key", "stretch"])
        .filter(size(array_remove(mismatches, False)) <= col("changes"))
        .select("document_key", "start", "window_id", size("window").alias("length"))
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_hit_percent: float = 5,
    min_containment: float = 1.0,
    shingle_words: int = 3,
) -> DataFrame:
    """Find benchmark passages in each document, using a prefix-filtered join and word-by-word verification.

    A window is any ``window_words`` consecutive words of an item, or the entire item if shorter. It matches where at
    least a ``min_containment`` fraction of its words agree by position, and every word it covers counts as a hit. A
    document is contaminated if it has hits and they make up at least ``min_hit_percent`` percent of its words.

    Returns one row per input row, including duplicates and null ids, with the original row as the struct ``document``
    (to avoid column name collisions), ``n_words``, zero-based ``hit_positions``, ``item_ids`` as sorted strings, and
    ``contaminated``. Null and empty texts never match on either side, and long texts are not truncated. Items that
    share an id count as one, and items with a null id produce hits but are omitted from ``item_ids``. An empty
    benchmark produces no hits, and the result is empty if ``documents`` is empty.
    """
    item_windows = write_scratch(
        build_benchmark_windows(benchmark, window_words), "item_windows"
    )
    max_mismatches = least(
        floor(size("window") * (1 - min_containment) + 1e-9), size("window") - 1
    )
    windows = item_windows.select(
        "window_id", "window", max_mismatches.cast("int").alias("changes")
    ).distinct()
    windows = write_scratch(windows, "windows")
    candidates = write_scratch(
        find_candidate_matches(documents, windows, shingle_words), "candidates"
    )
    matches = write_scratch(
        verify_candidate_matches(documents, candidates, windows, window_words),
        "matches",
    )

    # Join item ids last, once per document and window. Both collected arrays are deduplicated and part of the output.
    covered_positions = sequence("start", col("start") + col("length") - 1)
    matched_items = (
        matches.select("document_key", "window_id")
        .distinct()
        .join(item_windows, "window_id")
    )
    hits_by_document = (
        matches.select("document_key", explode(covered_positions).alias("position"))
        .unionByName(
            matched_items.select("document_key", "item_id"), allowMissingColumns=True
        )
        .groupBy("document_key")
        .agg(
            collect_set("position").alias("hit_positions"),
            collect_set("item_id").alias("item_ids"),
        )
    )
    n_hit = size("hit_positions").cast("long")
    return (
        join_on_document_key(
            documents, write_scratch(hits_by_document, "contamination")
        )
        .select(
            "document",
            regexp_count(coalesce("document.text", lit("")), lit(WORD_PATTERN))
            .cast("long")
            .alias("n_words"),
            *[
                sort_array(coalesce(name, array())).alias(name)
                for name in ("hit_positions", "item_ids")
            ],
        )
        .withColumn(
            "contaminated",
            (n_hit > 0) & (n_hit * 100 >= col("n_words") * min_hit_percent),
        )
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 13-gram overlap with the benchmark: words covered, and a count and hash of matched items."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    return find_contamination(
        documents, spark.read.parquet(f"{data_dir}/benchmark.parquet")
    ).select(
        "document.doc_id",
        "n_words",
        size("hit_positions").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )
