"""Corpus jobs based on a byte-pair encoding (BPE) vocabulary: token counting and secret detection."""

import base64
import os
import re
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    ceil,
    col,
    concat_ws,
    count,
    desc,
    explode,
    greatest,
    lit,
    pandas_udf,
    sha2,
    size,
    transform,
    try_divide,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Pre-tokenization regex that byte-level BPE uses to split text before applying merges.
PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The tokenizer's regex engine overflows its stack on about a million consecutive whitespace characters.
LONG_WHITESPACE_PATTERN = re.compile(
    r"(?<![^\S\x1c-\x1f])([^\S\x1c-\x1f]{10000,})(?![\S\x1c-\x1f])"
)

CONTEXT_LIMITS = (512, 1024, 2048, 4096, 8192, 16384, 32768, 65536, 131072)
QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99, 1.0)

# Known secret formats, as (kind, regex, capture group, minimum length of that group).
SECRET_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
]

# Strings that look random to a tokenizer but are not sensitive. Each pattern must match the whole string.
FALSE_POSITIVE_PATTERNS = {
    "hex digest": r"(?i:(?:0x)?(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}))",
    "named digest": r"(?:md5|sha1|sha256|sha384|sha512)-.+",
    "uuid": r"(?i:(?:.*/)?[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}/?)",
    "number or date": r"[0-9+/_T-]+",
    # Up to this length, rare and foreign-language words need as many tokens as random letters do.
    "short word": r"[A-Za-z][a-z]{1,14}|[A-Z]{1,15}",
}

# Words and numbers joined by separators. These strings are checked segment by segment.
NAME_OR_PATH_PATTERN = re.compile(
    r"[/_-]*(?:(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]+)[0-9]{0,4}+[/_-]++)++(?:[A-Z]?[a-z]+|[A-Z]+)?[0-9]*"
)


def read_vocabulary(path: str | None = None) -> dict[bytes, int]:
    """Read a tiktoken rank file on the driver, by default from the ``TOKENIZER_DIR`` directory."""
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY), "rb"
    ) as lines:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }


def build_token_counter(ranks: dict[bytes, int]) -> Callable[[str], int]:
    """Build a function that returns the exact token count of a text. Special tokens are treated as ordinary text.

    Very long whitespace runs are split off at the boundaries the pre-tokenizer would use and encoded as one piece.
    """
    text_encoding = tiktoken.Encoding(
        "pieces", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    whitespace_encoding = None

    def count_tokens(text: str) -> int:
        nonlocal whitespace_encoding
        parts = LONG_WHITESPACE_PATTERN.split(text)
        if len(parts) > 1 and whitespace_encoding is None:
            whitespace_encoding = tiktoken.Encoding(
                "whole", pat_str=r"\s+", mergeable_ranks=ranks, special_tokens={}
            )
        return sum(
            len((whitespace_encoding if i % 2 else text_encoding).encode_ordinary(part))
            for i, part in enumerate(parts)
        )

    return count_tokens


def length_histogram(
    documents: DataFrame, vocabulary_path: str | None = None
) -> DataFrame:
    """Count ``documents`` by ``length``, the number of tokens in the full text.

    Duplicate rows are counted, and a null text has length 0. Only the ``text`` column is read, and empty input
    returns no rows. Histograms of several corpora can be unioned.
    """
    ranks = documents.sparkSession.sparkContext.broadcast(
        read_vocabulary(vocabulary_path)
    )

    @pandas_udf("long")
    def encoded_length(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        count_tokens = build_token_counter(ranks.value)
        for texts in batches:
            yield texts.fillna("").map(count_tokens)

    return documents.groupBy(encoded_length("text").alias("length")).agg(
        count("*").alias("documents")
    )


def summarize_lengths(
    histogram: DataFrame,
    context_limits: Sequence[int] = CONTEXT_LIMITS,
    quantiles: Sequence[float] = QUANTILES,
) -> DataFrame:
    """Compute truncation statistics for any context limit from the suffix sums of a length histogram.

    Returns one row per ``length`` in the histogram or in ``context_limits``, with these columns:

    - ``documents`` of exactly that length, their ``tokens``, and the number of ``longer_documents``;
    - ``truncated_tokens``, the corpus size after truncating every document to that length, and the ``lost_tokens``.
      Up to the next row, each extra token of context retains another ``longer_documents`` tokens;
    - ``share_within``, the fraction of documents that fit, and the ``quantiles`` first reached at this length;
    - ``total_documents`` and ``total_tokens``. For an empty histogram they are 0, and the shares are null.

    The windows run only over the histogram, which is small: T tokens give at most sqrt(2T) distinct lengths.
    """
    limits_df = histogram.sparkSession.range(1).select(
        explode(lit(list(context_limits)).cast("array<long>")).alias("length"),
        lit(0).alias("documents"),
    )
    suffix_window = Window.orderBy(desc("length")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    global_window = suffix_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    length = col("length")
    documents = col("documents")
    total_documents = col("total_documents")
    cumulative_df = (
        histogram.select("length", "documents")
        .unionByName(limits_df)
        .groupBy("length")
        .agg(
            F.sum(documents).alias("documents"),
            F.sum(documents * length).alias("tokens"),
        )
        .withColumns(
            {
                "longer_documents": F.sum(documents).over(suffix_window) - documents,
                "longer_tokens": F.sum("tokens").over(suffix_window) - col("tokens"),
                "total_documents": F.sum(documents).over(global_window),
                "total_tokens": F.sum("tokens").over(global_window),
            }
        )
    )
    documents_within = total_documents - col("longer_documents")
    lost_tokens = col("longer_tokens") - col("longer_documents") * length

    def is_quantile_in_bin(quantile: Column) -> Column:
        rank = greatest(
            ceil(quantile.cast("decimal(13, 12)") * total_documents), lit(1)
        )
        return rank.between(documents_within - documents + 1, documents_within)

    return cumulative_df.select(
        "length",
        "documents",
        "tokens",
        "longer_documents",
        (col("total_tokens") - lost_tokens).alias("truncated_tokens"),
        lost_tokens.alias("lost_tokens"),
        try_divide(documents_within, total_documents).alias("share_within"),
        F.filter(lit(list(quantiles)).cast("array<double>"), is_quantile_in_bin).alias(
            "quantiles"
        ),
        "total_documents",
        "total_tokens",
    )


def token_counts(
    spark: SparkSession, data_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Return the exact distribution of document lengths in tokens, with totals, quantiles and truncation losses."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return summarize_lengths(length_histogram(documents, vocabulary_path))


def find_secrets(
    documents: DataFrame,
    vocabulary_path: str | None = None,
    max_chars_per_token: float = 1.8,
    min_length: int = 12,
) -> DataFrame:
    """Detect secrets in each text, both known formats and random-looking strings.

    A vocabulary trained on natural language has no long tokens for random text: words and names average three to five
    characters per token, keys about 1.4. A run of at least ``min_length`` key characters is flagged as ``random`` if it
    is below ``max_chars_per_token`` and matches none of the ``FALSE_POSITIVE_PATTERNS``. A name or path is flagged if
    any of its segments is, which catches prefixed keys. Matches of ``SECRET_PATTERNS`` are always reported.

    Returns all rows, including duplicates and null IDs, with a ``secrets`` column that replaces any existing one.
    It lists the ``kind``, ``start`` and ``end`` of each full match as zero-based, end-exclusive code point offsets,
    sorted by start and then by pattern order. Spans of different kinds may overlap. Null and empty texts get an empty
    list, long texts are scanned in full, and empty input returns no rows. No shuffle is required.
    """
    ranks = documents.sparkSession.sparkContext.broadcast(
        read_vocabulary(vocabulary_path)
    )
    rules = [
        (kind, re.compile(pattern), group, min_chars)
        for kind, pattern, group, min_chars in SECRET_PATTERNS
    ]
    false_positive_regex = re.compile("|".join(FALSE_POSITIVE_PATTERNS.values()))
    candidate_regex = re.compile(
        rf"(?<![A-Za-z0-9+/_-])([A-Za-z0-9+/_-]{{{min_length},}})(?:==?(?![A-Za-z0-9+/_-]))?"
    )

    @pandas_udf("array<struct<kind: string, start: int, end: int>>")
    def secret_spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        count_tokens = build_token_counter(ranks.value)

        def is_random(candidate: str) -> bool:
            if len(candidate) < min_length or false_positive_regex.fullmatch(candidate):
                return False
            if NAME_OR_PATH_PATTERN.fullmatch(candidate):
                return any(map(is_random, re.split(r"[/_-]+", candidate)))
            return len(candidate) < max_chars_per_token * count_tokens(candidate)

        def scan(text: str) -> list[dict]:
            matches = [
                (kind, match)
                for kind, pattern, group, min_chars in rules
                for match in pattern.finditer(text)
                if len(match[group]) >= min_chars
            ]
            matches += [
                ("random", match)
                for match in candidate_regex.finditer(text)
                if is_random(match[1])
            ]
            spans = [
                {"kind": kind, "start": match.start(), "end": match.end()}
                for kind, match in matches
            ]
            return sorted(spans, key=lambda span: span["start"])

        for texts in batches:
            yield texts.fillna("").map(scan)

    return documents.withColumn("secrets", secret_spans("text"))


def secret_scan(
    spark: SparkSession, data_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Return the secret spans of each document, with counts and a digest of the spans that match a known format."""
    scanned_df = find_secrets(
        spark.read.parquet(f"{data_dir}/documents.parquet"), vocabulary_path
    )
    labels = transform(
        "secrets", lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    known_labels = F.filter(labels, lambda label: ~label.startswith("random:"))
    count_columns = [
        (size("secrets") - size(array_remove("secrets.kind", kind)))
        .cast("long")
        .alias(f"n_{kind}")
        for kind, *_ in SECRET_PATTERNS
    ]
    return scanned_df.select(
        "doc_id",
        *count_columns,
        sha2(array_join(known_labels, ","), 256).alias("base_sha256"),
        array_join(labels, ",").alias("spans"),
    )
