"""Document key and tokenization helpers shared by the corpus jobs."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    sha2,
    struct,
    substring,
    unhex,
)

from liftgauge.operators.key_filters import build_key_filter

MAX_SLICE_BYTES = 2 << 20
MAX_SLICE_ROWS = 1024


def document_key() -> Column:
    """Return a uniformly distributed 16-byte hash of ``doc_id`` and ``text`` that identifies a document.

    This is the join key for attaching results to the corpus. Unlike the id alone, it is never null and distinguishes
    different texts that share an id. A null text is treated as empty.
    """
    identity = concat_ws(
        ":", coalesce(col("doc_id").cast("string"), lit("")), coalesce("text", lit(""))
    )
    return unhex(substring(sha2(identity, 256), 1, 32))


def join_on_document_key(documents: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``results`` to the documents on ``document_key``, nesting each input row in the struct ``document``.

    A Bloom filter on the result keys lets unmatched documents bypass the join, so their texts are not shuffled.
    """
    keyed = documents.select(
        document_key().alias("document_key"), struct("*").alias("document")
    )
    key_filter = build_key_filter(results.select("document_key"))
    # The merge hint avoids broadcasting results of unknown size, and lets AQE handle skew from duplicate rows.
    joined = key_filter.passing(keyed).join(
        results.hint("merge"), "document_key", "left"
    )
    return joined.unionByName(key_filter.failing(keyed), allowMissingColumns=True).drop(
        "document_key"
    )


def iter_bounded_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of whole texts, sized to limit the memory used by per-word arrays.

    A slice has at most ``MAX_SLICE_ROWS`` texts, and ends with the text that brings it to ``MAX_SLICE_BYTES`` or more.
    """
    offsets = np.concatenate(
        [
            [0],
            np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64),
        ]
    )
    start = 0
    while start < len(texts):
        stop = min(
            int(np.searchsorted(offsets, offsets[start] + MAX_SLICE_BYTES)),
            start + MAX_SLICE_ROWS,
            len(texts),
        )
        yield slice(start, stop)
        start = stop


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts on ASCII whitespace and dictionary-encode the words. A null text has no words.

    Returns the distinct words and, for each word occurrence in order, its dictionary code and the row index of its
    text. This lets callers run expensive operations once per distinct word.
    """
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word).dictionary_encode()
    return (
        words.dictionary,
        words.indices.to_numpy(),
        pc.list_parent_indices(tokens).filter(is_word).to_numpy(),
    )
