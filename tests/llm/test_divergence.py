"""Test source divergence against reference SQL that evaluates every (source, term) pair."""

import numpy as np

from liftgauge.llm import divergence
from liftgauge.llm.definitions import SOURCE_DIVERGENCE_SQL
from tests.llm.corpora import generate_text, run_corpus_sql, write_corpus
from tests.support import assert_same_rows


def test_source_divergence_matches_reference_sql(spark, corpus):
    assert_same_rows(
        divergence.source_divergence(spark, corpus),
        run_corpus_sql(corpus, SOURCE_DIVERGENCE_SQL),
    )


def test_small_spills_and_multiple_merge_passes_do_not_change_result(
    scattered, tmp_path, monkeypatch
):
    sources = ["web", "web", "books", None, "Ünï", "", "web"]
    documents = [
        (i, f"{generate_text(i, 60)} ÉTÉ été Été x9y_z 😀 ～", sources[i % 7])
        for i in range(160)
    ]
    documents += [
        (0, "12 34", "silent"),
        (1, None, "silent"),
        (None, "alone", "a"),
        (None, "alone", "b"),
    ]
    documents += [(4, generate_text(4, 20_000), "long")] * 2
    data_dir = write_corpus(
        tmp_path, ["key", "count", "term", "total", "value"], documents=documents
    )

    for name, value in {
        "SPILL_POSTINGS": 100,
        "PAGE_POSTINGS": 16,
        "FAN_IN": 3,
        "MATRIX_CELLS": 50,
    }.items():
        monkeypatch.setattr(divergence, name, value)
    result = divergence.source_divergence(scattered, data_dir).toArrow()
    assert_same_rows(result, run_corpus_sql(data_dir, SOURCE_DIVERGENCE_SQL))
    assert (
        set(result["part"].to_pylist()) == {"pair", "term"}
        and "silent" in result["source"].to_pylist()
    )


def test_smoothed_frequencies_avoid_int64_overflow():
    counts = [0, 7, 10**13 + 1, 3 * 10**14]
    total = 3 * 10**14
    n_terms = 10**9 + 7
    expected = [1 + 10**9 * (count + 2) // (total + 2 * n_terms) for count in counts]
    assert (
        divergence.smoothed_frequencies(
            np.array(counts), np.int64(total), n_terms
        ).tolist()
        == expected
    )
