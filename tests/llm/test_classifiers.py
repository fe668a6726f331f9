"""Test the classifiers on held-out labels and check their models against simulation and enumeration."""

import itertools
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, repeat, when, xxhash64

from liftgauge.llm import classifiers
from tests.llm.corpora import DOCUMENT_SCHEMA, generate_text, read_rows, write_corpus
from tests.support import assert_same_rows

JOBS = {"toxic": classifiers.toxicity_scores, "quality": classifiers.quality_scores}


@pytest.mark.parametrize("label", JOBS)
def test_held_out_accuracy(spark, medium_dir, label):
    true_labels = {row["doc_id"]: row[label] for row in read_rows(medium_dir, "labels")}
    scored = JOBS[label](spark, medium_dir).filter(col("held_out")).collect()
    confusion = Counter(
        (true_labels[row.doc_id], row.predicted)
        for row in scored
        if row.doc_id in true_labels
    )
    for class_id in (0, 1):
        assert (
            confusion[class_id, class_id]
            >= 0.85 * (confusion[class_id, 0] + confusion[class_id, 1])
            > 0
        )


@pytest.mark.parametrize("label", JOBS)
def test_scores_are_independent_of_held_out_labels_and_sources(
    spark, small_dir, tmp_path, label
):
    scores = JOBS[label](spark, small_dir).toArrow()
    held_out = set(scores.filter(scores["held_out"])["doc_id"].to_pylist())
    labels = [
        (
            row["doc_id"],
            *[row[name] ^ (row["doc_id"] in held_out) for name in ("quality", "toxic")],
        )
        for row in read_rows(small_dir, "labels")
    ]
    documents = [
        (row["doc_id"], row["text"], "other") for row in reversed(read_rows(small_dir))
    ]
    assert_same_rows(
        JOBS[label](spark, write_corpus(tmp_path, documents=documents, labels=labels)),
        scores,
    )


@pytest.mark.parametrize("tables", ["odd_corpus", "null_corpus", "empty_corpus"])
@pytest.mark.parametrize("label", JOBS)
def test_scores_every_edge_case_row(spark, request, tables, label):
    data_dir = request.getfixturevalue(tables)
    result = JOBS[label](spark, data_dir).collect()
    assert Counter(row.doc_id for row in result) == Counter(
        row["doc_id"] for row in read_rows(data_dir)
    )
    assert all(0 <= row.score <= 1 and row.held_out is not None for row in result)
    assert all(row.predicted == 0 for row in result if row.doc_id in (4, 5, 6))
    assert len({row.score for row in result if row.doc_id == 1}) <= 1


def test_learns_toxicity_without_labels(spark):
    # The insults are synthetic test data.
    insults = [
        "you stupid idiot, shut up",
        "what a pathetic loser",
        "worthless moron, go to hell",
    ]
    texts = [
        f"{generate_text(i, 60)} {insults[i % 3] if i < 20 else ''}" for i in range(120)
    ]
    documents = spark.createDataFrame(
        [(i, text, None) for i, text in enumerate(texts)], DOCUMENT_SCHEMA
    )
    model = classifiers.fit_toxicity(
        documents, spark.createDataFrame([], "doc_id long, toxic int")
    )
    rejected = documents.filter(
        classifiers.toxicity(col("text"), model) >= classifiers.TOXICITY_THRESHOLD
    )
    assert sorted(row.doc_id for row in rejected.collect()) == list(range(20))


def test_duplicate_toxic_texts_do_not_change_mined_terms(spark):
    # The texts and abusive words are synthetic test data.
    abusive_words = ["grox", "zwelp", "quarg"]
    rows = [
        (
            int(i < 60),
            f"{generate_text(i, 60)} {abusive_words[i % 3] if i < 60 else ''}",
        )
        for i in range(400)
    ]
    mined, mined_with_duplicates = (
        classifiers.mine_lexicons(
            spark.createDataFrame(
                [(i, *row) for i, row in enumerate(sample)],
                "draw long, label int, text string",
            )
        )
        for sample in (rows, rows + [rows[0]] * 200)
    )
    assert {f" {word} " for word in abusive_words} <= mined.keys()
    assert mined_with_duplicates == mined


def test_rarest_matched_word_has_a_weight(spark):
    # The texts and abusive words are synthetic test data. A single mined stem matches all 40 words.
    texts = [
        f"{generate_text(i, 60)} {f'zwölpig{i}' if i < 40 else ''}" for i in range(200)
    ]
    documents = spark.createDataFrame(
        [(i, text, None) for i, text in enumerate(texts)], DOCUMENT_SCHEMA
    )
    labels = spark.createDataFrame(
        [(i, int(i < 40)) for i in range(200)], "doc_id long, toxic int"
    )
    model = classifiers.fit_toxicity(documents, labels)

    words = spark.createDataFrame([(f"zwölpig{i}",) for i in range(41)], "text string")
    *seen_scores, unseen_score = [
        row[0]
        for row in words.select(classifiers.toxicity(col("text"), model)).collect()
    ]
    assert min(seen_scores) > unseen_score


def test_label_model_recovers_accuracies_and_correlated_voters():
    rng = np.random.default_rng(0)
    is_toxic = rng.random(50_000) < 0.2
    rates = np.array([[0.02, 0.05, 0.1, 0.02, 0.3], [0.8, 0.6, 0.5, 0.4, 0.3]])
    votes = rng.random((50_000, 5)) < rates[is_toxic.astype(int)]
    votes = np.column_stack([votes, votes[:, 2] ^ (rng.random(50_000) < 0.02)])
    patterns, pattern_ids, counts = np.unique(
        votes.astype(int), axis=0, return_inverse=True, return_counts=True
    )

    model = classifiers.fit_label_model(
        patterns, np.full(len(patterns), np.nan), counts
    )
    assert model.firing_rates[:, :5] == pytest.approx(rates, abs=0.08)
    assert model.parents[5] == 2 or model.parents[2] == 5
    assert model.correlations[:, 2, 5].min() > 0.8
    assert ((model.posteriors[pattern_ids] > 0.5) == is_toxic).mean() > 0.94


def test_forward_backward_matches_enumeration():
    scores = np.random.default_rng(1).normal(0, 2, 10)
    chains = np.array([0, 0, 0, 2, 5, 5, 5, 5, 5, 5])
    labellings = np.array(list(itertools.product([0, 1], repeat=10)))
    agreements = (
        (labellings[:, 1:] == labellings[:, :-1]) & (chains[1:] == chains[:-1])
    ).sum(axis=1)
    weights = np.exp(labellings @ scores + 1.3 * agreements)

    forward, backward = classifiers.forward_backward(scores, 1.3, chains)
    assert classifiers.sigmoid(forward + backward) == pytest.approx(
        weights @ labellings / weights.sum()
    )


def test_crf_recovers_true_weights_from_simulated_labels():
    rng = np.random.default_rng(2)
    features = rng.normal(size=(5000, 4, 2))
    labellings = np.array(list(itertools.product([0, 1], repeat=4)))
    log_weights = (features @ [1.0, -0.5]) @ labellings.T + 0.8 * (
        labellings[:, 1:] == labellings[:, :-1]
    ).sum(axis=1)
    labels = labellings[
        (log_weights + rng.gumbel(size=log_weights.shape)).argmax(axis=1)
    ]

    fitted = classifiers.fit_chain_field(
        features.reshape(-1, 2), labels.ravel(), np.repeat(np.arange(5000), 4), 0.1
    )
    assert fitted == pytest.approx([1.0, -0.5, 0.8], abs=0.06)


def test_crf_trains_on_whole_documents_within_line_budget(spark, tmp_path, monkeypatch):
    texts = [generate_text(i, 100) for i in range(20)] + [generate_text(20, 1000)]
    data_dir = write_corpus(
        tmp_path,
        documents=[(i, text, "web") for i, text in enumerate(texts)],
        labels=[(i, i % 2, 0) for i in range(len(texts))],
    )
    documents, labels = (
        spark.read.parquet(f"{data_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    monkeypatch.setattr(
        classifiers,
        "fit_chain_field",
        lambda features, is_good, chains, penalty: chains,
    )

    # Seven 4-line documents fit the budget and form two chains. The 40-line document always exceeds it.
    assert (
        classifiers.fit_quality(documents, labels, max_lines=30).tolist()
        == [0] * 16 + [1] * 12
    )


def test_low_quality_span_reduces_score_in_proportion_to_length(spark, medium_dir):
    documents, labels = (
        spark.read.parquet(f"{medium_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    weights = classifiers.fit_quality(documents, labels)
    rows = (
        documents.join(labels, "doc_id")
        .filter(col("quality") == 1)
        .orderBy("doc_id")
        .head(20)
    )
    good_lines = [
        line for row in rows for line in row.text.split("\n") if len(line) > 200
    ][:6]
    # The spam lines are synthetic test data.
    spam_lines = ["BUY!! NOW!! " * 20, "spam " * 50, "CLICK!! HERE!! " * 20]
    lines = [*good_lines[:3], *spam_lines, "", *good_lines[3:]]

    result = (
        spark.range(1)
        .select(classifiers.quality(lit("\n".join(lines)), weights))
        .first()[0]
    )
    assert [marginal > 0.5 for marginal in result.lines] == [
        line in good_lines for line in lines if line
    ]
    assert result.score == pytest.approx(
        len("".join(good_lines)) / len("".join(lines)), abs=0.05
    )


def test_detects_insult_in_text_without_spaces(spark):
    # The texts and the insult are synthetic test data.
    texts = [
        f"{generate_text(i, 12)}{'xwyzqx' * (i % 5 == 0)}{generate_text(-i, 12)}"
        for i in range(400)
    ]
    rows = [(i, re.sub(r"\W", "", text), None) for i, text in enumerate(texts)]
    documents = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    labels = spark.createDataFrame(
        [(i, int(i % 5 == 0)) for i in range(300)], "doc_id long, toxic int"
    )
    model = classifiers.fit_toxicity(documents, labels)
    rejected = documents.filter(
        classifiers.toxicity(col("text"), model) >= classifiers.TOXICITY_THRESHOLD
    )
    assert sorted(row.doc_id for row in rejected.collect()) == list(range(0, 400, 5))


def test_raises_when_regression_does_not_converge(spark, small_dir, monkeypatch):
    monkeypatch.setattr(classifiers, "RUNAWAY_ITERATIONS", 2)
    with pytest.raises(RuntimeError, match="did not converge"):
        classifiers.toxicity_scores(spark, small_dir)


def test_toxicity_scores_match_reference_weighted_vote(spark):
    # The texts, abusive words and weights are synthetic test data.
    long_word = "grox" + "a" * 60
    mined = {
        " grox": "sure_stem",
        " zwelp ": "likely_word",
        "qqz": "likely_stem",
        "qzz": "likely_stem",
    }
    features_by_text = {
        None: [],
        "zwelps agrox qqz": [],
        "Go to HELL!!": ["hostility", "shouting", "word:go to hell"],
        f"zwelp {long_word}": [
            "likely_word",
            "sure_stem",
            "word:zwelp",
            f"word:{long_word}",
            "twice",
            "frequent",
            "dense",
        ],
        "idiot " * 4
        + "so " * 1000: ["insult", "word:idiot", "twice", "often", "frequent"],
        "you are such a f*ck": ["name_calling", "masked_word"],
        "abcdefghijqqzzklmnop": ["likely_stem", "word:qqz", "word:qzz"],
    }
    weights = {
        name: math.sin(i)
        for i, name in enumerate(sorted(set().union(*features_by_text.values())), 1)
    }
    feature_keys = {
        name: str(zlib.crc32(name.encode()) % 2**20) if ":" in name else name
        for name in weights
    }
    model = classifiers.ToxicityModel(
        mined,
        None,
        {feature_keys[name]: weight for name, weight in weights.items()},
        -1.0,
    )

    texts = spark.createDataFrame([(text,) for text in features_by_text], "text string")
    scores = dict(
        texts.select("text", classifiers.toxicity(col("text"), model)).collect()
    )
    expected = {
        text: 1 / (1 + math.exp(1 - sum(map(weights.get, features))))
        for text, features in features_by_text.items()
    }
    assert scores == pytest.approx(expected)


def test_posteriors_match_reference_counts_on_fitted_tree():
    rng = np.random.default_rng(4)
    votes = np.array(list(itertools.product([0, 1], repeat=3)) * 3)
    labels = np.repeat([0, 1, np.nan], 8)
    counts = rng.integers(1, 50, 24)
    model = classifiers.fit_label_model(votes, labels, counts)

    def smoothed_count(class_id: int, fixed_votes: dict[int, int]) -> float:
        rate = classifiers.PRIOR_FIRING_RATES[class_id]
        posteriors = model.posteriors if class_id else 1 - model.posteriors
        mask = [
            all(row[voter] == vote for voter, vote in fixed_votes.items())
            for row in votes
        ]
        return (counts * posteriors)[mask].sum() + math.prod(
            rate if vote else 1 - rate for vote in fixed_votes.values()
        )

    def joint_weight(class_id: int, row: np.ndarray) -> float:
        edges = [(child, model.parents[child]) for child in (1, 2)]
        conditionals = [
            smoothed_count(class_id, {a: row[a], b: row[b]})
            / smoothed_count(class_id, {b: row[b]})
            for a, b in edges
        ]
        return smoothed_count(class_id, {0: row[0]}) * math.prod(conditionals)

    expected = [
        joint_weight(1, row) / (joint_weight(0, row) + joint_weight(1, row))
        for row in votes[16:]
    ]
    assert model.posteriors.tolist() == pytest.approx(
        [0] * 8 + [1] * 8 + expected, abs=1e-3
    )


def test_quality_scores_match_reference_features_and_enumeration(spark):
    def extract_features(line: str, lines: list[str]) -> list[float]:
        words, chars = line.split(), "".join(line.split())
        return [
            1,
            math.log(len(words)) / 4,
            math.log(len(chars) / len(words)) / 2,
            np.mean([len(word) <= 3 for word in words]),
            np.mean([not any(map(str.isalpha, word)) for word in words]),
            np.mean([char.isupper() for char in chars]),
            np.mean([char.isdigit() for char in chars]),
            np.mean([not char.isalnum() and char not in ".,'-" for char in chars]),
            1 - len(set(words)) / len(words),
            sum(a == b for a, b in itertools.pairwise(words)) / len(words),
            line[-1] in ".!?",
            1 - 1 / lines.count(line),
        ]

    weights = np.random.default_rng(5).normal(size=37)
    texts = [
        "The Café's report of 2024, in short: it works.\n\n  buy buy now €€€\n1 2 3\nbuy buy now €€€"
    ]
    texts.append("One line!")
    documents = spark.createDataFrame([(text,) for text in texts], "text string")
    for text, score in documents.select(
        "text", classifiers.quality(col("text"), weights)["score"]
    ).collect():
        lines = [line.strip() for line in text.split("\n") if line]
        rows = [[0] * 12, *(extract_features(line, lines) for line in lines), [0] * 12]
        scores = [
            weights[:-1] @ (rows[i + 1] + rows[i] + rows[i + 2])
            for i in range(len(lines))
        ]
        labellings = np.array(list(itertools.product([0, 1], repeat=len(lines))))
        potentials = np.exp(
            labellings @ scores
            + weights[-1] * (labellings[:, 1:] == labellings[:, :-1]).sum(axis=1)
        )
        assert score == pytest.approx(
            np.average(
                potentials @ labellings / potentials.sum(),
                weights=list(map(len, lines)),
            )
        )


@pytest.mark.parametrize("n_lines", [90_000, 100_000])
def test_oversized_training_document_does_not_affect_fit(spark, medium_dir, n_lines):
    documents, labels = (
        spark.read.parquet(f"{medium_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    first_id = labels.orderBy(xxhash64("doc_id")).first().doc_id
    text = when(col("doc_id") == first_id, repeat(lit("a line\n"), n_lines)).otherwise(
        col("text")
    )
    expected = classifiers.fit_quality(
        documents, labels.filter(col("doc_id") != first_id)
    )
    assert classifiers.fit_quality(
        documents.withColumn("text", text), labels
    ) == pytest.approx(expected)


def test_skips_over_budget_documents_and_warns_on_single_class(
    spark, small_dir, caplog
):
    assert classifiers.select_within_line_budget(
        [(1, 5), (2, 5), (3, 5), (4, 2), (5, 1)], 12
    ) == [1, 2, 4]
    documents, labels = (
        spark.read.parquet(f"{small_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    classifiers.fit_quality(documents, labels.filter(col("quality") == 1))
    assert "same quality label" in caplog.text
