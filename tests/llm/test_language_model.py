"""Test the class bigram model against reference SQL, a reference scorer and a language with known word classes."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import least, lit, transform

from liftgauge.llm import language_model, word_classes
from liftgauge.llm.definitions import UNIGRAM_SCORES_SQL
from tests.llm.corpora import DOCUMENT_SCHEMA, run_corpus_sql
from tests.support import assert_same_rows

WORD_CLASSES = [
    ["the", "a", "one"],
    ["cat", "dog", "fox", "owl"],
    ["sees", "likes", "bites"],
]


def sentence(seed: int) -> str:
    rng = random.Random(seed)
    words = [rng.choice(WORD_CLASSES[class_id]) for class_id in (0, 1, 2, 0, 1)]
    return " ".join(words + [f"rare{seed % 70}"] * (seed % 10 == 0))


@pytest.fixture(scope="module")
def training_texts():
    return [*map(sentence, range(400)), "", None]


@pytest.fixture(scope="module")
def model(spark, training_texts):
    documents = spark.createDataFrame(
        [(None, text, None) for text in training_texts], DOCUMENT_SCHEMA
    )
    return language_model.fit_class_model(
        documents, n_classes=6, lookup_words=12, tolerance=1e-4
    )


def test_unigram_scores_match_reference_sql(spark, corpus, small_dir):
    result = language_model.language_model_scores(spark, corpus).toArrow()
    assert_same_rows(
        result.drop_columns(["score", "perplexity"]),
        run_corpus_sql(corpus, UNIGRAM_SCORES_SQL),
    )
    assert all(-math.inf < score < 0 for score in result["score"].to_pylist())
    if corpus == small_dir:
        held_out = result.filter(result["held_out"])
        assert sum(held_out["score"].to_pylist()) > sum(
            held_out["base_score"].to_pylist()
        )


def test_exchange_clustering_separates_word_classes(model):
    units = [
        language_model.look_up_words(pa.array(words), model.lookup.value)[0]
        for words in WORD_CLASSES
    ]
    assigned_classes = [set(model.classes[members]) for members in units]
    assert sum(map(len, assigned_classes)) == len(set.union(*assigned_classes))


def test_scores_match_reference_scorer(spark, model, training_texts):
    def get_tokens_and_classes(text: str | None) -> tuple[list, list]:
        words = (text or "").lower().split()
        units = language_model.look_up_words(
            pa.array(words, pa.string()), model.lookup.value
        )[0]
        return [*words, None], [*model.classes[units], 0]

    token_counts = Counter()
    transitions = Counter()
    class_counts = Counter()
    memberships = set()
    for tokens, classes in map(get_tokens_and_classes, training_texts):
        token_counts.update(tokens)
        transitions.update(zip([0, *classes], classes))
        class_counts.update(classes)
        memberships.update(zip(tokens, classes))
    vocab_sizes = Counter(class_id for _, class_id in memberships) + Counter(
        range(1, 6)
    )

    texts = [
        "The cat sees a dog",
        "dog a sees cat the",
        "one owl rare10 unseen rare10",
        "",
        None,
    ]
    documents = spark.createDataFrame(
        [(i, text, None) for i, text in enumerate(texts)], DOCUMENT_SCHEMA
    )
    result = (
        language_model.score_documents(documents, model).orderBy("doc_id").collect()
    )
    for row, (tokens, classes) in zip(
        result, map(get_tokens_and_classes, texts), strict=True
    ):
        probabilities = [
            (transitions[prev, curr] + 0.1)
            / (class_counts[prev] + 0.6)
            * (token_counts[token] + 0.1)
            / (class_counts[curr] + 0.1 * vocab_sizes[curr])
            for token, prev, curr in zip(tokens, [0, *classes], classes)
        ]
        assert row.score == pytest.approx(sum(map(math.log10, probabilities)))
        assert row.n_known == sum(token in token_counts for token in tokens)
    assert result[0].perplexity < 4 < 100 < result[1].perplexity


@pytest.mark.parametrize("seed", range(5))
def test_best_class_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    units = rng.choice(12, size=500, p=rng.dirichlet(np.ones(12)))
    bigrams = np.zeros((12, 12))
    np.add.at(bigrams, (units, np.roll(units, -1)), 1)
    classes = np.append(0, rng.integers(1, 5, 11))
    profiles = np.hstack([bigrams @ np.eye(5)[classes], bigrams.T @ np.eye(5)[classes]])

    def class_profiles(unit: int, class_id: int) -> np.ndarray:
        return (
            np.eye(5)[np.where(np.arange(12) == unit, class_id, classes)].T @ profiles
        )

    def log_likelihood(counts: np.ndarray) -> float:
        return sum(
            count * math.log(count / row.sum())
            for row in counts
            for count in row
            if count
        )

    seen_units = [unit for unit in range(1, 12) if profiles[unit].any()]
    for unit, best_class in zip(
        seen_units,
        word_classes.find_best_classes(
            class_profiles(0, 0), classes[seen_units], profiles[seen_units]
        ),
    ):
        likelihoods = {
            candidate: log_likelihood(class_profiles(unit, candidate))
            for candidate in range(1, 5)
        }
        assert likelihoods[best_class] == pytest.approx(
            max(likelihoods.values()), abs=1e-5
        )


def generate_bigram_counts(n_units: int, n_classes: int) -> np.ndarray:
    """Generate bigram counts for a synthetic language with latent word classes and Zipfian word weights."""
    rng = np.random.default_rng(3)
    classes = rng.integers(n_classes, size=n_units)
    weights = 1 / np.arange(1, n_units + 1)
    transition_probs = (
        rng.dirichlet(np.full(n_classes, 0.3), n_classes)[classes][:, classes] * weights
    )
    transition_probs /= transition_probs.sum(axis=1, keepdims=True)
    sequence = [0]
    for draw in rng.random(20_000):
        sequence.append(
            int(np.searchsorted(np.cumsum(transition_probs[sequence[-1]]), draw))
        )
    bigrams = np.zeros((n_units, n_units), np.int64)
    np.add.at(bigrams, (sequence, np.roll(sequence, -1)), 1)
    return bigrams


def to_bigram_blocks(spark, bigrams: np.ndarray, layout: word_classes.ShardLayout):
    def build_blocks(batches):
        for batch in batches:
            yield word_classes.build_neighbour_blocks(
                *(column.to_numpy() for column in batch.columns), layout
            )

    first, second = np.nonzero(bigrams)
    pairs = spark.createDataFrame(
        pa.table({"first": first, "second": second, "count": bigrams[first, second]})
    )
    return pairs.repartition(4).mapInArrow(build_blocks, word_classes.NEIGHBOUR_SCHEMA)


def test_sharded_exchange_clustering_is_comparable_to_sequential(spark, monkeypatch):
    bigrams = generate_bigram_counts(60, 4)

    def class_bigrams(classes: np.ndarray) -> np.ndarray:
        return np.eye(6)[classes].T @ bigrams @ np.eye(6)[classes]

    def likelihood(classes: np.ndarray) -> float:
        return word_classes.class_likelihood(class_bigrams(classes))

    initial = np.append(0, 1 + np.arange(59) % 5)
    sequential = initial.copy()
    for unit in [*range(1, 60)] * 10:
        sequential[unit] = max(
            range(1, 6),
            key=lambda candidate: likelihood(
                np.where(np.arange(60) == unit, candidate, sequential)
            ),
        )

    monkeypatch.setattr(word_classes, "FAN_IN", 2)
    layout = word_classes.ShardLayout(60, shard_units=15, page_shards=2)
    shards, transitions = word_classes.run_exchange_clustering(
        to_bigram_blocks(spark, bigrams, layout), layout, 6, 1e-3
    )
    distributed = np.concatenate(
        [word_classes.get_page_classes(shards, layout, page) for page in range(2)]
    )
    assert (transitions == class_bigrams(distributed)).all()
    assert likelihood(distributed) - likelihood(initial) > 0.9 * (
        likelihood(sequential) - likelihood(initial)
    )


def test_retries_sweep_with_fewer_moves_when_likelihood_drops(spark, monkeypatch):
    move_units = word_classes.move_units
    move_fractions = []

    def degrade_first_sweep(profiles, transitions, share, seed):
        move_fractions.append(share)
        collapsed_classes = transform(
            "classes", lambda class_id: least(class_id, lit(1)).cast("short")
        )
        degraded_df = profiles.select("shard", collapsed_classes.alias("classes"))
        return move_units(profiles, transitions, share, seed) if seed else degraded_df

    monkeypatch.setattr(word_classes, "move_units", degrade_first_sweep)
    layout = word_classes.ShardLayout(60, shard_units=60)
    _, transitions = word_classes.run_exchange_clustering(
        to_bigram_blocks(spark, generate_bigram_counts(60, 4), layout), layout, 6, 0.02
    )
    assert move_fractions[:3] == [1.0, 0.5, 1.0] and transitions.any(axis=1).sum() > 2


def test_block_size_is_bounded_for_unit_with_many_neighbours(spark):
    layout = word_classes.ShardLayout(300_000)

    def build_blocks(batches):
        for _ in batches:
            neighbours = np.arange(300_000)
            yield word_classes.build_neighbour_blocks(
                np.ones_like(neighbours), neighbours, neighbours + 1, layout
            )

    blocks = spark.range(2, numPartitions=2).mapInArrow(
        build_blocks, word_classes.NEIGHBOUR_SCHEMA
    )
    merged = word_classes.merge_neighbours(blocks).toArrow()
    counts = [word_classes.unpack_counts(block)[1] for block in merged["block"]]
    assert max(map(len, counts)) == word_classes.BLOCK_ENTRIES
    assert sum(map(np.sum, counts)) == 2 * 300_000 * 300_001


def test_long_frequent_word_uses_lookup_instead_of_join(spark):
    documents = spark.createDataFrame(
        [(i, f"a {'-' * 72} b {'-' * 73}", None) for i in range(30)], DOCUMENT_SCHEMA
    )
    fitted_model = language_model.fit_class_model(documents, n_classes=4)
    words = language_model.tokenize_texts(
        pa.array([f"{'-' * 72} {'-' * 73} {'-' * 74}"])
    )[0]
    assert language_model.look_up_words(words, fitted_model.lookup.value)[
        1
    ].tolist() == [30, 30, 0]


def test_every_frequent_word_is_clustered_by_its_own_contexts(spark):
    # These synthetic words all share a suffix, so only context distinguishes the nouns from the verbs.
    nouns, verbs = ([f"{prefix}{i}xx" for i in range(4500)] for prefix in "nv")
    texts = [
        f"the {noun} will {verb} " * 20 + "so " * 200
        for noun, verb in zip(nouns, verbs)
    ]
    model = language_model.fit_class_model(
        spark.createDataFrame(pa.table({"text": texts})), n_classes=8
    )

    units = [
        language_model.look_up_words(pa.array(words), model.lookup.value)[0]
        for words in (nouns, verbs)
    ]
    assert len(set(np.concatenate(units))) == 9000
    assert set(model.classes[units[0]]).isdisjoint(model.classes[units[1]])


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_scores_are_unchanged_when_words_exceed_broadcast_limits(
    scattered, model, training_texts, monkeypatch, broadcast_rows
):
    def compute_scores(
        texts: list, fitted_model: language_model.ClassBigramModel | None = None
    ) -> list[float]:
        documents = scattered.createDataFrame(
            pa.table({"doc_id": range(len(texts)), "text": texts})
        ).coalesce(3)
        fitted_model = fitted_model or language_model.fit_class_model(
            documents, n_classes=6, lookup_words=3, tolerance=1e-4
        )
        return [
            row.score
            for row in sorted(
                language_model.score_documents(documents, fitted_model).collect()
            )
        ]

    expected = compute_scores(training_texts, model)
    monkeypatch.setattr(language_model, "MAX_BROADCAST_ROWS", broadcast_rows)
    assert compute_scores(
        [text and text.replace("owl", "owl" * 30) for text in training_texts]
    ) == pytest.approx(expected)
