"""Document classifiers: a weakly supervised toxicity model and a line-level conditional random field (CRF) for quality.

Each model is fitted once and applied as a Column expression over ``text``, so scoring a corpus takes a single scan.
"""

import logging
import math
import re
import zlib
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_remove,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    crc32,
    desc,
    explode,
    lit,
    log,
    lower,
    posexplode,
    regexp_count,
    regexp_extract_all,
    split,
    substring,
    transform,
    when,
    xxhash64,
)

from liftgauge.llm.texts import iter_bounded_slices, split_words
from liftgauge.workspace import new_run_folder

logger = logging.getLogger(__name__)

TOXICITY_THRESHOLD = 0.3
QUALITY_THRESHOLD = 0.7

# Generic English abusive terms, one lexicon per labeling function (LF). These are not derived from any corpus;
# corpus-specific terms, in any language, are mined from the training labels.
LEXICONS = {
    "insult": (
        "airhead, birdbrain, blockhead, bonehead, buffoon, degenerate, dimwit, dolt, dumbass, dunce, halfwit, idiot, "
        "ignoramus, imbecile, jackass, loser, lowlife, moron, nincompoop, nitwit, numbskull, simpleton, sleazebag"
    ),
    "contempt": (
        "brainless, contemptible, despicable, good for nothing, idiotic, loathsome, moronic, pathetic, repulsive, "
        "spineless, stupid, witless, worthless"
    ),
    "profanity": "arsehole, asshole, bastard, bitch, bullshit, dickhead, fuck, fucker, fucking, shit, twat, wanker",
    "hostility": "burn in hell, go to hell, hope you die, i will hurt you, i will kill you, kill yourself, screw you",
}

# Regex-based labeling functions, in RE2 syntax.
PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are) (?:such an?|nothing but|a bunch of|a piece of)\b",
    "masked_word": r"[A-Za-z][*#$]{1,3}[a-z]",
    "shouting": r"[A-Z]{4}!!",
}

# Labeling functions over the combined lexicon hits, as (minimum hit count, minimum ratio of hits to words).
HIT_FREQUENCY_THRESHOLDS = {
    "twice": (2, 0.0),
    "often": (4, 0.0),
    "frequent": (2, 0.003),
    "dense": (2, 0.01),
}

MINED_LEXICONS = ["sure_word", "sure_stem", "likely_word", "likely_stem"]
LABELING_FUNCTIONS = [*LEXICONS, *PATTERNS, *MINED_LEXICONS, *HIT_FREQUENCY_THRESHOLDS]

# A token longer than this may be a phrase written without spaces, so its character n-grams are also candidate terms.
LONG_TOKEN_LENGTH = 16
CHAR_NGRAM_SIZES = (2, 3, 4, 6)
STEM_SIZES = range(3, 9)

# Reaching this many iterations is treated as a convergence failure of the logistic regression.
RUNAWAY_ITERATIONS = 10_000

# Feature hashing gives every word a weight while bounding the model size. LF features aren't hashed, so never collide.
WORD_HASH_BUCKETS = 2**20

# Prior probability that a labeling function fires on a clean and on a toxic document, respectively.
PRIOR_FIRING_RATES = np.array([0.01, 0.3])

N_LINE_FEATURES = 12


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def is_held_out() -> Column:
    """Return a predicate for the 25% of ``doc_id`` values that are held out of training for evaluation."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, label_col: str, max_documents: int
) -> DataFrame:
    """Return the ``text`` and binary ``label`` of up to ``max_documents`` ids, sampled by the id hash ``draw``.

    Null ids and labels are dropped. Duplicate ids resolve to the highest label and the lexicographically first text.
    """
    sampled_labels = (
        labels.filter(col("doc_id").isNotNull() & col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label_col).cast("int").alias("label"))
        .withColumn("draw", xxhash64("doc_id"))
        .orderBy("draw")
        .limit(max_documents)
    )
    return (
        documents.select("doc_id", coalesce("text", lit("")).alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("draw", "label")
        .agg(F.min("text").alias("text"))
    )


def mine_lexicons(sample: DataFrame) -> dict[str, str]:
    """Mine all words, stems and long-token character n-grams that are overrepresented in the sample's toxic documents.

    Returns a mapping from term to labeling function name. Words are space-padded on both sides, stems on the left only,
    and n-grams not at all. A term's ``evidence`` is the log-likelihood ratio (LLR) of its toxic rate against the base
    rate of all words, counting each word once per distinct text. Texts are deduplicated so that copies don't inflate
    the LLR, and a text is toxic if any of its copies is.
    """
    spark = sample.sparkSession
    word_counts_path = new_run_folder(spark, "word_uses")
    is_toxic = col("label") == 1
    padded_words = transform("runs", lambda token: concat(lit(" "), token, lit(" ")))
    long_tokens = array_join(
        F.filter("runs", lambda token: F.length(token) > LONG_TOKEN_LENGTH), " "
    )
    ngrams = [
        regexp_extract_all("long_runs", lit(rf"(?=(\S{{{size}}}))"), 1)
        for size in CHAR_NGRAM_SIZES
    ]
    (
        sample.groupBy("text")
        .agg(F.max("label").alias("label"), F.min("draw").alias("draw"))
        .withColumn(
            "runs",
            array_distinct(array_remove(split(lower("text"), r"[^\p{L}\p{N}]+"), "")),
        )
        .withColumn("long_runs", long_tokens)
        .withColumn(
            "word", explode(concat(padded_words, array_distinct(concat(*ngrams))))
        )
        .groupBy("word")
        .agg(
            count_if(is_toxic).alias("toxic"),
            count("*").alias("uses"),
            F.min(when(is_toxic, col("draw"))).alias("first_document"),
            F.max(when(is_toxic, col("draw"))).alias("last_document"),
        )
        .write.parquet(word_counts_path)
    )
    word_counts = spark.read.parquet(word_counts_path)
    toxic_count, total_count, vocab_size = word_counts.agg(
        F.sum("toxic"), F.sum("uses"), count("*")
    ).first()
    if not toxic_count or toxic_count == total_count:
        return {}

    base_rate = toxic_count / total_count
    toxic_rate = col("toxic") / col("uses")
    llr = col("toxic") * log(toxic_rate / base_rate) + coalesce(
        (col("uses") - col("toxic")) * log((1 - toxic_rate) / (1 - base_rate)), lit(0.0)
    )
    stems = [
        when(col("word").startswith(" "), substring("word", 1, 1 + size))
        for size in STEM_SIZES
    ]
    word_and_stems = array_distinct(array_compact(array("word", *stems)))
    # Correct for multiple comparisons: the maximum LLR of n unrelated terms is about log(n) by chance alone.
    chance_llr = math.log(vocab_size)
    candidates = (
        word_counts.withColumn("term", explode(word_and_stems))
        .groupBy("term")
        .agg(
            F.sum("toxic").alias("toxic"),
            F.sum("uses").alias("uses"),
            (F.min("first_document") < F.max("last_document")).alias("recurs"),
        )
        .filter(
            col("recurs")
            & (toxic_rate >= (1 + base_rate) / 2)
            & (llr >= 0.8 * chance_llr)
        )
        .select("term", llr.alias("evidence"))
        .orderBy(desc("evidence"), F.length("term").desc(), "term")
    )

    lexicon, covered_prefixes = {}, set()
    for term, term_llr in candidates.collect():
        prefixes = {
            term[:size] for size in range(2, min(len(term), 2 + max(STEM_SIZES)))
        }
        is_word = term.endswith(" ")
        # A stem or n-gram is redundant if a higher-ranked term extends it or is a prefix of it.
        if is_word or not (term in covered_prefixes or prefixes & lexicon.keys()):
            lexicon[term] = (
                f"{'sure' if term_llr >= 1.5 * chance_llr else 'likely'}_{'word' if is_word else 'stem'}"
            )
            covered_prefixes |= prefixes
    return lexicon


def extract_toxicity_features(text: Column, mined_terms: dict[str, str]) -> Column:
    """Return the labeling functions that fire on a text, plus a ``word:...`` feature per matched word or n-gram.

    As in mining, character n-grams are only matched inside long tokens. Overlapping n-grams count as a single hit.
    """
    builtin_terms = [
        (f" {term} ", lf)
        for lf, entries in LEXICONS.items()
        for term in entries.split(", ")
    ]
    word_automaton = ahocorasick.Automaton()
    ngram_automaton = ahocorasick.Automaton()
    for term, lf in [*builtin_terms, *mined_terms.items()]:
        automaton = word_automaton if term.startswith(" ") else ngram_automaton
        automaton.add_word(term, (len(term), [*automaton.get(term, (0, []))[1], lf]))
    word_automaton.make_automaton()
    ngram_automaton.make_automaton()

    @arrow_udf("array<string>")
    def extract_features(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        regex_matches = {
            lf: pc.match_substring_regex(texts, pattern).to_pylist()
            for lf, pattern in PATTERNS.items()
        }
        results = []
        for row, value in enumerate(texts):
            words = re.findall(r"[^\W_]+", value.as_py().lower())
            normalized = f" {' '.join(words)} "
            features = {lf for lf in PATTERNS if regex_matches[lf][row]}
            hits = set()
            for end, (length, lfs) in word_automaton.iter(normalized):
                start = end - length + 2
                hits.add(start)
                features.update(
                    lfs, [f"word:{normalized[start : normalized.index(' ', end)]}"]
                )
            if len(ngram_automaton):
                long_tokens = " ".join(
                    word for word in words if len(word) > LONG_TOKEN_LENGTH
                )
                prev_end = -1
                for end, (length, lfs) in ngram_automaton.iter(long_tokens):
                    if end - length >= prev_end:
                        hits.add(len(normalized) + end)
                    prev_end = end
                    features.update(
                        lfs, [f"word:{long_tokens[end - length + 1 : end + 1]}"]
                    )
            for lf, (min_hits, min_ratio) in HIT_FREQUENCY_THRESHOLDS.items():
                if len(hits) >= max(min_hits, min_ratio * len(words)):
                    features.add(lf)
            results.append(sorted(features))
        return pa.array(results, pa.list_(pa.string()))

    return extract_features(text)


@dataclass
class LabelModel:
    """Generative model of labeling function (LF) votes on clean (0) and toxic (1) documents.

    Each LF is conditioned on the class and on one parent LF. ``firing_rates[class, lf]`` holds the false and true
    positive rates, ``correlations[class, lf, lf]`` the within-class correlations, ``parents`` the parent of each LF
    (the root is its own parent), and ``posteriors`` the probability of the toxic class for each training vote pattern.
    """

    firing_rates: np.ndarray
    correlations: np.ndarray
    parents: np.ndarray
    posteriors: np.ndarray


def fit_label_model(
    votes: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> LabelModel:
    """Fit the generative label model to vote pattern counts with EM. Unknown labels are NaN.

    Correlated labeling functions must not be treated as independent evidence, so each iteration builds a Chow-Liu tree
    (the maximum spanning tree of class-conditional mutual information) and conditions each vote on its parent's.
    """
    n_lfs = votes.shape[1]
    lf_ids = np.arange(n_lfs)
    one_hot_votes = (
        np.stack([1 - votes, votes], axis=2)
        .reshape(len(votes), 2 * n_lfs)
        .astype(float)
    )
    prior = np.tile(
        np.stack([1 - PRIOR_FIRING_RATES, PRIOR_FIRING_RATES], axis=1), n_lfs
    )
    class_mask = np.stack([labels != 1, labels != 0])
    posteriors = np.where(np.isnan(labels), 1 - 0.5 ** votes.sum(axis=1), labels)
    log_likelihood = -np.inf
    while True:
        # Smooth with one pseudo-document per class, voting at the prior rates, so that no probability is zero.
        weights = counts * np.stack([1 - posteriors, posteriors])
        class_sizes = weights.sum(axis=1) + 1
        joint = (one_hot_votes.T * weights[:, None, :]) @ one_hot_votes + prior[
            :, :, None
        ] * prior[:, None, :]
        joint = (joint / class_sizes[:, None, None]).reshape(2, n_lfs, 2, n_lfs, 2)
        marginals = joint[:, :, :, 0, :].sum(axis=3)
        independent = np.einsum("yia,yjb->yiajb", marginals, marginals)
        mutual_info = np.einsum(
            "y,yiajb->ij", class_sizes, joint * np.log(joint / independent)
        )

        parents, in_tree = lf_ids.copy(), lf_ids == 0
        while not in_tree.all():
            candidate_edges = np.where(
                in_tree[:, None] & ~in_tree, mutual_info, -np.inf
            )
            parent, child = divmod(candidate_edges.argmax(), n_lfs)
            parents[child], in_tree[child] = parent, True

        edge_idx = (
            slice(None),
            lf_ids[1:],
            votes[:, 1:],
            parents[1:],
            votes[:, parents[1:]],
        )
        log_joint = np.log(class_sizes / class_sizes.sum())[:, None] + np.log(
            marginals[:, lf_ids, votes]
        ).sum(axis=2)
        log_joint = np.where(
            class_mask,
            log_joint + np.log(joint / independent)[edge_idx].sum(axis=2),
            -np.inf,
        )
        posteriors = sigmoid(log_joint[1] - log_joint[0])
        prev_log_likelihood = log_likelihood
        log_likelihood = counts @ np.logaddexp(*log_joint)
        if log_likelihood - prev_log_likelihood <= 1e-9 * counts.sum():
            std = np.sqrt(marginals.prod(axis=2))
            correlations = (joint - independent)[:, :, 1, :, 1] / (
                std[:, :, None] * std[:, None, :]
            )
            correlations[:, lf_ids, lf_ids] = 1
            return LabelModel(marginals[:, :, 1], correlations, parents, posteriors)


@dataclass
class ToxicityModel:
    """The mined lexicons, the label model over ``LABELING_FUNCTIONS``, and the logistic regression parameters.

    ``coefficients`` is keyed by name for labeling functions and by hash bucket for words.
    """

    mined: dict[str, str]
    label_model: LabelModel
    coefficients: dict[str, float]
    intercept: float


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, max_mined_documents: int = 20_000
) -> ToxicityModel:
    """Train a toxicity classifier from weak labeling functions and any available ``toxic`` labels.

    1. Mine lexicons from a sample of up to ``max_mined_documents`` labelled documents.
    2. Apply all labeling functions to every document and fit a label model to the vote pattern counts. Known labels
       anchor the model; without any, it relies on agreement among the built-in labeling functions.
    3. Train a logistic regression on all documents, with the votes and the hashes of all matched words as features and
       the posterior probabilities as soft labels.

    Null text is treated as empty, a null id or label as unlabelled, and conflicting labels as toxic. Duplicate rows are
    each counted, long texts and words are not truncated, and extra columns are ignored. Empty inputs yield a model with
    only the built-in labeling functions. Raises ``RuntimeError`` if the regression does not converge.
    """
    spark = documents.sparkSession
    mined_terms = mine_lexicons(
        sample_labelled_documents(documents, labels, "toxic", max_mined_documents)
    )

    def hash_word_feature(name: Column) -> Column:
        return when(
            name.startswith("word:"), (crc32(name) % WORD_HASH_BUCKETS).cast("string")
        ).otherwise(name)

    feature_patterns_path = new_run_folder(spark, "cue_patterns")
    gold_labels = (
        labels.filter(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("double").alias("label"))
    )
    (
        documents.select(
            "doc_id", extract_toxicity_features(col("text"), mined_terms).alias("cues")
        )
        # Give this side its own shuffle too, so AQE can split partitions skewed by a hot or null join key.
        .join(gold_labels.hint("rebalance"), "doc_id", "left")
        .groupBy("cues", coalesce("label", lit(math.nan)).alias("label"))
        .count()
        .withColumn(
            "votes",
            sum(
                array_contains("cues", lf).cast("long") * 2**bit
                for bit, lf in enumerate(LABELING_FUNCTIONS)
            ),
        )
        .withColumn("cues", transform("cues", hash_word_feature))
        .write.parquet(feature_patterns_path)
    )
    feature_patterns = spark.read.parquet(feature_patterns_path)

    # Safe to collect: there are at most three rows per subset of labeling functions, regardless of corpus size.
    vote_patterns = (
        feature_patterns.groupBy("votes", "label")
        .agg(F.sum("count").alias("documents"))
        .toArrow()
    )
    vote_patterns = vote_patterns.sort_by(
        [("votes", "ascending"), ("label", "ascending")]
    )
    votes = (
        vote_patterns["votes"].to_numpy()[:, None] >> np.arange(len(LABELING_FUNCTIONS))
    ) & 1
    label_model = fit_label_model(
        votes, vote_patterns["label"].to_numpy(), vote_patterns["documents"].to_numpy()
    )
    posteriors = spark.createDataFrame(
        vote_patterns.append_column("posterior", pa.array(label_model.posteriors))
    )

    # Two pseudo-examples (no LF fires, every LF fires) guarantee that the training data contains both classes.
    pseudo_examples = spark.createDataFrame(
        pa.table(
            {"cues": [[], LABELING_FUNCTIONS], "toxic": [0, 1], "weight": [10.0, 1.0]}
        )
    )
    class_probs = array(1 - col("posterior"), "posterior")
    examples = (
        feature_patterns.join(broadcast(posteriors), ["votes", "label"])
        .select("cues", "count", posexplode(class_probs).alias("toxic", "share"))
        .select("cues", "toxic", (col("count") * col("share")).alias("weight"))
        .unionByName(pseudo_examples)
        .repartition(1 + feature_patterns.count() // 100_000)
        .sortWithinPartitions("cues", "toxic", "weight")
    )
    observed_features = (
        feature_patterns.select(explode("cues").alias("cue")).distinct().toArrow()
    )
    vocabulary = sorted({*LABELING_FUNCTIONS, *observed_features["cue"].to_pylist()})
    lr_model = LogisticRegression(
        labelCol="toxic",
        weightCol="weight",
        regParam=0.3 / (1 + sum(vote_patterns["documents"].to_pylist())),
        standardization=False,
        maxIter=RUNAWAY_ITERATIONS,
    ).fit(
        CountVectorizerModel.from_vocabulary(vocabulary, "cues", "features").transform(
            examples
        )
    )
    if lr_model.summary.totalIterations >= RUNAWAY_ITERATIONS:
        raise RuntimeError(
            f"The toxicity regression did not converge in {RUNAWAY_ITERATIONS} steps."
        )
    coefficients = dict(zip(vocabulary, lr_model.coefficients.toArray().tolist()))
    return ToxicityModel(mined_terms, label_model, coefficients, lr_model.intercept)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Return the probability that a text of any length is toxic. Null and empty texts score as if no LF fired."""
    coefficients = model.coefficients
    intercept = model.intercept

    def get_coefficient(feature: str) -> float:
        key = (
            str(zlib.crc32(feature.encode()) % WORD_HASH_BUCKETS)
            if feature.startswith("word:")
            else feature
        )
        return coefficients.get(key, 0.0)

    @arrow_udf("double")
    def predict_probability(feature_lists: pa.Array) -> pa.Array:
        coefficient_sums = [
            sum(map(get_coefficient, features))
            for features in feature_lists.to_pylist()
        ]
        return pa.array(sigmoid(intercept + np.array(coefficient_sums, float)))

    return predict_probability(extract_toxicity_features(text, model.mined))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding 25% of them out of training for evaluation."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = is_held_out()
    model = fit_toxicity(documents.filter(~held_out), labels.filter(~held_out))
    return documents.select(
        "doc_id",
        held_out.alias("held_out"),
        toxicity(col("text"), model).alias("score"),
    ).withColumn("predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int"))


def extract_line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the language-independent features, source row index and length of each non-blank line."""
    line_lists = pc.split_pattern(texts.fill_null(""), "\n")
    lines = pc.ascii_trim_whitespace(line_lists.flatten())
    is_non_blank = pc.not_equal(lines, "")
    lines, rows = (
        lines.filter(is_non_blank),
        pc.list_parent_indices(line_lists).filter(is_non_blank).to_numpy(),
    )
    vocabulary, word_ids, line_idx = split_words(lines)

    def sum_per_line(word_values: pa.Array) -> np.ndarray:
        return np.bincount(
            line_idx, word_values.to_numpy(zero_copy_only=False)[word_ids], len(lines)
        )

    n_words = np.bincount(line_idx, minlength=len(lines))
    n_characters = sum_per_line(pc.utf8_length(vocabulary))
    line_word_keys = line_idx * len(vocabulary) + word_ids
    n_distinct_words = np.bincount(
        line_idx[np.unique(line_word_keys, return_index=True)[1]], minlength=len(lines)
    )
    n_consecutive_repeats = np.bincount(
        line_idx[1:], np.diff(line_word_keys) == 0, len(lines)
    )
    row_line_keys = rows * len(lines) + lines.dictionary_encode().indices.to_numpy()
    _, unique_line_idx, line_counts = np.unique(
        row_line_keys, return_inverse=True, return_counts=True
    )
    features = [
        np.ones(len(lines)),
        np.log(n_words) / 4,
        np.log(n_characters / n_words) / 2,
        sum_per_line(pc.less_equal(pc.utf8_length(vocabulary), 3)) / n_words,
        sum_per_line(pc.invert(pc.match_substring_regex(vocabulary, r"\pL"))) / n_words,
        sum_per_line(pc.count_substring_regex(vocabulary, r"\p{Lu}")) / n_characters,
        sum_per_line(pc.count_substring_regex(vocabulary, r"\pN")) / n_characters,
        sum_per_line(pc.count_substring_regex(vocabulary, r"[^\pL\pM\pN.,'’-]"))
        / n_characters,
        1 - n_distinct_words / n_words,
        n_consecutive_repeats / n_words,
        pc.match_substring_regex(lines, r"""[.!?。]["”')]?$""").to_numpy(
            zero_copy_only=False
        ),
        1 - 1 / line_counts[unique_line_idx],
    ]
    return np.column_stack(features), rows, pc.utf8_length(lines).to_numpy()


def add_neighbour_features(features: np.ndarray, chain_ids: np.ndarray) -> np.ndarray:
    """Append the previous and next line's features to each line, zero-padded at chain boundaries."""
    prev_features = np.zeros_like(features)
    next_features = np.zeros_like(features)
    edge_starts = np.flatnonzero(chain_ids[1:] == chain_ids[:-1])
    prev_features[edge_starts + 1], next_features[edge_starts] = (
        features[edge_starts],
        features[edge_starts + 1],
    )
    return np.hstack([features, prev_features, next_features])


def forward_backward(
    scores: np.ndarray, coupling: float, chain_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward on all chains at once. ``chain_ids`` gives each line's chain and must be sorted ascending.

    A label sequence has unnormalized probability exp(sum of the ``scores`` of its good lines + ``coupling`` per pair of
    adjacent equal labels). Returns each line's forward log odds of being good, given the lines up to and including it,
    and the backward message that later lines add to those log odds.
    """
    _, starts, lengths = np.unique(chain_ids, return_index=True, return_counts=True)
    starts = starts[np.argsort(-lengths, kind="stable")]
    n_active_chains = len(lengths) - np.cumsum(np.bincount(lengths))
    steps = range(1, len(n_active_chains) - 1)

    def compute_message(log_odds: np.ndarray) -> np.ndarray:
        return np.logaddexp(log_odds + coupling, 0) - np.logaddexp(log_odds, coupling)

    forward = scores.copy()
    backward = np.zeros_like(scores)
    for step in steps:
        line_idx = starts[: n_active_chains[step]] + step
        forward[line_idx] += compute_message(forward[line_idx - 1])
    for step in reversed(steps):
        line_idx = starts[: n_active_chains[step]] + step
        backward[line_idx - 1] = compute_message(scores[line_idx] + backward[line_idx])
    return forward, backward


def fit_chain_field(
    features: np.ndarray, is_good: np.ndarray, chain_ids: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit an L2-regularized linear-chain CRF with BFGS. Returns the feature weights followed by the coupling."""
    edge_starts = np.flatnonzero(chain_ids[1:] == chain_ids[:-1])
    is_chain_end = np.append(np.diff(chain_ids) != 0, True)[: len(chain_ids)]
    n_agreements = (is_good[edge_starts] == is_good[edge_starts + 1]).sum()

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        scores = features @ weights[:-1]
        coupling = weights[-1]
        forward, backward = forward_backward(scores, coupling, chain_ids)
        log_partition = np.logaddexp(forward, np.where(is_chain_end, 0, coupling)).sum()
        left = forward[edge_starts]
        right = (scores + backward)[edge_starts + 1]
        agreement_probs = sigmoid(
            coupling + np.logaddexp(left + right, 0) - np.logaddexp(left, right)
        )
        loss = (
            log_partition
            - scores @ is_good
            - coupling * n_agreements
            + penalty * weights @ weights / 2
        )
        gradient = np.append(
            (sigmoid(forward + backward) - is_good) @ features,
            agreement_probs.sum() - n_agreements,
        )
        return loss, gradient + penalty * weights

    weights = np.zeros(features.shape[1] + 1)
    identity = np.eye(len(weights))
    inverse_hessian = identity / penalty
    loss, gradient = loss_and_gradient(weights)
    while gradient @ inverse_hessian @ gradient > 1e-7 * (1 + loss):
        step = -inverse_hessian @ gradient
        while (trial := loss_and_gradient(weights + step))[
            0
        ] > loss + 1e-4 * gradient @ step:
            step /= 4
        grad_diff = trial[1] - gradient
        weights, (loss, gradient) = weights + step, trial
        if grad_diff @ step <= 0:
            break
        projection = identity - np.outer(step, grad_diff) / (grad_diff @ step)
        inverse_hessian = projection @ inverse_hessian @ projection.T + np.outer(
            step, step
        ) / (grad_diff @ step)
    return weights


def select_within_line_budget(
    line_counts: list[tuple[int, int]], max_lines: int
) -> list[int]:
    """Greedily select texts from (id hash, line count) pairs in order, skipping any that exceed the remaining budget.

    To keep a single text from dominating the sample, texts longer than both 1% of the budget and the median line count
    are also skipped.
    """
    max_lines_per_text = max(
        max_lines // 100, np.median([n_lines for _, n_lines in line_counts] or [0])
    )
    selected_hashes = []
    for id_hash, n_lines in line_counts:
        if n_lines <= min(max_lines_per_text, max_lines):
            selected_hashes.append(id_hash)
            max_lines -= n_lines
    return selected_hashes


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    max_lines: int = 100_000,
    penalty: float = 0.1,
) -> np.ndarray:
    """Train a linear-chain CRF that labels lines as good or bad, and return its weights.

    Training uses a hash-based sample of whole labelled documents, capped at ``max_documents`` and ``max_lines`` total
    lines. Lines inherit their document's ``quality`` label. That alone would yield no label transitions, so every four
    documents are concatenated into one chain, which lets the CRF learn to detect a bad span within a good text.

    Null ids and labels are dropped, duplicate ids resolve to the highest label, and extra columns are ignored.
    Oversized texts are skipped without displacing other texts. A warning is logged if the sample has only one class.
    With no labelled lines, all weights are zero and every line is good with probability 0.5.
    """
    spark = documents.sparkSession
    sample_path = new_run_folder(spark, "labelled_texts")

    @arrow_udf("array<double>")
    def featurize_lines(texts: pa.Array) -> pa.Array:
        chunks = [pa.array([], pa.list_(pa.float64()))]
        for batch in iter_bounded_slices(texts):
            features, rows, _ = extract_line_features(texts[batch])
            offsets = (
                np.searchsorted(rows, np.arange(batch.stop - batch.start + 1))
                * N_LINE_FEATURES
            )
            chunks.append(pa.ListArray.from_arrays(offsets, features.ravel()))
        return pa.concat_arrays(chunks)

    (
        sample_labelled_documents(documents, labels, "quality", max_documents)
        .withColumn("n_lines", regexp_count("text", lit(r"\S[^\n]*")))
        .write.parquet(sample_path)
    )
    texts = spark.read.parquet(sample_path).filter(col("n_lines") > 0)

    # Safe to collect: two numbers each for at most max_documents texts. Only texts within the budget are featurized.
    selected_hashes = select_within_line_budget(
        sorted(texts.select("draw", "n_lines").collect()), max_lines
    )
    sample = (
        texts.join(
            broadcast(
                spark.createDataFrame(
                    pa.table({"draw": pa.array(selected_hashes, pa.int64())})
                )
            ),
            "draw",
        )
        .select("draw", "label", "n_lines", featurize_lines("text").alias("features"))
        .toArrow()
        .sort_by("draw")
    )
    if len(sample["label"].unique()) == 1:
        logger.warning(
            "All sampled texts have the same quality label, so the model can't tell good from bad."
        )
    features = (
        pc.list_flatten(sample["features"]).to_numpy().reshape(-1, N_LINE_FEATURES)
    )
    doc_idx = np.repeat(np.arange(len(sample)), sample["n_lines"].to_numpy())
    chain_ids = doc_idx // 4
    return fit_chain_field(
        add_neighbour_features(features, chain_ids),
        sample["label"].to_numpy()[doc_idx],
        chain_ids,
        penalty,
    )


def quality(text: Column, weights: np.ndarray) -> Column:
    """Score a text with the weights from ``fit_quality``, returning a struct of ``score`` and ``lines``.

    ``lines`` holds each non-blank line's marginal probability of being good, and ``score`` is their mean, weighted by
    line length. Null and blank texts score 0. Every text is scored as a single chain, without truncation, regardless
    of its length.
    """

    @arrow_udf("struct<score: double, lines: array<double>>")
    def score_texts(texts: pa.Array) -> pa.Array:
        scores = np.zeros(len(texts))
        line_probs = [pa.array([], pa.list_(pa.float64()))]
        for batch in iter_bounded_slices(texts):
            features, rows, lengths = extract_line_features(texts[batch])
            forward, backward = forward_backward(
                add_neighbour_features(features, rows) @ weights[:-1], weights[-1], rows
            )
            marginals = sigmoid(forward + backward)
            n_texts = batch.stop - batch.start
            weighted_sums = np.bincount(rows, marginals * lengths, n_texts)
            scores[batch] = weighted_sums / np.maximum(
                np.bincount(rows, lengths, n_texts), 1
            )
            line_probs.append(
                pa.ListArray.from_arrays(
                    np.searchsorted(rows, np.arange(n_texts + 1)), marginals
                )
            )
        return pa.StructArray.from_arrays(
            [pa.array(scores), pa.concat_arrays(line_probs)], ["score", "lines"]
        )

    return score_texts(text)


def learn_quality_score(documents: DataFrame, labels: DataFrame) -> Column:
    """Fit the quality model, excluding the held-out labels, and return its score as a Column over ``text``."""
    return quality(col("text"), fit_quality(documents, labels.filter(~is_held_out())))[
        "score"
    ]


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, holding 25% of them out of training for evaluation."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    score = learn_quality_score(
        documents, spark.read.parquet(f"{data_dir}/labels.parquet")
    )
    scores = documents.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scores.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )
