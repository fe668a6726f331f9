"""Test the ML models against NumPy reference implementations and on holdout data."""

import hashlib
import random
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest

from liftgauge.definitions import get_sql_definition
from liftgauge.functions.clickstream import DAY_MS
from liftgauge.operators.journeys import journey_purchase_probability
from liftgauge.operators.learning import (
    adjusted_treatment_effect,
    behaviour_segments,
    conversion_propensity,
    uplift_calibration,
    user_uplift_scores,
)
from liftgauge.operators.rankings import item_recommender, recommender_hit_rates
from tests.samples import (
    build_edge_case_tables,
    to_epoch_ms,
    build_worked_example_tables,
)
from tests.support import assert_same_rows, run_sql, write_tables

FUNNEL_STAGES = ["view", "addtocart", "transaction"]


def load_sessions(data_dir: str) -> pd.DataFrame:
    flags = run_sql(data_dir, get_sql_definition("load_events")).to_pandas()[
        ["session_id", "is_treatment", "context_active"]
    ]
    sessions = (
        run_sql(data_dir, get_sql_definition("visits"))
        .to_pandas()
        .merge(flags.drop_duplicates())
    )
    return sessions.sort_values(["user_id", "start_ms"])


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (1 - labels).sum()
    return (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def log_loss(scores: pd.Series | float, labels: pd.Series) -> float:
    return -np.mean(labels * np.log(scores) + (1 - labels) * np.log(1 - scores))


@pytest.fixture(scope="module")
def wide_dir(tmp_path_factory):
    """Write a dataset with 4,000 categories and sessions of up to eight events."""
    rng = random.Random(3)
    actions = [
        (
            step * 1000,
            user_id,
            rng.choices(FUNNEL_STAGES, [8, 2, 1])[0],
            rng.randrange(5000),
            None,
            date(1970, 1, 5),
        )
        for user_id in range(900)
        for step in range(1 + user_id % 8)
    ]
    categories = [(category_id, None) for category_id in range(4000)]
    return write_tables(
        tmp_path_factory.mktemp("wide"), shop_actions=actions, category_tree=categories
    )


@pytest.mark.parametrize(
    "tables", ["small_dir", "awkward_dir", "worked_dir", "wide_dir"]
)
def test_purchase_probabilities_match_reference_markov_chain(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sessions = defaultdict(list)
    for event in run_sql(data_dir, get_sql_definition("load_events")).to_pylist():
        if event["event_type"] in FUNNEL_STAGES:
            sort_key = (
                event["timestamp_ms"],
                FUNNEL_STAGES.index(event["event_type"]),
                event["item_id"],
            )
            state = (event["is_treatment"], event["category_id"], event["event_type"])
            sessions[event["session_id"]].append(
                (sort_key, "bought" if state[2] == "transaction" else state)
            )
    transitions = defaultdict(Counter)
    for rows in sessions.values():
        path = [state for _, state in sorted(rows)] + ["left"]
        for source, target in zip(path, path[1:]):
            if source == "bought":
                break
            transitions[source][target] += 1
    probs = Counter(bought=1.0)
    for _ in range(1000):
        for state, targets in transitions.items():
            probs[state] = (
                sum(count * probs[target] for target, count in targets.items())
                / targets.total()
            )

    result = journey_purchase_probability(spark, data_dir).collect()
    assert {row[:3]: row.step_count for row in result} == {
        state: targets.total() for state, targets in transitions.items()
    }
    for row in result:
        assert row.purchase_probability == pytest.approx(probs[row[:3]], abs=1e-9)
        assert (row.purchase_probability == 0) == (probs[row[:3]] == 0)


def test_purchase_probability_converges_to_one_for_cyclic_bot_session(
    spark, tmp_path, caplog
):
    actions = [
        (step * 1000, 1, "view", step % 3, None, date(1970, 1, 5))
        for step in range(30_000)
    ]
    data_dir = write_tables(
        tmp_path,
        shop_actions=[*actions, (30_000_000, 1, "transaction", 0, 1, date(1970, 1, 5))],
    )
    result = journey_purchase_probability(spark, data_dir).collect()
    assert [row.purchase_probability for row in result] == pytest.approx(
        [1, 1, 1], abs=1e-10
    )
    assert "certain only" not in caplog.text


@pytest.mark.parametrize("tables", ["awkward_dir", "small_dir"])
def test_adjusted_effect_matches_maximum_likelihood_fit(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sessions = load_sessions(data_dir)
    terms = pd.DataFrame(
        {
            "intercept": 1,
            "treatment": sessions["is_treatment"],
            "context": sessions["context_active"],
            "treatment_x_context": sessions["is_treatment"]
            & sessions["context_active"],
            "returning": sessions["start_tenure"] > 0,
            "log_prior_sessions": np.log1p(sessions.groupby("user_id").cumcount()),
        }
    )
    design = terms.to_numpy(float)
    coefficients = np.zeros(6)
    for _ in range(25):
        probs = 1 / (1 + np.exp(-design @ coefficients))
        hessian = design.T * (probs * (1 - probs)) @ design
        coefficients += np.linalg.solve(
            hessian, design.T @ (sessions["converted"] - probs)
        )

    fit = adjusted_treatment_effect(spark, data_dir).collect()
    assert {row.term: row.odds_ratio for row in fit} == pytest.approx(
        dict(zip(terms, np.exp(coefficients))), rel=1e-8
    )
    assert {row.total_sessions for row in fit} == {len(sessions)}


def test_propensity_beats_baselines_on_holdout(spark, medium_dir):
    sessions = load_sessions(medium_dir)
    sessions["earlier_carts"] = (
        sessions.groupby("user_id")["carts"].cumsum() - sessions["carts"]
    )
    is_holdout = (
        sessions["start_ms"] // DAY_MS > sessions["end_ms"].max() // DAY_MS - 28
    )

    scored = sessions.merge(conversion_propensity(spark, medium_dir).toPandas())
    assert sorted(scored["session_id"]) == sorted(sessions["session_id"][is_holdout])
    labels = scored["converted"]
    assert log_loss(scored["score"], labels) < log_loss(
        sessions["converted"][~is_holdout].mean(), labels
    )
    assert roc_auc(scored["score"], labels) > roc_auc(scored["earlier_carts"], labels)


def test_propensity_has_no_target_leakage(spark, awkward_dir, tmp_path):
    sessions = load_sessions(awkward_dir)
    holdout_start_ms = (sessions["end_ms"].max() // DAY_MS - 27) * DAY_MS
    last_starts = (
        sessions[sessions["start_ms"] >= holdout_start_ms]
        .groupby("user_id")["start_ms"]
        .max()
        .to_dict()
    )
    tables = build_edge_case_tables()
    tables["shop_actions"] = [
        (
            ts,
            user_id,
            "transaction" if ts >= last_starts.get(user_id, np.inf) else event_type,
            *rest,
        )
        for ts, user_id, event_type, *rest in tables["shop_actions"]
    ]
    relabeled_df = conversion_propensity(spark, write_tables(tmp_path, **tables))
    assert_same_rows(
        relabeled_df.drop("converted"),
        conversion_propensity(spark, awkward_dir).drop("converted"),
    )


def test_uplift_scores_recover_heterogeneous_treatment_effect(spark, tmp_path):
    # Synthetic experiment: conversion is 20%, but 50% for treated users on Saturday, when even user IDs visit.
    rng = random.Random(0)
    tables = build_worked_example_tables()
    tables["shop_actions"] = []
    for user in range(8000):
        has_uplift = (
            user % 2 == 0 and hashlib.md5(str(user).encode()).digest()[0] >= 128
        )
        event_type = (
            "transaction" if rng.random() < (0.5 if has_uplift else 0.2) else "view"
        )
        ts = to_epoch_ms("2015-08-13" if user % 2 else "2015-08-15")
        tables["shop_actions"].append(
            (ts, user, event_type, rng.randint(1, 50), None, date(2015, 8, 24))
        )
    data_dir = write_tables(tmp_path, **tables)

    for user in user_uplift_scores(spark, data_dir).collect():
        assert user.uplift == pytest.approx(0 if user.user_id % 2 else 0.3, abs=0.08)
    bins = uplift_calibration(spark, data_dir).toPandas().dropna(subset="lift")
    session_counts = bins["control_sessions"] + bins["treatment_sessions"]
    slope, _ = np.polyfit(
        bins["predicted_lift"], bins["lift"], 1, w=np.sqrt(session_counts)
    )
    assert 0.7 < slope < 1.3


def test_recommender_beats_popularity_baseline_on_holdout(spark, medium_dir):
    events = run_sql(medium_dir, get_sql_definition("timed_events")).to_pandas()
    holdout_start = events["event_date"].max() - pd.Timedelta(days=27)
    events = events[events["event_type"].isin(FUNNEL_STAGES)]
    train = events[events["event_date"] < holdout_start]
    holdout = events[events["event_date"] >= holdout_start]
    holdout = holdout[holdout["user_id"].isin(train["user_id"])]
    ranking = run_sql(medium_dir, get_sql_definition("popularity_ranking")).to_pandas()

    recs = (
        item_recommender(spark, medium_dir)
        .toPandas()
        .sort_values(["user_id", "item_rank"])
    )
    assert recs.groupby("user_id")["item_id"].nunique().to_dict() == dict.fromkeys(
        train["user_id"], 10
    )
    assert recs["item_id"].isin(train["item_id"]).all()
    assert (recs.groupby("user_id")["score"].diff().dropna() <= 0).all()

    n_users = holdout["user_id"].nunique()
    hit_rate = holdout.merge(recs)["user_id"].nunique() / n_users
    baseline_hit_rate = (
        holdout.merge(ranking[ranking["ranking_date"] == holdout_start])[
            "user_id"
        ].nunique()
        / n_users
    )
    assert hit_rate > 1.3 * baseline_hit_rate
    assert max(recommender_hit_rates(spark, medium_dir).collect()) == pytest.approx(
        (10, n_users, hit_rate, baseline_hit_rate)
    )


def test_recommender_has_no_holdout_leakage(spark, awkward_dir, tmp_path):
    tables = build_edge_case_tables()
    holdout_start_ms = (
        max(tables["shop_actions"], key=lambda row: row[0])[0] // DAY_MS - 27
    ) * DAY_MS
    tables["shop_actions"] = [
        (ts, user_id, event_type, 777 if ts >= holdout_start_ms else item_id, *rest)
        for ts, user_id, event_type, item_id, *rest in tables["shop_actions"]
    ]
    assert_same_rows(
        item_recommender(spark, write_tables(tmp_path, **tables)),
        item_recommender(spark, awkward_dir),
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "medium_dir"])
def test_segments_are_compact_and_ordered_by_activity(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    users = (
        behaviour_segments(spark, data_dir).toPandas().set_index("user_id").sort_index()
    )
    sessions = load_sessions(data_dir).assign(sessions=1)
    counts = sessions.groupby("user_id")[
        ["sessions", "items_viewed", "carts", "purchases"]
    ].sum()
    assert np.array_equal(users.drop(columns="segment_no"), counts)

    features = np.log1p(counts)
    centroids = features.groupby(users["segment_no"]).mean()
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.sum(axis=1).sort_values().index) == [0, 1, 2, 3, 4]
    assert np.mean(distances.argmin(axis=1) == users["segment_no"]) > 0.98
    assert (
        distances[np.arange(len(users)), users["segment_no"]].mean()
        < 0.3 * features.var(ddof=0).sum()
    )


@pytest.mark.parametrize("tables", ["worked_dir", "empty_dir"])
@pytest.mark.parametrize(
    ("job", "worked_rows", "empty_rows"),
    [
        (adjusted_treatment_effect, 6, 6),
        (conversion_propensity, 11, 0),
        (user_uplift_scores, 4, 0),
        (behaviour_segments, 4, 0),
        (item_recommender, 0, 0),
    ],
)
def test_models_handle_insufficient_training_data(
    spark, request, tables, job, worked_rows, empty_rows
):
    rows = job(spark, request.getfixturevalue(tables)).collect()
    assert len(rows) == (worked_rows if tables == "worked_dir" else empty_rows)
