"""Known-answer tests that run each report on synthetic traffic with one injected pattern."""

import hashlib
import math
from datetime import date

import pytest
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lit,
    sequence,
    unix_millis,
    when,
    xxhash64,
)

from liftgauge.functions.clickstream import DAY_MS, HOUR_MS, KEYWORDS, MINUTE_MS
from liftgauge.functions.statistics import ALPHA, SRM_WARNING
from liftgauge.operators import (
    audits,
    breakdowns,
    journeys,
    models,
    rankings,
    readouts,
    robustness,
)
from liftgauge.plans.warehouse import check_keys
from tests.samples import parse_utc, to_epoch_ms
from tests.support import write_tables

MONDAY_MS = to_epoch_ms("2024-01-01")
TREATMENT_USERS = [
    user for user in range(12_000) if hashlib.md5(str(user).encode()).hexdigest() >= "8"
]
CONTROL_USERS = sorted(set(range(12_000)) - set(TREATMENT_USERS))

# Item-to-keyword mapping for the five categories in the ``shop`` fixture, and one sample item per keyword.
KEYWORD_BY_ITEM = {
    item: KEYWORDS[int(hashlib.md5(str(item).encode()).hexdigest(), 16) % 5]
    for item in range(100)
}
ITEM_BY_KEYWORD = {keyword: item for item, keyword in KEYWORD_BY_ITEM.items()}


def make_action(
    user, day, event_type="view", item=1, txn_id=None, after_ms=0, delivered_on=None
):
    """Build an action at noon, ``day`` days after ``MONDAY_MS``. Delivery defaults to the following Monday."""
    delivered_on = delivered_on or date.fromordinal(
        date(2024, 1, 8).toordinal() + day // 7 * 7
    )
    return (
        MONDAY_MS + day * DAY_MS + 12 * HOUR_MS + after_ms,
        user,
        event_type,
        item,
        txn_id,
        delivered_on,
    )


@pytest.fixture
def shop(tmp_path):
    def write_inputs(actions, **tables):
        default_tables = {
            "category_tree": [(category_id, None) for category_id in range(5)],
            "province_income": [("Even", 1.0, 0.5), ("Odd", 0.0, 0.5)],
            "holiday_calendar": [("2024-01-03", "Fest", "Festival", "XQ", True, 2024)],
        }
        return write_tables(tmp_path, shop_actions=actions, **default_tables | tables)

    return write_inputs


def test_detects_drop_and_surge_and_adds_one_row_per_outlier_timestamp(spark, shop):
    visitors = {
        hour: 0 if hour == 200 else 200 if hour == 300 else 30 for hour in range(330)
    }
    actions = [
        make_action(user, hour // 24, after_ms=hour % 24 * HOUR_MS)
        for hour in visitors
        for user in range(visitors[hour])
    ]
    outlier_actions = [
        (ts, 1, "view", 1, None, date(2024, 1, 8)) for ts in (0, MONDAY_MS * 1000)
    ]

    hourly_df = audits.traffic_anomalies(spark, shop(actions + outlier_actions))
    assert hourly_df.count() == 332
    anomalies_df = hourly_df.dropna(subset="finding").select(
        (unix_millis("hour_start") - MONDAY_MS) / HOUR_MS - 12, "finding"
    )
    assert sorted(anomalies_df.collect()) == [(200, "drop"), (300, "surge")]


def test_flags_each_bot_pattern_but_not_heavy_users(spark, shop):
    # Maps each user to (event count, minutes between events).
    activity_by_user = {
        1: (20, 20),
        2: (201, 0.1),
        3: (13, 31),
        4: (12, 31),
        5: (200, 1),
    }
    actions = [
        make_action(user, 0, after_ms=round(step * gap_minutes * MINUTE_MS))
        for user, (n_events, gap_minutes) in activity_by_user.items()
        for step in range(n_events)
    ]
    assert sorted(
        row.user_id for row in audits.robot_suspects(spark, shop(actions)).collect()
    ) == [1, 2, 3]


def test_only_weekday_is_imbalanced_when_arms_start_on_different_days(spark, shop):
    actions = [
        make_action(user, day)
        for day, arm in enumerate([CONTROL_USERS, TREATMENT_USERS])
        for user in arm[:2000]
    ]
    covariates = readouts.covariate_balance(spark, shop(actions)).collect()
    assert sorted(row[:2] for row in covariates if row.imbalanced) == [
        ("weekday", "Mon"),
        ("weekday", "Tue"),
    ]


def test_warns_on_sample_ratio_mismatch(spark, shop):
    srm_df = readouts.srm_check(
        spark.newSession(),
        shop(
            [make_action(user, 0) for user in CONTROL_USERS[:60] + TREATMENT_USERS[:40]]
        ),
    )
    assert srm_df.collect() == [(60, 40, 100, 4.0, SRM_WARNING)]


def test_null_and_duplicate_keys_fail_key_checks(spark, tmp_path):
    spark.createDataFrame(
        [("a",), ("a",), ("b",), (None,), (None,)], "id string"
    ).write.parquet(f"{tmp_path}/model")
    results = (
        check_keys(spark, str(tmp_path), {"model": "id"})
        .select("test_name", "failures", "status")
        .collect()
    )
    assert sorted(results) == [("not_null", 2, "fail"), ("unique", 1, "fail")]


def test_catalogue_concentration_matches_hand_computed_values(spark, shop):
    actions = [
        make_action(user, day, item=3) for user in CONTROL_USERS[:4] for day in (0, 1)
    ]
    actions += [make_action(CONTROL_USERS[0], 0, item=item) for item in (1, 2)]
    # The items have 1, 1 and 4 users. For the Gini coefficient, the absolute differences over all ordered pairs sum
    # to 12, and the denominator is 2 * 3 items * 6 users = 36.
    (row,) = rankings.catalogue_concentration(spark, shop(actions)).collect()
    assert row[2:] == pytest.approx((3, 36 / 18, 4 / 6, 12 / 36))


def test_search_trend_boosts_item_above_bestseller_on_holiday(spark, shop):
    sales = [(0, "fashion", 9), (0, "gadget", 4), (2, "gadget", 3)]
    actions = [
        make_action(0, day, "transaction", ITEM_BY_KEYWORD[keyword], txn_id)
        for day, keyword, n_sold in sales
        for txn_id in range(n_sold)
    ]
    fashion_items = [
        item for item, keyword in KEYWORD_BY_ITEM.items() if keyword == "fashion"
    ]
    actions += [
        make_action(0, 0, "transaction", item, txn_id)
        for item in fashion_items
        for txn_id in range(5)
    ]
    trends = [
        ("Even", keyword, 100 * (keyword == "gadget"), parse_utc("2024-01-01"))
        for keyword in KEYWORDS
    ]
    data_dir = shop([*actions, make_action(0, 1)], search_trends=trends)

    # In the high-income province, the gadget's 4 purchases are weighted 2x on the 2nd and 3x on the holiday. The
    # low-income province has no trend scores, so they are imputed from the other province.
    top_items = (
        rankings.context_aware_ranking(spark, data_dir)
        .filter(col("item_rank") == 1)
        .collect()
    )
    assert {
        (row.ranking_date.day, row.province): (row.keyword, row.score)
        for row in top_items
    } == {
        (2, "Even"): ("fashion", 9),
        (3, "Even"): ("gadget", 12),
        (2, "Odd"): ("fashion", 9),
        (3, "Odd"): ("gadget", 10),
    }
    (comparison,) = rankings.ranking_comparison(spark, data_dir).collect()
    assert (comparison.province, comparison.gained_hits, comparison.lost_hits) == (
        "Even",
        3,
        0,
    )
    assert comparison.z_stat == pytest.approx(math.sqrt(3))


def test_holiday_lift_is_reported_only_for_that_holiday(spark, shop):
    actions = [
        make_action(user, day)
        for user in CONTROL_USERS[:10] + TREATMENT_USERS[:10]
        for day in (0, 1, 2, 5)
    ]
    actions += [
        make_action(user, 2, "transaction")
        for user in CONTROL_USERS[:1] + TREATMENT_USERS[:6]
    ]
    rows = breakdowns.holiday_lift(spark, shop(actions)).collect()
    assert {row.holiday_name or row.day_kind: row.lift for row in rows} == {
        "weekday": 0,
        "weekend": 0,
        "Festival": 0.5,
    }


def test_orders_count_once_and_consideration_time_spans_sessions(spark, shop):
    buyer = CONTROL_USERS[0]
    actions = [
        make_action(buyer, 0),
        make_action(buyer, 1, item=2),
        make_action(buyer, 3, item=9),
    ]
    actions += [
        make_action(buyer, 1, "transaction", item, 7, after_ms=MINUTE_MS)
        for item in (1, 2, 3)
    ]
    actions += [make_action(buyer, 3, "transaction", 1, 8, after_ms=3 * MINUTE_MS)]
    data_dir = shop(actions)
    assert journeys.order_report(spark, data_dir).collect() == [
        ("control", False, 2, 1, 2, 0.5, 120)
    ]
    durations = (
        journeys.consideration_time(spark, data_dir).orderBy("mean_hours").collect()
    )
    assert [row.first_purchases for row in durations] == [1, 1, 1]
    assert [row.mean_hours for row in durations] == [
        None,
        pytest.approx(1 / 60),
        pytest.approx(24 + 1 / 60),
    ]


def test_late_arriving_purchases_revise_daily_metrics(spark, shop):
    actions = [make_action(user, 0) for user in CONTROL_USERS[:4]]
    actions += [
        make_action(user, 0, "transaction", delivered_on=date(2024, 2, 5))
        for user in CONTROL_USERS[3:5]
    ]
    (row,) = audits.late_revisions(spark, shop(actions)).collect()
    assert (
        row.first_sessions,
        row.final_sessions,
        row.first_cvr,
        row.cvr_revision,
    ) == (4, 5, 0, 0.4)


def test_traffic_linear_in_trend_score_is_perfectly_correlated(spark, shop):
    mondays = [parse_utc(f"2024-01-{day:02}") for day in (1, 8, 15, 22)]
    responses = [
        (monday, "Even", None, 20 * week, 50, 50, 50, 20 * week)
        for week, monday in enumerate(mondays)
    ]
    actions = [
        make_action(
            2 * user,
            1 + 7 * week,
            item=ITEM_BY_KEYWORD["fashion" if user <= 2 * week else "gadget"],
        )
        for week in range(4)
        for user in range(10)
    ]
    fits_df = audits.trend_signal_fit(spark, shop(actions, trend_replies=responses))
    fashion, gadget = fits_df.dropna().orderBy("keyword").collect()
    assert (
        fashion.correlation,
        fashion.share_per_point,
        gadget.correlation,
    ) == pytest.approx((1, 0.01, -1))


def test_time_to_purchase_variance_is_numerically_stable(spark, shop):
    actions = []
    for user, delay_ms in ((CONTROL_USERS[0], 0), (TREATMENT_USERS[0], 7)):
        actions += [
            make_action(user, 0, after_ms=step * 30 * MINUTE_MS) for step in range(117)
        ]
        actions += [
            make_action(user, 0, "transaction", after_ms=58 * HOUR_MS + delay_ms + step)
            for step in range(3)
        ]
    data_dir = shop(actions)

    facts_report_df = readouts.compare_arms(
        readouts.compute_arm_metrics(models.event_facts(spark, data_dir))
    )
    for report_df in (readouts.significance_report(spark, data_dir), facts_report_df):
        overall = report_df.filter(col("segment") == readouts.OVERALL).first()
        assert (overall.ttp_t_stat, overall.degrees_of_freedom) == (-8.5732, 4)


@pytest.mark.parametrize("buyers", [64, 65, 200])
def test_randomization_is_unbiased_for_any_profile_size(spark, shop, buyers):
    # All users convert except two in control, so the size of the lift depends only on how the buyers are assigned.
    n_control = buyers // 2 - 3
    users = CONTROL_USERS[:n_control] + TREATMENT_USERS[: buyers - n_control]
    actions = [
        make_action(user, day) for user in users + CONTROL_USERS[-2:] for day in (0, 1)
    ]
    actions += [make_action(user, 1, "transaction") for user in users]
    (row,) = robustness.randomization_test(
        spark, shop(actions, province_income=[("All", 1.0, 1.0)]), 40_000
    ).collect()
    exact_p_value = (
        sum(math.comb(buyers, k) for k in range(n_control + 1)) / 2**buyers / 2
    )
    assert row.p_value == pytest.approx(exact_p_value, abs=0.006)


def test_early_stopping_matches_confidence_interval_and_detects_true_lift(spark, shop):
    actions = []
    for arm, users_per_purchase in ((CONTROL_USERS, 20), (TREATMENT_USERS, 9)):
        for i, user in enumerate(arm[:3000]):
            event_type = "view" if i % users_per_purchase else "transaction"
            actions += [
                make_action(user, 0),
                make_action(user, 1 + i // 100, event_type),
            ]
    days = (
        readouts.sequential_test(spark, shop(actions)).orderBy("as_of_date").collect()
    )

    assert all(
        day.may_stop == (day.lower_bound is not None and day.lower_bound > 0)
        for day in days
    )
    assert sorted(day.may_stop for day in days) == [day.may_stop for day in days]
    assert (
        not days[2].may_stop
        and 0 < days[-1].lower_bound < 1 / 9 - 1 / 20 < days[-1].upper_bound
    )


def test_msprt_controls_false_positive_rate_under_daily_peeking(spark):
    # One user in eight always converts and the rest never do, so each user's sessions are perfectly correlated.
    is_treated = xxhash64("split", "user_id") > 0
    sessions_df = (
        spark.range(600)
        .select(
            col("id").alias("user_id"),
            (col("id") % 8 == 0).cast("int").alias("converted"),
        )
        .withColumn(
            "as_of_date", explode(sequence(floor(col("user_id") / 50), lit(15)))
        )
        .withColumn("split", explode(sequence(lit(1), lit(120))))
        .withColumn(
            "experiment_variant", when(is_treated, "treatment").otherwise("control")
        )
    )
    final_rows = (
        readouts.run_msprt(sessions_df, 0.05, 10, by=("split",))
        .filter(col("as_of_date") == 15)
        .collect()
    )
    assert all(row.lower_bound is not None for row in final_rows)
    assert sum(row.may_stop for row in final_rows) <= ALPHA * 120


def test_serves_ranking_by_arm_province_and_date(spark, shop):
    gadget = ITEM_BY_KEYWORD["gadget"]
    dress = ITEM_BY_KEYWORD["fashion"]
    unranked = ITEM_BY_KEYWORD["makanan"]
    control_even, control_odd, treated_even, treated_odd = (
        next(user for user in arm if user % 2 == parity)
        for arm in (CONTROL_USERS, TREATMENT_USERS)
        for parity in (0, 1)
    )
    # Three gadgets and two dresses are sold. The dress scores 2 * 2 in Even and 2 * 1.25 in Odd (2 * 1.75 on the
    # holiday). The two dresses sold on the holiday itself would rank it first everywhere if same-day sales counted.
    scores = {
        ("Even", "fashion"): 100,
        ("Odd", "fashion"): 50,
        ("Even", "gadget"): 0,
        ("Odd", "gadget"): 0,
    }
    actions = [
        *[
            make_action(control_odd, 0, "transaction", item, txn_id)
            for txn_id, item in enumerate([gadget] * 3 + [dress] * 2)
        ],
        make_action(treated_even, 1, "view", gadget),
        make_action(treated_even, 1, "view", gadget, delivered_on=date(2024, 1, 15)),
        make_action(treated_even, 1, "view", gadget, after_ms=1),
        make_action(treated_even, 1, "View", gadget),
        make_action(treated_even, 1, "view", unranked),
        make_action(treated_even, 1, "addtocart", dress),
        make_action(control_even, 1, "view", dress),
        make_action(treated_odd, 1, "search", dress),
        make_action(treated_odd, 2, "transaction", dress, 10),
        make_action(treated_odd, 2, "transaction", dress, 11),
        make_action(control_odd, 2, "addtocart", unranked),
    ]
    data_dir = shop(
        actions,
        search_trends=[
            (*key, score, parse_utc("2023-12-01")) for key, score in scores.items()
        ],
    )

    assert sorted(rankings.serve_rankings(spark, data_dir).collect()) == sorted(
        [
            (control_odd, date(2024, 1, 1), "control", "Odd", [], False, 0, 0, 0),
            (
                treated_even,
                date(2024, 1, 2),
                "treatment",
                "Even",
                [dress, gadget],
                True,
                2,
                1,
                0,
            ),
            (
                control_even,
                date(2024, 1, 2),
                "control",
                "Even",
                [gadget, dress],
                True,
                1,
                0,
                0,
            ),
            (
                treated_odd,
                date(2024, 1, 2),
                "treatment",
                "Odd",
                [gadget, dress],
                False,
                0,
                0,
                0,
            ),
            (
                treated_odd,
                date(2024, 1, 3),
                "treatment",
                "Odd",
                [dress, gadget],
                True,
                0,
                0,
                2,
            ),
            (
                control_odd,
                date(2024, 1, 3),
                "control",
                "Odd",
                [gadget, dress],
                True,
                0,
                0,
                0,
            ),
        ]
    )
