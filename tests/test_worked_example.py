"""Test experiment readouts against hand-calculated results for a small clickstream."""

import hashlib

import pytest
from pyspark.sql.functions import col

from liftgauge.functions.clickstream import category_keyword, is_treatment, md5_mod
from liftgauge.operators.effects import apply_known_effect
from liftgauge.operators.events import assign_categories, earliest_actions, load_events
from liftgauge.operators.models import event_facts
from liftgauge.operators.readouts import (
    CONTEXT_DAYS,
    OTHER_DAYS,
    OVERALL,
    compare_arms,
    guardrail_report,
    compute_arm_metrics,
    significance_report,
    srm_check,
)
from tests.samples import build_worked_example_tables


def test_significance_report(spark, worked_dir):
    significance_report(spark, worked_dir)
    report = {row.segment: row for row in spark.table("significance_report").collect()}

    assert report[OVERALL][1:11] == (
        2,
        2,
        4,
        3,
        50.0,
        66.67,
        16.67,
        33.33,
        0.441,
        0.658965,
    )
    assert report[OVERALL][11:] == (2, 3, 450.0, 120.0, 330.0, 2.1436, 1.1, 0.031981)
    assert report[CONTEXT_DAYS][1:11] == (
        2,
        1,
        2,
        1,
        50.0,
        100.0,
        50.0,
        100.0,
        0.866,
        0.386386,
    )
    assert report[CONTEXT_DAYS][11:] == (1, 2, 300.0, 150.0, 150.0, None, None, None)
    assert report[OTHER_DAYS][1:11] == (2, 1, 2, 2, 50.0, 50.0, 0.0, 0.0, 0.0, 1.0)
    assert report[OTHER_DAYS][11:] == (1, 1, 600.0, 60.0, 540.0, None, None, None)


def test_custom_segments_require_both_arms(spark, worked_dir):
    segments = {"item 101": col("item_id") == 101, "holiday": col("is_holiday") == 1}
    report = compare_arms(
        compute_arm_metrics(event_facts(spark, worked_dir), segments)
    ).collect()
    assert [row[:7] for row in report] == [("item 101", 2, 2, 2, 2, 50.0, 100.0)]


def test_guardrails(spark, worked_dir):
    assert sorted(guardrail_report(spark, worked_dir).collect()) == [
        ("control", "new_user", 2, 1.0, 100.0, None),
        ("control", "returning_user", 4, 1.0, 50.0, 50.0),
        ("treatment", "new_user", 2, 1.0, 100.0, None),
        ("treatment", "returning_user", 3, 0.67, 33.33, 0.0),
    ]


def test_sample_ratio(spark, worked_dir, empty_dir):
    assert srm_check(spark, worked_dir).collect() == [
        (2, 2, 4, 0.0, "PASS: Randomization healthy")
    ]
    assert srm_check(spark, empty_dir).collect() == [
        (0, 0, None, 0.0, "PASS: Randomization healthy")
    ]


@pytest.mark.parametrize("row_limit", [3, 4, 7])
def test_row_limit_handles_duplicates_at_cutoff(spark, worked_dir, row_limit):
    sorted_actions = sorted(
        build_worked_example_tables()["shop_actions"], key=lambda action: action[:2]
    )
    assert (
        earliest_actions(spark, worked_dir, row_limit).collect()
        == sorted_actions[:row_limit]
    )


def test_arm_assignment_for_first_user_ids(spark):
    assert [
        row.id for row in spark.range(14).filter(~is_treatment("id")).collect()
    ] == [6, 9, 11]


def test_items_fall_back_to_default_categories(spark, empty_dir):
    items_df = (
        spark.range(100, 105).toDF("item_id").filter(col("item_id").isin(100, 101, 104))
    )
    categorized_df = assign_categories(
        items_df, spark.read.parquet(f"{empty_dir}/category_tree.parquet")
    )
    assert sorted(
        categorized_df.withColumn("keyword", category_keyword()).collect()
    ) == [
        (100, 93, "makanan"),
        (101, 17, "kosmetik"),
        (104, 7, "kosmetik"),
    ]


@pytest.mark.parametrize(
    "modulus", [1, 99, 100, 1_000_000, 2**31 - 19, 2_000_000_011, 2**31]
)
def test_md5_mod_uses_all_128_bits(spark, modulus):
    remainders_df = spark.range(-500, 500).select(
        "id", md5_mod(col("id").cast("string"), modulus)
    )
    for value, remainder in remainders_df.collect():
        assert (
            remainder
            == int.from_bytes(hashlib.md5(str(value).encode()).digest(), "big")
            % modulus
        )
