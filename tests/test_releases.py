"""Test atomic table publishing and the pre-aggregated tables that let views avoid a full scan."""

from datetime import date

import pytest
from pyspark.sql.functions import col, md5, raise_error, when
from liftgauge.operators.models import build_facts_by_day
from liftgauge.operators.readouts import (
    compute_srm,
    compute_srm_from_bitmaps,
    build_user_bitmaps,
)
from liftgauge.plans import warehouse
from tests.support import assert_same_rows


def failing(df):
    """Return the DataFrame with an extra partition whose task fails during the write."""
    error_df = df.sparkSession.range(1, numPartitions=1).select(
        raise_error("stopped for the test").cast("string")
    )
    return df.unionByName(error_df.toDF(df.columns[0]), allowMissingColumns=True)


def test_release_is_atomic_for_dashboard_readers(
    spark, worked_dir, tmp_path, monkeypatch, capsys
):
    actions_df = spark.read.parquet(f"{worked_dir}/shop_actions.parquet")
    store = str(tmp_path)
    context = warehouse.read_context(spark, worked_dir)
    dashboard_session = spark.newSession()

    def get_session_counts() -> tuple[int, int]:
        facts_view = "board_serving.event_facts"
        guardrails_view = "board_serving.guardrail_report"
        query = f"select count(distinct session_id), (select sum(total_sessions) from {guardrails_view}) from {facts_view}"
        return tuple(dashboard_session.sql(query).first())

    warehouse.rebuild_marts(
        actions_df.filter(col("visitorid") == 6), worked_dir, store, "board"
    )
    snapshot_df = dashboard_session.table("board_serving.event_facts")
    assert (get_session_counts(), snapshot_df.count()) == ((3, 3), 6)

    facts_df = build_facts_by_day(actions_df, **context)
    with pytest.raises(Exception, match="stopped for the test"):
        warehouse.stage_release(failing(facts_df), store, "board")
    release = warehouse.stage_release(facts_df, store, "board")
    assert get_session_counts() == (3, 3)
    assert release.tables["event_facts"].null_counts == {"event_id": 0}

    # This run fails after swapping the views but before swapping the tables. The next run completes the swap first.
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(warehouse, "point_table", lambda *_: 1 / 0)
        warehouse.publish_release(release, "board")
    assert (get_session_counts(), snapshot_df.count()) == ((11, 11), 6)
    with pytest.raises(Exception, match="stopped for the test"):
        warehouse.stage_release(failing(facts_df), store, "board")
    assert spark.newSession().table("board_marts.event_facts").count() == 19

    single_day_df = dashboard_session.table("board_serving.event_facts").filter(
        col("event_date") == date(2015, 8, 14)
    )
    single_day_df.select("user_id").explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("FileScan") == 1
        and "PartitionFilters: [isnotnull(event_date" in plan
    )
    assert "ReadSchema: struct<user_id:bigint>" in plan


def test_bitmaps_give_exact_distinct_user_counts_for_any_date_range(spark):
    user_ids = [0, 1, 63, 64, -1, -64, -65, 2**63 - 1, -(2**63), *range(1000, 1200)]
    visits = [
        (user_id, date(2024, 1, day))
        for i, user_id in enumerate(user_ids)
        for day in range(1, 2 + i % 4)
    ]
    facts_df = spark.createDataFrame(
        visits * 2, "user_id long, event_date date"
    ).withColumn(
        "experiment_variant",
        when(md5(col("user_id").cast("string")) >= "8", "treatment").otherwise(
            "control"
        ),
    )
    for start_day in (1, 3, 9):
        date_filter = col("event_date") >= date(2024, 1, start_day)
        bitmap_srm_df = compute_srm_from_bitmaps(
            build_user_bitmaps(facts_df).filter(date_filter)
        )
        assert_same_rows(bitmap_srm_df, compute_srm(facts_df.filter(date_filter)))
