"""Test that incremental loads limit the data they process and match a full rebuild."""

from datetime import date, timedelta

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from liftgauge.definitions import get_sql_definition
from liftgauge.operators import key_filters
from liftgauge.operators.events import EVENT_COLUMNS
from liftgauge.plans import warehouse
from tests.samples import to_epoch_ms, build_worked_example_tables
from tests.support import assert_same_rows, run_sql, write_tables

MONDAY = date(2015, 8, 24)


def make_history_df(spark, n_rows: int):
    """Return rows spread over ten days, with a null order_id in every seventh row."""
    order_id = when(col("id") % 7 > 0, col("id")).alias("order_id")
    return spark.range(n_rows, numPartitions=3).select(
        "id", order_id, (col("id") % 10).alias("day")
    )


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark):
    history_df = make_history_df(spark, 100_000)
    keys_df = history_df.filter(col("id") % 50 == 0).select("id", "order_id")
    key_filter = key_filters.build_key_filter(keys_df)
    matched_ids = (
        key_filter.passing(history_df.withColumn("id", col("id").cast("int")))
        .toArrow()["id"]
        .to_pylist()
    )
    assert (
        set(range(0, 100_000, 50)) <= set(matched_ids) and len(matched_ids) < 2000 + 300
    )
    assert key_filter.failing(history_df).count() == 100_000 - len(matched_ids)
    assert key_filters.build_key_filter(keys_df.limit(0)).passing(history_df).isEmpty()


def test_holiday_changes_and_late_rows_rewrite_only_affected_partitions(
    spark, tmp_path, monkeypatch, stop_before_writing
):
    # User 3's session starts on Thursday the 13th and crosses midnight into Friday.
    overnight_actions = [
        (to_epoch_ms(ts), 3, "view", 100, None, MONDAY)
        for ts in ("2015-08-13 23:50", "2015-08-14 00:10")
    ]
    actions = [*build_worked_example_tables()["shop_actions"], *overnight_actions]
    store = tmp_path / "store"
    data_dir = write_tables(tmp_path / "input")
    spark.read.parquet(f"{data_dir}/category_tree.parquet").write.parquet(
        f"{store}/categories"
    )
    build_inputs = []
    original_build = warehouse.build_events
    monkeypatch.setattr(
        warehouse,
        "build_events",
        lambda df, *args: build_inputs.append(df) or original_build(df, *args),
    )

    def load_and_verify(batch: list[tuple], *holidays: str) -> list[str]:
        calendar = [
            (f"2015-08-{day}", "Fest", "Festival", "XQ", True, 2015) for day in holidays
        ]
        input_dir = write_tables(
            tmp_path / f"run_{len(build_inputs)}",
            shop_actions=batch,
            holiday_calendar=calendar,
        )
        files_before = set(store.glob("events/*/*.parquet"))
        tables = [
            spark.read.parquet(f"{input_dir}/{name}.parquet")
            for name in ("shop_actions", "holiday_calendar")
        ]
        warehouse.load_deliveries(tables[0], str(store), tables[1])

        all_actions = pa.concat_tables(
            [
                run_sql(str(run_dir), "from shop_actions")
                for run_dir in tmp_path.glob("run_*")
            ]
        )
        expected = run_sql(
            input_dir, get_sql_definition("load_events"), shop_actions=all_actions
        )
        assert_same_rows(
            spark.read.parquet(f"{store}/events").select(EVENT_COLUMNS), expected
        )
        return sorted(
            {
                path.parent.name[-2:]
                for path in set(store.glob("events/*/*.parquet")) - files_before
            }
        )

    assert load_and_verify(actions, "17") == ["13", "14", "15", "17"]
    # The 15th is a Saturday and the 19th has no events, so neither is rewritten.
    assert load_and_verify([], "13", "15", "17", "19") == ["13", "14"]

    # A late-arriving row shifts a session start, but only that user's events on that date are rebuilt.
    late_action = (
        to_epoch_ms("2015-08-14 09:45"),
        6,
        "view",
        7,
        None,
        MONDAY + timedelta(7),
    )
    assert load_and_verify([late_action], "13", "17") == ["14"]
    assert sorted(row.user_id for row in build_inputs[-1].collect()) == [6] * 4

    # If a run fails after a holiday calendar change, rerunning with the old calendar leaves no stale flags.
    stop_before_writing("merges/batch_id=3")
    with pytest.raises(RuntimeError, match="stopped for the test"):
        load_and_verify([], "13")
    assert load_and_verify([], "13", "17") == ["17"]
