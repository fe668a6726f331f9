"""Test streaming jobs with restarts, different micro-batch boundaries, late data and clock skew."""

from datetime import date

import pytest
from pyspark.sql.streaming import DataStreamWriter

from liftgauge.definitions import get_sql_definition
from liftgauge.streaming import monitors
from tests.samples import to_epoch_ms
from tests.support import assert_same_rows, run_sql, write_tables


@pytest.fixture
def stop_after_second_batch(monkeypatch):
    """Make a stream fail once, after its second micro-batch is fully written but before it is committed."""
    original_foreach_batch = DataStreamWriter.foreachBatch
    fail_batch_ids = [1]

    def foreach_batch_with_failure(writer, process_batch):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            if batch_id in fail_batch_ids:
                fail_batch_ids.clear()
                raise RuntimeError("stopped for the test")

        return original_foreach_batch(writer, process_then_fail)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", foreach_batch_with_failure)


def test_clock_skew_does_not_close_hourly_windows_early(spark, tmp_path):
    actions = [
        (to_epoch_ms("2031-01-01 00:00:00"), 1, "view", 5, None, date(2024, 1, 8)),
        (to_epoch_ms("2024-01-14 23:59:59"), 1, "view", 5, None, date(2024, 1, 14)),
        (to_epoch_ms("2024-01-01 00:00:00"), 1, "view", 5, None, date(2024, 1, 15)),
        (to_epoch_ms("2023-12-31 23:59:59"), 1, "view", 5, None, date(2024, 1, 15)),
        (to_epoch_ms("2031-01-01 00:00:00"), 1, "view", 5, None, date(2024, 1, 15)),
    ]
    data_dir = write_tables(tmp_path / "input", shop_actions=actions)
    hourly_counts = monitors.stream_context_traffic(
        spark, data_dir, f"{tmp_path}/store"
    ).collect()
    assert [row.event_count for row in hourly_counts] == [1, 1, 1]
    assert spark.read.parquet(f"{tmp_path}/store/late_rows").collect() == [actions[3]]


def test_traffic_before_unix_epoch_is_counted(spark, tmp_path):
    actions = [
        (to_epoch_ms("1969-12-20 10:00:00"), 1, "view", 5, None, date(1969, 12, 22)),
        (to_epoch_ms("1969-12-28 10:00:00"), 1, "view", 5, None, date(1969, 12, 29)),
        (0, 1, "view", 5, None, date(1970, 1, 5)),
    ]
    data_dir = write_tables(tmp_path, shop_actions=actions)
    expected = run_sql(data_dir, get_sql_definition("stream_context_traffic"))
    assert expected.num_rows == 3
    assert_same_rows(monitors.stream_context_traffic(spark, data_dir), expected)
