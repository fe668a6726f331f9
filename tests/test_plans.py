"""Test the warehouse jobs: their output and their recovery when rerun after a failure."""

from datetime import date
from pathlib import Path

import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import col

from liftgauge.__main__ import main
from liftgauge.functions.clickstream import DAY_MS, event_id
from liftgauge.operators.sessions import deduplicate_events
from liftgauge.plans.warehouse import (
    ingest,
    publish_models,
    publish_stores,
    readout_changes,
    refresh_from_export,
    weekly_refresh,
)
from tests.samples import to_epoch_ms, build_worked_example_tables

LATEST_DATE = date(2024, 3, 11)
NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}
CSV_HEADER = "timestamp,visitorid,event,itemid,transactionid"


def test_cli_ingests_builds_and_tests_models_end_to_end(
    spark, worked_dir, tmp_path, capsys
):
    export = tmp_path / "export"
    store = str(tmp_path / "store")
    (export / "clickstream").mkdir(parents=True)
    actions = build_worked_example_tables()["shop_actions"]
    lines = [
        f"{user},{ts},{item},{event_type},{order or ''}"
        for ts, user, event_type, item, order, _ in actions
    ]
    header = "visitorid,timestamp,itemid,event,transactionid"
    # The last line is deliberately truncated.
    (export / "clickstream/week1.csv").write_text(
        "\n".join([header, *lines[:11], "6,14394"])
    )
    (export / "category_tree.csv").write_text("parentid,categoryid\n,1\n1.0,2\n")
    (export / "province_income.csv").write_text(
        "income_index,province,population_weight\n0.5,Province A,\n"
    )

    assert main(["plan", store]) == 0
    assert "1,605 users per arm" in capsys.readouterr().out

    main(["ingest", str(export), store, "--feeds-dir", worked_dir])
    (export / "clickstream/week2.csv").write_text("\n".join([header, *lines[8:]]))
    main(["ingest", str(export), store, "--feeds-dir", worked_dir])
    batch_counts = (
        spark.read.parquet(f"{store}/events").groupBy("inserted_at").count().collect()
    )
    assert [row_count for _, row_count in sorted(batch_counts)] == [10, 9]
    assert [
        row[1:4] for row in spark.read.parquet(f"{store}/quarantine").collect()
    ] == [(13, "6,14394", "field_count")]
    assert sorted(spark.read.parquet(f"{store}/categories").collect()) == [
        (1, None),
        (2, 1),
    ]
    assert spark.read.parquet(f"{store}/provinces").collect() == [
        ("Province A", 0.5, None)
    ]

    main(["plan", store])
    assert "36.36% (measured on 11 sessions)" in capsys.readouterr().out

    assert main(["build", store]) == 0
    assert (
        spark.table("significance_report")
        .filter(col("segment") == "Overall")
        .first()
        .cvr_z_stat
        == 0.441
    )
    assert main(["test", store]) == 0

    main(["plant", store, f"{tmp_path}/planted"])
    spark.read.parquet(f"{tmp_path}/planted").limit(1).write.mode("append").parquet(
        f"{tmp_path}/planted"
    )
    main(["build", store, "--events", f"{tmp_path}/planted"])
    assert main(["test", store]) == 1
    assert "fail: unique on event_facts.event_id" in capsys.readouterr().out


def test_run_command_writes_job_output(spark, worked_dir, tmp_path):
    assert (
        main(
            [
                "run",
                "operators.sessions.session_metrics",
                worked_dir,
                f"{tmp_path}/sessions",
            ]
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/sessions").count() == 11


def test_missing_files_yield_empty_events_and_fallback_dimensions(
    spark, empty_dir, tmp_path
):
    row_counts = {
        row.table_name: row.row_count
        for row in ingest(spark, empty_dir, str(tmp_path)).collect()
    }
    assert row_counts == {
        "events": 0,
        "categories": 99,
        "provinces": 4,
        "holidays": 0,
        "trends": 0,
    }


def test_build_reports_missing_table_or_columns(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="raw table events is missing"):
        publish_models(spark, str(tmp_path))
    spark.range(1).toDF("user_id").write.parquet(f"{tmp_path}/events")
    with pytest.raises(
        ValueError, match="lacks the columns event_id, session_id, timestamp_ms"
    ):
        publish_models(spark, str(tmp_path))


def test_incremental_ingest_reads_only_new_files_and_affected_partitions(
    spark, worked_dir, tmp_path, stop_before_writing
):
    def write_csv(name: str, *rows: tuple[str, str]) -> Path:
        path = tmp_path / "export/clickstream" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        # The last line is deliberately malformed.
        path.write_text(
            "\n".join(
                [
                    CSV_HEADER,
                    *(f"{to_epoch_ms(f'2024-01-{ts}')},{rest}" for ts, rest in rows),
                    name,
                ]
            )
        )
        return path

    export = f"{tmp_path}/export"
    store = f"{tmp_path}/store"
    session_rows = [
        ("10 23:20", "1,view,5,"),
        ("11 00:15", "1,transaction,5,7"),
        ("11 00:20", "1,view,6,"),
    ]
    old_file = write_csv(
        "a.csv", ("03 12:00", "1,view,5,"), ("06 12:00", "2,view,5,"), *session_rows
    )
    ingest(spark, export, store, worked_dir)

    # Deliberately corrupt the files that the next batch should not need to read.
    skipped_partition = f"day_no={to_epoch_ms('2024-01-06') // DAY_MS}"
    skipped_files = [
        *Path(store).glob(f"*/*/{skipped_partition}/*.parquet"),
        *Path(store).glob("events/*01-06/*.parquet"),
    ]
    original_contents = {path: path.read_bytes() for path in [old_file, *skipped_files]}
    for path in original_contents:
        path.write_bytes(b"spoilt\n" * 9)
    write_csv("b.csv", ("10 23:50", "1,addtocart,5,"), ("03 12:00", "1,view,5,"))
    stop_before_writing("merges/batch_id=1")
    with pytest.raises(RuntimeError, match="stopped for the test"):
        ingest(spark, export, store, worked_dir)
    ingest(spark, export, store, worked_dir)
    assert len(skipped_files) == 3 and all(
        path.read_bytes().startswith(b"spoilt") for path in skipped_files
    )
    for path, content in original_contents.items():
        path.write_bytes(content)

    sessions = (
        spark.read.parquet(f"{store}/events")
        .filter(col("event_date") >= "2024-01-10")
        .groupBy("session_id")
    )
    assert sessions.count().collect() == [(f"1_{to_epoch_ms('2024-01-10 23:20')}", 4)]

    # The weekly refresh reuses the same store, loading either a CSV export with a retried payment or Parquet.
    write_csv("c.csv", ("11 00:15", "1,transaction,5,8"))
    main(["refresh", export, store, "--feeds-dir", worked_dir, "--name", "mixed"])
    assert spark.table("mixed_marts.event_facts").count() == 7
    main(["refresh", worked_dir, store, "--name", "mixed"])
    assert spark.newSession().table("mixed_raw.events").count() == 7 + 19
    ingest(spark, f"{tmp_path}/nothing", store, worked_dir)
    quarantine = spark.read.parquet(f"{store}/quarantine").collect()
    assert sorted(row.line_text for row in quarantine) == ["a.csv", "b.csv", "c.csv"]


def test_refresh_handles_out_of_range_timestamp(spark, worked_dir, tmp_path):
    # The second record's timestamp is deliberately out of range.
    (tmp_path / "clickstream").mkdir()
    (tmp_path / "clickstream/a.csv").write_text(
        f"{CSV_HEADER}\n5,1,view,1,\n{2**63 - 1},1,view,1,"
    )
    refresh_from_export(
        spark, str(tmp_path), f"{tmp_path}/store", worked_dir, "garbled"
    )
    assert {
        row.event_date for row in spark.table("garbled_marts.event_facts").collect()
    } == {date(1970, 1, 1), None}
