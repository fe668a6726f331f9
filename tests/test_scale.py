"""Test cluster scalability: query plans, fallbacks, and handling of data skew caused by bot traffic."""

import random
import re
from datetime import date
from types import SimpleNamespace

import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from liftgauge.definitions import get_sql_definition
from liftgauge.operators import events, journeys, models, rankings, readouts, sessions
from liftgauge.workspace import new_output_path, new_run_folder
from tests.support import assert_same_rows, run_sql, write_tables


@pytest.mark.parametrize(
    "job",
    [
        readouts.arm_statistics,
        models.context_signals,
        models.point_in_time_trends,
        journeys.cart_recovery,
        journeys.conversion_funnel,
        rankings.context_aware_ranking,
    ],
)
def test_plans_avoid_cross_joins_and_python_udfs(
    cluster_like, awkward_dir, capsys, job
):
    job(cluster_like, awkward_dir).explain()
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python|Pandas", capsys.readouterr().out
    )


def test_skewed_session_is_distributed_across_all_partitions(cluster_like):
    clicks_df = cluster_like.range(60_000).select(
        (col("id") - col("id")).alias("user_id"),
        (col("id") * 20_000).alias("timestamp_ms"),
        lit("view").alias("event_type"),
        lit(5).alias("item_id"),
    )
    partition_counts = (
        sessions.sessionize(clicks_df)
        .groupBy(spark_partition_id(), "session_id", "items_viewed")
        .count()
        .collect()
    )
    assert [(row.session_id, row.items_viewed) for row in partition_counts] == [
        ("0_0", 60_000)
    ] * 8
    assert max(row["count"] for row in partition_counts) < 12_000


def test_smaller_burst_chunks_do_not_change_results(spark, awkward_dir, monkeypatch):
    actions_df = spark.read.parquet(f"{awkward_dir}/shop_actions.parquet")
    categories_df = spark.read.parquet(f"{awkward_dir}/category_tree.parquet")
    transitions_df = journeys.count_journey_transitions(actions_df, categories_df)
    chunks_df = sessions.split_user_timelines(actions_df).select("stretch").distinct()

    monkeypatch.setattr(sessions, "BURST_ROWS", 2)
    assert (
        sessions.split_user_timelines(actions_df).select("stretch").distinct().count()
        > chunks_df.count()
    )
    assert_same_rows(
        journeys.count_journey_transitions(actions_df, categories_df), transitions_df
    )
    assert_same_rows(
        sessions.user_timelines(spark, awkward_dir),
        run_sql(awkward_dir, get_sql_definition("user_timelines")),
    )


@pytest.mark.parametrize("burst_ms", [5000, 1])
def test_burst_is_split_by_row_count_not_time_span(cluster_like, tmp_path, burst_ms):
    actions = [
        (i % burst_ms, 1, "view", i, None, date(1970, 1, 5)) for i in range(24_000)
    ]
    data_dir = write_tables(
        tmp_path,
        shop_actions=[*actions, (1_799_999, 1, "view", 5, None, date(1970, 1, 5))],
    )
    actions = cluster_like.read.parquet(f"{data_dir}/shop_actions.parquet")

    chunk_sizes_df = sessions.split_user_timelines(actions).groupBy("stretch").count()
    assert chunk_sizes_df.agg(F.max("count")).first()[0] < 5000
    assert_same_rows(
        sessions.user_timelines(cluster_like, data_dir),
        run_sql(data_dir, get_sql_definition("user_timelines")),
    )
    transitions_sql = """
        select visitorid as user_id, itemid as item_id,
            lead(itemid) over (order by timestamp_ms, itemid) as next_item_id
        from shop_actions qualify next_item_id <> item_id
    """
    assert_same_rows(
        rankings.build_item_transitions(actions), run_sql(data_dir, transitions_sql)
    )


def test_facts_deduplicate_with_one_scan_and_one_shuffle(
    cluster_like, awkward_dir, capsys
):
    table_names = [
        "shop_actions",
        "category_tree",
        "province_income",
        "holiday_calendar",
        "search_trends",
    ]
    actions_df, categories_df, *context_dfs = (
        cluster_like.read.parquet(f"{awkward_dir}/{name}.parquet")
        for name in table_names
    )
    categorized_df = events.assign_categories(
        sessions.sessionize(sessions.deduplicate_events(actions_df)), categories_df
    )
    facts_df = models.build_facts(categorized_df, *context_dfs)
    facts_df.collect()
    facts_df.explain()

    final_plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    assert len(re.findall(r"FileScan parquet \[timestamp_ms", final_plan)) == 1
    assert (
        len(re.findall(r"- Exchange hashpartitioning\([^)]*transaction_id", final_plan))
        == 1
    )
    assert re.search(r"ReusedExchange \[[^]]*transaction_id", final_plan)


def test_prepare_events_shuffles_events_once(cluster_like, awkward_dir, capsys):
    table_names = ["shop_actions", "category_tree", "holiday_calendar"]
    events_df = events.prepare_events(
        *(
            cluster_like.read.parquet(f"{awkward_dir}/{name}.parquet")
            for name in table_names
        )
    )
    events_df.collect()
    events_df.explain()

    # The actions scan is the first leaf of the plan, so every operator printed before it is downstream of it.
    final_plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    downstream_plan, _ = final_plan.split("FileScan parquet [timestamp_ms")
    assert "FileScan" not in downstream_plan
    assert downstream_plan.count("Exchange") == 1


def test_burst_is_distributed_across_batches_within_a_day(
    cluster_like, tmp_path, monkeypatch
):
    monkeypatch.setattr(sessions, "BATCH_ROWS", 500)
    items = [*range(12_000), *[7] * 12_000]
    actions = [(1_900_000, 1, "view", item, None, date(1970, 1, 5)) for item in items]
    data_dir = write_tables(
        tmp_path,
        shop_actions=[*actions, (200_000, 1, "view", 5, None, date(1970, 1, 5))],
    )

    batched_df = sessions.batch_events_by_day(
        cluster_like.read.parquet(f"{data_dir}/shop_actions.parquet")
    )
    partition_counts = (
        batched_df.groupBy(spark_partition_id(), "session_id").count().collect()
    )
    assert {row.session_id for row in partition_counts} == {"1_200000"}
    assert sum(row["count"] for row in partition_counts) == 12_001
    assert max(row["count"] for row in partition_counts) < 4000


@pytest.mark.parametrize("job", [events.load_events])
def test_empty_scratch_tables_can_be_read_back(cluster_like, empty_dir, job):
    assert_same_rows(
        job(cluster_like, empty_dir),
        run_sql(empty_dir, get_sql_definition(job.__name__)),
    )


def test_events_and_facts_are_partitioned_by_date(spark, worked_dir, tmp_path):
    events.load_events(spark, worked_dir, str(tmp_path))
    models.event_facts(spark, worked_dir, str(tmp_path))
    for table in ("events", "event_facts/slot_1/rows"):
        assert len(list(tmp_path.glob(f"{table}/event_date=2015-08-14/*.parquet"))) == 1


def test_large_order_avoids_pair_explosion(spark, tmp_path):
    orders = {1: range(30_000), 2: [20_000, 25_000], 3: [20_000, 25_000, 40_000]}
    actions = [
        (0, 1, "transaction", item, order, date(1970, 1, 5))
        for order in orders
        for item in orders[order]
    ]
    result = rankings.bought_together(
        spark, write_tables(tmp_path, shop_actions=actions)
    ).toArrow()
    assert len(result) == 30_000 * 10 + 2
    top_partners = (
        result.filter(pc.field("item_id") == 25_000).sort_by("partner_rank").to_pydict()
    )
    assert (top_partners["partner_id"], top_partners["pair_orders"]) == (
        [20_000, *range(9)],
        [3, *[1] * 9],
    )


@pytest.mark.parametrize("n_orders", [2, 3])
def test_retried_large_order_avoids_pair_explosion(spark, tmp_path, n_orders):
    order_lines = [(item, order) for order in range(n_orders) for item in range(30_000)]
    actions = [
        (0, 1, "transaction", item, order, date(1970, 1, 5))
        for item, order in order_lines
    ]
    result = rankings.bought_together(
        spark, write_tables(tmp_path, shop_actions=actions)
    ).toArrow()
    assert len(result) == 30_000 * 10 and set(result["pair_orders"].to_pylist()) == {
        n_orders
    }
    top_partners = result.filter(pc.field("item_id") == 3).sort_by("partner_rank")
    assert top_partners["partner_id"].to_pylist() == [0, 1, 2, *range(4, 11)]


def test_overlapping_orders_match_brute_force_pair_counts(spark, tmp_path):
    rng = random.Random(0)
    orders = [
        range(rng.randrange(60), 60 + rng.randrange(60), rng.choice([1, 2]))
        for _ in range(5)
    ]
    orders += [rng.sample(range(130), rng.randrange(1, 4)) for _ in range(25)]
    order_lines = [
        (item, order_id) for order_id, order in enumerate(orders) for item in order
    ]
    actions = [
        (0, 1, "transaction", item, order_id, date(1970, 1, 5))
        for item, order_id in order_lines
    ]
    data_dir = write_tables(tmp_path, shop_actions=actions)
    assert_same_rows(
        rankings.bought_together(spark, data_dir),
        run_sql(data_dir, get_sql_definition("bought_together")),
    )


def test_cluster_requires_shared_storage():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_run_folder(
            SimpleNamespace(
                conf={"spark.sql.warehouse.dir": "file:/own"}, sparkContext=context
            ),
            "job",
        )

    with pytest.raises(ValueError, match="Give the job a destination"):
        new_output_path(
            SimpleNamespace(
                conf={"spark.sql.warehouse.dir": "file:/own"}, sparkContext=context
            ),
            "job",
        )

    # The HDFS URIs are placeholders for this test.
    warehouse_session = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "hdfs:///tables"}, sparkContext=context
    )
    assert new_run_folder(warehouse_session, "job").startswith(
        "hdfs:///tables/_scratch/job-"
    )
    checkpoint_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert new_run_folder(checkpoint_session, "job").startswith("hdfs:///shared/job-")
