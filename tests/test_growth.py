"""Test that jobs bound disk use and task memory as data grows, by limiting shuffles and scaling the task count."""

import random
import re
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit, spark_partition_id

from liftgauge import workspace
from liftgauge.definitions import get_sql_definition
from liftgauge.operators import dashboards, effects, models, rankings, sessions
from tests.support import (
    assert_same_rows,
    run_sql,
    get_shuffle_row_counts,
    write_tables,
)

DAY_MS = 86_400_000
EARLIER = date(1970, 3, 2)
LATEST = date(1970, 3, 9)
PROVINCES = [("Province A", 1.0, 1.0)]

# Synthetic data: 50 users view an item on each of 40 days.
VISITS = [
    (day * DAY_MS + user, user, "view", day, None, EARLIER)
    for day in range(1, 41)
    for user in range(50)
]


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(workspace, "TASK_ROWS", 100)


@pytest.fixture
def shuffles_of(monkeypatch):
    """Return a function that records shuffle row counts for Parquet writes to paths with a given suffix."""

    def spy_on_writes(path_suffix):
        original_write = DataFrameWriter.parquet
        row_counts = []

        def measure_and_write(writer, path):
            if path.endswith(path_suffix):
                row_counts.extend(get_shuffle_row_counts(writer._df))
            original_write(writer, path)

        monkeypatch.setattr(DataFrameWriter, "parquet", measure_and_write)
        return row_counts

    return spy_on_writes


def test_recommender_ranks_all_candidates_without_shuffling_them_all(
    cluster_like, tmp_path, small_tasks
):
    # Synthetic data: 20 users each view 30 of 60 items, ten per day.
    rng = random.Random(0)
    views = [
        (user, *step)
        for user in range(20)
        for step in enumerate(rng.sample(range(60), 30))
    ]
    actions = [
        (step // 10 * DAY_MS + step, user, "view", item, None, EARLIER)
        for user, step, item in views
    ]
    data_dir = write_tables(tmp_path / "in", shop_actions=actions)
    recommendations_df = rankings.item_recommender(
        cluster_like, data_dir, str(tmp_path), held_out_days=0
    )

    assert max(get_shuffle_row_counts(recommendations_df)) <= len(actions)
    reference_sql = f"""
        with own as (from '{tmp_path}/affinities/*.parquet'), reasons as (
            select user_id, item_id, score from own
            union all
            select user_id, next_item_id, score * share from own join '{tmp_path}/links/*.parquet' using (item_id)
            union all
            from (select distinct user_id from own), (select item_id, round(sum(score) / 20, 9) from own group by 1)
        )
        select user_id, (row_number() over (partition by user_id order by best desc, item_id))::int as item_rank,
            item_id, best as score
        from (select user_id, item_id, max(score) as best from reasons group by all) qualify item_rank <= 10
    """
    assert_same_rows(recommendations_df, run_sql(data_dir, reference_sql))


def test_hit_rates_shuffle_only_held_out_items(cluster_like, tmp_path):
    held_out = [
        (90 * DAY_MS, user, "view", item, None, LATEST)
        for user, item in [(0, 40), (1, 99), (77, 40)]
    ]
    hit_rates_df = rankings.recommender_hit_rates(
        cluster_like, write_tables(tmp_path, shop_actions=VISITS + held_out)
    )

    assert (
        sum(
            row_count > len(VISITS) / 2
            for row_count in get_shuffle_row_counts(hit_rates_df)
        )
        == 1
    )
    assert sorted(hit_rates_df.collect()) == [(k, 2, 0.5, 0.0) for k in range(1, 11)]


def get_max_user_shuffle_partitions(df, capsys):
    """Return the largest partition count among the query's shuffles on ``user_id``."""
    df.explain()
    return max(
        map(
            int,
            re.findall(
                r"hashpartitioning\(user_id#\w+, (\d+)\)", capsys.readouterr().out
            ),
        )
    )


def test_subtree_metrics_parallelism_scales_with_row_count(
    cluster_like, tmp_path, small_tasks, capsys
):
    data_dir = write_tables(
        tmp_path, shop_actions=VISITS, category_tree=[(1, None), (2, 1), (3, 2)]
    )
    metrics_df = dashboards.category_subtree_metrics(cluster_like, data_dir)
    assert get_max_user_shuffle_partitions(metrics_df, capsys) >= 40
    assert_same_rows(
        metrics_df, run_sql(data_dir, get_sql_definition("category_subtree_metrics"))
    )


def test_effect_recovery_parallelism_scales_with_row_count(
    cluster_like, tmp_path, small_tasks, capsys
):
    data_dir = write_tables(tmp_path, shop_actions=VISITS, province_income=PROVINCES)
    assert (
        get_max_user_shuffle_partitions(
            effects.effect_recovery(cluster_like, data_dir), capsys
        )
        >= 20
    )


def test_skewed_day_is_split_across_partitions(cluster_like, tmp_path, small_tasks):
    # Synthetic data: 2,000 users view an item on the same day.
    data_dir = write_tables(
        tmp_path,
        shop_actions=[(user, user, "view", 1, None, EARLIER) for user in range(2000)],
    )
    events_df = sessions.batch_events_by_day(
        cluster_like.read.parquet(f"{data_dir}/shop_actions.parquet")
    )

    partition_sizes = [
        size for _, size in events_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 2000
    assert max(partition_sizes) <= 250


def test_deduplicates_events_without_hash_aggregate(cluster_like, tmp_path, capsys):
    # Synthetic data: rows with the same timestamp that differ only in which columns are null.
    near_duplicates = [
        (5, 1, event_type, item, txn_id, EARLIER)
        for event_type in ("view", None)
        for item in (1, None)
        for txn_id in (1, None)
    ]
    data_dir = write_tables(tmp_path, shop_actions=(VISITS + near_duplicates) * 2)
    actions_df = cluster_like.read.parquet(f"{data_dir}/shop_actions.parquet")
    events_df = sessions.batch_events_by_day(actions_df)
    expected_df = sessions.deduplicate_events(actions_df)

    events_df.explain()
    assert not re.search(
        r"HashAggregate\(keys=\[[^]]*transaction_id", capsys.readouterr().out
    )
    assert_same_rows(events_df.select(*expected_df.columns), expected_df)


def test_stored_events_are_shuffled_without_derivable_ids(cluster_like, monkeypatch):
    original_gather = models.gather_by_day
    shuffled_ids = set()

    def record_ids_and_gather(df, slots, key):
        shuffled_ids.update(
            value
            for row in df.select("event_id", "session_id").collect()
            for value in row
        )
        return original_gather(df, slots, key)

    monkeypatch.setattr(models, "gather_by_day", record_ids_and_gather)
    # Synthetic data: IDs in the canonical format, plus near matches.
    session_ids = ["1_5", "1_-5", "1_05", "1_+5", "2_5", "1_", "1", "", None]
    rows = [
        (event_id, session_id, 1, 5, "view", 7, 3)
        for session_id in session_ids
        for event_id in ("1_5_7_view", "other", None)
    ]
    schema = "a string, b string, c long, d long, e string, f long, g long"
    events_df = (
        cluster_like.createDataFrame(rows * 2, schema)
        .toDF(*models.FACT_INPUT_COLUMNS)
        .coalesce(1)
    )
    metrics_df = models.add_session_metrics(events_df).select(
        *models.FACT_INPUT_COLUMNS, "items_viewed"
    )

    assert not shuffled_ids & {"1_5", "1_5_7_view"}
    assert_same_rows(
        metrics_df, events_df.withColumn("items_viewed", lit(6).cast("long"))
    )
