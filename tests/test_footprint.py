"""Test the jobs' resource footprint: storage size and rows per task."""

import random
import re
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from liftgauge import workspace
from liftgauge.definitions import get_sql_definition
from liftgauge.operators import effects, events, readouts
from liftgauge.plans import warehouse
from tests.support import assert_same_rows, run_sql, write_tables

DAY_MS = 86_400_000
EARLIER = date(1970, 1, 5)
LATEST = date(1970, 1, 12)
N_ROWS = 12_000


@pytest.fixture(scope="module")
def traffic_dir(tmp_path_factory):
    # Synthetic data: 2,000 users view, add to cart and purchase an item on each of two days.
    rng, actions = random.Random(0), []
    users = rng.sample(range(10**6), N_ROWS // 6)
    for day, delivered_on in ((1, EARLIER), (9, LATEST)):
        for user in users:
            start_ms = day * DAY_MS + rng.randrange(DAY_MS // 2)
            item = rng.randrange(100)
            for event_type in ("view", "addtocart", "transaction"):
                actions.append(
                    (
                        start_ms + rng.randrange(60_000),
                        user,
                        event_type,
                        item,
                        None,
                        delivered_on,
                    )
                )
    data_dir = tmp_path_factory.mktemp("traffic")
    write_tables(
        data_dir, shop_actions=actions, province_income=[("Province A", 1.0, 1.0)]
    )
    pq.write_table(
        pq.read_table(data_dir / "shop_actions.parquet"),
        data_dir / "shop_actions.parquet",
        row_group_size=250,
    )
    return str(data_dir)


def get_aggregation_task_counts(df):
    """Run a query and return the map and reduce task counts of each high-cardinality aggregation shuffle."""
    df.collect()
    task_counts = []
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        name, children = node.nodeName(), node.children()
        if (
            name == "Exchange"
            and node.metrics().apply("shuffleRecordsWritten").value() > N_ROWS / 8
        ):
            if re.search(r"Aggregate\(", node.toString().splitlines()[1]):
                task_counts += [node.numMappers(), node.numPartitions()]
        if name == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            nodes.append(node.plan())
        nodes += [children.apply(i) for i in range(children.size())]
    return task_counts


@pytest.fixture
def fewest_grouping_tasks(cluster_like, traffic_dir, monkeypatch):
    """Return a function that runs a job and returns the minimum of its ``get_aggregation_task_counts``.

    The input has enough rows for twelve tasks, while the session defaults to two partitions.
    """
    monkeypatch.setattr(workspace, "TASK_ROWS", N_ROWS // 12)
    cluster_like.conf.set("spark.sql.shuffle.partitions", "2")
    cluster_like.conf.set("spark.sql.files.minPartitionNum", "2")
    cluster_like.conf.set("spark.sql.files.openCostInBytes", "1")
    task_counts = []

    def spy_on(original_write):
        def count_and_write(writer, *args, **kwargs):
            task_counts.extend(get_aggregation_task_counts(writer._df))
            original_write(writer, *args, **kwargs)

        return count_and_write

    for method in ("parquet", "saveAsTable"):
        monkeypatch.setattr(
            DataFrameWriter, method, spy_on(getattr(DataFrameWriter, method))
        )
    return lambda job: min(
        get_aggregation_task_counts(job(cluster_like, traffic_dir)) + task_counts
    )


def get_size_ratio_to_default(spark, table_path, copy_path):
    """Return the size of a date-partitioned table relative to a copy written with Spark's defaults."""
    spark.read.parquet(str(table_path)).write.partitionBy("event_date").parquet(
        str(copy_path)
    )
    table_bytes, default_bytes = (
        sum(path.stat().st_size for path in root.rglob("*.parquet"))
        for root in (table_path, copy_path)
    )
    return table_bytes / default_bytes


def test_sized_tasks_restores_config_on_error(cluster_like):
    original_conf = cluster_like.conf.getAll
    with pytest.raises(RuntimeError), workspace.sized_tasks(
        cluster_like, 1000 * workspace.TASK_ROWS
    ):
        assert cluster_like.conf.get("spark.sql.shuffle.partitions") == "1000"
        raise RuntimeError("stopped for the test")
    assert cluster_like.conf.getAll == original_conf


def test_check_models_parallelism_scales_with_row_count(fewest_grouping_tasks):
    assert fewest_grouping_tasks(warehouse.check_models) >= 12


def test_readout_changes_parallelism_scales_with_row_count(fewest_grouping_tasks):
    # The previous version of the fact table has only half of the rows.
    assert fewest_grouping_tasks(warehouse.readout_changes) >= 6


def test_events_are_stored_compactly(spark, traffic_dir, tmp_path):
    events_df = events.load_events(spark, traffic_dir, str(tmp_path))
    assert (
        get_size_ratio_to_default(spark, tmp_path / "events", tmp_path / "copy") < 0.7
    )
    assert_same_rows(events_df, run_sql(traffic_dir, get_sql_definition("load_events")))


def test_significance_report_parallelism_scales_with_row_count(fewest_grouping_tasks):
    assert fewest_grouping_tasks(readouts.significance_report) >= 12


def test_apply_known_effect_parallelism_scales_with_row_count(fewest_grouping_tasks):
    assert fewest_grouping_tasks(effects.apply_known_effect) >= 12
