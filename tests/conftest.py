import os

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from tests.samples import build_edge_case_tables, build_worked_example_tables
from tests.support import write_tables

# The tests run thousands of tiny jobs, so startup overhead dominates. These settings reduce it without affecting results.
FAST_STARTUP_CONFIG = {
    "spark.buffer.pageSize": "1m",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local SparkSession in a time zone far from UTC to expose time-zone-dependent results."""
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=FAST_STARTUP_CONFIG)
        .config("spark.driver.memory", "4g")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.sql.shuffle.partitions", "3")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **build_edge_case_tables())


@pytest.fixture(scope="session")
def worked_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("worked"), **build_worked_example_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def cluster_like(spark):
    """Provide a session with auto-broadcast joins and partition coalescing disabled to mimic plans for large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "8")
    return session


@pytest.fixture
def stop_before_writing(monkeypatch):
    """Simulate a job crash by failing the first Parquet write to a path with a given suffix."""
    original_write = DataFrameWriter.parquet
    fail_suffixes = []

    def write_or_fail(writer, path):
        if path.endswith(tuple(fail_suffixes)):
            fail_suffixes.clear()
            raise RuntimeError("stopped for the test")
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_or_fail)
    return fail_suffixes.append
