import pytest

from tests.llm.corpora import (
    CLASHING_COLUMNS,
    SCHEMAS,
    build_edge_case_tables,
    write_corpus,
)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"),
        CLASHING_COLUMNS,
        **build_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(scope="session")
def null_corpus(tmp_path_factory):
    """Provide tables with an ID and otherwise null values, so that entire batches contain no words."""
    tables = {
        name: [(1, *[None] * (len(columns) - 1))] for name, columns in SCHEMAS.items()
    }
    return write_corpus(tmp_path_factory.mktemp("null_corpus"), **tables)


@pytest.fixture(params=["odd_corpus", "null_corpus", "empty_corpus", "small_dir"])
def corpus(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def scattered(spark):
    """Provide a session that splits even small inputs into many partitions and Arrow batches."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "7")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "11")
    return session
