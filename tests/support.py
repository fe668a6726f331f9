"""Test helpers for writing input tables, running SQL on them and comparing results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

LONG = pa.int64()
TEXT = pa.string()
NUMBER = pa.float64()
INSTANT = pa.timestamp("us", tz="UTC")

SCHEMAS = {
    "shop_actions": {
        "timestamp_ms": LONG,
        "visitorid": LONG,
        "event_type": TEXT,
        "itemid": LONG,
        "transactionid": LONG,
        "delivered_on": pa.date32(),
    },
    "action_lines": {"file_name": TEXT, "line_no": LONG, "line_text": TEXT},
    "category_tree": {"categoryid": LONG, "parentid": LONG},
    "province_income": {
        "province": TEXT,
        "income_index": NUMBER,
        "population_weight": NUMBER,
    },
    "holiday_calendar": {
        "holiday_date": TEXT,
        "local_name": TEXT,
        "english_name": TEXT,
        "country_code": TEXT,
        "global_holiday": pa.bool_(),
        "holiday_year": LONG,
    },
    "search_trends": {
        "province": TEXT,
        "keyword": TEXT,
        "trend_score": LONG,
        "fetched_at": INSTANT,
    },
    "holiday_replies": {
        "reply_id": LONG,
        "holiday_year": LONG,
        "fetched_at": INSTANT,
        "http_status": pa.int32(),
        "body_text": TEXT,
    },
    "trend_replies": {
        "fetched_at": INSTANT,
        "geo_name": TEXT,
        "geo_code": TEXT,
        **dict.fromkeys(
            ["fashion", "elektronik", "kosmetik", "makanan", "gadget"], LONG
        ),
    },
    "country_replies": {
        "reply_id": LONG,
        "fetched_at": INSTANT,
        "http_status": pa.int32(),
        "body_text": TEXT,
    },
}


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write every input table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, columns in SCHEMAS.items():
        rows = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_sql(data_dir: str, statement: str, **overrides: pa.Table) -> pa.Table:
    """Run a statement in DuckDB on the tables in ``data_dir``. Keyword arguments override or add tables."""
    with duckdb.connect() as connection:
        for name in SCHEMAS.keys() - overrides.keys():
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        for name, table in overrides.items():
            connection.register(name, table)
        return connection.sql(statement).to_arrow_table()


def normalize_result(result: DataFrame | pa.Table) -> pa.Table:
    """Convert a result to a sorted Arrow table with timezone-naive UTC timestamps."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    types = [
        pa.list_(dtype.value_type) if pa.types.is_list(dtype) else dtype
        for dtype in types
    ]
    table = table.cast(pa.schema(zip(table.column_names, types)))
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [
            (field.name, "ascending")
            for field in sort_fields
            if not pa.types.is_list(field.type)
        ]
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order. Doubles are compared with a tolerance."""
    actual = normalize_result(actual)
    expected = normalize_result(expected)
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\ndiffers from\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for name in actual.column_names:
        if actual[name].equals(expected[name]):
            continue
        for i, (left, right) in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist())
        ):
            if isinstance(left, float) and isinstance(right, float):
                matches = (
                    math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
                    or math.isnan(left)
                    and math.isnan(right)
                )
            else:
                matches = left == right
            assert (
                matches
            ), f"{name}: {actual.slice(i, 1).to_pylist()} != {expected.slice(i, 1).to_pylist()}"


def get_shuffle_row_counts(df: DataFrame) -> list[int]:
    """Run a query and return the number of rows written by each shuffle."""
    df.collect()
    row_counts = []
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            row_counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return row_counts
