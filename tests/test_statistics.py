"""Check hypothesis tests and estimators against known values and naive reference implementations."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from liftgauge.definitions import get_sql_definition
from liftgauge.functions.statistics import (
    conversion_test,
    two_sided_normal_p_value,
    add_student_t_p_value,
)
from liftgauge.operators.breakdowns import ttp_welch_by_category
from liftgauge.operators.dashboards import approx_active_users, approx_ttp_quantiles
from liftgauge.operators.effects import effect_recovery
from liftgauge.operators.robustness import bootstrap_lift_intervals, randomization_test
from tests.samples import build_edge_case_tables
from tests.support import run_sql, write_tables

RETURNING_USERS_SQL = """
-- uses: event_facts
select
    province, experiment_variant = 'treatment' as treated, count(distinct session_id) as sessions,
    count(distinct session_id) filter (converted = 1) as converted,
    count(time_to_purchase_seconds) as purchases, coalesce(sum(time_to_purchase_seconds), 0) as seconds
from event_facts
where user_tenure_days > 0
group by user_id, province, experiment_variant
order by user_id
"""


def student_t_p_value(t_stat: float, dof: float) -> float:
    """Compute the two-sided p-value by numerical integration, substituting t = sqrt(dof) tan(angle)."""
    nodes, weights = np.polynomial.legendre.leggauss(400)
    angle = math.atan(abs(t_stat) / math.sqrt(dof))
    integral = angle * weights @ np.cos(angle * (nodes + 1) / 2) ** (dof - 1)
    return 1 - integral * math.exp(
        math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)
    ) / math.sqrt(math.pi)


def test_normal_p_values(spark):
    p_values = [
        F.round(two_sided_normal_p_value(lit(statistic)), 6)
        for statistic in (0.0, 1.0, -1.96, 2.5, 3.0, 500.0)
    ]
    assert spark.range(1).select(*p_values).first() == (
        1.0,
        0.317338,
        0.050046,
        0.012161,
        0.002464,
        0.0,
    )


def test_conversion_test(spark):
    counts_df = spark.createDataFrame(
        [(1000, 100, 1000, 130), (10, 0, 10, 0), (0, 0, 10, 5)],
        "control_sessions long, control_converted long, treatment_sessions long, treatment_converted long",
    )
    results = (
        conversion_test(counts_df)
        .select(F.round("z_stat", 4), F.round("p_value", 6))
        .collect()
    )
    assert results == [(2.1027, 0.035432), (None, None), (None, None)]


def test_student_t_p_values(spark):
    cases = itertools.product(
        [0.0, 1e-4, -0.7, 1.7, 1.75, 2.5, -6.0, 40.0],
        [1.0, 1.13, 2.0, 5.0, 37.4, 900.0, 2e4],
    )
    stats_df = spark.createDataFrame(
        [*cases, (None, None)], "t_stat double, degrees_of_freedom double"
    )
    for t_stat, dof, p_value in add_student_t_p_value(stats_df).collect():
        assert p_value == (
            None
            if t_stat is None
            else pytest.approx(student_t_p_value(t_stat, dof), abs=1e-10)
        )


def test_student_t_p_values_converge_to_normal(spark):
    stats_df = spark.range(1, 60).select(
        (col("id") / 10).alias("t_stat"), lit(1e8).alias("degrees_of_freedom")
    )
    for t_stat, _, p_value in add_student_t_p_value(stats_df).collect():
        assert p_value == pytest.approx(math.erfc(t_stat / math.sqrt(2)), rel=1e-5)


@pytest.mark.parametrize("job", [bootstrap_lift_intervals, randomization_test])
def test_resampling_is_invariant_to_row_order_duplicates_and_partitioning(
    spark, awkward_dir, tmp_path, job
):
    tables = build_edge_case_tables()
    tables["shop_actions"] = 2 * tables["shop_actions"][::-1]
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "7")
    result_df = job(other_session, write_tables(tmp_path, **tables))
    assert sorted(result_df.collect()) == sorted(job(spark, awkward_dir).collect())


def test_bootstrap_returns_nulls_for_empty_input(spark, empty_dir):
    intervals = bootstrap_lift_intervals(spark, empty_dir).collect()
    assert intervals == [
        ("cvr_lift", None, None, None),
        ("ttp_reduction", None, None, None),
    ]


@pytest.mark.parametrize("tables", ["awkward_dir", "medium_dir"])
def test_approx_active_users_are_close_to_exact_counts(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact = {
        tuple(row.values())[:3]: row["users"]
        for row in run_sql(data_dir, get_sql_definition("active_users")).to_pylist()
    }
    estimates = {
        row[:3]: row.approx_users
        for row in approx_active_users(spark, data_dir).collect()
    }
    assert estimates == pytest.approx(exact, rel=0.03)
