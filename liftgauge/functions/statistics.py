"""Hypothesis tests as column expressions, so that any number of segments can be tested in a single pass.

Each test takes a DataFrame with one row per comparison and columns prefixed with ``control_`` and
``treatment_``. A zero denominator or a null operand yields null instead of raising an error.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    exp,
    lit,
    log1p,
    nullif,
    sequence,
    sqrt,
    try_divide,
    when,
)

# 5% significance level, Bonferroni-corrected for the two primary metrics: conversion and time to purchase.
ALPHA = 0.025

# Sample ratio mismatch (SRM) threshold (95th percentile of chi-squared, one degree of freedom) and status labels.
SRM_CRITICAL_VALUE = 3.841
SRM_WARNING = "WARNING: SRM DETECTED (Imbalanced split)"
SRM_PASS = "PASS: Randomization healthy"

CONTINUED_FRACTION_DEPTH = 100


def two_sided_normal_p_value(statistic: Column) -> Column:
    """Return the two-sided normal p-value using Page's (1977) logistic approximation (absolute error < 0.0003)."""
    return 2 / (
        1 + exp(1.5976 * F.abs(statistic) * (1 + 0.04417 * statistic * statistic))
    )


def conversion_test(counts: DataFrame) -> DataFrame:
    """Run a pooled two-proportion z-test on each arm's ``sessions`` and ``converted``.

    Adds each arm's ``cvr``, plus ``lift``, ``z_stat`` and ``p_value``. A positive lift favours the treatment.
    """
    n_control = col("control_sessions")
    n_treatment = col("treatment_sessions")
    pooled_cvr = try_divide(
        col("control_converted") + col("treatment_converted"), n_control + n_treatment
    )
    variance = (
        pooled_cvr
        * (1 - pooled_cvr)
        * (try_divide(lit(1), n_control) + try_divide(lit(1), n_treatment))
    )
    return (
        counts.withColumn("control_cvr", try_divide("control_converted", n_control))
        .withColumn("treatment_cvr", try_divide("treatment_converted", n_treatment))
        .withColumn("lift", col("treatment_cvr") - col("control_cvr"))
        .withColumn("z_stat", try_divide("lift", sqrt(variance)))
        .withColumn("p_value", two_sided_normal_p_value(col("z_stat")))
    )


def welch_test(sample_stats: DataFrame) -> DataFrame:
    """Run Welch's t-test on each arm's ``count``, ``mean`` and sample ``variance``.

    Adds ``reduction``, ``t_stat`` and ``degrees_of_freedom``. A positive reduction means that the treatment
    mean is lower, which favours the treatment for duration metrics such as time to purchase.
    """
    control_se2 = try_divide("control_variance", "control_count")
    treatment_se2 = try_divide("treatment_variance", "treatment_count")
    control_term = try_divide(control_se2 * control_se2, col("control_count") - 1)
    treatment_term = try_divide(
        treatment_se2 * treatment_se2, col("treatment_count") - 1
    )
    return (
        sample_stats.withColumn(
            "reduction", col("control_mean") - col("treatment_mean")
        )
        .withColumn(
            "t_stat", try_divide("reduction", sqrt(control_se2 + treatment_se2))
        )
        .withColumn(
            "degrees_of_freedom",
            try_divide(
                (control_se2 + treatment_se2) ** 2, control_term + treatment_term
            ),
        )
    )


def add_student_t_p_value(test_stats: DataFrame) -> DataFrame:
    """Add the two-sided ``p_value`` of ``t_stat`` under Student's t with fractional ``degrees_of_freedom``.

    The p-value is the regularized incomplete beta function I(x; dof/2, 1/2) at x = dof / (dof + t^2). Its continued
    fraction (Abramowitz and Stegun 26.5.8) converges quickly only on one side of the beta distribution's
    centre, so the other side uses the symmetry relation I(x; a, b) = 1 - I(1 - x; b, a).
    """
    dof = col("degrees_of_freedom")
    t_squared = col("t_stat") ** 2
    half_dof = dof / 2
    ratio = dof / (dof + t_squared)
    complement = t_squared / (dof + t_squared)

    # Gamma(half_dof + 1/2) / Gamma(half_dof): apply Stirling's series at half_dof + 8 for accuracy, then recur down.
    z = half_dof + 8
    gamma_ratio = sqrt(z) * exp(
        -1 / (8 * z) + 1 / (192 * z**3) - 1 / (640 * z**5) + 17 / (14336 * z**7)
    )
    for step in range(8):
        gamma_ratio = gamma_ratio * (half_dof + step) / (half_dof + step + 0.5)

    use_symmetry = ratio > (half_dof + 1) / (half_dof + 2.5)
    beta_columns = {
        "mirrored": use_symmetry,
        "beta_x": when(use_symmetry, complement).otherwise(ratio),
        "beta_a": when(use_symmetry, 0.5).otherwise(half_dof),
        "beta_b": when(use_symmetry, half_dof).otherwise(0.5),
        "beta_scale": exp(-half_dof * log1p(t_squared / dof))
        * sqrt(complement / math.pi)
        * gamma_ratio,
    }
    x = col("beta_x")
    a = col("beta_a")
    b = col("beta_b")

    def apply_fraction_terms(acc: Column, m: Column) -> Column:
        odd_term = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        even_term = (m + 1) * (b - m - 1) * x / ((a + 2 * m + 1) * (a + 2 * m + 2))
        return 1 + odd_term / (1 + even_term / acc)

    fraction = aggregate(
        sequence(lit(CONTINUED_FRACTION_DEPTH), lit(0)), lit(1.0), apply_fraction_terms
    )
    return (
        test_stats.withColumns(beta_columns)
        .withColumn("p_value", col("beta_scale") / (a * fraction))
        .withColumn(
            "p_value",
            when(col("mirrored"), 1 - col("p_value")).otherwise(col("p_value")),
        )
        .drop(*beta_columns)
    )


def sample_ratio_test(counts: DataFrame) -> DataFrame:
    """Run a chi-squared test of ``observed_control`` and ``observed_treatment`` against a 50/50 split.

    Adds ``total_observed`` (null if there are no users), ``chi_squared_statistic`` and ``srm_status``.
    """
    total = nullif(col("observed_control") + col("observed_treatment"), lit(0))
    chi_squared = coalesce(
        (col("observed_control") - col("observed_treatment")) ** 2 / total, lit(0.0)
    )
    return counts.withColumns(
        {
            "total_observed": total,
            "chi_squared_statistic": F.round(chi_squared, 4),
            "srm_status": when(chi_squared > SRM_CRITICAL_VALUE, SRM_WARNING).otherwise(
                SRM_PASS
            ),
        }
    )
