"""Segment analysis: treatment lift by province, context signal, tenure and item category."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_or,
    ceil,
    coalesce,
    col,
    count,
    datediff,
    desc_nulls_first,
    explode,
    get,
    getbit,
    lit,
    nanvl,
    sqrt,
    try_divide,
    var_samp,
    weekday,
    when,
)

from liftgauge.functions.clickstream import (
    ARMS,
    KEYWORDS,
    PURCHASE,
    experiment_variant,
    utc_date,
)
from liftgauge.functions.statistics import (
    ALPHA,
    conversion_test,
    two_sided_normal_p_value,
    add_student_t_p_value,
    welch_test,
)
from liftgauge.operators.events import assign_categories, get_holiday_dates
from liftgauge.operators.models import assign_provinces, build_slot_facts
from liftgauge.operators.sessions import build_sessions, deduplicate_events, sessionize

HIGH_TREND_THRESHOLD = 0.5
HIGH_INCOME_THRESHOLD = 0.75
MIN_P_VALUE = 1e-9


def province_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the conversion lift in every province, controlling the false discovery rate (Benjamini-Hochberg)."""
    actions = spark.read.parquet(f"{data_dir}/shop_actions.parquet")
    provinces = spark.read.parquet(f"{data_dir}/province_income.parquet")

    counts = (
        assign_provinces(build_sessions(actions), provinces)
        .filter(col("is_returning"))
        .groupBy("province")
        .pivot("experiment_variant", ARMS)
        .agg(
            count("converted").alias("sessions"), F.sum("converted").alias("converted")
        )
        .dropna()
    )

    # These unpartitioned windows process only one row per province.
    # Their frames include ties, so equal p-values get equal q-values.
    n_tests = count("p_value").over(Window.partitionBy())
    p_value_rank = count("p_value").over(Window.orderBy("p_value"))
    q_value = F.min("scaled_p_value").over(Window.orderBy(desc_nulls_first("p_value")))
    return (
        conversion_test(counts)
        .withColumn(
            "scaled_p_value", try_divide(col("p_value") * n_tests, p_value_rank)
        )
        .withColumn("q_value", q_value)
        .withColumn("significant", coalesce(col("q_value") < ALPHA, lit(False)))
        .drop("control_converted", "treatment_converted", "scaled_p_value")
    )


def population_weighted_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the nationwide conversion lift, weighting each province by population rather than traffic."""
    actions = spark.read.parquet(f"{data_dir}/shop_actions.parquet")
    provinces = spark.read.parquet(f"{data_dir}/province_income.parquet")

    weight = col("population_weight")
    rate = avg("converted")
    # Spark orders NaN above infinity, so the upper bound on the weight excludes both.
    strata = (
        assign_provinces(build_sessions(actions), provinces)
        .filter(col("is_returning") & (weight > 0) & (weight < float("inf")))
        .groupBy("province", "population_weight")
        .pivot("experiment_variant", ARMS)
        .agg(
            rate.alias("rate"),
            (rate * (1 - rate) / count("converted")).alias("variance"),
        )
        .dropna()
    )
    variance = F.sum(
        weight * weight * (col("control_variance") + col("treatment_variance"))
    )
    return (
        strata.agg(
            count("*").alias("provinces_used"),
            (F.sum(weight * col("control_rate")) / F.sum(weight)).alias("control_cvr"),
            (F.sum(weight * col("treatment_rate")) / F.sum(weight)).alias(
                "treatment_cvr"
            ),
            (sqrt(variance) / F.sum(weight)).alias("std_error"),
        )
        .withColumn("lift", col("treatment_cvr") - col("control_cvr"))
        .select("provinces_used", "control_cvr", "treatment_cvr", "lift", "std_error")
    )


def signal_band_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the conversion lift by holiday flag, search interest, regional income and product keyword.

    A session is counted in every band in which it has a returning-user event.
    """
    actions = spark.read.parquet(f"{data_dir}/shop_actions.parquet")
    categories = spark.read.parquet(f"{data_dir}/category_tree.parquet")
    provinces = spark.read.parquet(f"{data_dir}/province_income.parquet")
    holidays = spark.read.parquet(f"{data_dir}/holiday_calendar.parquet")
    trends = spark.read.parquet(f"{data_dir}/search_trends.parquet")

    trend = col("trend_score_normalized")
    income = nanvl("income_index_normalized", lit(None))
    bands = [
        ("holiday", "yes", col("is_holiday") == 1),
        ("holiday", "no", col("is_holiday") == 0),
        ("holiday", "unknown", col("is_holiday").isNull()),
        ("trend", "high", trend >= HIGH_TREND_THRESHOLD),
        ("trend", "low", trend < HIGH_TREND_THRESHOLD),
        ("trend", "unknown", trend.isNull()),
        ("income", "high", income >= HIGH_INCOME_THRESHOLD),
        ("income", "low", income < HIGH_INCOME_THRESHOLD),
        ("income", "unknown", income.isNull()),
        *[("keyword", keyword, col("keyword") == keyword) for keyword in KEYWORDS],
    ]

    # Encode band membership as a bitmask so that each session aggregates to a single row.
    band_bitmask = sum(
        when(condition, 1 << index).otherwise(0)
        for index, (_, _, condition) in enumerate(bands)
    )
    counts = (
        build_slot_facts(actions, categories, provinces, holidays, trends)
        .groupBy("user_id", "session_start_ms", "converted")
        .agg(bit_or(band_bitmask).alias("band_bits"))
        .withColumn("experiment_variant", experiment_variant())
        .withColumn("band_no", explode(lit(list(range(len(bands))))))
        .filter(getbit("band_bits", "band_no") == 1)
        .groupBy("band_no")
        .pivot("experiment_variant", ARMS)
        .agg(
            count("converted").alias("sessions"), F.sum("converted").alias("converted")
        )
        .dropna()
        .select(
            get(lit([signal for signal, _, _ in bands]), "band_no").alias(
                "signal_name"
            ),
            get(lit([band for _, band, _ in bands]), "band_no").alias("band"),
            "*",
        )
    )
    return conversion_test(counts).drop(
        "band_no", "control_converted", "treatment_converted"
    )


def holiday_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the conversion lift for each holiday, for non-holiday weekends and for non-holiday weekdays.

    This shows whether the lift on context days is consistent or driven by a few dates. Only returning sessions
    are included, attributed to their UTC start date.
    """
    actions = spark.read.parquet(f"{data_dir}/shop_actions.parquet")
    provinces = spark.read.parquet(f"{data_dir}/province_income.parquet")
    holidays = spark.read.parquet(f"{data_dir}/holiday_calendar.parquet")

    day = utc_date("start_ms")
    day_type = (
        when(col("holiday_on").isNotNull(), "holiday")
        .when(weekday(day) >= 5, "weekend")
        .otherwise("weekday")
    )
    counts = (
        assign_provinces(build_sessions(actions), provinces)
        .filter(col("is_returning"))
        .join(get_holiday_dates(holidays), day == col("holiday_on"), "left")
        .withColumn("day_kind", day_type)
        .groupBy("day_kind", "holiday_on", "holiday_name")
        .pivot("experiment_variant", ARMS)
        .agg(
            count("converted").alias("sessions"), F.sum("converted").alias("converted")
        )
        .fillna(0)
    )
    return conversion_test(counts).drop("control_converted", "treatment_converted")


def context_interaction_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the primary hypothesis that conversion lift is larger on holidays and weekends, using a two-sided z-test."""
    actions = spark.read.parquet(f"{data_dir}/shop_actions.parquet")
    categories = spark.read.parquet(f"{data_dir}/category_tree.parquet")
    provinces = spark.read.parquet(f"{data_dir}/province_income.parquet")
    holidays = spark.read.parquet(f"{data_dir}/holiday_calendar.parquet")
    trends = spark.read.parquet(f"{data_dir}/search_trends.parquet")

    rate = avg("converted")
    rates_by_context = (
        build_slot_facts(actions, categories, provinces, holidays, trends)
        .filter(col("context_active").isNotNull())
        .select("user_id", "session_start_ms", "context_active", "converted")
        .distinct()
        .withColumn("experiment_variant", experiment_variant())
        .groupBy("context_active")
        .pivot("experiment_variant", ARMS)
        .agg(
            rate.alias("rate"),
            (rate * (1 - rate) / count("converted")).alias("variance"),
        )
    )

    lift = col("treatment_rate") - col("control_rate")
    variance = col("treatment_variance") + col("control_variance")
    return (
        rates_by_context.agg(
            F.max(when(col("context_active"), lift)).alias("context_lift"),
            F.max(when(~col("context_active"), lift)).alias("weekday_lift"),
            when(count(variance) == 2, sqrt(F.sum(variance))).alias("std_error"),
        )
        .withColumn("lift_difference", col("context_lift") - col("weekday_lift"))
        .select("context_lift", "weekday_lift", "lift_difference", "std_error")
        .withColumn("z_stat", try_divide("lift_difference", "std_error"))
        .withColumn("p_value", two_sided_normal_p_value(col("z_stat")))
    )


def novelty_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion per arm and tenure week to detect a novelty effect. Week 0 is only the user's first day."""
    actions = spark.read.parquet(f"{data_dir}/shop_actions.parquet")

    tenure_days = datediff(utc_date("start_ms"), utc_date("first_seen_ms"))
    return (
        build_sessions(actions)
        .withColumn("tenure_week", ceil(tenure_days / 7).cast("int"))
        .groupBy("tenure_week")
        .pivot("experiment_variant", ARMS)
        .agg(count("converted").alias("sessions"), avg("converted").alias("cvr"))
        .fillna(0, ["control_sessions", "treatment_sessions"])
        .select(
            "tenure_week",
            "control_sessions",
            "treatment_sessions",
            "control_cvr",
            "treatment_cvr",
        )
        .withColumn("lift", col("treatment_cvr") - col("control_cvr"))
    )


def ttp_welch_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's t-test on the reduction in time to purchase in each item category, among returning users.

    Samples can be small, so the p-value uses Student's t-distribution rather than the normal approximation.
    """
    actions = spark.read.parquet(f"{data_dir}/shop_actions.parquet")
    categories = spark.read.parquet(f"{data_dir}/category_tree.parquet")
    provinces = spark.read.parquet(f"{data_dir}/province_income.parquet")

    purchases = (
        assign_provinces(sessionize(deduplicate_events(actions)), provinces)
        .filter(
            (col("event_type") == PURCHASE)
            & (utc_date("timestamp_ms") > utc_date("first_seen_ms"))
        )
        .withColumn("seconds", (col("timestamp_ms") - col("session_start_ms")) / 1000)
        .withColumn("experiment_variant", experiment_variant())
    )
    variance = when(F.min("seconds") == F.max("seconds"), 0.0).otherwise(
        var_samp("seconds")
    )
    category_stats = (
        assign_categories(purchases, categories)
        .groupBy("category_id")
        .pivot("experiment_variant", ARMS)
        .agg(
            count("seconds").alias("count"),
            avg("seconds").alias("mean"),
            variance.alias("variance"),
        )
        .filter((col("control_count") >= 2) & (col("treatment_count") >= 2))
    )
    return add_student_t_p_value(welch_test(category_stats)).select(
        "category_id",
        "control_count",
        "treatment_count",
        col("reduction").alias("reduction_seconds"),
        "t_stat",
        "degrees_of_freedom",
        when(col("p_value") < MIN_P_VALUE, MIN_P_VALUE)
        .otherwise(col("p_value"))
        .alias("p_value"),
    )
