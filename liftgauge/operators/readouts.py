"""Experiment reports: significance tests, guardrail metrics and sample ratio mismatch (SRM) checks.

Each is available as a final summary and as a breakdown over time or by slice.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count_if,
    dayname,
    exp,
    explode,
    expr,
    first,
    floor,
    get,
    least,
    lit,
    log1p,
    pmod,
    rint,
    shiftright,
    sqrt,
    struct,
    try_divide,
    unix_date,
    weekday,
    when,
)

from liftgauge.functions.clickstream import (
    ARMS,
    DAY_MS,
    EVENT_KEY,
    EVENT_COLUMN_RENAMES,
    PURCHASE,
    category_keyword,
    experiment_variant,
    is_treatment,
    utc_date,
)
from liftgauge.functions.statistics import (
    ALPHA,
    SRM_CRITICAL_VALUE,
    conversion_test,
    two_sided_normal_p_value,
    sample_ratio_test,
    welch_test,
)
from liftgauge.operators.events import assign_categories, get_holiday_dates
from liftgauge.operators.models import assign_provinces, get_trend_scores
from liftgauge.operators.sessions import SESSION_GAP_MS, build_sessions, label_sessions
from liftgauge.workspace import new_output_path, sized_tasks, spread_by

# Labels for the report's default segments.
OVERALL = "Overall"
CONTEXT_DAYS = "Context Active (Holidays & Weekends)"
OTHER_DAYS = "Non-Context Days (Weekdays)"

# Sum milliseconds and their squares as exact decimals. The variance is a small difference between these large sums,
# so doubles would suffer catastrophic cancellation.
EXACT_DECIMAL_TYPE = "decimal(38, 0)"


def aggregate_arms(session_parts: DataFrame) -> DataFrame:
    """Aggregate users, sessions, converted sessions and time to purchase (in seconds) per segment and arm.

    A session may span several input rows. Each row lists its ``segments`` and holds the ``count``, ``total`` and sum
    of ``squares`` of its times to purchase, in milliseconds as ``EXACT_DECIMAL_TYPE``. A session is counted once in
    each segment where it has a row.
    """
    ttp_aggs = [F.sum(name).alias(name) for name in ("count", "total", "squares")]
    arm_totals = (
        session_parts.withColumn("segment", explode("segments"))
        .filter(col("segment").isNotNull())
        .groupBy("user_id", "segment", "session_id", "converted")
        .agg(*ttp_aggs)
        .groupBy("user_id", "segment")
        .agg(
            F.count("*").alias("sessions"),
            F.sum("converted").alias("converted"),
            *ttp_aggs,
        )
        .groupBy("segment", experiment_variant().alias("experiment_variant"))
        .agg(
            F.count("*").alias("users"),
            *[F.sum(name).alias(name) for name in ("sessions", "converted")],
            *ttp_aggs,
        )
    )

    # Center the sum of squares on the integer part of the mean first, which is exact, then correct for the fraction.
    count, total = col("count"), col("total")
    remainder = total % count
    int_mean = call_function("div", total, count)
    sum_sq_dev = (col("squares") - int_mean * (total + remainder)).cast(
        "double"
    ) - remainder.cast("double") ** 2 / count
    return (
        arm_totals.withColumn(
            "mean", when(count > 0, total.cast("double") / (count * 1000))
        )
        .withColumn("variance", when(count > 1, sum_sq_dev / ((count - 1) * 1e6)))
        .drop("total", "squares")
    )


def compute_arm_metrics(
    facts: DataFrame, segments: dict[str, Column] | None = None
) -> DataFrame:
    """Compute per-arm metrics for returning users from the fact table.

    Each purchased item is one time-to-purchase observation. ``segments`` maps labels to filter conditions on the fact
    rows; segments may overlap.
    """
    if segments is None:
        segments = {
            OVERALL: lit(True),
            CONTEXT_DAYS: col("context_active"),
            OTHER_DAYS: ~col("context_active"),
        }
    flags = {
        f"in_segment_{index}": condition
        for index, condition in enumerate(segments.values())
    }

    # Sessions per user are bounded by the date range, so one shuffle by user serves both the session and user counts
    # without risking skew.
    ttp_ms = rint(col("time_to_purchase_seconds") * 1000).cast(EXACT_DECIMAL_TYPE)
    session_parts = (
        facts.filter(col("user_tenure_days") > 0)
        .withColumns(flags)
        .groupBy("user_id", "session_id", "converted", *flags)
        .agg(
            F.count(ttp_ms).alias("count"),
            F.sum(ttp_ms).alias("total"),
            F.sum(ttp_ms * ttp_ms).alias("squares"),
        )
        .transform(spread_by, facts.count(), "user_id")
        .withColumn(
            "segments",
            array(*[when(col(flag), label) for flag, label in zip(flags, segments)]),
        )
    )
    return aggregate_arms(session_parts)


def compare_arms(
    arm_metrics: DataFrame, by: tuple[str, ...] = ("segment",)
) -> DataFrame:
    """Run the conversion and time-to-purchase significance tests for each group that has both arms.

    The ``conversions`` columns count purchased items, not converted sessions. Both p-values use the normal
    approximation, so ``ttp_p_value`` is too low when there are very few purchases.
    """
    pivoted = (
        arm_metrics.groupBy(*by)
        .pivot("experiment_variant", ARMS)
        .agg(
            *[
                first(name).alias(name)
                for name in (
                    "users",
                    "sessions",
                    "converted",
                    "count",
                    "mean",
                    "variance",
                )
            ]
        )
        .dropna(subset=["control_sessions", "treatment_sessions"])
    )
    return welch_test(conversion_test(pivoted)).select(
        *by,
        "control_users",
        "treatment_users",
        "control_sessions",
        "treatment_sessions",
        F.round(100 * col("control_converted") / col("control_sessions"), 2).alias(
            "control_cvr_pct"
        ),
        F.round(100 * col("treatment_converted") / col("treatment_sessions"), 2).alias(
            "treatment_cvr_pct"
        ),
        # The inner round removes floating-point error from the subtraction, which could round a tie the wrong way.
        F.round(F.round(100 * col("lift"), 10), 2).alias("cvr_lift_abs_pct"),
        F.round(F.round(100 * try_divide("lift", "control_cvr"), 10), 2).alias(
            "cvr_lift_rel_pct"
        ),
        F.round("z_stat", 4).alias("cvr_z_stat"),
        F.round("p_value", 6).alias("cvr_p_value"),
        col("control_count").alias("control_conversions"),
        col("treatment_count").alias("treatment_conversions"),
        F.round("control_mean", 2).alias("control_mean_ttp_sec"),
        F.round("treatment_mean", 2).alias("treatment_mean_ttp_sec"),
        F.round(F.round("reduction", 9), 2).alias("ttp_reduction_sec"),
        F.round("t_stat", 4).alias("ttp_t_stat"),
        F.round("degrees_of_freedom", 1).alias("degrees_of_freedom"),
        F.round(two_sided_normal_p_value(col("t_stat")), 6).alias("ttp_p_value"),
    )


def aggregate_slots(
    events: DataFrame, provinces: DataFrame, trends: DataFrame, *group_cols: str
) -> DataFrame:
    """Aggregate categorized events by user, ``group_cols``, time slot and whether they have a trend score.

    Purchase times are offsets from the start of the slot, since the session start isn't known yet.
    """
    slot = floor(col("timestamp_ms") / SESSION_GAP_MS)
    offset_ms = when(
        col("event_type") == PURCHASE, pmod("timestamp_ms", lit(SESSION_GAP_MS))
    )
    return (
        assign_provinces(events, provinces)
        .withColumn("keyword", category_keyword())
        .join(get_trend_scores(trends), ["province", "keyword"], "left")
        .groupBy(
            "user_id",
            *group_cols,
            slot.alias("slot"),
            col("trend_score").isNotNull().alias("has_context"),
        )
        .agg(
            F.min("timestamp_ms").alias("start_ms"),
            F.max("timestamp_ms").alias("end_ms"),
            F.count(offset_ms).alias("count"),
            F.sum(offset_ms).alias("total"),
            F.sum((offset_ms * offset_ms).cast(EXACT_DECIMAL_TYPE)).alias("squares"),
        )
    )


def compute_arm_metrics_from_slots(slots: DataFrame, holidays: DataFrame) -> DataFrame:
    """Compute per-arm metrics from the output of ``aggregate_slots``.

    ``slots`` must also have ``session_id``, ``session_start_ms`` and ``first_seen_ms``. The result matches
    ``compute_arm_metrics`` on the fact table, because a slot never crosses a day boundary.
    """
    shift_ms = (col("slot") * SESSION_GAP_MS - col("session_start_ms")).cast(
        EXACT_DECIMAL_TYPE
    )
    ttp_sums = {
        "total": col("total") + col("count") * shift_ms,
        "squares": col("squares")
        + (2 * col("total") + col("count") * shift_ms) * shift_ms,
    }

    # Without a trend row for the province and keyword, the holiday flag is null, so a weekday is in neither segment.
    event_date = utc_date("start_ms")
    context_active = when(col("has_context"), col("holiday_on").isNotNull()) | (
        weekday(event_date) >= 5
    )
    segments = array(
        lit(OVERALL),
        when(context_active, CONTEXT_DAYS).when(~context_active, OTHER_DAYS),
    )
    session_window = Window.partitionBy("user_id", "session_id")
    session_parts = (
        slots.withColumn(
            "converted", F.max((col("count") > 0).cast("int")).over(session_window)
        )
        .filter(event_date > utc_date("first_seen_ms"))
        .join(get_holiday_dates(holidays), event_date == col("holiday_on"), "left")
        .withColumns({**ttp_sums, "segments": segments})
    )
    return aggregate_arms(session_parts)


def arm_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unrounded metrics for the significance report, with one row per segment and arm.

    A time slot never spans sessions, so events can be pre-aggregated by slot before sessionization. Only purchases
    are shuffled as individual rows, to deduplicate them.
    """
    actions = (
        spark.read.parquet(f"{data_dir}/shop_actions.parquet")
        .withColumnsRenamed(EVENT_COLUMN_RENAMES)
        .select(*EVENT_KEY)
    )
    categories = spark.read.parquet(f"{data_dir}/category_tree.parquet")
    provinces = spark.read.parquet(f"{data_dir}/province_income.parquet")
    holidays = spark.read.parquet(f"{data_dir}/holiday_calendar.parquet")
    trends = spark.read.parquet(f"{data_dir}/search_trends.parquet")

    is_purchase = col("event_type") == PURCHASE
    events = (
        actions.filter(is_purchase).distinct().unionByName(actions.filter(~is_purchase))
    )
    slots = aggregate_slots(assign_categories(events, categories), provinces, trends)
    slots = label_sessions(spread_by(slots, actions.count(), "user_id"))
    return compute_arm_metrics_from_slots(
        slots.withColumn("session_id", col("session_start_ms")), holidays
    )


def significance_report(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Overwrite the main ``significance_report`` table with both significance tests, overall and by day context."""
    destination = destination or new_output_path(spark, "significance_report")
    with sized_tasks(
        spark, spark.read.parquet(f"{data_dir}/shop_actions.parquet").count()
    ):
        compare_arms(arm_statistics(spark, data_dir)).write.mode(
            "overwrite"
        ).saveAsTable(
            "significance_report",
            format="parquet",
            path=f"{destination}/significance_report",
        )
    return spark.table("significance_report")


def cumulative_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the overall conversion test as of each day, on the returning-user sessions that had ended by then."""
    actions = spark.read.parquet(f"{data_dir}/shop_actions.parquet")
    provinces = spark.read.parquet(f"{data_dir}/province_income.parquet")

    daily = (
        assign_provinces(build_sessions(actions), provinces)
        .filter(col("is_returning"))
        .withColumn("as_of_date", utc_date("end_ms"))
        .groupBy("as_of_date")
        .pivot("experiment_variant", ARMS)
        .agg(
            F.count("converted").alias("sessions"),
            F.sum("converted").alias("converted"),
        )
        .fillna(0)
    )
    # The unpartitioned window is safe because there is only one row per day.
    cumulative_window = Window.orderBy("as_of_date")
    count_cols = [
        "control_sessions",
        "treatment_sessions",
        "control_converted",
        "treatment_converted",
    ]
    running_totals = daily.select(
        "as_of_date",
        *[F.sum(name).over(cumulative_window).alias(name) for name in count_cols],
    )
    return conversion_test(running_totals).drop(
        "control_converted", "treatment_converted"
    )


def sequential_test(
    spark: SparkSession, data_dir: str, typical_lift: float = 0.02, min_buyers: int = 10
) -> DataFrame:
    """Compute a daily always-valid p-value and confidence interval for the conversion lift, robust to peeking."""
    actions = spark.read.parquet(f"{data_dir}/shop_actions.parquet")
    provinces = spark.read.parquet(f"{data_dir}/province_income.parquet")

    sessions = assign_provinces(build_sessions(actions), provinces).filter(
        col("is_returning")
    )
    return run_msprt(
        sessions.withColumn("as_of_date", utc_date("end_ms")), typical_lift, min_buyers
    )


def run_msprt(
    sessions: DataFrame, typical_lift: float, min_buyers: int, by: tuple[str, ...] = ()
) -> DataFrame:
    """Run the mixture sequential probability ratio test (Johari et al., 2017) for each ``as_of_date``.

    The null hypothesis of zero lift is tested against a normal mixture with standard deviation ``typical_lift``. Users
    are the randomization unit, so the variance is clustered by user, and is only used once both arms have at least
    ``min_buyers`` buyers. The p-value is a running minimum and the confidence interval a running intersection, so
    ``may_stop`` stays true from the first day the interval excludes 0.
    """
    # The variance needs sums of squares over users. Each user-day adds the increase in that user's squared totals.
    user_window = Window.partitionBy(*by, "user_id").orderBy("as_of_date")
    visits = F.sum("sessions").over(user_window).cast("double")
    orders = F.sum("converted").over(user_window).cast("double")
    prev_visits = visits - col("sessions")
    prev_orders = orders - col("converted")
    increments = {
        "visits": col("sessions"),
        "orders": col("converted"),
        "users": (prev_visits == 0).cast("int"),
        "buyers": ((prev_orders == 0) & (orders > 0)).cast("int"),
        "visits_squared": visits**2 - prev_visits**2,
        "orders_squared": orders**2 - prev_orders**2,
        "products": visits * orders - prev_visits * prev_orders,
    }
    daily = (
        sessions.groupBy(*by, "user_id", "experiment_variant", "as_of_date")
        .agg(F.count("*").alias("sessions"), F.sum("converted").alias("converted"))
        .withColumns(increments)
        .groupBy(*by, "as_of_date")
        .pivot("experiment_variant", ARMS)
        .agg(*[F.sum(name).alias(name) for name in increments])
    )

    # From here on, each window partition has only one row per day.
    cumulative_window = Window.partitionBy(*by).orderBy("as_of_date")
    rates, variances = {}, []
    for arm in ARMS:
        totals = {
            name: F.sum(f"{arm}_{name}").over(cumulative_window) for name in increments
        }
        rate = rates[arm] = totals["orders"] / totals["visits"]
        residual_sum_sq = (
            totals["orders_squared"]
            - 2 * rate * totals["products"]
            + rate**2 * totals["visits_squared"]
        )
        arm_variance = try_divide(
            residual_sum_sq * totals["users"],
            (totals["users"] - 1) * totals["visits"] ** 2,
        )
        variances.append(when(totals["buyers"] >= min_buyers, arm_variance))

    variance = when(col("variance") > 0, col("variance"))
    scale = 2 * variance * (variance + typical_lift**2) / typical_lift**2
    penalty = log1p(typical_lift**2 / variance) / 2
    max_log_likelihood_ratio = F.max(col("lift") ** 2 / scale - penalty).over(
        cumulative_window
    )
    margin = sqrt(scale * (penalty - math.log(ALPHA)))
    return (
        daily.withColumns(
            {
                "lift": rates["treatment"] - rates["control"],
                "variance": variances[0] + variances[1],
            }
        )
        .select(
            *by,
            "as_of_date",
            "lift",
            F.max(col("lift") - margin).over(cumulative_window).alias("lower_bound"),
            F.min(col("lift") + margin).over(cumulative_window).alias("upper_bound"),
            least(lit(1.0), exp(-max_log_likelihood_ratio)).alias(
                "always_valid_p_value"
            ),
        )
        .withColumn("may_stop", col("always_valid_p_value") < ALPHA)
    )


def summarize_guardrails(sessions: DataFrame) -> DataFrame:
    """Aggregate the three guardrail metrics per arm and ``user_segment``, given one row per session and segment.

    A session is browse-only if it has no add-to-cart event, even if it includes a direct purchase.
    """
    has_cart = col("added_to_cart") == 1
    is_abandoned = has_cart & (col("converted") == 0)
    return sessions.groupBy("experiment_variant", "user_segment").agg(
        F.count("*").alias("total_sessions"),
        F.round(avg("items_viewed"), 2).alias("avg_session_depth"),
        F.round(100 * count_if(~has_cart) / F.count("*"), 2).alias(
            "browse_only_rate_pct"
        ),
        F.round(try_divide(100 * count_if(is_abandoned), count_if(has_cart)), 2).alias(
            "cart_abandonment_rate_pct"
        ),
    )


def compute_guardrails(facts: DataFrame) -> DataFrame:
    """Compute the ``guardrail_report`` rows from any fact table."""
    return summarize_guardrails(
        facts.withColumn(
            "user_segment",
            when(col("user_tenure_days") == 0, "new_user").otherwise("returning_user"),
        )
        .select(
            "session_id",
            "experiment_variant",
            "user_segment",
            "items_viewed",
            "added_to_cart",
            "converted",
        )
        .distinct()
    )


def guardrail_report(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Overwrite the ``guardrail_report`` table with session depth, browse-only rate and cart abandonment rate.

    Metrics are split by new and returning users. A user is new on their first UTC date. A session that runs past the
    end of that date counts in both segments.
    """
    destination = destination or new_output_path(spark, "guardrail_report")
    actions = spark.read.parquet(f"{data_dir}/shop_actions.parquet")
    provinces = spark.read.parquet(f"{data_dir}/province_income.parquet")

    segments = array(
        when(utc_date("start_ms") == utc_date("first_seen_ms"), "new_user"),
        when(col("is_returning"), "returning_user"),
    )
    sessions = (
        assign_provinces(build_sessions(actions), provinces)
        .withColumn("user_segment", explode(segments))
        .filter(col("user_segment").isNotNull())
    )
    summarize_guardrails(sessions).write.mode("overwrite").saveAsTable(
        "guardrail_report", format="parquet", path=f"{destination}/guardrail_report"
    )
    return spark.table("guardrail_report")


def guardrail_trend(
    spark: SparkSession, data_dir: str, window_days: int = 7
) -> DataFrame:
    """Compute rolling guardrail metrics per arm and day, over sessions started in the last ``window_days`` days."""
    actions = spark.read.parquet(f"{data_dir}/shop_actions.parquet")

    daily = (
        build_sessions(actions)
        .groupBy("experiment_variant", utc_date("start_ms").alias("as_of_date"))
        .agg(
            F.count("*").alias("sessions"),
            F.sum("items_viewed").alias("views"),
            F.sum("added_to_cart").alias("carted"),
            F.sum(col("added_to_cart") * (1 - col("converted"))).alias("abandoned"),
        )
    )
    arm_window = Window.partitionBy("experiment_variant").orderBy("day_no")
    rolling_window = arm_window.rangeBetween(1 - window_days, Window.currentRow)
    return (
        daily.withColumn("day_no", unix_date("as_of_date"))
        .withColumns(
            {
                name: F.sum(name).over(rolling_window)
                for name in ("sessions", "views", "carted", "abandoned")
            }
        )
        .select(
            "experiment_variant",
            "as_of_date",
            col("sessions").alias("total_sessions"),
            (col("views") / col("sessions")).alias("avg_session_depth"),
            (100 * (col("sessions") - col("carted")) / col("sessions")).alias(
                "browse_only_rate_pct"
            ),
            try_divide(100 * col("abandoned"), "carted").alias(
                "cart_abandonment_rate_pct"
            ),
        )
    )


def build_user_bitmaps(facts: DataFrame) -> DataFrame:
    """Build an exact bitmap of user IDs per ``event_date`` and arm. ID n maps to bit n mod 64 of word n div 64.

    Dense IDs cost one bit each. Using 64-bit words instead of multi-kilobyte pages keeps rows small for sparse IDs too.
    """
    return facts.groupBy(
        "event_date", "experiment_variant", shiftright("user_id", 6).alias("word_no")
    ).agg(expr("bit_or(shiftleft(1L, int(user_id & 63)))").alias("bits"))


def compute_srm_from_bitmaps(bitmaps: DataFrame) -> DataFrame:
    """Compute the ``srm_check`` row from ``build_user_bitmaps`` output for any dates, without reading the facts."""
    user_counts = bitmaps.groupBy("experiment_variant", "word_no").agg(
        bit_count(bit_or("bits")).alias("users")
    )
    users_by_arm = {
        arm: when(col("experiment_variant") == arm, col("users"))
        for arm in ("control", "treatment")
    }
    count_aggs = [
        coalesce(F.sum(users), lit(0)).alias(f"observed_{arm}")
        for arm, users in users_by_arm.items()
    ]
    return sample_ratio_test(user_counts.agg(*count_aggs))


def compute_srm(enrolled_users: DataFrame) -> DataFrame:
    """Compute the ``srm_check`` row from a fact table or any other DataFrame with the enrolled users' ``user_id``."""
    users = enrolled_users.select("user_id").distinct()
    counts = users.agg(
        count_if(~is_treatment()).alias("observed_control"),
        count_if(is_treatment()).alias("observed_treatment"),
    )
    return sample_ratio_test(counts)


def srm_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the ``srm_check`` temp view, which tests for an even user split. A mismatch warns but doesn't fail."""
    actions = spark.read.parquet(f"{data_dir}/shop_actions.parquet")
    provinces = spark.read.parquet(f"{data_dir}/province_income.parquet")

    users = assign_provinces(
        actions.select(col("visitorid").alias("user_id")), provinces
    )
    compute_srm(users).createOrReplaceTempView("srm_check")
    return spark.table("srm_check")


def srm_by_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate a sample ratio mismatch by testing the split per enrollment date, province and returning status."""
    actions = spark.read.parquet(f"{data_dir}/shop_actions.parquet")
    provinces = spark.read.parquet(f"{data_dir}/province_income.parquet")

    users = actions.groupBy(col("visitorid").alias("user_id")).agg(
        F.min("timestamp_ms").alias("first_ms"), F.max("timestamp_ms").alias("last_ms")
    )
    slices = assign_provinces(users, provinces).select(
        is_treatment().alias("is_treatment"),
        utc_date("first_ms").cast("string").alias("first_seen_date"),
        "province",
        when(utc_date("last_ms") > utc_date("first_ms"), "yes")
        .otherwise("no")
        .alias("returned"),
    )
    control = col("observed_control")
    treatment = col("observed_treatment")
    return (
        slices.unpivot(
            "is_treatment",
            ["first_seen_date", "province", "returned"],
            "slice_name",
            "slice_value",
        )
        .groupBy("slice_name", "slice_value")
        .agg(
            count_if(~col("is_treatment")).alias("observed_control"),
            count_if("is_treatment").alias("observed_treatment"),
        )
        .withColumn(
            "chi_squared_statistic", (control - treatment) ** 2 / (control + treatment)
        )
        .withColumn("mismatch", col("chi_squared_statistic") > SRM_CRITICAL_VALUE)
    )


def covariate_balance(
    spark: SparkSession, data_dir: str, max_difference: float = 0.1
) -> DataFrame:
    """Check balance on pre-treatment covariates: province and the first event's weekday, time of day and keyword.

    Arms of equal size can still differ in composition. Each covariate level's share is compared by standardized
    difference, which, unlike a p-value, doesn't flag negligible differences just because the sample is large.
    """
    actions = spark.read.parquet(f"{data_dir}/shop_actions.parquet").withColumnsRenamed(
        EVENT_COLUMN_RENAMES
    )
    categories = spark.read.parquet(f"{data_dir}/category_tree.parquet")
    provinces = spark.read.parquet(f"{data_dir}/province_income.parquet")

    first_events = (
        actions.groupBy("user_id")
        .agg(F.min(struct("timestamp_ms", "item_id")).alias("arrival"))
        .select("user_id", "arrival.*")
    )
    quarter_of_day = floor(4 * pmod("timestamp_ms", lit(DAY_MS)) / DAY_MS).cast("int")
    covariates = assign_provinces(
        assign_categories(first_events, categories), provinces
    ).select(
        is_treatment().alias("is_treatment"),
        "province",
        dayname(utc_date("timestamp_ms")).alias("weekday"),
        get(lit(["night", "morning", "afternoon", "evening"]), quarter_of_day).alias(
            "time_of_day"
        ),
        category_keyword().alias("keyword"),
    )
    counts = (
        covariates.unpivot(
            "is_treatment",
            ["province", "weekday", "time_of_day", "keyword"],
            "covariate",
            "level",
        )
        .groupBy("covariate", "level")
        .agg(
            count_if(~col("is_treatment")).alias("control_users"),
            count_if("is_treatment").alias("treatment_users"),
        )
    )

    covariate_window = Window.partitionBy("covariate")
    shares = {
        f"{arm}_share": try_divide(
            f"{arm}_users", F.sum(f"{arm}_users").over(covariate_window)
        )
        for arm in ARMS
    }
    control = col("control_share")
    treatment = col("treatment_share")
    pooled_stddev = sqrt((control * (1 - control) + treatment * (1 - treatment)) / 2)
    return (
        counts.withColumns(shares)
        .withColumn(
            "standardized_difference", try_divide(treatment - control, pooled_stddev)
        )
        .withColumn(
            "imbalanced", F.abs(treatment - control) > max_difference * pooled_stddev
        )
    )
