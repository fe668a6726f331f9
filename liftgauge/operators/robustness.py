"""Robustness checks and sensitivity analyses for the experiment results.

The main report treats sessions as independent, compares means, uses the normal approximation, includes bots
and ends sessions after 30 minutes of inactivity. Each job here relaxes one of those assumptions.

Random values are hashes of a seed and the row key, so they are deterministic: a task retried after executor
loss produces the same values, and results don't depend on partitioning.
"""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    bool_or,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    covar_samp,
    datediff,
    explode,
    floor,
    inline,
    lag,
    least,
    lit,
    map_from_arrays,
    percentile,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    var_pop,
    var_samp,
    when,
    xxhash64,
)

from liftgauge.functions.clickstream import (
    ARMS,
    EVENT_KEY,
    EVENT_COLUMN_RENAMES,
    MINUTE_MS,
    PURCHASE,
    experiment_variant,
    is_treatment,
    utc_date,
)
from liftgauge.functions.statistics import two_sided_normal_p_value
from liftgauge.operators.models import assign_provinces
from liftgauge.operators.sessions import (
    build_activity_slots,
    build_sessions,
    deduplicate_events,
    label_sessions,
    sessionize,
)

# CDF of the Poisson(1) distribution for k = 0 to 9.
POISSON_CDF = list(accumulate(math.exp(-1) / math.factorial(k) for k in range(10)))


def uniform_draw(seed: int, *key_cols: str) -> Column:
    """Return a deterministic uniform value in the open interval (0, 1) for each combination of key values."""
    return (shiftrightunsigned(xxhash64(lit(seed), *key_cols), 12) + 0.5) / 2**52


def user_clustered_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test conversion and the three guardrails with standard errors clustered by user, the randomization unit."""
    actions = spark.read.parquet(f"{data_dir}/shop_actions.parquet")
    return compare_user_ratios(build_sessions(actions))


def compare_user_ratios(sessions: DataFrame) -> DataFrame:
    """Compare the arms on ratio metrics derived from ``converted``, ``items_viewed`` and ``added_to_cart``.

    Returns one row per metric. Each metric is sum(y) / sum(x) over users; its variance comes from the delta method.
    """
    ratios = {
        "cvr": (F.sum("converted"), count("*")),
        "session_depth": (F.sum("items_viewed"), count("*")),
        "browse_only_rate": (F.sum(1 - col("added_to_cart")), count("*")),
        "cart_abandonment_rate": (
            F.sum(col("added_to_cart") * (1 - col("converted"))),
            F.sum("added_to_cart"),
        ),
    }
    metrics = [
        struct(lit(name).alias("metric"), y.alias("y"), x.alias("x"))
        for name, (y, x) in ratios.items()
    ]
    user_metrics = (
        sessions.groupBy("user_id")
        .agg(array(*metrics).alias("metrics"))
        .withColumn("experiment_variant", experiment_variant())
        .select("experiment_variant", inline("metrics"))
        .filter(col("x") > 0)
    )

    x = col("x").cast("double")
    y = col("y").cast("double")
    ratio = F.sum(y) / F.sum(x)
    residual_sum_sq = when(F.min(y / x) == F.max(y / x), 0.0).otherwise(
        F.sum(y * y) - 2 * ratio * F.sum(x * y) + ratio * ratio * F.sum(x * x)
    )
    variance = try_divide(count(x), count(x) - 1) * residual_sum_sq / F.sum(x) ** 2
    pivoted = (
        user_metrics.groupBy("metric")
        .pivot("experiment_variant", ARMS)
        .agg(count(x).alias("users"), ratio.alias("value"), variance.alias("variance"))
    )
    return (
        sessions.sparkSession.tvf.explode(lit(list(ratios)))
        .toDF("metric")
        .join(pivoted, "metric", "left")
        .fillna(0, ["control_users", "treatment_users"])
        .select(
            "metric",
            "control_users",
            "treatment_users",
            "control_value",
            "treatment_value",
            (col("treatment_value") - col("control_value")).alias("difference"),
            sqrt(col("control_variance") + col("treatment_variance")).alias(
                "std_error"
            ),
        )
        .withColumn("z_stat", try_divide("difference", "std_error"))
        .withColumn("p_value", two_sided_normal_p_value(col("z_stat")))
    )


def variance_reduced_lift(
    spark: SparkSession, data_dir: str, pre_period_days: int = 28
) -> DataFrame:
    """Estimate the lift in converted sessions per user (y), both raw and adjusted for the pre-period count (x).

    The CUPED adjustment (Deng et al., 2013) subtracts the part of y that x predicts. The adjusted mean and variance
    are derived from each arm's moments, so a single aggregation over users produces both rows.
    """
    actions = spark.read.parquet(f"{data_dir}/shop_actions.parquet")

    first_date = actions.agg(F.min("timestamp_ms").alias("first_ms")).select(
        utc_date("first_ms")
    )
    users = (
        build_sessions(actions)
        .withColumn(
            "is_earlier",
            datediff(utc_date("start_ms"), first_date.scalar()) < pre_period_days,
        )
        .groupBy("user_id")
        .agg(
            F.sum(when(col("is_earlier"), col("converted")).otherwise(0)).alias("x"),
            F.sum(when(~col("is_earlier"), col("converted"))).alias("y"),
        )
        .filter(col("y").isNotNull())
        .withColumn("experiment_variant", experiment_variant())
    )

    slope = coalesce(try_divide(covar_pop("x", "y"), var_pop("x")), lit(0.0))
    estimates = []
    for method, theta in (("raw", lit(0.0)), ("adjusted", slope)):
        counts, means, variances = {}, {}, {}
        for arm in ARMS:
            x, y = (
                when(col("experiment_variant") == arm, col(name)) for name in ("x", "y")
            )
            sample_variance = (
                var_samp(y) - 2 * theta * covar_samp(x, y) + theta * theta * var_samp(x)
            )
            counts[arm] = count(y)
            means[arm] = avg(y) - theta * (avg(x) - avg("x"))
            # When x predicts y perfectly, floating-point error can make the variance slightly negative.
            variances[arm] = try_divide(F.abs(sample_variance), count(y))
        estimates.append(
            struct(
                lit(method).alias("method"),
                theta.alias("theta"),
                counts["control"].alias("control_users"),
                counts["treatment"].alias("treatment_users"),
                means["control"].alias("control_mean"),
                means["treatment"].alias("treatment_mean"),
                (means["treatment"] - means["control"]).alias("difference"),
                sqrt(variances["control"] + variances["treatment"]).alias("std_error"),
            )
        )
    return users.agg(array(*estimates).alias("methods")).select(inline("methods"))


def ttp_rank_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare returning users' time to purchase using exact medians and the Mann-Whitney U test.

    Ranking needs cumulative counts ordered by time to purchase. These are computed within one-minute buckets, each
    with at most 60,000 distinct values, and then offset by the totals of the preceding buckets.
    """
    actions = spark.read.parquet(f"{data_dir}/shop_actions.parquet")
    provinces = spark.read.parquet(f"{data_dir}/province_income.parquet")

    # Coalesce makes the join key non-nullable. Otherwise the join below would add a null filter to only one side,
    # and Spark would compute ttp_counts twice instead of reusing its shuffle.
    ttp_counts = (
        assign_provinces(sessionize(deduplicate_events(actions)), provinces)
        .filter(
            (col("event_type") == PURCHASE)
            & (utc_date("timestamp_ms") > utc_date("first_seen_ms"))
        )
        .groupBy((col("timestamp_ms") - col("session_start_ms")).alias("ttp_ms"))
        .agg(
            count_if(~is_treatment()).alias("control"),
            count_if(is_treatment()).alias("treatment"),
        )
        .withColumn("minute", coalesce(floor(col("ttp_ms") / MINUTE_MS), lit(0)))
    )
    minute_offsets = (
        ttp_counts.groupBy("minute")
        .agg(*[F.sum(arm).alias(arm) for arm in ARMS])
        .select(
            "minute",
            *[
                (F.sum(arm).over(Window.orderBy("minute")) - col(arm)).alias(
                    f"{arm}_earlier"
                )
                for arm in ARMS
            ],
            *[
                F.sum(arm).over(Window.partitionBy()).alias(f"{arm}_total")
                for arm in ARMS
            ],
        )
    )
    minute_window = Window.partitionBy("minute").orderBy("ttp_ms")
    ranked = ttp_counts.join(minute_offsets, "minute").withColumns(
        {
            f"{arm}_below": col(f"{arm}_earlier")
            + F.sum(arm).over(minute_window)
            - col(arm)
            for arm in ARMS
        }
    )

    medians = []
    for arm in ARMS:
        count_below = col(f"{arm}_below")
        midpoint = col(f"{arm}_total") / 2
        is_median = (col(arm) > 0) & midpoint.between(
            count_below, count_below + col(arm)
        )
        medians.append(
            (avg(when(is_median, col("ttp_ms"))) / 1000).alias(f"{arm}_median")
        )
    tie_count = col("control") + col("treatment")
    totals = ranked.agg(
        F.sum("control").alias("control_count"),
        F.sum("treatment").alias("treatment_count"),
        *medians,
        F.sum(col("control") * (col("treatment_below") + col("treatment") / 2)).alias(
            "u_statistic"
        ),
        F.sum(tie_count**3 - tie_count).alias("ties"),
        count("*").alias("distinct_times"),
    ).fillna(0, ["control_count", "treatment_count", "u_statistic"])

    num_pairs = col("control_count").cast("double") * col("treatment_count")
    sample_size = col("control_count").cast("double") + col("treatment_count")
    variance = (
        num_pairs
        / 12
        * (sample_size + 1 - try_divide("ties", sample_size * (sample_size - 1)))
    )
    z_stat = when(
        col("distinct_times") > 1,
        try_divide(col("u_statistic") - num_pairs / 2, sqrt(variance)),
    )
    return (
        totals.withColumn("faster_probability", try_divide("u_statistic", num_pairs))
        .withColumn("z_stat", z_stat)
        .drop("ties", "distinct_times")
    )


def heavy_user_sensitivity(
    spark: SparkSession,
    data_dir: str,
    cutoffs_per_mille: tuple[int, ...] = (990, 999, 1000),
) -> DataFrame:
    """Compute conversion and time to purchase per arm with and without the most active users, such as bots."""
    actions = spark.read.parquet(f"{data_dir}/shop_actions.parquet")

    sum_aggs = [
        F.sum(name).alias(name)
        for name in ("converted", "purchase_count", "ttp_total_ms")
    ]
    histogram = (
        build_sessions(actions)
        .groupBy("user_id")
        .agg(
            F.sum("event_count").alias("events"),
            count("*").alias("sessions"),
            *sum_aggs,
        )
        .groupBy("events", experiment_variant().alias("experiment_variant"))
        .agg(count("*").alias("users"), F.sum("sessions").alias("sessions"), *sum_aggs)
    )

    # N events yield at most sqrt(2 N) distinct per-user event counts, so these windows stay small.
    less_active_window = Window.orderBy("events").rangeBetween(
        Window.unboundedPreceding, -1
    )
    return (
        histogram.withColumn(
            "less_active_users",
            coalesce(F.sum("users").over(less_active_window), lit(0)),
        )
        .withColumn("all_users", F.sum("users").over(Window.partitionBy()))
        .withColumn("kept_per_mille", explode(lit(list(cutoffs_per_mille))))
        .filter(
            1000 * col("less_active_users") < col("kept_per_mille") * col("all_users")
        )
        .withColumn(
            "event_limit", F.max("events").over(Window.partitionBy("kept_per_mille"))
        )
        .groupBy("kept_per_mille", "experiment_variant", "event_limit")
        .agg(
            F.sum("users").alias("total_users"),
            F.sum("sessions").alias("total_sessions"),
            (F.sum("converted") / F.sum("sessions")).alias("cvr"),
            try_divide(F.sum("ttp_total_ms"), 1000 * F.sum("purchase_count")).alias(
                "mean_ttp_seconds"
            ),
        )
    )


def session_gap_sensitivity(
    spark: SparkSession,
    data_dir: str,
    gaps_in_minutes: tuple[int, ...] = (5, 15, 30, 60, 360),
) -> DataFrame:
    """Compute the primary metrics per arm for alternatives to the default 30-minute session gap.

    A slot sized to the shortest gap never spans sessions under any gap, so events are aggregated only once, and a
    single pass over each user's slots finds the session starts for all gaps.
    """
    events = deduplicate_events(spark.read.parquet(f"{data_dir}/shop_actions.parquet"))

    user_window = Window.partitionBy("user_id").orderBy("start_ms")
    preceding_window = user_window.rowsBetween(Window.unboundedPreceding, -1)
    idle_ms = col("idle_ms")
    session_starts = [
        F.max(
            when(idle_ms.isNull() | (idle_ms > gap * MINUTE_MS), col("start_ms"))
        ).over(user_window)
        for gap in gaps_in_minutes
    ]
    slots = (
        build_activity_slots(events, min(gaps_in_minutes) * MINUTE_MS)
        .withColumn("idle_ms", col("start_ms") - lag("end_ms").over(user_window))
        .withColumn(
            "earlier_purchase_ms", F.max("first_purchase_ms").over(preceding_window)
        )
        .withColumn(
            "session_starts",
            map_from_arrays(lit(list(gaps_in_minutes)), array(*session_starts)),
        )
        .withColumn("experiment_variant", experiment_variant())
        .select("*", explode("session_starts").alias("gap_minutes", "session_start_ms"))
    )

    # Count each session at its first slot, and each conversion at the session's first slot with a purchase.
    slot_offset_ms = (col("start_ms") - col("session_start_ms")).cast("double")
    already_converted = coalesce(
        col("earlier_purchase_ms") >= col("session_start_ms"), lit(False)
    )
    session_count = count_if(slot_offset_ms == 0)
    converted_count = count_if((col("converted") == 1) & ~already_converted)
    ttp_total_ms = F.sum(col("ttp_total_ms") + col("purchase_count") * slot_offset_ms)
    return slots.groupBy("gap_minutes", "experiment_variant").agg(
        session_count.alias("total_sessions"),
        converted_count.alias("converted_sessions"),
        (converted_count / session_count).alias("cvr"),
        (F.sum("items_viewed") / session_count).alias("avg_session_depth"),
        try_divide(ttp_total_ms, 1000 * F.sum("purchase_count")).alias(
            "mean_ttp_seconds"
        ),
    )


def bootstrap_lift_intervals(
    spark: SparkSession, data_dir: str, num_resamples: int = 1000, seed: int = 1
) -> DataFrame:
    """Bootstrap 95% confidence intervals for conversion lift and time-to-purchase reduction over returning users.

    The Poisson bootstrap (Chamandy et al., 2012) weights each user by a Poisson count, which approximates sampling with
    replacement without coordination between tasks. All resamples are partially aggregated map-side before the shuffle.
    """
    actions = (
        spark.read.parquet(f"{data_dir}/shop_actions.parquet")
        .withColumnsRenamed(EVENT_COLUMN_RENAMES)
        .select(*EVENT_KEY)
    )
    provinces = spark.read.parquet(f"{data_dir}/province_income.parquet")

    # Only purchases are counted individually, so other events can skip the deduplication shuffle.
    is_purchase = col("event_type") == PURCHASE
    events = (
        actions.filter(is_purchase).distinct().unionByName(actions.filter(~is_purchase))
    )

    # A session that runs past the user's first day is included, but time to purchase only uses its later purchases.
    is_returning = utc_date("start_ms") > utc_date("first_seen_ms")
    slot_offset_ms = (col("start_ms") - col("session_start_ms")).cast("double")
    ttp_total_ms = col("ttp_total_ms") + col("purchase_count") * slot_offset_ms
    sessions = (
        label_sessions(build_activity_slots(events))
        .groupBy("user_id", "session_start_ms")
        .agg(
            bool_or(is_returning).alias("is_returning"),
            F.max("converted").alias("converted"),
            F.sum(when(is_returning, col("purchase_count"))).alias("purchases"),
            F.sum(when(is_returning, ttp_total_ms)).alias("ttp_ms"),
        )
        .filter(col("is_returning"))
    )
    user_totals = (
        assign_provinces(sessions, provinces)
        .groupBy("user_id")
        .agg(
            count("*").alias("sessions"),
            F.sum("converted").alias("converted"),
            F.sum("purchases").alias("purchases"),
            F.sum("ttp_ms").alias("ttp_ms"),
        )
    )

    # Resample 0 gives every user a weight of 1, which yields the point estimates.
    poisson_count = sum(
        (col("draw") > probability).cast("int") for probability in POISSON_CDF
    )
    weight = col("weight")
    # Set the partition count explicitly, since AQE would size the partitions before the explode multiplies the rows.
    resampled = (
        user_totals.withColumn("experiment_variant", experiment_variant())
        .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
        .withColumn("resample", explode(sequence(lit(0), lit(num_resamples))))
        .withColumn("draw", uniform_draw(seed, "user_id", "resample"))
        .withColumn("weight", when(col("resample") == 0, 1).otherwise(poisson_count))
        .groupBy("resample")
        .pivot("experiment_variant", ARMS)
        .agg(
            try_divide(
                F.sum(weight * col("converted")), F.sum(weight * col("sessions"))
            ).alias("cvr"),
            try_divide(
                F.sum(weight * col("ttp_ms")), 1000 * F.sum(weight * col("purchases"))
            ).alias("ttp"),
        )
    )

    metrics = {
        "cvr_lift": col("treatment_cvr") - col("control_cvr"),
        "ttp_reduction": col("control_ttp") - col("treatment_ttp"),
    }
    intervals = [
        struct(
            lit(metric).alias("metric"),
            F.max(when(col("resample") == 0, effect)).alias("estimate"),
            percentile(when(col("resample") > 0, effect), 0.025).alias("lower_bound"),
            percentile(when(col("resample") > 0, effect), 0.975).alias("upper_bound"),
        )
        for metric, effect in metrics.items()
    ]
    return resampled.agg(array(*intervals).alias("intervals")).select(
        inline("intervals")
    )


def randomization_test(
    spark: SparkSession, data_dir: str, num_reassignments: int = 2000, seed: int = 1
) -> DataFrame:
    """Compute a p-value for each province's conversion lift by randomly reassigning its returning users to the arms.

    Users with the same session and conversion counts are exchangeable, so a reassignment only needs the number of
    treated users in each such profile. Each user is assigned by an independent Bernoulli(0.5) draw, and one 64-bit
    hash supplies the draws for 64 users at once.
    """
    actions = spark.read.parquet(f"{data_dir}/shop_actions.parquet")
    provinces = spark.read.parquet(f"{data_dir}/province_income.parquet")

    users = (
        build_sessions(actions)
        .filter(col("is_returning"))
        .groupBy("user_id")
        .agg(count("*").alias("sessions"), F.sum("converted").alias("converted"))
    )
    profile_cols = ["province", "sessions", "converted"]
    profiles = (
        assign_provinces(users, provinces)
        .groupBy(*profile_cols)
        .agg(count("*").alias("users"), count_if(is_treatment()).alias("treated"))
    )

    # Split each profile into 64-user chunks in two steps, repartitioning in between so large profiles don't cause skew.
    user_count, block_size = col("users"), 64 * 256
    chunks = (
        profiles.withColumn(
            "block", explode(sequence(lit(0), user_count - 1, lit(block_size)))
        )
        .withColumn("users", least(user_count - col("block"), lit(block_size)))
        .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
        .withColumn("hand", explode(sequence(lit(0), user_count - 1, lit(64))))
        .withColumn("users", least(user_count - col("hand"), lit(64)))
    )

    # Reassignment 0 is the observed assignment. Only sums matter, so a profile's first chunk holds all treated users.
    random_bits = xxhash64(lit(seed), *profile_cols, "block", "hand", "reassignment")
    simulated_treated = bit_count(
        call_function("shiftrightunsigned", random_bits, (64 - user_count).cast("int"))
    )
    observed_treated = when(col("block") + col("hand") == 0, col("treated")).otherwise(
        0
    )
    treated = when(col("reassignment") == 0, observed_treated).otherwise(
        simulated_treated
    )

    def conversion_rate(arm_users: Column) -> Column:
        return try_divide(
            F.sum(arm_users * col("converted")), F.sum(arm_users * col("sessions"))
        )

    lifts = (
        chunks.withColumn(
            "reassignment", explode(sequence(lit(0), lit(num_reassignments)))
        )
        .withColumn("treated", treated)
        .groupBy("province", "reassignment")
        .agg(
            F.sum(user_count).alias("total_users"),
            (
                conversion_rate(col("treated"))
                - conversion_rate(user_count - col("treated"))
            ).alias("drawn"),
        )
    )

    # The observed assignment counts as a draw, so no p-value is 0. The tolerance keeps floating-point error from
    # breaking exact ties.
    observed_lift = F.max(when(col("reassignment") == 0, col("drawn"))).over(
        Window.partitionBy("province")
    )
    is_as_extreme = F.abs("drawn") >= F.abs("lift") - 1e-12
    return (
        lifts.withColumn("lift", observed_lift)
        .filter(col("lift").isNotNull())
        .groupBy("province", "total_users", "lift")
        .agg(avg(is_as_extreme.cast("int")).alias("p_value"))
    )
