"""Data quality reports: delivery statistics, event validation, traffic anomalies and context coverage."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    covar_pop,
    datediff,
    explode,
    floor,
    lit,
    pmod,
    sqrt,
    stddev_pop,
    substring_index,
    timestamp_millis,
    try_divide,
    unix_date,
    unix_millis,
    var_pop,
    weekday,
    when,
)

from liftgauge.functions.clickstream import (
    EVENT_KEY,
    EVENT_COLUMN_RENAMES,
    HOUR_MS,
    PURCHASE,
    WEEK_MS,
    category_keyword,
    event_id,
    experiment_variant,
    utc_date,
)
from liftgauge.operators.events import (
    assign_categories,
    flag_context_days,
    get_holiday_dates,
)
from liftgauge.operators.models import (
    assign_provinces,
    build_facts,
    point_in_time_trends,
)
from liftgauge.operators.sessions import build_sessions, deduplicate_events, sessionize
from liftgauge.workspace import new_run_folder

HOURS_PER_WEEK = 168


def delivery_audit(
    spark: SparkSession, data_dir: str, late_after_days: int = 7
) -> DataFrame:
    """Count the new, late and resent events and the duplicate rows in each delivery."""
    actions = spark.read.parquet(f"{data_dir}/shop_actions.parquet").withColumnsRenamed(
        EVENT_COLUMN_RENAMES
    )

    is_new = col("delivered_on") == col("first_delivered_on")
    delay_days = when(is_new, datediff("delivered_on", utc_date("timestamp_ms")))
    # collect_set holds at most one entry per delivery, regardless of how many duplicates an event has.
    event_counts = (
        actions.groupBy(*EVENT_KEY)
        .agg(
            F.min("delivered_on").alias("first_delivered_on"),
            collect_set("delivered_on").alias("deliveries"),
        )
        .withColumn("delivered_on", explode("deliveries"))
        .groupBy("delivered_on")
        .agg(
            count_if(is_new).alias("new_events"),
            count_if(~is_new).alias("resent_events"),
            count_if(delay_days > late_after_days).alias("late_events"),
            F.max(delay_days).alias("max_delay_days"),
        )
    )
    row_counts = actions.groupBy("delivered_on").agg(count("*").alias("raw_rows"))
    new_user_counts = (
        actions.groupBy("user_id")
        .agg(F.min("delivered_on").alias("delivered_on"))
        .groupBy("delivered_on")
        .agg(count("*").alias("new_users"))
    )
    return (
        row_counts.join(event_counts, "delivered_on")
        .join(new_user_counts, "delivered_on", "left")
        .select(
            "delivered_on",
            "raw_rows",
            "new_events",
            "resent_events",
            (col("raw_rows") - col("new_events") - col("resent_events")).alias(
                "repeated_rows"
            ),
            "late_events",
            "max_delay_days",
            coalesce("new_users", lit(0)).alias("new_users"),
        )
    )


def late_revisions(
    spark: SparkSession, data_dir: str, late_after_days: int = 7
) -> DataFrame:
    """Measure how late-arriving data changes daily sessions and conversion, to assess how reliable recent metrics are.

    The ``first`` columns are computed from the rows delivered on time, and the ``final`` columns from all rows.
    """
    actions = spark.read.parquet(f"{data_dir}/shop_actions.parquet")

    on_time_actions = actions.filter(
        datediff("delivered_on", utc_date("timestamp_ms")) <= late_after_days
    )
    return (
        build_sessions(on_time_actions)
        .withColumn("version", lit("first"))
        .unionByName(build_sessions(actions).withColumn("version", lit("final")))
        .withColumn("session_date", utc_date("start_ms"))
        .groupBy("experiment_variant", "session_date")
        .pivot("version", ["first", "final"])
        .agg(count("converted").alias("sessions"), avg("converted").alias("cvr"))
        .fillna(0, ["first_sessions", "final_sessions"])
        .withColumn("cvr_revision", col("final_cvr") - col("first_cvr"))
    )


def duplicate_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event IDs shared by multiple events, e.g. when a payment is retried with a new transaction ID."""
    events = deduplicate_events(spark.read.parquet(f"{data_dir}/shop_actions.parquet"))
    return (
        events.groupBy("user_id", "timestamp_ms", "item_id", "event_type")
        .agg(
            count("*").alias("n_records"),
            F.min("transaction_id").alias("min_transaction_id"),
            F.max("transaction_id").alias("max_transaction_id"),
        )
        .filter(col("n_records") > 1)
        .select(
            event_id().alias("event_id"),
            "user_id",
            "n_records",
            "min_transaction_id",
            "max_transaction_id",
        )
    )


def transaction_id_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases without a transaction ID and non-purchase events that have one."""
    events = deduplicate_events(spark.read.parquet(f"{data_dir}/shop_actions.parquet"))

    is_purchase = col("event_type") == PURCHASE
    is_id_missing = col("transaction_id").isNull()
    return events.filter(is_purchase == is_id_missing).withColumn(
        "violation", when(is_purchase, "missing_id").otherwise("unexpected_id")
    )


def approx_heavy_hitters(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find visitors and items that account for at least ``min_share`` of the raw rows, such as bots and bestsellers.

    With map-side partial aggregation, a hot key is shuffled only once per task. The counts are exact.
    """
    actions = spark.read.parquet(f"{data_dir}/shop_actions.parquet")

    total_rows = actions.count()
    return (
        actions.select(col("visitorid").alias("visitor"), col("itemid").alias("item"))
        .unpivot([], ["visitor", "item"], "id_kind", "id_value")
        .groupBy("id_kind", "id_value")
        .agg(count("*").alias("approx_rows"))
        .filter(col("approx_rows") / total_rows >= min_share)
        .withColumn("total_rows", lit(total_rows).cast("long"))
    )


def robot_suspects(
    spark: SparkSession,
    data_dir: str,
    max_hours: float = 6,
    max_events: int = 200,
    max_daily_sessions: int = 12,
) -> DataFrame:
    """Find suspected bots and report their contribution to their arm's metrics.

    Visitors are flagged by session duration, events per session or sessions per day. Unlike a traffic share
    threshold, these absolute thresholds keep detecting bots as traffic grows.
    """
    actions = spark.read.parquet(f"{data_dir}/shop_actions.parquet")

    user_day_window = Window.partitionBy("user_id", utc_date("start_ms"))
    is_suspected_bot = (
        (col("longest_session_hours") > max_hours)
        | (col("busiest_session_events") > max_events)
        | (col("busiest_day_sessions") > max_daily_sessions)
    )
    return (
        build_sessions(actions)
        .withColumn("sessions_that_day", count("*").over(user_day_window))
        .groupBy("user_id")
        .agg(
            (F.max(col("end_ms") - col("start_ms")) / HOUR_MS).alias(
                "longest_session_hours"
            ),
            F.max("event_count").alias("busiest_session_events"),
            F.max("sessions_that_day").alias("busiest_day_sessions"),
            count("*").alias("total_sessions"),
            F.sum("converted").alias("converted_sessions"),
            F.sum("purchase_count").alias("purchase_count"),
            try_divide(F.sum("ttp_total_ms"), 1000 * F.sum("purchase_count")).alias(
                "mean_ttp_seconds"
            ),
        )
        .filter(is_suspected_bot)
        .withColumn("experiment_variant", experiment_variant())
    )


def traffic_anomalies(
    spark: SparkSession, data_dir: str, lookback_weeks: int = 4, max_score: float = 5
) -> DataFrame:
    """Detect tracking outages and traffic spikes by comparing hourly visitors with the same hour in previous weeks.

    Hours without events are zero-filled between the first and last event of the period covered by the deliveries.
    An hour outside that range (e.g. due to clock skew) appears only if it has events, and is excluded from scoring
    and from baselines. The score is the difference between the square roots of the observed and expected counts,
    scaled to a standard deviation of 1 under Poisson arrivals. The first week has no baseline.
    """
    actions = spark.read.parquet(f"{data_dir}/shop_actions.parquet")

    temp_path = new_run_folder(spark, "active_hours")
    hour = floor(col("timestamp_ms") / HOUR_MS)
    actions.groupBy(hour.alias("hour")).agg(
        count_distinct("visitorid").alias("visitors")
    ).write.parquet(temp_path)
    active_hours = spark.read.parquet(temp_path)

    delivery_hour = unix_date("delivered_on").cast("long") * 24
    bounds = actions.agg(
        F.min(delivery_hour) - HOURS_PER_WEEK, F.max(delivery_hour) + 23
    ).first()
    min_hour, max_hour = (
        active_hours.filter(col("hour").between(*bounds))
        .agg(F.min("hour"), F.max("hour"))
        .first()
    )
    hour_spine = (
        spark.range(0) if min_hour is None else spark.range(min_hour, max_hour + 1)
    )
    hourly_visitors = (
        hour_spine.toDF("hour")
        .join(active_hours, "hour", "full")
        .fillna({"visitors": 0})
    )

    in_period = col("hour").between(min_hour, max_hour)
    hour_of_week = when(in_period, pmod("hour", lit(HOURS_PER_WEEK))).otherwise(
        col("hour")
    )
    baseline_window = (
        Window.partitionBy(in_period, hour_of_week)
        .orderBy("hour")
        .rowsBetween(-lookback_weeks, -1)
    )
    std_error = sqrt(1 + try_divide(lit(1), count("*").over(baseline_window))) / 2
    anomaly_type = when(col("score") < -max_score, "drop").when(
        col("score") > max_score, "surge"
    )
    return (
        hourly_visitors.withColumn(
            "expected_visitors", avg("visitors").over(baseline_window)
        )
        .withColumn("score", (sqrt("visitors") - sqrt("expected_visitors")) / std_error)
        .withColumn("hour_start", timestamp_millis(col("hour") * HOUR_MS))
        .select(
            "hour_start",
            "visitors",
            "expected_visitors",
            "score",
            anomaly_type.alias("finding"),
        )
    )


def context_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows per province and keyword that lack context and so are excluded from the context segments.

    A fact row with no matching trend row has no holiday flag. On a weekday it then belongs to neither segment,
    even if that day is a holiday. These counts do not depend on sessions, so the events are not sessionized.
    """
    actions = spark.read.parquet(f"{data_dir}/shop_actions.parquet")
    categories = spark.read.parquet(f"{data_dir}/category_tree.parquet")
    provinces = spark.read.parquet(f"{data_dir}/province_income.parquet")
    holidays = spark.read.parquet(f"{data_dir}/holiday_calendar.parquet")
    trends = spark.read.parquet(f"{data_dir}/search_trends.parquet")

    is_weekday = weekday("event_date") < 5
    fact_counts = (
        assign_provinces(
            assign_categories(deduplicate_events(actions), categories), provinces
        )
        .withColumn("event_date", utc_date("timestamp_ms"))
        .join(
            get_holiday_dates(holidays), col("event_date") == col("holiday_on"), "left"
        )
        .groupBy("province", category_keyword().alias("keyword"))
        .agg(
            count("*").alias("fact_rows"),
            count_if(is_weekday).alias("weekday_rows"),
            count_if(is_weekday & col("holiday_on").isNotNull()).alias(
                "weekday_holiday_rows"
            ),
        )
    )
    score_sources = trends.groupBy("province", "keyword").agg(
        when(count("trend_score") > 0, "measured")
        .otherwise("default")
        .alias("score_source")
    )
    is_unmatched = col("score_source").isNull()
    return fact_counts.join(score_sources, ["province", "keyword"], "left").select(
        "province",
        "keyword",
        "fact_rows",
        when(is_unmatched, col("fact_rows")).otherwise(0).alias("missing_context_rows"),
        when(is_unmatched, col("weekday_rows")).otherwise(0).alias("unsegmented_rows"),
        when(is_unmatched, col("weekday_holiday_rows"))
        .otherwise(0)
        .alias("lost_holiday_rows"),
        coalesce("score_source", lit("none")).alias("score_source"),
    )


def trend_signal_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each keyword's traffic share on its search interest, to assess the trend feed as a boosting signal.

    There is one observation per province and week with events for the keyword, using point-in-time search interest.
    A correlation near 0 means that the feed does not predict what shoppers look for.
    """
    province_week_window = Window.partitionBy("province", "week")
    weekly_shares = (
        point_in_time_trends(spark, data_dir)
        .groupBy(
            "province",
            floor(unix_millis("event_timestamp") / WEEK_MS).alias("week"),
            "keyword",
        )
        .agg(
            count("*").alias("events"),
            avg(when(col("score_fetched_at").isNotNull(), col("trend_score"))).alias(
                "interest"
            ),
        )
        .withColumn("share", col("events") / F.sum("events").over(province_week_window))
        .filter(col("interest").isNotNull())
    )
    covariance = covar_pop("share", "interest")
    return weekly_shares.groupBy("keyword").agg(
        count("*").alias("observations"),
        avg("interest").alias("mean_interest"),
        avg("share").alias("mean_share"),
        try_divide(covariance, var_pop("interest")).alias("share_per_point"),
        try_divide(covariance, stddev_pop("share") * stddev_pop("interest")).alias(
            "correlation"
        ),
    )


def context_flag_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the session-level and event-level context flags.

    The event table uses the session start date. The fact table uses each event's date, and flags a holiday
    only where the province and keyword have a matching trend row.
    """
    actions = spark.read.parquet(f"{data_dir}/shop_actions.parquet")
    categories = spark.read.parquet(f"{data_dir}/category_tree.parquet")
    provinces = spark.read.parquet(f"{data_dir}/province_income.parquet")
    holidays = spark.read.parquet(f"{data_dir}/holiday_calendar.parquet")
    trends = spark.read.parquet(f"{data_dir}/search_trends.parquet")

    events = assign_categories(sessionize(deduplicate_events(actions)), categories)
    facts = (
        build_facts(events, provinces, holidays, trends)
        .withColumnRenamed("context_active", "event_flag")
        .withColumn(
            "session_start_ms", substring_index("session_id", "_", -1).cast("long")
        )
    )
    return (
        flag_context_days(facts, utc_date("session_start_ms"), holidays)
        .groupBy(
            "experiment_variant",
            col("context_active").alias("session_flag"),
            "event_flag",
        )
        .agg(
            count("*").alias("event_count"),
            count_distinct("session_id").alias("session_count"),
            count_if(col("event_type") == PURCHASE).alias("purchase_count"),
        )
        .withColumn("agrees", col("session_flag").eqNullSafe(col("event_flag")))
    )
