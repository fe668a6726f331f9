"""Streaming monitors for a running experiment: sample ratio, conversion, traffic, abandoned carts and item popularity."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    bool_or,
    col,
    count,
    count_if,
    date_from_unix_date,
    datediff,
    desc,
    explode,
    floor,
    lit,
    row_number,
    spark_partition_id,
    timestamp_millis,
    try_divide,
    unix_millis,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from liftgauge.functions.clickstream import (
    ACTION_SCHEMA,
    CART,
    DAY_MS,
    EVENT_KEY,
    EVENT_COLUMN_RENAMES,
    MINUTE_MS,
    PURCHASE,
    VIEW,
    experiment_variant,
    is_treatment,
    utc_date,
)
from liftgauge.functions.statistics import sample_ratio_test
from liftgauge.operators.events import flag_context_days
from liftgauge.operators.key_filters import build_key_filter
from liftgauge.operators.models import assign_provinces
from liftgauge.operators.rankings import POPULARITY_DAYS
from liftgauge.plans.incremental import (
    SEEN_EVENT_SCHEMA,
    compact_log,
    current_rows,
    merge_into_sessions,
    read_log,
    unseen_events,
)
from liftgauge.streaming.loads import replay_deliveries
from liftgauge.workspace import new_output_path

MAX_DELAY_DAYS = 14
CART_TIMEOUT_MS = 30 * MINUTE_MS

# Spark's watermark starts at 1970 and would drop earlier rows, so event time is shifted forward by 2,000 years.
CLOCK_SHIFT_MS = 730_485 * DAY_MS


def start_sample_ratio_stream(
    spark: SparkSession, landing_path: str, provinces: DataFrame, destination: str
) -> StreamingQuery:
    """Start a stream that maintains ``srm_history``: the cumulative sample ratio mismatch (SRM) test per delivery."""

    def update_srm_history(actions: DataFrame, batch_id: int) -> None:
        users = actions.groupBy(col("visitorid").alias("user_id")).agg(
            F.min("delivered_on").alias("delivered_on")
        )
        if batch_id > 0:
            enrolled = spark.read.parquet(f"{destination}/enrolled").filter(
                col("batch_id") < batch_id
            )
            users = users.join(
                build_key_filter(users.select("user_id")).passing(enrolled),
                "user_id",
                "left_anti",
            )
        users = assign_provinces(users, provinces).select("user_id", "delivered_on")
        users.write.mode("overwrite").parquet(
            f"{destination}/enrolled/batch_id={batch_id}"
        )

        # Union in the delivery dates so that deliveries with no new users still get a row.
        enrolments = (
            spark.read.schema(users.schema)
            .parquet(f"{destination}/enrolled/batch_id={batch_id}")
            .unionByName(actions.select("delivered_on"), allowMissingColumns=True)
            .groupBy("delivered_on")
            .agg(
                count_if(~is_treatment()).alias("control"),
                count_if(is_treatment()).alias("treatment"),
            )
        )
        enrolments.write.mode("overwrite").parquet(
            f"{destination}/enrolments/batch_id={batch_id}"
        )

        cumulative_window = Window.orderBy("delivered_on")
        running_totals = (
            spark.read.parquet(f"{destination}/enrolments")
            .groupBy("delivered_on")
            .agg(
                F.sum(F.sum("control"))
                .over(cumulative_window)
                .alias("observed_control"),
                F.sum(F.sum("treatment"))
                .over(cumulative_window)
                .alias("observed_treatment"),
            )
        )
        sample_ratio_test(running_totals).write.mode("overwrite").parquet(
            f"{destination}/srm_history"
        )

    return (
        spark.readStream.schema(ACTION_SCHEMA)
        .parquet(landing_path, recursiveFileLookup=True)
        .select("visitorid", "delivered_on")
        .writeStream.foreachBatch(update_srm_history)
        .option("checkpointLocation", f"{destination}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def stream_srm_monitor(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Replay the deliveries through ``start_sample_ratio_stream`` and return the SRM test history."""
    destination = destination or new_output_path(spark, "stream_srm_monitor")
    actions = spark.read.parquet(f"{data_dir}/shop_actions.parquet")
    provinces = spark.read.parquet(f"{data_dir}/province_income.parquet")

    for _ in replay_deliveries(actions, f"{destination}/landing"):
        start_sample_ratio_stream(
            spark, f"{destination}/landing", provinces, destination
        ).awaitTermination()
    return spark.read.parquet(f"{destination}/srm_history")


def start_conversion_stream(
    spark: SparkSession, landing_path: str, destination: str
) -> StreamingQuery:
    """Start a stream that maintains ``daily_conversion``: conversion and time to purchase by variant and session start date.

    Each micro-batch retracts the sessions it deleted or replaced and adds the new versions, so late-arriving rows
    correct earlier dates without rereading the other sessions on those dates.
    """

    def update_daily_conversion(actions: DataFrame, batch_id: int) -> None:
        sign = when(col("change_type").isin("delete", "replaced"), -1).otherwise(1)
        corrections = (
            merge_into_sessions(actions, batch_id, destination)
            .groupBy(
                experiment_variant().alias("experiment_variant"),
                utc_date("start_ms").alias("session_date"),
            )
            .agg(
                F.sum(sign).alias("sessions"),
                *[
                    F.sum(sign * col(name)).alias(name)
                    for name in ("converted", "purchase_count", "ttp_total_ms")
                ],
            )
        )
        corrections.write.mode("overwrite").parquet(
            f"{destination}/corrections/batch_id={batch_id}"
        )

        daily_metrics = (
            spark.read.parquet(f"{destination}/corrections")
            .groupBy("experiment_variant", "session_date")
            .agg(
                F.sum("sessions").alias("total_sessions"),
                F.sum("converted").alias("converted_sessions"),
                try_divide(F.sum("converted"), F.sum("sessions")).alias("cvr"),
                try_divide(F.sum("ttp_total_ms"), 1000 * F.sum("purchase_count")).alias(
                    "mean_ttp_seconds"
                ),
            )
            .filter(col("total_sessions") > 0)
        )
        daily_metrics.write.mode("overwrite").parquet(f"{destination}/daily_conversion")

    return (
        spark.readStream.schema(ACTION_SCHEMA)
        .parquet(landing_path, recursiveFileLookup=True)
        .writeStream.foreachBatch(update_daily_conversion)
        .option("checkpointLocation", f"{destination}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def stream_conversion_monitor(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Replay the deliveries through ``start_conversion_stream`` and return the daily conversion metrics."""
    destination = destination or new_output_path(spark, "stream_conversion_monitor")
    actions = spark.read.parquet(f"{data_dir}/shop_actions.parquet")

    for _ in replay_deliveries(actions, f"{destination}/landing"):
        start_conversion_stream(
            spark, f"{destination}/landing", destination
        ).awaitTermination()
    return spark.read.parquet(f"{destination}/daily_conversion")


def start_late_rows_stream(
    spark: SparkSession, landing_path: str, destination: str
) -> StreamingQuery:
    """Start a stream that appends rows arriving too late for the hourly traffic counts to ``late_rows``."""
    return (
        spark.readStream.schema(ACTION_SCHEMA)
        .parquet(landing_path, recursiveFileLookup=True)
        .filter(datediff("delivered_on", utc_date("timestamp_ms")) > MAX_DELAY_DAYS)
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{destination}/late_rows_checkpoint")
        .trigger(availableNow=True)
        .start(f"{destination}/late_rows")
    )


def start_traffic_stream(
    spark: SparkSession, landing_path: str, holidays: DataFrame, destination: str
) -> StreamingQuery:
    """Start a stream that maintains ``hourly_traffic``: event counts by variant and hour, with a context-day flag.

    Views, carts and purchases are counted alongside the total. Hourly windows close after two weeks, so a watermark
    bounds the state. The watermark delay is one day longer than the allowed lateness, so no valid row is dropped as
    long as deliveries arrive in order. Rows that exceed the allowed lateness are first written to ``late_rows``.
    """
    start_late_rows_stream(spark, landing_path, destination).awaitTermination()

    def upsert_hourly_traffic(hourly_counts: DataFrame, batch_id: int) -> None:
        compact_log(
            spark,
            f"{destination}/hourly_traffic",
            batch_id,
            "experiment_variant",
            "hour_start",
        )
        hourly_counts = hourly_counts.withColumn(
            "start_ms", unix_millis("hour.start") - CLOCK_SHIFT_MS
        )
        traffic = flag_context_days(
            hourly_counts, utc_date("start_ms"), holidays
        ).select(
            "experiment_variant",
            timestamp_millis("start_ms").alias("hour_start"),
            "context_active",
            "event_count",
            "view_count",
            "cart_count",
            "purchase_count",
            lit("update").alias("change_type"),
        )
        traffic.write.mode("overwrite").parquet(
            f"{destination}/hourly_traffic/batch_id={batch_id}"
        )

    actions = (
        spark.readStream.schema(ACTION_SCHEMA)
        .parquet(landing_path, recursiveFileLookup=True)
        .withColumnsRenamed(EVENT_COLUMN_RENAMES)
        .withColumn(
            "event_time", timestamp_millis(col("timestamp_ms") + CLOCK_SHIFT_MS)
        )
    )
    # Rows dated after their delivery are still counted, but clock skew must not advance the watermark.
    delay_days = datediff("delivered_on", utc_date("timestamp_ms"))
    on_time_actions = actions.filter(delay_days.between(0, MAX_DELAY_DAYS))
    return (
        on_time_actions.withWatermark("event_time", f"{MAX_DELAY_DAYS + 1} days")
        .unionByName(actions.filter(delay_days < 0))
        .dropDuplicates([*EVENT_KEY, "event_time"])
        .groupBy(
            window("event_time", "1 hour").alias("hour"),
            experiment_variant().alias("experiment_variant"),
        )
        .agg(
            count("*").alias("event_count"),
            count_if(col("event_type") == VIEW).alias("view_count"),
            count_if(col("event_type") == CART).alias("cart_count"),
            count_if(col("event_type") == PURCHASE).alias("purchase_count"),
        )
        .writeStream.outputMode("update")
        .foreachBatch(upsert_hourly_traffic)
        .option("checkpointLocation", f"{destination}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def stream_context_traffic(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Replay the deliveries through ``start_traffic_stream`` and return the hourly counts."""
    destination = destination or new_output_path(spark, "stream_context_traffic")
    actions = spark.read.parquet(f"{data_dir}/shop_actions.parquet")
    holidays = spark.read.parquet(f"{data_dir}/holiday_calendar.parquet")

    for _ in replay_deliveries(actions, f"{destination}/landing"):
        start_traffic_stream(
            spark, f"{destination}/landing", holidays, destination
        ).awaitTermination()
    return current_rows(
        read_log(spark, f"{destination}/hourly_traffic"),
        "experiment_variant",
        "hour_start",
    )


def start_abandoned_carts_stream(
    spark: SparkSession, landing_path: str, destination: str
) -> StreamingQuery:
    """Start a stream that maintains ``abandoned_carts``: carts whose item the user didn't buy within 30 minutes.

    A cart with no matching purchase is inserted immediately, and deleted if one arrives later. Events are grouped
    into 30-minute slots. A cart is cleared (treated as purchased) if it is at or before its slot's last purchase, or
    at most 30 minutes before the next slot's first purchase. Only those two bounds are stored, which avoids joining
    carts to individual purchases. Each micro-batch filters both stored tables to the (user, item, slot) keys it
    affects, no matter how late its rows are.
    """
    cart_key = ["user_id", "item_id", "cart_ms"]
    slot_key = ["user_id", "item_id", "slot"]
    bound_aggs = [
        F.max("until_ms").alias("until_ms"),
        F.min("from_ms").alias("from_ms"),
    ]
    cart_slot = floor(col("cart_ms") / CART_TIMEOUT_MS)

    def update_abandoned_carts(actions: DataFrame, batch_id: int) -> None:
        purchase_slot = floor(col("timestamp_ms") / CART_TIMEOUT_MS)
        cleared_bounds = (
            actions.filter(col("event_type") == PURCHASE)
            .withColumn("slot", explode(array(purchase_slot - 1, purchase_slot)))
            .withColumn(
                "until_ms", when(col("slot") == purchase_slot, col("timestamp_ms"))
            )
            .withColumn(
                "from_ms",
                when(
                    col("slot") < purchase_slot, col("timestamp_ms") - CART_TIMEOUT_MS
                ),
            )
            .groupBy(*slot_key)
            .agg(*bound_aggs)
        )
        carts = actions.filter(col("event_type") == CART).select(
            "user_id",
            "item_id",
            col("timestamp_ms").alias("cart_ms"),
            lit(False).alias("is_listed"),
        )
        if batch_id > 0:
            compact_log(spark, f"{destination}/abandoned_carts", batch_id, *cart_key)
            compact_log(spark, f"{destination}/cleared_times", batch_id, *slot_key)
            key_filter = build_key_filter(
                cleared_bounds.select(slot_key).union(
                    carts.select("user_id", "item_id", cart_slot)
                )
            )
            cart_log = read_log(
                spark, f"{destination}/abandoned_carts", before_batch=batch_id
            ).withColumn("slot", cart_slot)
            existing_carts = current_rows(key_filter.passing(cart_log), *cart_key)
            carts = carts.unionByName(
                existing_carts.select(*cart_key, lit(True).alias("is_listed"))
            )
            existing_bounds = key_filter.passing(
                read_log(spark, f"{destination}/cleared_times", before_batch=batch_id)
            )
            cleared_bounds = (
                cleared_bounds.unionByName(
                    existing_bounds.select(cleared_bounds.columns)
                )
                .groupBy(*slot_key)
                .agg(*bound_aggs)
            )

        bounds_path = f"{destination}/cleared_times/batch_id={batch_id}"
        cleared_bounds.withColumn("change_type", lit("update")).write.mode(
            "overwrite"
        ).parquet(bounds_path)
        cleared_bounds = spark.read.schema(cleared_bounds.schema).parquet(bounds_path)
        is_cleared = (
            (col("cart_ms") <= col("until_ms")) | (col("cart_ms") >= col("from_ms"))
        ).eqNullSafe(True)
        changes = (
            carts.groupBy(*cart_key)
            .agg(bool_or("is_listed").alias("is_listed"))
            .withColumn("slot", cart_slot)
            .join(cleared_bounds, slot_key, "left")
            .filter(col("is_listed") == is_cleared)
            .select(
                *cart_key,
                experiment_variant().alias("experiment_variant"),
                when(col("is_listed"), "delete")
                .otherwise("insert")
                .alias("change_type"),
            )
        )
        changes.write.mode("overwrite").parquet(
            f"{destination}/abandoned_carts/batch_id={batch_id}"
        )

    return (
        spark.readStream.schema(ACTION_SCHEMA)
        .parquet(landing_path, recursiveFileLookup=True)
        .filter(col("event_type").isin(CART, PURCHASE))
        .withColumnsRenamed(EVENT_COLUMN_RENAMES)
        .select("user_id", "item_id", "timestamp_ms", "event_type")
        .writeStream.foreachBatch(update_abandoned_carts)
        .option("checkpointLocation", f"{destination}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def stream_abandoned_carts(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Replay the deliveries through ``start_abandoned_carts_stream`` and return the carts that remain abandoned."""
    destination = destination or new_output_path(spark, "stream_abandoned_carts")
    actions = spark.read.parquet(f"{data_dir}/shop_actions.parquet")

    for _ in replay_deliveries(actions, f"{destination}/landing"):
        start_abandoned_carts_stream(
            spark, f"{destination}/landing", destination
        ).awaitTermination()
    return current_rows(
        read_log(spark, f"{destination}/abandoned_carts"),
        "user_id",
        "item_id",
        "cart_ms",
    )


def start_item_popularity_stream(
    spark: SparkSession, landing_path: str, destination: str
) -> StreamingQuery:
    """Start a stream that maintains ``item_popularity``: items ranked by purchases in the 30 days up to the latest event."""

    def rank_items(actions: DataFrame, batch_id: int) -> None:
        purchases = unseen_events(
            actions.filter(col("event_type") == PURCHASE),
            f"{destination}/purchases",
            batch_id,
        )
        writer = (
            purchases.hint("rebalance", "day_no")
            .write.mode("overwrite")
            .partitionBy("day_no")
        )
        writer.parquet(f"{destination}/purchases/batch_id={batch_id}")
        batch_max_day = actions.agg(
            floor(F.max("timestamp_ms") / DAY_MS).alias("day_no")
        )
        batch_max_day.write.mode("overwrite").parquet(
            f"{destination}/clock/batch_id={batch_id}"
        )
        as_of_day = lit(
            spark.read.parquet(f"{destination}/clock").agg(F.max("day_no")).first()[0]
        ).cast("long")

        # Rank items within each range partition, then offset by the row count of the preceding partitions. Spark
        # samples to choose the range boundaries, so materialize the partitioned rows before using them twice.
        rank_order = [desc("purchase_count"), asc("item_id")]
        item_counts = (
            spark.read.schema(SEEN_EVENT_SCHEMA)
            .parquet(f"{destination}/purchases")
            .filter(col("day_no") > as_of_day - POPULARITY_DAYS)
            .groupBy("item_id")
            .agg(count("*").alias("purchase_count"))
            .repartitionByRange(*rank_order)
            .withColumn("range_no", spark_partition_id())
        )
        item_counts.write.mode("overwrite").parquet(f"{destination}/ranges")
        item_counts = spark.read.schema(item_counts.schema).parquet(
            f"{destination}/ranges"
        )

        rank_offset = F.sum(count("*")).over(Window.orderBy("range_no")) - count("*")
        rank_in_range = row_number().over(
            Window.partitionBy("range_no").orderBy(*rank_order)
        )
        ranking = item_counts.join(
            item_counts.groupBy("range_no").agg(rank_offset.alias("better_items")),
            "range_no",
        ).select(
            "item_id",
            date_from_unix_date(as_of_day.cast("int")).alias("as_of_date"),
            "purchase_count",
            (col("better_items") + rank_in_range).alias("item_rank"),
        )
        ranking.write.mode("overwrite").parquet(f"{destination}/item_popularity")

    return (
        spark.readStream.schema(ACTION_SCHEMA)
        .parquet(landing_path, recursiveFileLookup=True)
        .writeStream.foreachBatch(rank_items)
        .option("checkpointLocation", f"{destination}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def stream_item_popularity(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Replay the deliveries through ``start_item_popularity_stream`` and return the item ranking."""
    destination = destination or new_output_path(spark, "stream_item_popularity")
    actions = spark.read.parquet(f"{data_dir}/shop_actions.parquet")

    for _ in replay_deliveries(actions, f"{destination}/landing"):
        start_item_popularity_stream(
            spark, f"{destination}/landing", destination
        ).awaitTermination()
    return spark.read.parquet(f"{destination}/item_popularity")
