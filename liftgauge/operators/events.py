"""Build the event table from raw actions and produce deterministic extracts of the raw data."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    current_timestamp,
    floor,
    lit,
    row_number,
    struct,
    weekday,
    when,
)

from liftgauge.functions.clickstream import (
    ACTION_SCHEMA,
    EVENT_COLUMN_RENAMES,
    MINUTE_MS,
    event_id,
    is_treatment,
    md5_mod,
    utc_date,
)
from liftgauge.operators.sessions import batch_events_by_day
from liftgauge.workspace import (
    PARQUET_COMPRESSION_OPTIONS,
    MAX_BROADCAST_ROWS,
    new_output_path,
)

EVENT_COLUMN_TYPES = {
    "event_id": "string",
    "session_id": "string",
    "user_id": "long",
    "timestamp_ms": "long",
    "event_type": "string",
    "item_id": "long",
    "category_id": "long",
    "transaction_id": "long",
    "is_treatment": "boolean",
    "context_active": "boolean",
}
EVENT_COLUMNS = list(EVENT_COLUMN_TYPES)

# Schema of the stored, date-partitioned event table. It is explicit because it can't be inferred from an empty table.
STORED_EVENT_SCHEMA = ", ".join(
    [
        *map(" ".join, EVENT_COLUMN_TYPES.items()),
        "inserted_at timestamp",
        "event_date date",
    ]
)

# Sample users by a salted hash so that the sample is independent of arm assignment.
SAMPLE_SALT = "cvr_"
SAMPLE_PERCENT = 8


def build_fallback_categories(spark: SparkSession) -> DataFrame:
    """Build the fallback category tree: ids 1 to 99, where each id above 10 has its tens digit as its parent."""
    return spark.range(1, 100, numPartitions=1).select(
        col("id").alias("categoryid"),
        when(col("id") > 10, floor(col("id") / 10)).alias("parentid"),
    )


def assign_categories(df: DataFrame, categories: DataFrame) -> DataFrame:
    """Add ``category_id``, which the source data lacks, by hashing ``item_id`` into the sorted category ids."""
    category_ids = (
        categories.filter(col("categoryid").isNotNull()).select("categoryid").distinct()
    )
    category_count = category_ids.count()
    if category_count == 0:
        return assign_categories(df, build_fallback_categories(df.sparkSession))

    # An unpartitioned window is safe here because the number of categories doesn't grow with traffic.
    category_lookup = category_ids.select(
        col("categoryid").alias("category_id"),
        (row_number().over(Window.orderBy("categoryid")) - 1)
        .cast("long")
        .alias("category_no"),
    )
    if category_count <= MAX_BROADCAST_ROWS:
        category_lookup = broadcast(category_lookup)
    return (
        df.withColumn(
            "category_no", md5_mod(col("item_id").cast("string"), category_count)
        )
        .join(category_lookup, "category_no", "left")
        .drop("category_no")
    )


def get_holiday_dates(holidays: DataFrame) -> DataFrame:
    """Return one row per ``holiday_on`` date, so that joining on the date can't duplicate rows.

    Each date keeps its alphabetically first English name. Values that aren't valid dates in exactly yyyy-MM-dd format
    are dropped. The result has at most one row per calendar day, so it is broadcast.
    """
    return broadcast(
        holidays.filter(col("holiday_date").rlike(r"\A\d{4}-\d{2}-\d{2}\z"))
        .withColumn("holiday_on", col("holiday_date").try_cast("date"))
        .filter(col("holiday_on").isNotNull())
        .groupBy("holiday_on")
        .agg(F.min("english_name").alias("holiday_name"))
    )


def flag_context_days(
    df: DataFrame, date_col: Column, holidays: DataFrame
) -> DataFrame:
    """Add a non-null ``context_active`` flag that is true when ``date_col`` is a Saturday, Sunday or holiday."""
    is_weekend = coalesce(weekday(date_col) >= 5, lit(False))
    return (
        df.join(
            get_holiday_dates(holidays).select("holiday_on"),
            date_col == col("holiday_on"),
            "left",
        )
        .withColumn("context_active", is_weekend | col("holiday_on").isNotNull())
        .drop("holiday_on")
    )


def prepare_events(
    actions: DataFrame, categories: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Deduplicate, sessionize and categorize raw actions, then add the treatment and day context flags.

    Here ``context_active`` is based on the session start date for every event in a session. The output is already
    clustered by event date, so a date-partitioned write needs no extra shuffle.
    """
    events = assign_categories(batch_events_by_day(actions), categories)
    return (
        flag_context_days(events, utc_date("session_start_ms"), holidays)
        .withColumn("is_treatment", is_treatment())
        .select(*EVENT_COLUMNS)
    )


def load_events(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Rebuild the event table from all batches delivered so far, partitioned by date and with a load timestamp.

    The table is overwritten, so reruns don't create duplicates and sessions that span batches aren't split.
    """
    destination = destination or new_output_path(spark, "load_events")
    actions = spark.read.parquet(f"{data_dir}/shop_actions.parquet")
    categories = spark.read.parquet(f"{data_dir}/category_tree.parquet")
    holidays = spark.read.parquet(f"{data_dir}/holiday_calendar.parquet")

    (
        prepare_events(actions, categories, holidays)
        .withColumns(
            {"inserted_at": current_timestamp(), "event_date": utc_date("timestamp_ms")}
        )
        .write.options(**PARQUET_COMPRESSION_OPTIONS)
        .mode("overwrite")
        .partitionBy("event_date")
        .parquet(f"{destination}/events")
    )
    return (
        spark.read.schema(STORED_EVENT_SCHEMA)
        .parquet(f"{destination}/events")
        .select(*EVENT_COLUMNS)
    )


def latest_event_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest event per user and event type, breaking ties by highest event id, then transaction id."""
    actions = spark.read.parquet(f"{data_dir}/shop_actions.parquet").withColumnsRenamed(
        EVENT_COLUMN_RENAMES
    )
    return (
        actions.groupBy("user_id", "event_type")
        .agg(
            F.max(
                struct(
                    "timestamp_ms",
                    event_id().alias("event_id"),
                    "transaction_id",
                    "item_id",
                )
            ).alias("last")
        )
        .select(
            "user_id",
            "event_type",
            "last.event_id",
            "last.timestamp_ms",
            "last.item_id",
            "last.transaction_id",
        )
    )


def earliest_actions(
    spark: SparkSession, data_dir: str, row_limit: int = 250_000
) -> DataFrame:
    """Return the earliest raw rows for a trial run. Sorting on every column makes the extract deterministic.

    A plain sort and limit would send up to ``row_limit`` rows from every input split to one task. Instead, per-minute
    row counts give a cutoff timestamp, and later rows are filtered out before the sort.
    """
    actions = spark.read.parquet(f"{data_dir}/shop_actions.parquet").select(
        *ACTION_SCHEMA.names
    )

    cutoff_df = (
        actions.groupBy(floor(col("timestamp_ms") / MINUTE_MS).alias("minute"))
        .agg(count("*").alias("rows"), F.max("timestamp_ms").alias("last_ms"))
        .withColumn(
            "rows_before", F.sum("rows").over(Window.orderBy("minute")) - col("rows")
        )
        .filter(col("rows_before") < row_limit)
        .agg(F.max("last_ms"))
    )
    return (
        actions.filter(col("timestamp_ms") <= cutoff_df.scalar())
        .orderBy(
            "timestamp_ms",
            "visitorid",
            "itemid",
            "event_type",
            "transactionid",
            "delivered_on",
        )
        .limit(row_limit)
    )


def stable_user_sample(
    spark: SparkSession,
    data_dir: str,
    percent: int = SAMPLE_PERCENT,
    salt: str = SAMPLE_SALT,
) -> DataFrame:
    """Return all raw rows for a fixed percentage of users. Hashing the user id keeps membership stable as data grows."""
    return (
        spark.read.parquet(f"{data_dir}/shop_actions.parquet")
        .select(*ACTION_SCHEMA.names)
        .withColumn(
            "sample_bucket", md5_mod(concat(lit(salt), "visitorid"), 100).cast("int")
        )
        .filter(col("sample_bucket") < percent)
    )
