"""Core data models for experiment reporting: user cohorts, daily context signals and event facts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    datediff,
    explode,
    floor,
    getbit,
    lead,
    least,
    lit,
    map_from_arrays,
    posexplode,
    row_number,
    sequence,
    substring_index,
    timestamp_micros,
    timestamp_millis,
    try_mod,
    try_multiply,
    unix_millis,
    weekday,
    when,
)

from liftgauge.functions.clickstream import (
    CART,
    EVENT_COLUMN_RENAMES,
    KEYWORDS,
    PURCHASE,
    VIEW,
    WEEK_MS,
    category_keyword,
    event_id,
    experiment_variant,
    utc_date,
)
from liftgauge.operators.events import assign_categories, get_holiday_dates
from liftgauge.operators.sessions import (
    SESSION_GAP_MS,
    deduplicate_events,
    gather_by_day,
    label_sessions,
    sessionize_by_day,
)
from liftgauge.releases import replace_table
from liftgauge.workspace import (
    MAX_BROADCAST_ROWS,
    new_output_path,
    sized_tasks,
    spread_by,
    write_scratch,
)

# Missing trend scores default to the midpoint of the 0-100 search interest scale.
DEFAULT_TREND_SCORE = 50

# Event table columns required to build the fact table.
FACT_INPUT_COLUMNS = [
    "event_id",
    "session_id",
    "user_id",
    "timestamp_ms",
    "event_type",
    "item_id",
    "category_id",
]


def assign_provinces(users: DataFrame, provinces: DataFrame) -> DataFrame:
    """Add province columns, assigning each user a province by ``user_id`` modulo the number of provinces.

    The source export has no province, so the remainder is used as an index into the provinces sorted by name.
    Users with a negative remainder match no province. They are outside the experiment, and their rows are dropped.
    """
    # The unpartitioned window is safe because the province table doesn't grow with event volume.
    province_count = provinces.count()
    lookup = provinces.withColumn(
        "province_no", (row_number().over(Window.orderBy("province")) - 1).cast("long")
    )
    if province_count <= MAX_BROADCAST_ROWS:
        lookup = broadcast(lookup)
    # A non-nullable join key avoids a null filter, which Spark would push down into only one branch of a shared scan.
    return (
        users.withColumn(
            "province_no", coalesce(try_mod("user_id", lit(province_count)), lit(-1))
        )
        .join(lookup, "province_no")
        .drop("province_no")
    )


def build_cohorts(events: DataFrame, provinces: DataFrame) -> DataFrame:
    """Return one row per enrolled user with their experiment variant, first-seen time and province."""
    users = events.groupBy("user_id").agg(
        timestamp_millis(F.min("timestamp_ms")).alias("first_seen_at")
    )
    return assign_provinces(users, provinces).select(
        "user_id",
        experiment_variant().alias("experiment_variant"),
        "first_seen_at",
        "province",
    )


def get_trend_scores(trends: DataFrame) -> DataFrame:
    """Return one ``trend_score`` per tracked province and keyword, so that joins on those keys can't fan out.

    Uses the maximum score, or ``DEFAULT_TREND_SCORE`` if all scores are null.
    """
    scores = trends.groupBy("province", "keyword").agg(
        coalesce(F.max("trend_score"), lit(DEFAULT_TREND_SCORE)).alias("trend_score")
    )
    return broadcast(scores) if trends.count() <= MAX_BROADCAST_ROWS else scores


def build_signals(
    events: DataFrame, provinces: DataFrame, holidays: DataFrame, trends: DataFrame
) -> DataFrame:
    """Build holiday, search interest and income signals for each event date, province and keyword."""
    # The collected set stays small: at most one entry per calendar day, regardless of event volume.
    active_dates = (
        events.select(utc_date("timestamp_ms").alias("day"))
        .distinct()
        .agg(collect_set("day"))
    )
    return (
        provinces.join(get_trend_scores(trends), "province", "left")
        .fillna({"trend_score": DEFAULT_TREND_SCORE})
        .withColumn("active_dates", active_dates.scalar())
        .withColumn("signal_date", explode("active_dates"))
        .join(
            get_holiday_dates(holidays), col("signal_date") == col("holiday_on"), "left"
        )
        .withColumn("is_holiday", col("holiday_on").isNotNull().cast("int"))
        .select(
            "signal_date",
            "province",
            "keyword",
            "income_index",
            "is_holiday",
            "holiday_name",
            "trend_score",
            col("is_holiday").cast("double").alias("holiday_score"),
            (col("trend_score") / 100).alias("trend_score_normalized"),
            col("income_index").alias("income_index_normalized"),
        )
    )


def pack_ids(events: DataFrame) -> DataFrame:
    """Null out the ID strings that ``unpack_ids`` can reconstruct from other columns. Other IDs are unchanged."""
    id_suffix = substring_index("session_id", "_", -1).try_cast("long")
    session_no = when(
        col("session_id") == concat_ws("_", "user_id", id_suffix), id_suffix
    )
    return (
        events.withColumns(
            {
                "session_no": session_no,
                "has_own_id": ~col("event_id").eqNullSafe(event_id()),
            }
        )
        .withColumn("session_id", when(col("session_no").isNull(), col("session_id")))
        .withColumn("event_id", when(col("has_own_id"), col("event_id")))
    )


def unpack_ids(events: DataFrame) -> DataFrame:
    """Restore the IDs exactly as they were before ``pack_ids``."""
    derived_session_id = when(
        col("session_no").isNotNull(), concat_ws("_", "user_id", "session_no")
    )
    return (
        events.withColumn("session_id", coalesce("session_id", derived_session_id))
        .withColumn(
            "event_id", when(col("has_own_id"), col("event_id")).otherwise(event_id())
        )
        .drop("session_no", "has_own_id")
    )


def add_session_metrics(events: DataFrame) -> DataFrame:
    """Add the same session metrics as ``sessionize`` to stored events, using their existing ``session_id``.

    Session boundaries are not recomputed, so an event whose timestamp was updated stays in its session. Window
    functions run on one pre-aggregated row per time slot. Events are shuffled once, with their IDs packed, and are
    returned clustered by date.
    """
    slot = coalesce(floor(col("timestamp_ms") / SESSION_GAP_MS), lit(0))
    events = pack_ids(events.select(*FACT_INPUT_COLUMNS, slot.alias("slot")))
    slot_keys = ["user_id", "slot", "session_no", "session_id"]
    n_events = events.count()
    session_window = Window.partitionBy("user_id", "session_no", "session_id")
    slots = (
        events.groupBy(slot_keys)
        .agg(
            F.min("timestamp_ms").alias("start_ms"),
            F.max((col("event_type") == PURCHASE).cast("int")).alias("converted"),
            F.max((col("event_type") == CART).cast("int")).alias("added_to_cart"),
            count_if(col("event_type") == VIEW).alias("items_viewed"),
            count("*").alias("rows"),
        )
        .transform(spread_by, n_events, "user_id")
        .withColumn(
            "first_seen_ms", F.min("start_ms").over(Window.partitionBy("user_id"))
        )
        .withColumns(
            {
                "session_start_ms": F.min("start_ms").over(session_window),
                "converted": F.max("converted").over(session_window),
                "added_to_cart": F.max("added_to_cart").over(session_window),
                "items_viewed": F.sum("items_viewed").over(session_window),
            }
        )
    )
    with sized_tasks(events.sparkSession, n_events):
        slots = write_scratch(slots.drop("start_ms"), "slots")
    return unpack_ids(gather_by_day(events, slots, slot_keys)).drop(
        "slot", "day", "batch_no"
    )


def build_facts(
    events: DataFrame, provinces: DataFrame, holidays: DataFrame, trends: DataFrame
) -> DataFrame:
    """Build fact rows from categorized events processed by ``sessionize`` or ``add_session_metrics``.

    Context columns are populated only if a trend row exists for the event's province and keyword. Otherwise they
    are null, including the holiday columns, and ``context_active`` is true on weekends and null on weekdays.
    Regional and date-based signals are joined separately, which avoids an extra scan of the events to find their
    dates. Out-of-range timestamps become null so that a single malformed record can't fail the build.
    """
    has_context = col("trend_score").isNotNull()
    is_holiday = when(has_context, col("holiday_on").isNotNull())
    seconds_in_session = (col("timestamp_ms") - col("session_start_ms")) / 1000
    return (
        assign_provinces(events, provinces)
        .withColumns(
            {"keyword": category_keyword(), "event_date": utc_date("timestamp_ms")}
        )
        .join(get_trend_scores(trends), ["province", "keyword"], "left")
        .join(
            get_holiday_dates(holidays), col("event_date") == col("holiday_on"), "left"
        )
        .select(
            "event_id",
            "session_id",
            "user_id",
            experiment_variant().alias("experiment_variant"),
            "item_id",
            "category_id",
            "event_type",
            timestamp_micros(try_multiply("timestamp_ms", lit(1000))).alias(
                "event_timestamp"
            ),
            "event_date",
            "province",
            when(col("event_type") == PURCHASE, seconds_in_session).alias(
                "time_to_purchase_seconds"
            ),
            "converted",
            "items_viewed",
            "added_to_cart",
            is_holiday.cast("int").alias("is_holiday"),
            when(has_context, col("holiday_name")).alias("holiday_name"),
            (col("trend_score") / 100).alias("trend_score_normalized"),
            when(has_context, col("income_index")).alias("income_index_normalized"),
            datediff("event_date", utc_date("first_seen_ms"))
            .cast("long")
            .alias("user_tenure_days"),
            (is_holiday | (weekday("event_date") >= 5)).alias("context_active"),
        )
    )


def build_facts_by_day(
    actions: DataFrame,
    categories: DataFrame,
    provinces: DataFrame,
    holidays: DataFrame,
    trends: DataFrame,
) -> DataFrame:
    """Build facts from raw actions with one shuffle of the events. A date-partitioned write needs no extra shuffle."""
    return build_facts(
        assign_categories(sessionize_by_day(actions), categories),
        provinces,
        holidays,
        trends,
    )


def build_slot_facts(
    actions: DataFrame,
    categories: DataFrame,
    provinces: DataFrame,
    holidays: DataFrame,
    trends: DataFrame,
) -> DataFrame:
    """Build context signals and session outcomes for returning users, with one row per time slot and ``keyword``.

    This grain is sufficient for reports that only check whether a session has an event in a given context. Each slot
    falls within one day and one session and stores its keywords as a bitmask, so individual events are never
    shuffled, even for deduplication.
    """
    keyword_bits = map_from_arrays(
        lit(KEYWORDS), lit([1 << index for index in range(len(KEYWORDS))])
    )
    slots = (
        assign_categories(actions.withColumnsRenamed(EVENT_COLUMN_RENAMES), categories)
        .groupBy("user_id", floor(col("timestamp_ms") / SESSION_GAP_MS).alias("slot"))
        .agg(
            F.min("timestamp_ms").alias("start_ms"),
            F.max("timestamp_ms").alias("end_ms"),
            F.max((col("event_type") == PURCHASE).cast("int")).alias("converted"),
            bit_or(keyword_bits[category_keyword()]).alias("keyword_bits"),
        )
    )
    has_context = col("trend_score").isNotNull()
    slot_date = utc_date("start_ms")
    returning_user_slots = (
        label_sessions(slots)
        .withColumn(
            "converted",
            F.max("converted").over(Window.partitionBy("user_id", "session_start_ms")),
        )
        .filter(slot_date > utc_date("first_seen_ms"))
    )
    is_holiday = when(has_context, col("holiday_on").isNotNull())
    return (
        assign_provinces(returning_user_slots, provinces)
        .select("*", posexplode(lit(KEYWORDS)).alias("keyword_no", "keyword"))
        .filter(getbit("keyword_bits", "keyword_no") == 1)
        .join(get_trend_scores(trends), ["province", "keyword"], "left")
        .join(get_holiday_dates(holidays), slot_date == col("holiday_on"), "left")
        .select(
            "user_id",
            "session_start_ms",
            "converted",
            "keyword",
            is_holiday.cast("int").alias("is_holiday"),
            (col("trend_score") / 100).alias("trend_score_normalized"),
            when(has_context, col("income_index")).alias("income_index_normalized"),
            (is_holiday | (weekday(slot_date) >= 5)).alias("context_active"),
        )
    )


def user_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the ``user_cohorts`` temp view with each user's experiment variant, first-seen time and province."""
    actions = spark.read.parquet(f"{data_dir}/shop_actions.parquet").withColumnsRenamed(
        EVENT_COLUMN_RENAMES
    )
    provinces = spark.read.parquet(f"{data_dir}/province_income.parquet")

    build_cohorts(actions, provinces).createOrReplaceTempView("user_cohorts")
    return spark.table("user_cohorts")


def context_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the ``context_signals`` temp view with signals for each observed date, province and keyword."""
    actions = spark.read.parquet(f"{data_dir}/shop_actions.parquet")
    provinces = spark.read.parquet(f"{data_dir}/province_income.parquet")
    holidays = spark.read.parquet(f"{data_dir}/holiday_calendar.parquet")
    trends = spark.read.parquet(f"{data_dir}/search_trends.parquet")

    build_signals(actions, provinces, holidays, trends).createOrReplaceTempView(
        "context_signals"
    )
    return spark.table("context_signals")


def event_facts(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Rebuild the ``event_facts`` table: events with their variant, session outcome, user tenure and daily context.

    The table is partitioned by ``event_date`` so that date filters benefit from partition pruning. Readers see the
    previous version until the new one is fully written.
    """
    destination = destination or new_output_path(spark, "event_facts")
    actions = spark.read.parquet(f"{data_dir}/shop_actions.parquet")
    categories = spark.read.parquet(f"{data_dir}/category_tree.parquet")
    provinces = spark.read.parquet(f"{data_dir}/province_income.parquet")
    holidays = spark.read.parquet(f"{data_dir}/holiday_calendar.parquet")
    trends = spark.read.parquet(f"{data_dir}/search_trends.parquet")

    facts = build_facts_by_day(actions, categories, provinces, holidays, trends)
    return replace_table(
        facts, f"{destination}/event_facts", "event_facts", ["event_date"]
    )


def point_in_time_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each event to the trend score known at event time, rather than to the current snapshot.

    A score is valid until the next score for the same province and keyword. Each score is exploded into one row per
    week of its validity interval, so the as-of join runs as an equi-join that compares an event only with the scores
    for its week.
    """
    actions = spark.read.parquet(f"{data_dir}/shop_actions.parquet")
    categories = spark.read.parquet(f"{data_dir}/category_tree.parquet")
    provinces = spark.read.parquet(f"{data_dir}/province_income.parquet")
    responses = spark.read.parquet(f"{data_dir}/trend_replies.parquet")

    responses = responses.withColumn(
        "fetched_week", floor(unix_millis("fetched_at") / WEEK_MS)
    )
    last_week = lit(responses.agg(F.max("fetched_week")).first()[0])
    history_window = Window.partitionBy("geo_name", "keyword").orderBy("fetched_at")
    scores = (
        responses.unpivot(
            ["geo_name", "fetched_at", "fetched_week"],
            KEYWORDS,
            "keyword",
            "trend_score",
        )
        .filter(col("trend_score").isNotNull())
        .withColumn("replaced_at", lead("fetched_at").over(history_window))
        .withColumn(
            "replaced_week",
            coalesce(lead("fetched_week").over(history_window), last_week),
        )
        .withColumn("week", explode(sequence("fetched_week", "replaced_week")))
    )
    if scores.count() <= MAX_BROADCAST_ROWS:
        scores = broadcast(scores)

    # Scores don't change after the last response, so clamp later events to that response's week.
    events = assign_provinces(
        assign_categories(deduplicate_events(actions), categories), provinces
    ).select(
        event_id().alias("event_id"),
        timestamp_millis("timestamp_ms").alias("event_timestamp"),
        "province",
        category_keyword().alias("keyword"),
        least(floor(col("timestamp_ms") / WEEK_MS), last_week).alias("week"),
    )
    join_conditions = [
        events["province"] == scores["geo_name"],
        events["keyword"] == scores["keyword"],
        events["week"] == scores["week"],
        events["event_timestamp"] >= scores["fetched_at"],
        scores["replaced_at"].isNull()
        | (events["event_timestamp"] < scores["replaced_at"]),
    ]
    return events.join(scores, join_conditions, "left").select(
        "event_id",
        "event_timestamp",
        "province",
        events["keyword"],
        coalesce("trend_score", lit(DEFAULT_TREND_SCORE)).alias("trend_score"),
        col("fetched_at").alias("score_fetched_at"),
    )
