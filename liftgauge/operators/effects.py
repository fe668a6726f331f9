"""Validate the analysis: inject a known effect to check detection, and run A/A tests to check for false positives.

The synthetic effect applies to the treatment arm on holidays and weekends. It shortens time to purchase and
converts a deterministic sample of users with abandoned carts. It is only ever written to a separate table.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    explode,
    floor,
    getbit,
    lit,
    max_by,
    md5,
    posexplode,
    sequence,
    struct,
    substring,
    when,
)

from liftgauge.functions.clickstream import (
    CART,
    DAY_MS,
    EVENT_KEY,
    PURCHASE,
    is_treatment,
    md5_mod,
    utc_date,
)
from liftgauge.functions.statistics import ALPHA, conversion_test
from liftgauge.operators.events import (
    EVENT_COLUMNS,
    SAMPLE_PERCENT,
    SAMPLE_SALT,
    STORED_EVENT_SCHEMA,
    flag_context_days,
    prepare_events,
)
from liftgauge.operators.readouts import (
    compare_arms,
    compute_arm_metrics_from_slots,
    aggregate_slots,
)
from liftgauge.operators.sessions import build_sessions, deduplicate_events, sessionize
from liftgauge.workspace import (
    PARQUET_COMPRESSION_OPTIONS,
    new_output_path,
    new_run_folder,
    sized_tasks,
    spread_by,
)

# Time-to-purchase multiplier for the injected effect, and the exclusive upper bound of synthetic transaction IDs.
TIME_FACTOR = 0.55
SYNTHETIC_ORDER_ID_OFFSET = 1_000_000


def inject_purchases(
    order_events: DataFrame, sample_percent: int, time_factor: float
) -> DataFrame:
    """Apply the effect to cart and purchase events and return the resulting purchases, labeled by ``change_type``.

    Rows with the same ``user_id`` and ``anchor_ms`` form a unit, flagged with ``is_eligible`` and ``has_bought``.
    In an eligible unit, the time elapsed since the anchor is scaled by ``time_factor``. If the unit also has no
    purchase and its user is sampled, its latest cart event becomes a purchase whose event ID marks it as injected.
    """
    is_cart = col("event_type") == CART
    salted_user_id = concat(lit(SAMPLE_SALT), "user_id")
    should_convert = (
        col("is_eligible")
        & ~col("has_bought")
        & (md5_mod(salted_user_id, 100) < sample_percent)
    )

    # Each purchase has its own grouping key. A unit's cart events share a null key, so only the latest is kept.
    purchase_key = when(~is_cart, struct("event_id", "transaction_id"))
    source_events = (
        order_events.filter(when(is_cart, should_convert).otherwise(True))
        .groupBy("user_id", "anchor_ms", purchase_key)
        .agg(
            max_by(
                struct(*order_events.columns), struct("timestamp_ms", "event_id")
            ).alias("last")
        )
        .select("last.*")
    )

    shifted_ms = col("anchor_ms") + floor(
        (col("timestamp_ms") - col("anchor_ms")) * time_factor
    )
    synthetic_event_id = concat_ws(
        "_", "user_id", "timestamp_ms", lit("injected"), "item_id"
    )
    synthetic_order_id = md5_mod(salted_user_id, SYNTHETIC_ORDER_ID_OFFSET)
    return (
        source_events.withColumn("source_timestamp_ms", col("timestamp_ms"))
        .withColumn(
            "timestamp_ms",
            when(col("is_eligible"), shifted_ms).otherwise(col("timestamp_ms")),
        )
        .withColumn(
            "event_id", when(is_cart, synthetic_event_id).otherwise(col("event_id"))
        )
        .withColumn(
            "transaction_id",
            when(is_cart, synthetic_order_id).otherwise(col("transaction_id")),
        )
        .withColumn(
            "change_type", when(is_cart, "added").when(col("is_eligible"), "moved")
        )
        .withColumn("event_type", lit(PURCHASE))
    )


def inject_effect(
    events: DataFrame,
    sample_percent: int = SAMPLE_PERCENT,
    time_factor: float = TIME_FACTOR,
) -> DataFrame:
    """Inject the effect into the events of treatment users whose last session started on a holiday or weekend.

    Purchases shift toward the user's first event but keep their session ID, so they may precede the session start.
    """
    treatment_events = events.filter(col("is_treatment")).withColumn(
        "day_no", floor(col("timestamp_ms") / DAY_MS)
    )
    is_purchase = col("event_type") == PURCHASE

    # Replicate the user summary for each day with a cart or purchase. Adding the day to the join key reduces bot skew.
    is_order_event = col("event_type").isin(CART, PURCHASE)
    user_window = Window.partitionBy("user_id")
    user_days = (
        treatment_events.groupBy("user_id", "day_no")
        .agg(
            F.min("timestamp_ms").alias("first_ms"),
            max_by("context_active", "timestamp_ms").alias("ends_in_context"),
            bool_or(is_purchase).alias("bought"),
            bool_or(is_order_event).alias("has_orders"),
        )
        .select(
            "user_id",
            "day_no",
            "has_orders",
            F.min("first_ms").over(user_window).alias("anchor_ms"),
            max_by("ends_in_context", "day_no").over(user_window).alias("is_eligible"),
            bool_or("bought").over(user_window).alias("has_bought"),
        )
        .filter(col("has_orders"))
    )
    order_events = treatment_events.filter(is_order_event).join(
        user_days, ["user_id", "day_no"]
    )
    purchases = inject_purchases(order_events, sample_percent, time_factor).withColumn(
        "context_active", col("context_active") | col("change_type").eqNullSafe("added")
    )
    unchanged_events = events.filter(~(col("is_treatment") & is_purchase))
    return unchanged_events.select(*EVENT_COLUMNS).unionByName(
        purchases.select(*EVENT_COLUMNS)
    )


def load_observed_events(
    spark: SparkSession, data_dir: str, events_path: str | None
) -> DataFrame:
    """Read the event table at ``events_path``. If it is None, build a temporary one from the raw actions."""
    if events_path is None:
        actions = spark.read.parquet(f"{data_dir}/shop_actions.parquet")
        categories = spark.read.parquet(f"{data_dir}/category_tree.parquet")
        holidays = spark.read.parquet(f"{data_dir}/holiday_calendar.parquet")
        events_path = new_run_folder(spark, "real_events")
        prepare_events(actions, categories, holidays).write.options(
            **PARQUET_COMPRESSION_OPTIONS
        ).parquet(events_path)
    return (
        spark.read.schema(STORED_EVENT_SCHEMA)
        .parquet(events_path)
        .select(*EVENT_COLUMNS)
    )


def apply_known_effect(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    events_path: str | None = None,
) -> DataFrame:
    """Write a copy of the events with the effect injected. Pass ``events_path`` to reuse an existing event table."""
    destination = destination or new_output_path(spark, "apply_known_effect")
    events = load_observed_events(spark, data_dir, events_path)

    with sized_tasks(spark, events.count()):
        inject_effect(events).write.options(**PARQUET_COMPRESSION_OPTIONS).mode(
            "overwrite"
        ).parquet(f"{destination}/planted_events")
    return spark.read.parquet(f"{destination}/planted_events")


def session_known_effect(
    spark: SparkSession,
    data_dir: str,
    sample_percent: int = SAMPLE_PERCENT,
    time_factor: float = TIME_FACTOR,
) -> DataFrame:
    """Return the changes that inject the effect at session level, which keeps each purchase within its session."""
    actions = spark.read.parquet(f"{data_dir}/shop_actions.parquet")
    holidays = spark.read.parquet(f"{data_dir}/holiday_calendar.parquet")

    order_events = sessionize(deduplicate_events(actions)).filter(
        col("event_type").isin(CART, PURCHASE) & is_treatment()
    )
    eligible_events = (
        flag_context_days(order_events, utc_date("session_start_ms"), holidays)
        .filter(col("context_active"))
        .select(
            *EVENT_KEY,
            "event_id",
            "session_id",
            col("session_start_ms").alias("anchor_ms"),
            col("context_active").alias("is_eligible"),
            (col("converted") == 1).alias("has_bought"),
        )
    )
    return inject_purchases(eligible_events, sample_percent, time_factor).select(
        "event_id",
        "transaction_id",
        "change_type",
        "session_id",
        "user_id",
        "item_id",
        "source_timestamp_ms",
        "timestamp_ms",
    )


def effect_recovery(
    spark: SparkSession, data_dir: str, events_path: str | None = None
) -> DataFrame:
    """Compute the significance report with and without the injected effect, to check that the effect is detected.

    Events are not re-sessionized, so a shifted purchase stays in its original session. Both reports are computed
    from time slot aggregates.
    """
    events = load_observed_events(spark, data_dir, events_path)
    provinces = spark.read.parquet(f"{data_dir}/province_income.parquet")
    holidays = spark.read.parquet(f"{data_dir}/holiday_calendar.parquet")
    trends = spark.read.parquet(f"{data_dir}/search_trends.parquet")

    start_columns = {
        "first_seen_ms": F.min("start_ms").over(Window.partitionBy("user_id")),
        "session_start_ms": F.min("start_ms").over(
            Window.partitionBy("user_id", "session_id")
        ),
    }
    # The effect never changes the control arm, so its observed metrics are reused in both scenarios.
    n_events = events.count()
    injected_events = inject_effect(events.filter(col("is_treatment")))
    slot_totals = [
        aggregate_slots(df, provinces, trends, "session_id")
        for df in (events, injected_events)
    ]
    observed_metrics, injected_metrics = (
        compute_arm_metrics_from_slots(
            spread_by(slots, n_events, "user_id").withColumns(start_columns), holidays
        )
        for slots in slot_totals
    )
    is_control = col("experiment_variant") == "control"
    scenarios = when(is_control, lit(["observed", "planted"])).otherwise(
        lit(["observed"])
    )

    observed_metrics = observed_metrics.withColumn("scenario", explode(scenarios))
    injected_metrics = injected_metrics.withColumn("scenario", lit("planted"))
    return compare_arms(
        observed_metrics.unionByName(injected_metrics), by=("scenario", "segment")
    )


def aa_calibration(spark: SparkSession, data_dir: str, salt: str = "aa_") -> DataFrame:
    """Run A/A tests on 128 splits of the control arm. Any significant result is a false positive.

    Split k assigns users by bit k of their salted MD5 hash. Counts are pre-aggregated by the value of each of the
    digest's 16 bytes before being exploded into bits, so each user produces 16 rows rather than 128.
    """
    actions = spark.read.parquet(f"{data_dir}/shop_actions.parquet")

    digest = md5(concat(lit(salt), "user_id"))
    little_endian_bytes = array(
        *[substring("digest", position, 2) for position in range(31, 0, -2)]
    )
    byte_totals = (
        build_sessions(actions)
        .filter(col("is_returning") & ~is_treatment())
        .groupBy("user_id")
        .agg(count("*").alias("sessions"), F.sum("converted").alias("converted"))
        .withColumn("digest", digest)
        .select(
            "sessions",
            "converted",
            posexplode(little_endian_bytes).alias("byte_no", "byte"),
        )
        .groupBy("byte_no", "byte")
        .agg(F.sum("sessions").alias("sessions"), F.sum("converted").alias("converted"))
    )
    bit = getbit(conv("byte", 16, 10).cast("int"), col("bit_no"))
    split_counts = (
        byte_totals.withColumn("bit_no", explode(sequence(lit(0), lit(7))))
        .withColumn("split_no", 8 * col("byte_no") + col("bit_no"))
        .withColumn("side", when(bit == 1, "treatment").otherwise("control"))
        .groupBy("split_no")
        .pivot("side", ["control", "treatment"])
        .agg(F.sum("sessions").alias("sessions"), F.sum("converted").alias("converted"))
    )
    splits = spark.range(128, numPartitions=1).select(
        col("id").cast("int").alias("split_no")
    )
    return (
        conversion_test(splits.join(split_counts, "split_no", "left").fillna(0))
        .drop("control_converted", "treatment_converted")
        .withColumn("false_alarm", coalesce(col("p_value") < ALPHA, lit(False)))
    )
