"""Sessionize the clickstream without shuffling all of a user's events to a single task.

A session ends when its user is inactive for longer than the session gap. The standard approach, a window
partitioned by user, sends a bot's entire history through one task. To avoid that skew, time is bucketed into
slots as long as the gap. Events with the same user and slot always belong to the same session, so they can be
pre-aggregated to one row. Only those rows go through a window, and a user has at most 48 of them per day,
regardless of event volume.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    floor,
    lag,
    lit,
    pmod,
    rank,
    row_number,
    spark_partition_id,
    timestamp_millis,
    try_subtract,
    when,
    xxhash64,
)

from liftgauge.functions.clickstream import (
    CART,
    DAY_MS,
    EVENT_KEY,
    EVENT_COLUMN_RENAMES,
    MINUTE_MS,
    PURCHASE,
    VIEW,
    event_id,
    experiment_variant,
    utc_date,
)
from liftgauge.operators.key_filters import build_key_filter
from liftgauge.workspace import (
    MAX_BROADCAST_ROWS,
    new_run_folder,
    sized_tasks,
    spread_by,
    estimate_task_count,
    write_scratch,
)

SESSION_GAP_MS = 30 * MINUTE_MS
SLOTS_PER_DAY = DAY_MS // SESSION_GAP_MS

# A (user, slot) key with more rows than this is a burst: a skewed key that is sorted across several partitions.
BURST_ROWS = 10_000

# Approximate maximum rows per batch when shuffling by day. Each batch is written to one file of the event table.
BATCH_ROWS = 1_000_000


def deduplicate_events(actions: DataFrame) -> DataFrame:
    """Return one row per event, removing duplicates within and across deliveries.

    Catalyst eliminates this shuffle when downstream aggregates are only min and max, which duplicates can't affect.
    """
    return (
        actions.withColumnsRenamed(EVENT_COLUMN_RENAMES).select(*EVENT_KEY).distinct()
    )


def build_activity_slots(events: DataFrame, slot_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Aggregate events by user and time slot into a span from ``start_ms`` to ``end_ms`` with its metrics.

    ``ttp_total_ms`` is the sum of each purchase's time since the start of the span. It is a double because a bot's
    total can overflow a long.
    """
    is_view, is_cart, is_purchase = (
        col("event_type") == event_type for event_type in (VIEW, CART, PURCHASE)
    )
    offset_ms = pmod("timestamp_ms", lit(slot_ms)).cast("double")
    purchase_offset_sum_ms = F.sum(when(is_purchase, offset_ms).otherwise(0.0))
    return events.groupBy(
        "user_id", floor(col("timestamp_ms") / slot_ms).alias("slot")
    ).agg(
        F.min("timestamp_ms").alias("start_ms"),
        F.max("timestamp_ms").alias("end_ms"),
        count("*").alias("event_count"),
        count_if(is_view).alias("items_viewed"),
        count_if(is_cart).alias("cart_count"),
        count_if(is_purchase).alias("purchase_count"),
        F.max(is_cart.cast("int")).alias("added_to_cart"),
        F.max(is_purchase.cast("int")).alias("converted"),
        F.min(when(is_purchase, col("timestamp_ms"))).alias("first_purchase_ms"),
        (purchase_offset_sum_ms - count_if(is_purchase) * F.min(offset_ms)).alias(
            "ttp_total_ms"
        ),
    )


def label_sessions(
    spans: DataFrame,
    gap_ms: int = SESSION_GAP_MS,
    order: tuple[str, ...] = ("start_ms", "end_ms"),
) -> DataFrame:
    """Add ``session_start_ms`` and the user's ``first_seen_ms`` to spans of continuous activity.

    Spans may overlap, e.g. when a late-arriving row falls within a stored session. ``order`` must sort them by
    start time.
    """
    user_window = Window.partitionBy("user_id").orderBy(*order)
    preceding_window = user_window.rowsBetween(Window.unboundedPreceding, -1)
    running_window = user_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    idle_ms = try_subtract("start_ms", "active_until_ms")
    is_new_session = idle_ms.isNull() | (idle_ms > gap_ms)
    return spans.withColumns(
        {
            "active_until_ms": F.max("end_ms").over(preceding_window),
            "first_seen_ms": F.min("start_ms").over(running_window),
        }
    ).withColumn(
        "session_start_ms",
        F.max(when(is_new_session, col("start_ms"))).over(running_window),
    )


def merge_spans(spans: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Merge spans at most ``gap_ms`` apart into sessions. The output rows are also spans and can be merged again."""
    span_offset_ms = (col("start_ms") - col("session_start_ms")).cast("double")
    return (
        label_sessions(spans, gap_ms)
        .groupBy("user_id", "session_start_ms")
        .agg(
            F.max("end_ms").alias("end_ms"),
            F.sum("event_count").alias("event_count"),
            F.sum("items_viewed").alias("items_viewed"),
            F.sum("cart_count").alias("cart_count"),
            F.sum("purchase_count").alias("purchase_count"),
            F.max("added_to_cart").alias("added_to_cart"),
            F.max("converted").alias("converted"),
            F.min("first_purchase_ms").alias("first_purchase_ms"),
            F.sum(col("ttp_total_ms") + col("purchase_count") * span_offset_ms).alias(
                "ttp_total_ms"
            ),
            F.min("first_seen_ms").alias("first_seen_ms"),
        )
        .withColumnRenamed("session_start_ms", "start_ms")
    )


def build_sessions(actions: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Aggregate raw actions into one row per session, with its metrics, ID and experiment variant.

    ``is_returning`` flags sessions that end after the user's first UTC date. Experiment readouts use only those
    sessions, so that first-visit novelty isn't mistaken for a treatment effect.
    """
    return merge_spans(
        build_activity_slots(deduplicate_events(actions), gap_ms), gap_ms
    ).withColumns(
        {
            "session_id": concat_ws("_", "user_id", "start_ms"),
            "experiment_variant": experiment_variant(),
            "is_returning": utc_date("end_ms") > utc_date("first_seen_ms"),
        }
    )


def sessionize(events: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Enrich each event with its ID, its session's ID, start time and outcome, and its user's first-seen time.

    The join key is (user, slot), which distributes even a very long session across many tasks. Adaptive query
    execution splits any slot that is still skewed.
    """
    # The join would infer this null filter on one side only, and Spark reuses a scan and shuffle only if plans match.
    slot = floor(col("timestamp_ms") / gap_ms)
    events = events.filter(col("user_id").isNotNull() & slot.isNotNull())
    session_window = Window.partitionBy("user_id", "session_start_ms")
    slots = label_sessions(build_activity_slots(events, gap_ms), gap_ms).select(
        "user_id",
        "slot",
        "first_seen_ms",
        "session_start_ms",
        F.max("converted").over(session_window).alias("converted"),
        F.max("added_to_cart").over(session_window).alias("added_to_cart"),
        F.sum("items_viewed").over(session_window).alias("items_viewed"),
    )
    # Both sides grow with traffic. Hint a sort-merge join so that a low size estimate can't trigger a broadcast.
    return (
        events.withColumn("slot", slot)
        .join(slots.hint("merge"), ["user_id", "slot"], "left")
        .withColumns(
            {
                "event_id": event_id(),
                "session_id": concat_ws("_", "user_id", "session_start_ms"),
            }
        )
        .drop("slot")
    )


def repartition_by_day(rows: DataFrame, day_counts: DataFrame) -> DataFrame:
    """Repartition rows into single-day batches, using the ``rows`` count per ``day`` in ``day_counts``.

    Rows with the same ``day`` and ``spread`` get the same ``batch_no``. For large tables, each task is assigned a
    contiguous range of batches by cumulative row count, since hash partitioning would load the tasks unevenly.
    """
    n_days, n_rows = day_counts.agg(count("*"), coalesce(F.sum("rows"), lit(0))).first()
    # An unpartitioned window is safe here because there is only one row per day.
    rows_before = F.sum("rows").over(Window.orderBy("day")) - col("rows")
    days = day_counts.select(
        col("day").alias("sized_day"),
        col("rows").alias("size"),
        rows_before.alias("rows_before"),
    )
    if n_days <= MAX_BROADCAST_ROWS:
        days = broadcast(days)

    columns = [name for name in rows.columns if name != "spread"]
    rows = rows.join(days, col("day").eqNullSafe(col("sized_day")))
    n_tasks = estimate_task_count(rows.sparkSession, n_rows)
    # Batches are never split, so one larger than the per-task average would overload its task and leave the next idle.
    batch_rows = min(BATCH_ROWS, math.ceil(n_rows / n_tasks)) if n_tasks else BATCH_ROWS
    n_batches = ceil(col("size") / batch_rows)
    batch_no = pmod("spread", n_batches)
    if not n_tasks:
        return rows.select(*columns, batch_no.alias("batch_no")).repartition(
            "day", "batch_no"
        )
    partition_id = floor(
        (col("rows_before") + batch_no * col("size") / n_batches) / n_rows * n_tasks
    )
    return rows.select(
        *columns, partition_id.cast("int").alias("batch_no")
    ).repartitionById(n_tasks, "batch_no")


def gather_by_day(
    rows: DataFrame, slots: DataFrame, key: list[str], drop_repeats: bool = False
) -> DataFrame:
    """Enrich each row with its slot's columns and repartition into single-day batches, in one shuffle.

    ``slots`` is a materialized table with the ``rows`` count per ``key``, which starts with ``user_id`` and ``slot``.
    Slots are unioned with the rows and forward-filled onto them, so neither the join nor a date-partitioned write
    needs another shuffle. A batch, identified by ``day`` and ``batch_no``, holds all of a user's rows for that day,
    except for bursts. Those would skew the batch, so they are joined to their slot first and then hash-distributed
    across the day's batches.
    """
    day = floor(col("slot") / SLOTS_PER_DAY)
    is_burst = col("rows") > BURST_ROWS
    day_counts = slots.groupBy(day.alias("day")).agg(F.sum("rows").alias("rows"))
    slot_columns = [name for name in slots.columns if name not in (*key, "rows")]
    bursts = slots.filter(is_burst).select(
        *[col(name).alias(f"burst_{name}") for name in key], *slot_columns
    )
    n_bursts = bursts.count()
    if n_bursts <= MAX_BROADCAST_ROWS:
        bursts = broadcast(bursts)

    burst_condition = [col(name).eqNullSafe(col(f"burst_{name}")) for name in key]
    rows, columns = rows.withColumn("is_row", lit(True)), rows.columns
    combined = (
        (rows.join(bursts, burst_condition, "left_anti") if n_bursts else rows)
        .unionByName(slots.filter(~is_burst).drop("rows"), allowMissingColumns=True)
        .withColumn("spread", xxhash64("user_id"))
    )
    if n_bursts:
        burst_rows = rows.join(bursts, burst_condition).select(
            *rows.columns, *slot_columns
        )
        burst_rows = burst_rows.distinct() if drop_repeats else burst_rows
        combined = combined.unionByName(
            burst_rows.withColumn("spread", xxhash64(*columns))
        )

    batches = repartition_by_day(
        combined.select(*rows.columns, *slot_columns, day.alias("day"), "spread"),
        day_counts,
    )
    # One sort puts each slot before its rows and makes duplicates adjacent, avoiding a hash table of the whole batch.
    sort_columns = [
        "is_row",
        *[name for name in columns if drop_repeats and name not in key],
    ]
    slot_window = Window.partitionBy("day", "batch_no", *key).orderBy(*sort_columns)
    running_window = slot_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    should_keep = col("is_row")
    if drop_repeats:
        should_keep &= row_number().over(slot_window) == rank().over(slot_window)
    return (
        batches.withColumns(
            {
                "is_kept": should_keep,
                **{name: F.max(name).over(running_window) for name in slot_columns},
            }
        )
        .filter("is_kept")
        .drop("is_row", "is_kept")
    )


def assign_action_slots(actions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the raw rows with their ``slot``, and the sessionized slots. Duplicates affect only the ``rows`` count."""
    rows = (
        actions.withColumnsRenamed(EVENT_COLUMN_RENAMES)
        .select(*EVENT_KEY, floor(col("timestamp_ms") / SESSION_GAP_MS).alias("slot"))
        .filter(col("user_id").isNotNull() & col("timestamp_ms").isNotNull())
    )
    spans = rows.groupBy("user_id", "slot").agg(
        F.min("timestamp_ms").alias("start_ms"),
        F.max("timestamp_ms").alias("end_ms"),
        count("*").alias("rows"),
        F.max((col("event_type") == PURCHASE).cast("int")).alias("converted"),
        F.max((col("event_type") == CART).cast("int")).alias("added_to_cart"),
    )
    return rows, label_sessions(spread_by(spans, actions.count(), "user_id"))


def batch_events_by_day(actions: DataFrame) -> DataFrame:
    """Return deduplicated events with their event ID, session ID and session start, in single-day batches.

    Duplicates don't affect session boundaries, so slots are labelled from the raw user IDs and timestamps alone. A
    single shuffle then deduplicates the events, assigns their sessions and partitions them for writing by date.
    """
    rows, slots = assign_action_slots(actions)
    with sized_tasks(actions.sparkSession, actions.count()):
        slots = write_scratch(
            slots.select("user_id", "slot", "session_start_ms", "rows"), "slots"
        )
    return (
        gather_by_day(rows, slots, ["user_id", "slot"], drop_repeats=True)
        .select(*EVENT_KEY, "session_start_ms")
        .withColumns(
            {
                "event_id": event_id(),
                "session_id": concat_ws("_", "user_id", "session_start_ms"),
            }
        )
    )


def sessionize_by_day(actions: DataFrame) -> DataFrame:
    """Return the ``sessionize`` output for raw actions, batched by day in one shuffle as in ``batch_events_by_day``.

    The view count is the only session metric here that duplicates affect. It is computed after the shuffle, when nearly
    every session is contained in one batch. Only sessions that cross midnight or contain a burst have their views
    counted beforehand, in a separate shuffle.
    """
    rows, slots = assign_action_slots(actions)
    key = ["user_id", "slot"]
    is_view = col("event_type") == VIEW
    session_window = Window.partitionBy("user_id", "session_start_ms")
    day = floor(col("slot") / SLOTS_PER_DAY)
    is_split = (F.min(day).over(session_window) < F.max(day).over(session_window)) | (
        F.max("rows").over(session_window) > BURST_ROWS
    )
    outcomes = [
        F.max(name).over(session_window).alias(name)
        for name in ("converted", "added_to_cart")
    ]
    slots = slots.select(
        *key,
        "rows",
        "first_seen_ms",
        "session_start_ms",
        *outcomes,
        is_split.alias("is_split"),
    )

    with sized_tasks(actions.sparkSession, actions.count()):
        slots = write_scratch(slots, "slots")
        split_slots = slots.filter("is_split")
        view_counts = (
            build_key_filter(split_slots.select(key))
            .passing(rows.filter(is_view))
            .distinct()
            .groupBy(key)
            .count()
        )
        split_slots = split_slots.join(view_counts, key, "left").withColumn(
            "views", F.sum(coalesce("count", lit(0))).over(session_window)
        )
        split_slots = write_scratch(split_slots.drop("count"), "split_slots")
    slots = (
        slots.filter(~col("is_split"))
        .unionByName(split_slots, allowMissingColumns=True)
        .drop("is_split")
    )

    batch_session_window = Window.partitionBy(
        "day", "batch_no", "user_id", "session_start_ms"
    )
    return (
        gather_by_day(rows, slots, key, drop_repeats=True)
        .withColumn(
            "items_viewed",
            coalesce("views", count_if(is_view).over(batch_session_window)),
        )
        .drop("slot", "day", "batch_no", "views")
        .withColumns(
            {
                "event_id": event_id(),
                "session_id": concat_ws("_", "user_id", "session_start_ms"),
            }
        )
    )


def split_user_timelines(actions: DataFrame, *tie_breakers: Column | str) -> DataFrame:
    """Deduplicate events and add ``stretch``, the ID of a user timeline segment small enough to sort in one task.

    Segments are numbered by time and then ``tie_breakers``, and never span two slots. A segment is normally a whole
    slot. Burst rows are range-partitioned on their full sort key, which splits them into segments of roughly equal
    size even within one millisecond. The partition boundaries don't affect the results.
    """
    spark = actions.sparkSession
    scratch_dir = new_run_folder(spark, "bursts")
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    slot = floor(col("timestamp_ms") / SESSION_GAP_MS)
    rows = actions.withColumnsRenamed(EVENT_COLUMN_RENAMES).withColumn("slot", slot)

    rows.groupBy("user_id", "slot").count().filter(
        col("count") > BURST_ROWS
    ).write.parquet(f"{scratch_dir}/slots")
    bursts = spark.read.parquet(f"{scratch_dir}/slots")
    if bursts.count() <= MAX_BROADCAST_ROWS:
        bursts = broadcast(bursts)

    # Range boundaries come from sampling and can change on recomputation, so materialize the result before reusing it.
    (
        deduplicate_events(rows.join(bursts, ["user_id", "slot"], "left_semi"))
        .repartitionByRange(
            n_partitions,
            "user_id",
            "timestamp_ms",
            *tie_breakers,
            "event_type",
            "item_id",
            "transaction_id",
        )
        .withColumn("stretch", slot * n_partitions + spark_partition_id())
        .write.parquet(f"{scratch_dir}/events")
    )
    return (
        deduplicate_events(rows.join(bursts, ["user_id", "slot"], "left_anti"))
        .withColumn("stretch", slot * n_partitions)
        .unionByName(spark.read.parquet(f"{scratch_dir}/events"))
        # A join on these keys would infer the filter on one side only, and Spark reuses a shuffle only if plans match.
        .filter(col("user_id").isNotNull() & col("stretch").isNotNull())
    )


def session_metrics(
    spark: SparkSession, data_dir: str, gap_ms: int = SESSION_GAP_MS
) -> DataFrame:
    """Return one row per session with its duration, event and view counts, and cart and purchase outcomes."""
    actions = spark.read.parquet(f"{data_dir}/shop_actions.parquet")
    return build_sessions(actions, gap_ms).select(
        "session_id",
        "user_id",
        "experiment_variant",
        timestamp_millis("start_ms").alias("started_at"),
        ((col("end_ms") - col("start_ms")) / 1000).alias("duration_seconds"),
        "event_count",
        "items_viewed",
        "added_to_cart",
        "converted",
        ((col("first_purchase_ms") - col("start_ms")) / 1000).alias(
            "first_purchase_seconds"
        ),
    )


def user_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each user's events chronologically, both per user and per session.

    Events are sorted only within their segment (``stretch``). A running count over the user's segments provides each
    segment's offset, so the sequence numbers are contiguous even though no task processes a whole timeline.
    """
    events = split_user_timelines(
        spark.read.parquet(f"{data_dir}/shop_actions.parquet"), event_id()
    )

    spans = events.groupBy("user_id", "stretch").agg(
        F.min("timestamp_ms").alias("start_ms"),
        F.max("timestamp_ms").alias("end_ms"),
        count("*").alias("event_count"),
    )
    running_window = (
        Window.partitionBy("user_id")
        .orderBy("stretch")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    is_new_session = col("active_until_ms").isNull() | (
        col("active_until_ms") < col("session_start_ms")
    )
    segments = (
        label_sessions(spans, order=("stretch",))
        .withColumn(
            "events_before",
            F.sum("event_count").over(running_window) - col("event_count"),
        )
        .select(
            "user_id",
            "stretch",
            "active_until_ms",
            "events_before",
            F.sum(is_new_session.cast("int")).over(running_window).alias("session_no"),
            F.max(when(is_new_session, col("events_before")))
            .over(running_window)
            .alias("events_before_session"),
        )
    )

    segment_window = Window.partitionBy("user_id", "stretch").orderBy(
        "timestamp_ms", "event_id", "transaction_id"
    )
    previous_ms = coalesce(lag("timestamp_ms").over(segment_window), "active_until_ms")
    return (
        events.join(segments.hint("merge"), ["user_id", "stretch"], "left")
        .withColumn("event_id", event_id())
        .withColumns(
            {
                "event_no": col("events_before") + row_number().over(segment_window),
                "gap_ms": col("timestamp_ms") - previous_ms,
            }
        )
        .withColumn("step_no", col("event_no") - col("events_before_session"))
        .select(
            "user_id",
            "event_no",
            "event_id",
            "transaction_id",
            "timestamp_ms",
            "gap_ms",
            "session_no",
            "step_no",
        )
    )
