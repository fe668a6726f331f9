"""Customer journey analysis: conversion funnels, cart abandonment, retention and time to first purchase."""

import logging
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_sub,
    datediff,
    desc,
    flatten,
    floor,
    get,
    lead,
    lit,
    product,
    sort_array,
    struct,
    timestamp_millis,
    weekday,
    when,
)

from liftgauge.functions.clickstream import (
    CART,
    DAY_MS,
    EVENT_COLUMN_RENAMES,
    HOUR_MS,
    PURCHASE,
    VIEW,
    WEEK_MS,
    event_id,
    experiment_variant,
    is_treatment,
    utc_date,
)
from liftgauge.operators.events import assign_categories, flag_context_days
from liftgauge.operators.sessions import (
    SESSION_GAP_MS,
    build_activity_slots,
    deduplicate_events,
    split_user_timelines,
    label_sessions,
    sessionize,
)
from liftgauge.workspace import new_run_folder

logger = logging.getLogger(__name__)

FUNNEL_STAGES = [VIEW, CART, PURCHASE]


def first_at_or_after(timestamps: Column, start: Column) -> Column:
    """Return the earliest timestamp in the array that is at or after ``start``, or null if there is none."""
    return array_min(F.filter(timestamps, lambda ts: ts >= start))


def cart_abandoners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users who added an item to their cart but never purchased, with their latest cart event."""
    events = deduplicate_events(spark.read.parquet(f"{data_dir}/shop_actions.parquet"))

    # Buyers are filtered out after the aggregation, so the remaining aggregates cover only cart events.
    return (
        events.filter(col("event_type").isin(CART, PURCHASE))
        .groupBy("user_id")
        .agg(
            bool_or(col("event_type") == PURCHASE).alias("has_bought"),
            count("*").alias("cart_events"),
            count_distinct("item_id").alias("cart_items"),
            F.max(
                struct("timestamp_ms", event_id().alias("event_id"), "item_id")
            ).alias("last_cart"),
        )
        .filter(~col("has_bought"))
        .select(
            "user_id",
            experiment_variant().alias("experiment_variant"),
            "cart_events",
            "cart_items",
            timestamp_millis("last_cart.timestamp_ms").alias("last_cart_at"),
            col("last_cart.item_id").alias("last_item_id"),
        )
    )


def cart_recovery(
    spark: SparkSession, data_dir: str, within_ms: int = WEEK_MS
) -> DataFrame:
    """Classify each cart event by the user's next purchase of that item within ``within_ms`` (one week by default).

    The next purchase is either in the cart event's own time slot or is the first purchase of a later slot. This avoids
    a many-to-many join of carts and purchases, and the window per user and item processes only one row per slot.
    """
    actions = spark.read.parquet(f"{data_dir}/shop_actions.parquet").withColumnsRenamed(
        EVENT_COLUMN_RENAMES
    )

    # Aggregate to one row per user, item and millisecond to bound the number of rows in a slot.
    is_purchase = col("event_type") == PURCHASE
    item_events = (
        actions.filter(col("event_type").isin(CART, PURCHASE))
        .groupBy("user_id", "item_id", "timestamp_ms")
        .agg(
            bool_or(~is_purchase).alias("has_cart"),
            bool_or(is_purchase).alias("has_purchase"),
        )
        .withColumn("slot", floor(col("timestamp_ms") / SESSION_GAP_MS))
    )
    purchase_ms = when(col("has_purchase"), col("timestamp_ms"))
    item_window = Window.partitionBy("user_id", "item_id").orderBy(desc("slot"))
    item_slots = (
        item_events.groupBy("user_id", "item_id", "slot")
        .agg(F.min(purchase_ms).alias("bought_ms"))
        .withColumn(
            "bought_later_ms",
            F.min("bought_ms").over(
                item_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
    )
    session_window = Window.partitionBy("user_id", "session_start_ms")
    session_slots = label_sessions(build_activity_slots(actions)).select(
        "user_id", "slot", F.max("end_ms").over(session_window).alias("session_end_ms")
    )

    slot_window = Window.partitionBy("user_id", "item_id", "slot").orderBy(
        desc("timestamp_ms")
    )
    next_purchase_ms = coalesce("bought_in_slot_ms", "bought_later_ms")
    outcome = (
        when(col("purchase_ms").isNull(), "not_bought")
        .when(col("purchase_ms") <= col("session_end_ms"), "same_session")
        .otherwise("later_session")
    )
    return (
        item_events.withColumn(
            "bought_in_slot_ms", F.min(purchase_ms).over(slot_window)
        )
        .filter(col("has_cart"))
        .join(item_slots, ["user_id", "item_id", "slot"], "left")
        .join(session_slots, ["user_id", "slot"])
        .withColumn(
            "purchase_ms",
            when(next_purchase_ms - col("timestamp_ms") <= within_ms, next_purchase_ms),
        )
        .select(
            "user_id",
            "item_id",
            col("timestamp_ms").alias("cart_ms"),
            experiment_variant().alias("experiment_variant"),
            "purchase_ms",
            outcome.alias("outcome"),
        )
    )


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ordered view, cart, purchase funnel for an item within a session, per arm and day context.

    A journey consists of the first view, the first cart event at or after it, and the first purchase at or after that.
    Each time slot has at most two candidate cart events and three candidate purchases, so keeping only those keeps the
    collected arrays small even in long sessions.
    """
    actions = spark.read.parquet(f"{data_dir}/shop_actions.parquet").withColumnsRenamed(
        EVENT_COLUMN_RENAMES
    )
    holidays = spark.read.parquet(f"{data_dir}/holiday_calendar.parquet")

    view_ms, cart_ms, purchase_ms = (
        when(col("event_type") == stage, col("timestamp_ms")) for stage in FUNNEL_STAGES
    )
    carts = col("carts")
    purchases = col("purchases")
    # Each set holds distinct millisecond timestamps from a single slot, so its size is bounded.
    item_slots = (
        actions.filter(col("event_type").isin(FUNNEL_STAGES))
        .groupBy(
            "user_id",
            "item_id",
            floor(col("timestamp_ms") / SESSION_GAP_MS).alias("slot"),
        )
        .agg(
            F.min(view_ms).alias("view_ms"),
            collect_set(cart_ms).alias("carts"),
            collect_set(purchase_ms).alias("purchases"),
        )
        .withColumn(
            "carts", array(array_min(carts), first_at_or_after(carts, col("view_ms")))
        )
        .withColumn(
            "purchases",
            array(
                array_min(purchases),
                *[first_at_or_after(purchases, carts[i]) for i in (0, 1)],
            ),
        )
    )
    session_slots = label_sessions(build_activity_slots(actions)).select(
        "user_id", "slot", "session_start_ms"
    )
    journeys = (
        item_slots.join(session_slots, ["user_id", "slot"], "left")
        .groupBy("user_id", "session_start_ms", "item_id")
        .agg(
            F.min("view_ms").alias("view_ms"),
            flatten(collect_list(carts)).alias("carts"),
            flatten(collect_list(purchases)).alias("purchases"),
        )
        .filter(col("view_ms").isNotNull())
        .withColumn("cart_ms", first_at_or_after(carts, col("view_ms")))
        .withColumn("purchase_ms", first_at_or_after(purchases, col("cart_ms")))
    )
    return (
        flag_context_days(journeys, utc_date("session_start_ms"), holidays)
        .groupBy(is_treatment().alias("is_treatment"), "context_active")
        .agg(
            count("*").alias("viewed"),
            count("cart_ms").alias("carted"),
            count("purchase_ms").alias("purchased"),
            (avg(col("cart_ms") - col("view_ms")) / 1000).alias(
                "mean_view_to_cart_seconds"
            ),
            (avg(col("purchase_ms") - col("cart_ms")) / 1000).alias(
                "mean_cart_to_purchase_seconds"
            ),
        )
    )


def order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report order count, basket size and time to order per arm and day context.

    Each order counts once, unlike in the main report, which counts purchased items and so gives larger baskets more
    weight. Purchases are grouped into orders by user and transaction id, or by session when the id is null.
    """
    actions = spark.read.parquet(f"{data_dir}/shop_actions.parquet")
    holidays = spark.read.parquet(f"{data_dir}/holiday_calendar.parquet")

    fallback_order_key = when(col("transaction_id").isNull(), col("session_start_ms"))
    orders = (
        sessionize(deduplicate_events(actions))
        .filter(col("event_type") == PURCHASE)
        .groupBy(
            "user_id", "transaction_id", fallback_order_key.alias("session_without_id")
        )
        .agg(
            F.min("session_start_ms").alias("session_start_ms"),
            F.min("timestamp_ms").alias("ordered_ms"),
            count_distinct("item_id").alias("items"),
        )
    )
    return (
        flag_context_days(orders, utc_date("session_start_ms"), holidays)
        .groupBy(experiment_variant().alias("experiment_variant"), "context_active")
        .agg(
            count("*").alias("order_count"),
            count_distinct("user_id").alias("buying_users"),
            avg("items").alias("mean_basket_items"),
            avg((col("items") > 1).cast("int")).alias("multi_item_share"),
            (avg(col("ordered_ms") - col("session_start_ms")) / 1000).alias(
                "mean_time_to_order_seconds"
            ),
        )
    )


def consideration_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of time from a user's first view of an item to their first purchase of it, per arm.

    Unlike time to purchase, which resets with each session, this metric captures decisions that take several days.
    """
    actions = spark.read.parquet(f"{data_dir}/shop_actions.parquet").withColumnsRenamed(
        EVENT_COLUMN_RENAMES
    )

    elapsed_ms = when(
        col("viewed_ms") <= col("bought_ms"), col("bought_ms") - col("viewed_ms")
    )
    elapsed_bucket = (
        when(elapsed_ms.isNull(), "without_a_view")
        .when(elapsed_ms <= HOUR_MS, "within_an_hour")
        .when(elapsed_ms <= DAY_MS, "within_a_day")
        .when(elapsed_ms <= WEEK_MS, "within_a_week")
        .otherwise("later")
    )
    arm_window = Window.partitionBy("experiment_variant")
    return (
        actions.filter(col("event_type").isin(VIEW, PURCHASE))
        .groupBy("user_id", "item_id")
        .agg(
            F.min(when(col("event_type") == VIEW, col("timestamp_ms"))).alias(
                "viewed_ms"
            ),
            F.min(when(col("event_type") == PURCHASE, col("timestamp_ms"))).alias(
                "bought_ms"
            ),
        )
        .filter(col("bought_ms").isNotNull())
        .groupBy(
            experiment_variant().alias("experiment_variant"),
            elapsed_bucket.alias("decided"),
        )
        .agg(
            count("*").alias("first_purchases"),
            (avg(elapsed_ms) / HOUR_MS).alias("mean_hours"),
        )
        .withColumn(
            "share", col("first_purchases") / F.sum("first_purchases").over(arm_window)
        )
    )


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention per arm and enrolment cohort. Weeks start on Monday, UTC.

    The main report includes only returning users, which introduces selection bias if the treatment affects who returns.
    """
    actions = spark.read.parquet(f"{data_dir}/shop_actions.parquet").withColumnsRenamed(
        EVENT_COLUMN_RENAMES
    )

    event_date = utc_date("timestamp_ms")
    weekly_activity = (
        actions.groupBy(
            "user_id", date_sub(event_date, weekday(event_date)).alias("week")
        )
        .agg(bool_or(col("event_type") == PURCHASE).alias("bought"))
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .withColumn("week_no", (datediff("week", "cohort_week") / 7).cast("int"))
        .groupBy(
            experiment_variant().alias("experiment_variant"), "cohort_week", "week_no"
        )
        .agg(count("*").alias("active_users"), count_if("bought").alias("buying_users"))
    )
    # Every user is active in their cohort's first week, so the maximum active user count is the cohort size.
    cohort_size = F.max("active_users").over(
        Window.partitionBy("experiment_variant", "cohort_week")
    )
    return (
        weekly_activity.withColumn("cohort_users", cohort_size)
        .select(
            "experiment_variant",
            "cohort_week",
            "week_no",
            "cohort_users",
            "active_users",
            "buying_users",
        )
        .withColumn("retention", col("active_users") / col("cohort_users"))
    )


def first_purchase_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Kaplan-Meier curve of days to first purchase per arm, censoring non-buyers at the end of the data."""
    actions = spark.read.parquet(f"{data_dir}/shop_actions.parquet").withColumnsRenamed(
        EVENT_COLUMN_RENAMES
    )

    durations = (
        actions.groupBy("user_id")
        .agg(
            F.min("timestamp_ms").alias("first_seen_ms"),
            F.min(when(col("event_type") == PURCHASE, col("timestamp_ms"))).alias(
                "bought_ms"
            ),
        )
        .withColumn(
            "observed_until_ms",
            coalesce("bought_ms", actions.agg(F.max("timestamp_ms")).scalar()),
        )
        .withColumn(
            "tenure_days",
            datediff(utc_date("observed_until_ms"), utc_date("first_seen_ms")),
        )
        .groupBy(experiment_variant().alias("experiment_variant"), "tenure_days")
        .agg(count("*").alias("users"), count("bought_ms").alias("buyers"))
    )
    survival_window = Window.partitionBy("experiment_variant").orderBy("tenure_days")
    at_risk_window = Window.partitionBy("experiment_variant").orderBy(
        desc("tenure_days")
    )
    return (
        durations.withColumn("at_risk", F.sum("users").over(at_risk_window))
        .withColumn("censored", col("users") - col("buyers"))
        .withColumn(
            "not_yet_bought",
            product(1 - col("buyers") / col("at_risk")).over(survival_window),
        )
        .select(
            "experiment_variant",
            "tenure_days",
            "at_risk",
            "buyers",
            "censored",
            "not_yet_bought",
        )
    )


def count_journey_transitions(actions: DataFrame, categories: DataFrame) -> DataFrame:
    """Count state transitions within sessions, up to each session's first purchase.

    A state is a (category, stage) pair, where the stage is an index into ``FUNNEL_STAGES``. The next state is null
    at the end of a session. Events are sorted only within their timeline chunk (the ``stretch`` column); the last
    event of a chunk transitions to the first event of the session's next chunk.
    """
    stage = (array_position(lit(FUNNEL_STAGES), col("event_type")) - 1).cast("int")
    event_struct = struct("timestamp_ms", "stage", "item_id", "category_id")
    in_funnel = col("stage") >= 0
    is_purchase = col("stage") == FUNNEL_STAGES.index(PURCHASE)
    # Repartition once so that the per-chunk aggregation and the per-chunk window share a shuffle.
    events = assign_categories(
        split_user_timelines(actions, stage, "item_id"), categories
    )
    events = events.withColumn("stage", stage).repartition("user_id", "stretch")

    chunk_summaries = events.groupBy("user_id", "stretch").agg(
        F.min("timestamp_ms").alias("start_ms"),
        F.max("timestamp_ms").alias("end_ms"),
        F.min(when(is_purchase, col("timestamp_ms"))).alias("bought_ms"),
        F.min(when(in_funnel, event_struct)).alias("first_row"),
    )
    session_window = Window.partitionBy("user_id", "session_start_ms").orderBy(
        desc("stretch")
    )
    full_session_window = session_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    session_chunks = label_sessions(chunk_summaries).select(
        "user_id",
        "stretch",
        F.min("bought_ms").over(full_session_window).alias("bought_ms"),
        F.min("first_row")
        .over(session_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("first_later_row"),
    )

    chunk_window = Window.partitionBy("user_id", "stretch").orderBy(
        in_funnel, "timestamp_ms", "stage", "item_id"
    )
    return (
        events.withColumn("next_row", lead(event_struct).over(chunk_window))
        .filter(in_funnel & ~is_purchase)
        .join(session_chunks, ["user_id", "stretch"])
        .filter(col("bought_ms").isNull() | (col("timestamp_ms") <= col("bought_ms")))
        .withColumn("next_row", coalesce("next_row", "first_later_row"))
        .groupBy(
            is_treatment().alias("is_treatment"),
            "category_id",
            "stage",
            col("next_row.category_id").alias("next_category_id"),
            col("next_row.stage").alias("next_stage"),
        )
        .agg(count("*").alias("steps"))
    )


def solve_by_gmres(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    tolerance: float,
    restart: int = 200,
) -> tuple[np.ndarray, np.ndarray]:
    """Solve ``matvec(x) = rhs`` with restarted GMRES (Saad and Schultz, 1986) and return x and its residual.

    Iteration stops when the residual norm is within ``tolerance`` or stagnates because of rounding error.
    """
    solution = np.zeros(len(rhs))
    residual = rhs
    previous_norm = np.inf
    while (
        tolerance < (residual_norm := np.linalg.norm(residual)) < 0.99 * previous_norm
    ):
        basis = [residual / residual_norm]
        hessenberg = np.zeros((restart + 1, restart))
        for step in range(restart):
            next_vector = matvec(basis[step])
            for row, basis_vector in enumerate(basis):
                hessenberg[row, step] = basis_vector @ next_vector
                next_vector -= hessenberg[row, step] * basis_vector
            hessenberg[step + 1, step] = np.linalg.norm(next_vector)
            q, r = np.linalg.qr(hessenberg[: step + 2, : step + 1], mode="complete")
            if abs(q[0, -1]) <= max(tolerance / residual_norm / 2, 1e-14):
                break
            basis.append(next_vector / hessenberg[step + 1, step])
        solution = solution + np.linalg.solve(
            r[:-1], residual_norm * q[0, :-1]
        ) @ np.array(basis[: step + 1])
        residual = rhs - matvec(solution)
        previous_norm = residual_norm
    return solution, residual


def solve_purchase_probabilities(
    transitions: DataFrame, direct_probs: np.ndarray, tolerance: float
) -> np.ndarray:
    """Solve ``x = direct_probs + Qx`` for each state's probability of eventually reaching a purchase.

    ``direct_probs`` holds each state's probability of purchasing on the next step. ``transitions`` is the sparse
    transition matrix Q: each row lists some of the ``targets`` of a ``state_no``, with their probabilities in
    ``shares``. The matrix stays distributed, and each matrix-vector product runs as one Spark job; the driver holds
    only vectors with one value per state.

    Errors accumulate over the steps of a session, so the total error is bounded by the residual times the maximum
    expected session length. That length is solved for first, and the bound is checked at the end.
    """
    spark = transitions.sparkSession

    def apply_transition_matrix(vector: np.ndarray) -> np.ndarray:
        vector_bc = spark.sparkContext.broadcast(vector)

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                terms = (
                    batch["shares"].flatten().to_numpy()
                    * vector_bc.value[batch["targets"].flatten().to_numpy()]
                )
                sums = np.bincount(
                    batch["targets"].value_parent_indices().to_numpy(),
                    terms,
                    len(batch),
                )
                yield pa.record_batch({"state_no": batch["state_no"], "value": sums})

        partial_sums = transitions.mapInArrow(
            compute_partial_sums, "state_no int, value double"
        ).toArrow()
        vector_bc.destroy()
        return np.bincount(
            partial_sums["state_no"].to_numpy(),
            partial_sums["value"].to_numpy(),
            len(vector),
        )

    def apply_system_matrix(vector: np.ndarray) -> np.ndarray:
        return vector - apply_transition_matrix(vector)

    expected_steps, residual = solve_by_gmres(
        apply_system_matrix, np.ones(len(direct_probs)), 0.5
    )
    max_expected_steps = expected_steps.max(initial=1) / max(
        1 - residual.max(initial=0), 1e-16
    )
    probs, residual = solve_by_gmres(
        apply_system_matrix, direct_probs, tolerance / max_expected_steps
    )
    if (
        error_bound := max_expected_steps * np.abs(residual).max(initial=0)
    ) > tolerance:
        logger.warning(
            "The purchase probabilities are certain only to within %.1e.", error_bound
        )

    # Propagate reachability so that every state that can reach a purchase gets a nonzero probability, however small.
    can_buy = probs > tolerance
    while (
        (
            expanded := can_buy
            | (direct_probs + apply_transition_matrix(can_buy.astype(float)) > 0)
        )
        != can_buy
    ).any():
        can_buy = expanded
    return np.where(can_buy, probs.clip(np.finfo(float).tiny, 1), 0.0)


def journey_purchase_probability(
    spark: SparkSession, data_dir: str, tolerance: float = 1e-10
) -> DataFrame:
    """Compute the probability that a view or cart event leads to a purchase, per arm and category.

    Sessions are modelled as an absorbing Markov chain that ends in a purchase or an exit, solved to within
    ``tolerance``. The chain has at most four states per category regardless of traffic. There are far more transitions
    than states, so they are never collected into a single task.
    """
    scratch_dir = new_run_folder(spark, "journey_purchase_probability")
    actions = spark.read.parquet(f"{data_dir}/shop_actions.parquet")
    categories = spark.read.parquet(f"{data_dir}/category_tree.parquet")

    count_journey_transitions(actions, categories).write.parquet(f"{scratch_dir}/steps")
    transitions = spark.read.parquet(f"{scratch_dir}/steps")

    state_key = ["is_treatment", "category_id", "stage"]
    next_key = ["is_treatment", "next_category_id", "next_stage"]
    purchases = when(
        col("next_stage") == FUNNEL_STAGES.index(PURCHASE), col("steps")
    ).otherwise(0)
    totals = transitions.groupBy(*state_key).agg(
        F.sum("steps").alias("step_count"), F.sum(purchases).alias("purchases")
    )
    states = totals.toArrow().sort_by([(name, "ascending") for name in state_key])
    indexed_states = spark.createDataFrame(
        states.append_column("state_no", pa.array(range(len(states)), pa.int32()))
    )
    (
        transitions.join(indexed_states, state_key)
        .join(
            indexed_states.select(*state_key, "state_no").toDF(*next_key, "target"),
            next_key,
        )
        .withColumn("share", col("steps") / col("step_count"))
        .groupBy("state_no", floor(col("target") / 1024))
        .agg(sort_array(collect_list(struct("target", "share"))).alias("moves"))
        .select(
            "state_no",
            col("moves.target").alias("targets"),
            col("moves.share").alias("shares"),
        )
        .write.parquet(f"{scratch_dir}/moves")
    )

    direct_probs = states["purchases"].to_numpy() / states["step_count"].to_numpy()
    probs = solve_purchase_probabilities(
        spark.read.parquet(f"{scratch_dir}/moves"), direct_probs, tolerance
    )
    return spark.createDataFrame(
        states.append_column("purchase_probability", pa.array(probs))
    ).select(
        "is_treatment",
        "category_id",
        get(lit(FUNNEL_STAGES), "stage").alias("event_type"),
        "step_count",
        "purchase_probability",
    )
