"""Dashboard tables: rollups by day, province and category tree, and approximate active users and time to purchase."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lit,
    map_from_arrays,
    percentile_approx,
    try_divide,
    unix_date,
    when,
)

from liftgauge.functions.clickstream import (
    CART,
    EVENT_KEY,
    EVENT_COLUMN_RENAMES,
    PURCHASE,
    VIEW,
    experiment_variant,
    is_treatment,
    utc_date,
)
from liftgauge.operators.events import assign_categories
from liftgauge.operators.models import assign_provinces
from liftgauge.operators.sessions import (
    build_activity_slots,
    deduplicate_events,
    merge_spans,
    sessionize,
)
from liftgauge.workspace import (
    MAX_BROADCAST_ROWS,
    new_output_path,
    new_run_folder,
    spread_by,
)

# 2^14 registers give the distinct counts a standard error of 0.8%.
HLL_PRECISION_BITS = 14


def dashboard_rollup(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Overwrite the ``dashboard_rollup`` table with users, conversion and time to purchase per arm, day and province.

    Includes all subtotals per arm, with null in the rolled-up dimensions. Sessions are attributed to their UTC
    start date.
    """
    destination = destination or new_output_path(spark, "dashboard_rollup")
    actions = (
        spark.read.parquet(f"{data_dir}/shop_actions.parquet")
        .withColumnsRenamed(EVENT_COLUMN_RENAMES)
        .select(*EVENT_KEY)
    )
    provinces = spark.read.parquet(f"{data_dir}/province_income.parquet")

    # Duplicates only affect the purchase metrics, so other event types skip the deduplication shuffle.
    is_purchase = col("event_type") == PURCHASE
    events = (
        actions.filter(is_purchase).distinct().unionByName(actions.filter(~is_purchase))
    )
    sessions = (
        merge_spans(build_activity_slots(events))
        .withColumn("session_date", utc_date("start_ms"))
        .withColumn(
            "previous_date",
            lag("session_date").over(Window.partitionBy("user_id").orderBy("start_ms")),
        )
    )

    # Each user has one province, one first session per active day and one first session overall. Counting first
    # sessions makes distinct user counts additive, so the cube can run on daily aggregates instead of sessions.
    daily_totals = (
        assign_provinces(sessions, provinces)
        .groupBy(
            experiment_variant().alias("experiment_variant"), "session_date", "province"
        )
        .agg(
            count_if(col("previous_date").isNull()).alias("new_users"),
            count_if(~col("session_date").eqNullSafe(col("previous_date"))).alias(
                "active_users"
            ),
            count("*").alias("sessions"),
            F.sum("converted").alias("converted"),
            F.sum("purchase_count").alias("purchases"),
            F.sum("ttp_total_ms").alias("ttp_total_ms"),
        )
    )
    is_date_rolled_up = grouping("session_date") == 1
    rollup = (
        daily_totals.cube("experiment_variant", "session_date", "province")
        .agg(
            when(is_date_rolled_up, F.sum("new_users"))
            .otherwise(F.sum("active_users"))
            .alias("total_users"),
            F.sum("sessions").alias("total_sessions"),
            F.sum("converted").alias("converted_sessions"),
            (F.sum("converted") / F.sum("sessions")).alias("cvr"),
            F.sum("purchases").alias("purchase_count"),
            try_divide(F.sum("ttp_total_ms"), 1000 * F.sum("purchases")).alias(
                "mean_ttp_seconds"
            ),
        )
        .filter(col("experiment_variant").isNotNull())
    )
    rollup.write.mode("overwrite").saveAsTable(
        "dashboard_rollup", format="parquet", path=f"{destination}/dashboard_rollup"
    )
    return spark.table("dashboard_rollup")


def approx_active_users(
    spark: SparkSession, data_dir: str, windows_in_days: tuple[int, ...] = (1, 7, 30)
) -> DataFrame:
    """Estimate daily, weekly and monthly active users per arm by merging daily HyperLogLog sketches."""
    actions = spark.read.parquet(f"{data_dir}/shop_actions.parquet").withColumnsRenamed(
        EVENT_COLUMN_RENAMES
    )

    daily_sketches = (
        actions.groupBy(
            experiment_variant().alias("experiment_variant"),
            utc_date("timestamp_ms").alias("as_of_date"),
        )
        .agg(hll_sketch_agg("user_id", HLL_PRECISION_BITS).alias("users"))
        .withColumn("day_no", unix_date("as_of_date"))
    )
    arm_window = Window.partitionBy("experiment_variant").orderBy("day_no")
    estimates = [
        hll_sketch_estimate(
            hll_union_agg("users").over(
                arm_window.rangeBetween(1 - days, Window.currentRow)
            )
        )
        for days in windows_in_days
    ]
    return daily_sketches.withColumn(
        "estimates", map_from_arrays(lit(list(windows_in_days)), array(*estimates))
    ).select(
        "experiment_variant",
        "as_of_date",
        explode("estimates").alias("window_days", "approx_users"),
    )


def approx_ttp_quantiles(
    spark: SparkSession,
    data_dir: str,
    percentiles: tuple[int, ...] = (25, 50, 75, 90, 99),
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate time-to-purchase percentiles per arm and province, with a relative rank error of ``1 / accuracy``."""
    actions = spark.read.parquet(f"{data_dir}/shop_actions.parquet")
    provinces = spark.read.parquet(f"{data_dir}/province_income.parquet")

    ttp_seconds = (col("timestamp_ms") - col("session_start_ms")) / 1000
    quantiles = percentile_approx(
        ttp_seconds, [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        assign_provinces(sessionize(deduplicate_events(actions)), provinces)
        .filter(col("event_type") == PURCHASE)
        .groupBy(experiment_variant().alias("experiment_variant"), "province")
        .agg(count("*").alias("purchase_count"), quantiles.alias("quantiles"))
        .withColumn("quantiles", map_from_arrays(lit(list(percentiles)), "quantiles"))
        .select("*", explode("quantiles").alias("percentile_no", "approx_ttp_seconds"))
        .select(
            "experiment_variant",
            "province",
            "percentile_no",
            "purchase_count",
            "approx_ttp_seconds",
        )
    )


def category_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the closure table of the category hierarchy, with the shortest distance and a root flag per ancestor.

    Each category is its own ancestor at distance 0. Categories may have multiple parents and form cycles. Each
    iteration extends the longest known paths by all known paths (path doubling), so a tree of depth d takes about
    log2(d) iterations.
    """
    tree = spark.read.parquet(f"{data_dir}/category_tree.parquet").filter(
        col("categoryid").isNotNull()
    )
    temp_dir = new_run_folder(spark, "category_ancestors")

    edges = tree.filter(col("parentid").isNotNull())
    path_columns = ["category_id", "ancestor_id", "distance"]
    paths = tree.select("categoryid", "categoryid", lit(0)).toDF(*path_columns)
    new_paths = edges.select("categoryid", "parentid", lit(1)).toDF(*path_columns)
    max_distance = 1
    while True:
        paths = (
            paths.unionByName(new_paths)
            .groupBy("category_id", "ancestor_id")
            .agg(F.min("distance").alias("distance"))
        )
        paths.write.parquet(f"{temp_dir}/reach-{max_distance}")
        paths = spark.read.schema(paths.schema).parquet(
            f"{temp_dir}/reach-{max_distance}"
        )
        frontier = paths.filter(col("distance") == max_distance).select(
            "category_id", col("ancestor_id").alias("via")
        )
        if frontier.isEmpty():
            break
        new_paths = frontier.join(
            paths.withColumnRenamed("category_id", "via"), "via"
        ).select(
            "category_id",
            "ancestor_id",
            (col("distance") + max_distance).alias("distance"),
        )
        max_distance *= 2

    non_roots = edges.select(
        col("categoryid").alias("ancestor_id"), lit(True).alias("has_parent")
    ).distinct()
    return paths.join(non_roots, "ancestor_id", "left").select(
        *path_columns, col("has_parent").isNull().alias("is_root")
    )


def category_subtree_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views, carts, purchases, users and buyers per arm for each category, including its descendants."""
    actions = spark.read.parquet(f"{data_dir}/shop_actions.parquet")
    categories = spark.read.parquet(f"{data_dir}/category_tree.parquet")
    ancestors = category_ancestors(spark, data_dir).select("category_id", "ancestor_id")
    n_paths, n_categories = ancestors.agg(
        count("*"), count_distinct("category_id")
    ).first()
    n_rows = actions.count()
    avg_depth = math.ceil(n_paths / max(n_categories, 1))
    if n_paths <= MAX_BROADCAST_ROWS:
        ancestors = broadcast(ancestors)

    count_columns = {"view_count": VIEW, "cart_count": CART, "purchase_count": PURCHASE}
    sum_exprs = [F.sum(name).alias(name) for name in count_columns]
    events = deduplicate_events(
        spread_by(actions, n_rows, "visitorid", "timestamp_ms", "itemid")
    )
    # The first aggregation leaves at most one row per user and category. The ancestor join fans these out by
    # the tree depth, so repartition by user first to aggregate the joined rows within each partition.
    return (
        assign_categories(events, categories)
        .groupBy("user_id", "category_id")
        .agg(
            *[
                count_if(col("event_type") == event_type).alias(name)
                for name, event_type in count_columns.items()
            ]
        )
        .transform(spread_by, n_rows * avg_depth, "user_id")
        .join(ancestors, "category_id")
        .groupBy("user_id", "ancestor_id")
        .agg(*sum_exprs)
        .groupBy("ancestor_id", is_treatment().alias("is_treatment"))
        .agg(
            *sum_exprs,
            count("*").alias("total_users"),
            count_if(col("purchase_count") > 0).alias("buying_users"),
        )
    )
