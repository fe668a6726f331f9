"""Experiment recommenders, serving log, offline evaluation, a personalized challenger and co-purchase rankings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    arrays_zip,
    avg,
    bit_xor,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    exp,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    lead,
    lit,
    map_from_arrays,
    max_by,
    row_number,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from liftgauge.functions.clickstream import (
    CART,
    EVENT_KEY,
    EVENT_COLUMN_RENAMES,
    KEYWORDS,
    PURCHASE,
    VIEW,
    category_keyword,
    experiment_variant,
    is_treatment,
    utc_date,
)
from liftgauge.operators.events import assign_categories, get_holiday_dates
from liftgauge.operators.models import (
    DEFAULT_TREND_SCORE,
    assign_provinces,
    get_trend_scores,
)
from liftgauge.operators.sessions import (
    SESSION_GAP_MS,
    deduplicate_events,
    split_user_timelines,
)
from liftgauge.workspace import (
    MAX_BROADCAST_ROWS,
    new_output_path,
    new_run_folder,
    spread_by,
    write_scratch,
)

LIST_LENGTH = 10
POPULARITY_DAYS = 30
HELD_OUT_DAYS = 28

# Boost added at the maximum trend score for an item's keyword: the base amount, plus holiday and top-income extras.
TREND_WEIGHT = 0.5
HOLIDAY_WEIGHT = 1.0
INCOME_WEIGHT = 0.5

# Event types that contribute to user-item affinity, and the half-life of their time decay.
INTERACTIONS = [VIEW, CART, PURCHASE]
HALF_LIFE_DAYS = 42

# Shrinkage term added to an item's user count to down-weight links with low support.
LINK_SHRINKAGE = 10


def count_trailing_purchases(
    actions: DataFrame, lookback_days: int = POPULARITY_DAYS
) -> DataFrame:
    """Count each item's purchases in the ``lookback_days`` before each ``ranking_date`` (any date with events)."""
    # Safe to broadcast: at most one row per calendar day, regardless of event volume.
    active_dates = broadcast(
        actions.select(utc_date("timestamp_ms").alias("ranking_date")).distinct()
    )
    following_dates = sequence(
        date_add("bought_on", 1), date_add("bought_on", lookback_days)
    )
    # Repartition the daily counts by item so that the exploded rows can be aggregated without another shuffle.
    # Set the partition count explicitly, since AQE would size partitions based on the data before the explode.
    num_partitions = int(actions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        deduplicate_events(actions)
        .filter(col("event_type") == PURCHASE)
        .groupBy("item_id", utc_date("timestamp_ms").alias("bought_on"))
        .agg(count("*").alias("purchases"))
        .repartition(num_partitions, "item_id")
        .withColumn("ranking_date", explode(following_dates))
        .groupBy("ranking_date", "item_id")
        .agg(F.sum("purchases").alias("purchase_count"))
        .join(active_dates, "ranking_date")
    )


def popularity_ranking(
    spark: SparkSession, data_dir: str, list_length: int = LIST_LENGTH
) -> DataFrame:
    """Return each day's top items by purchases in the previous 30 days (the control recommender)."""
    actions = spark.read.parquet(f"{data_dir}/shop_actions.parquet")

    # Spark also applies the rank filter before the window's shuffle, so each task shuffles only its local top N.
    rank_window = Window.partitionBy("ranking_date").orderBy(
        desc("purchase_count"), "item_id"
    )
    return (
        count_trailing_purchases(actions)
        .select(
            "ranking_date",
            row_number().over(rank_window).alias("item_rank"),
            "item_id",
            "purchase_count",
        )
        .filter(col("item_rank") <= list_length)
    )


def context_aware_ranking(
    spark: SparkSession, data_dir: str, list_length: int = LIST_LENGTH
) -> DataFrame:
    """Return the top items per day and province by popularity times a context boost (the treatment recommender).

    The boost increases with the province's trend score for the item's keyword, with a steeper slope on holidays and
    in high-income provinces. Missing scores fall back to the keyword's mean across all regions. Items with the same
    keyword get the same boost, so only each keyword's top ``list_length`` items can be ranked, and only those
    candidates are scored per province.
    """
    actions = spark.read.parquet(f"{data_dir}/shop_actions.parquet")
    categories = spark.read.parquet(f"{data_dir}/category_tree.parquet")
    provinces = spark.read.parquet(f"{data_dir}/province_income.parquet")
    holidays = spark.read.parquet(f"{data_dir}/holiday_calendar.parquet")
    trends = spark.read.parquet(f"{data_dir}/search_trends.parquet")

    keyword_window = Window.partitionBy("ranking_date", "keyword").orderBy(
        desc("purchase_count"), "item_id"
    )
    candidates = (
        assign_categories(count_trailing_purchases(actions), categories)
        .withColumn("keyword", category_keyword())
        .withColumn("keyword_rank", row_number().over(keyword_window))
        .filter(col("keyword_rank") <= list_length)
        .join(
            get_holiday_dates(holidays),
            col("ranking_date") == col("holiday_on"),
            "left",
        )
        .withColumn("is_holiday", col("holiday_on").isNotNull().cast("int"))
    )

    scores = get_trend_scores(trends)
    province_signals = (
        provinces.withColumn("keyword", explode(lit(KEYWORDS)))
        .join(scores, ["province", "keyword"], "left")
        .join(
            scores.groupBy("keyword").agg(avg("trend_score").alias("mean_score")),
            "keyword",
            "left",
        )
        .withColumn(
            "trend_score",
            coalesce("trend_score", floor("mean_score"), lit(DEFAULT_TREND_SCORE)),
        )
        .fillna({"income_index": 0.0})
    )

    boost_slope = (
        TREND_WEIGHT
        + HOLIDAY_WEIGHT * col("is_holiday")
        + INCOME_WEIGHT * col("income_index")
    )
    rank_window = Window.partitionBy("ranking_date", "province").orderBy(
        desc("score"), "item_id"
    )
    return (
        candidates.join(province_signals, "keyword")
        .withColumn("boost", 1 + boost_slope * col("trend_score") / 100)
        .withColumn("score", col("purchase_count") * col("boost"))
        .withColumn("item_rank", row_number().over(rank_window))
        .filter(col("item_rank") <= list_length)
        .select(
            "ranking_date",
            "province",
            "item_rank",
            "item_id",
            "keyword",
            "purchase_count",
            "boost",
            "score",
        )
    )


def serve_rankings(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Overwrite the ``served_rankings`` table with each user's list and engagement counts per active day.

    Control users get the day's popularity ranking, and treatment users get their province's context-aware ranking.
    ``lists_differ`` flags the visits where the two variants would show different lists.
    """
    destination = destination or new_output_path(spark, "serve_rankings")
    actions = spark.read.parquet(f"{data_dir}/shop_actions.parquet").withColumnsRenamed(
        EVENT_COLUMN_RENAMES
    )
    provinces = spark.read.parquet(f"{data_dir}/province_income.parquet")

    tmp_dir = new_run_folder(spark, "daily_lists")
    top_ids = sort_array(collect_list(struct("item_rank", "item_id")))["item_id"]
    control = (
        popularity_ranking(spark, data_dir)
        .groupBy("ranking_date")
        .agg(top_ids.alias("plain"))
    )
    treatment = (
        context_aware_ranking(spark, data_dir)
        .groupBy("ranking_date", "province")
        .agg(top_ids.alias("boosted"))
    )
    treatment.join(control, "ranking_date").withColumnRenamed(
        "ranking_date", "serve_date"
    ).write.parquet(tmp_dir)
    daily_lists = spark.read.parquet(tmp_dir)
    if daily_lists.count() * LIST_LENGTH <= MAX_BROADCAST_ROWS:
        daily_lists = broadcast(daily_lists)

    # Only events on recommended items are counted, so only those need an event key for deduplication.
    item_ids = coalesce(
        when(is_treatment(), col("boosted")).otherwise(col("plain")), array()
    )
    listed_event = when(array_contains(item_ids, col("item_id")), struct(*EVENT_KEY))
    metrics = {"listed_views": VIEW, "listed_carts": CART, "listed_purchases": PURCHASE}
    served = (
        assign_provinces(actions, provinces)
        .withColumn("serve_date", utc_date("timestamp_ms"))
        .join(daily_lists, ["serve_date", "province"], "left")
        .select("user_id", "serve_date", "province", listed_event.alias("event"))
        .distinct()
        .groupBy("user_id", "serve_date", "province")
        .agg(
            *[
                count_if(col("event.event_type") == event_type).alias(name)
                for name, event_type in metrics.items()
            ]
        )
        .join(daily_lists, ["serve_date", "province"], "left")
        .select(
            "user_id",
            "serve_date",
            experiment_variant().alias("experiment_variant"),
            "province",
            item_ids.alias("item_ids"),
            (~col("plain").eqNullSafe(col("boosted"))).alias("lists_differ"),
            *metrics,
        )
    )
    writer = served.write.mode("overwrite")
    writer.saveAsTable(
        "served_rankings", format="parquet", path=f"{destination}/served_rankings"
    )
    return spark.table("served_rankings")


def ranking_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the popularity ranking's hit rate and mean reciprocal rank on purchases, per variant and day."""
    actions = spark.read.parquet(f"{data_dir}/shop_actions.parquet")
    ranking = popularity_ranking(spark, data_dir).withColumnRenamed(
        "ranking_date", "event_date"
    )

    purchase_count = F.sum("purchases")
    hit_count = F.sum(when(col("item_rank").isNotNull(), col("purchases")).otherwise(0))
    reciprocal_rank_sum = F.sum(coalesce(col("purchases") / col("item_rank"), lit(0.0)))
    return (
        deduplicate_events(actions)
        .filter(col("event_type") == PURCHASE)
        .withColumns(
            {
                "experiment_variant": experiment_variant(),
                "event_date": utc_date("timestamp_ms"),
            }
        )
        .groupBy("experiment_variant", "event_date", "item_id")
        .agg(count("*").alias("purchases"))
        .join(ranking, ["event_date", "item_id"], "left")
        .groupBy("experiment_variant", "event_date")
        .agg(
            purchase_count.alias("purchase_count"),
            hit_count.alias("hit_count"),
            (hit_count / purchase_count).alias("hit_rate"),
            (reciprocal_rank_sum / purchase_count).alias("mean_reciprocal_rank"),
        )
    )


def ranking_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the hit counts of the popularity and context-aware rankings on each province's purchases.

    ``z_stat`` is McNemar's test statistic, since only purchases covered by exactly one ranking distinguish the two.
    It is positive when the context-aware ranking performs better.
    """
    actions = spark.read.parquet(f"{data_dir}/shop_actions.parquet")
    provinces = spark.read.parquet(f"{data_dir}/province_income.parquet")

    control = popularity_ranking(spark, data_dir).select(
        "ranking_date", "item_id", lit(True).alias("in_plain")
    )
    treatment = context_aware_ranking(spark, data_dir).select(
        "ranking_date", "province", "item_id", lit(True).alias("in_boosted")
    )
    in_control = col("in_plain")
    in_treatment = col("in_boosted")
    hit_flags = {
        "popularity_hits": in_control,
        "context_aware_hits": in_treatment,
        "gained_hits": in_treatment & ~in_control,
        "lost_hits": in_control & ~in_treatment,
    }
    gained_hits = col("gained_hits")
    lost_hits = col("lost_hits")
    return (
        assign_provinces(
            deduplicate_events(actions).filter(col("event_type") == PURCHASE), provinces
        )
        .groupBy(utc_date("timestamp_ms").alias("ranking_date"), "province", "item_id")
        .agg(count("*").alias("purchases"))
        .join(control, ["ranking_date", "item_id"], "left")
        .join(treatment, ["ranking_date", "province", "item_id"], "left")
        .fillna(False)
        .groupBy("province")
        .agg(
            F.sum("purchases").alias("purchase_count"),
            *[
                F.sum(when(is_hit, col("purchases")).otherwise(0)).alias(name)
                for name, is_hit in hit_flags.items()
            ],
        )
        .withColumn(
            "z_stat", try_divide(gained_hits - lost_hits, sqrt(gained_hits + lost_hits))
        )
    )


def catalogue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated user activity is across items, per variant and event type.

    An item's audience is its distinct user count, so a bot counts only once. ``effective_items`` is the number of
    equally popular items that would give the same concentration (the inverse Herfindahl index). ``gini`` is 0 when
    all audiences are equal and approaches 1 as concentration increases.
    """
    events = deduplicate_events(spark.read.parquet(f"{data_dir}/shop_actions.parquet"))

    group_cols = ["experiment_variant", "event_type"]
    histogram = (
        events.filter(col("event_type").isin(VIEW, CART, PURCHASE))
        .select("user_id", "event_type", "item_id")
        .distinct()
        .withColumn("experiment_variant", experiment_variant())
        .groupBy(*group_cols, "item_id")
        .agg(count("*").cast("double").alias("audience"))
        .groupBy(*group_cols, "audience")
        .agg(count("*").alias("items"))
    )

    # The window runs on one row per audience size, and tied items get their average rank.
    item_count = col("items")
    audience = col("audience")
    mean_rank = (
        F.sum(item_count).over(Window.partitionBy(*group_cols).orderBy("audience"))
        - (item_count - 1) / 2
    )
    total_audience = F.sum(item_count * audience)
    weighted_mean_rank = (
        F.sum(item_count * audience * col("mean_rank")) / total_audience
    )
    return (
        histogram.withColumn("mean_rank", mean_rank)
        .groupBy(*group_cols)
        .agg(
            F.sum(item_count).alias("distinct_items"),
            (total_audience**2 / F.sum(item_count * audience**2)).alias(
                "effective_items"
            ),
            (F.max(audience) / total_audience).alias("top_item_share"),
            ((2 * weighted_mean_rank - 1) / F.sum(item_count) - 1).alias("gini"),
        )
    )


def learn_interaction_weights(interactions: DataFrame, recent_days: int) -> list[float]:
    """Estimate, for each type in ``INTERACTIONS``, the probability that a recently active user returns to the item.

    Users are weighted equally so that a bot can't dominate the estimate. Laplace smoothing keeps weights above zero.
    """
    is_recent = col("age_days") < recent_days
    history_flags = [
        bool_or(~is_recent & (col("event_type") == kind)).alias(kind)
        for kind in INTERACTIONS
    ]
    user_rates = [
        avg(when(col(kind), col("returned").cast("int"))).alias(kind)
        for kind in INTERACTIONS
    ]
    return_rates = (
        interactions.groupBy("user_id", "item_id")
        .agg(bool_or(is_recent).alias("returned"), *history_flags)
        .groupBy("user_id")
        .agg(bool_or("returned").alias("is_active"), *user_rates)
        .filter(col("is_active"))
        .agg(
            *[
                (coalesce(F.sum(kind), lit(0)) + 1) / (count(kind) + 2)
                for kind in INTERACTIONS
            ]
        )
    )
    # Round so that floating-point summation order doesn't change the model.
    return [round(rate, 6) for rate in return_rates.first()]


def build_item_transitions(interactions: DataFrame) -> DataFrame:
    """Return each user's transitions between consecutive, different items within the same 30-minute slot.

    Timestamp ties are broken by item ID. Rows are sorted only within each timeline chunk (``stretch``). Transitions
    across chunks are derived from each chunk's first and last events.
    """
    events = spread_by(
        split_user_timelines(interactions, "item_id"),
        interactions.count(),
        "user_id",
        "stretch",
    )
    chunk_window = Window.partitionBy("user_id", "stretch").orderBy(
        "timestamp_ms", "item_id"
    )
    intra_chunk = events.select(
        "user_id", "item_id", lead("item_id").over(chunk_window).alias("next_item_id")
    )

    sort_key = struct("timestamp_ms", "item_id")
    slot_window = Window.partitionBy("user_id", "slot").orderBy("stretch")
    cross_chunk = (
        events.groupBy(
            "user_id",
            "stretch",
            floor(col("timestamp_ms") / SESSION_GAP_MS).alias("slot"),
        )
        .agg(F.min(sort_key).alias("first"), F.max(sort_key).alias("last"))
        .select(
            "user_id",
            "last.item_id",
            lead("first.item_id").over(slot_window).alias("next_item_id"),
        )
    )
    return intra_chunk.unionByName(cross_chunk).filter(
        col("next_item_id") != col("item_id")
    )


def item_recommender(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    list_length: int = LIST_LENGTH,
    held_out_days: int = HELD_OUT_DAYS,
) -> DataFrame:
    """Generate personalized recommendations from an item-to-item model trained without the last ``held_out_days``.

    The model has two tables. ``affinities`` scores each user-item pair with an interaction, and ``links`` holds the
    share of an item's users who moved directly to another item. An item's score for a user is the maximum of three
    candidate scores: the user's own affinity, a link from an item in their history, and the mean affinity across
    all users.

    Taking the maximum rather than the sum allows pruning without changing the results. Only each source item's top
    ``list_length`` links and the ``list_length`` most popular items need to be considered. A link scores lower than
    its source item, so only a user's top ``list_length`` items are needed as sources.
    """
    destination = destination or new_output_path(spark, "item_recommender")
    actions = spark.read.parquet(f"{data_dir}/shop_actions.parquet")

    last_date = (
        actions.agg(F.max("timestamp_ms").alias("last_ms"))
        .select(utc_date("last_ms"))
        .first()[0]
    )
    age_days = datediff(lit(last_date), utc_date("timestamp_ms")) - held_out_days
    train_actions = actions.filter(
        col("event_type").isin(INTERACTIONS) & (age_days >= 0)
    )
    interactions = deduplicate_events(train_actions).withColumn("age_days", age_days)

    weights = map_from_arrays(
        lit(INTERACTIONS), lit(learn_interaction_weights(interactions, HELD_OUT_DAYS))
    )
    decayed_weight = F.sum(
        weights[col("event_type")] * 0.5 ** (col("age_days") / HALF_LIFE_DAYS)
    )
    events = deduplicate_events(
        spread_by(
            train_actions, train_actions.count(), "visitorid", "timestamp_ms", "itemid"
        )
    )
    events = events.withColumn("age_days", age_days)
    # Round so that floating-point summation order doesn't affect tie-breaking.
    affinities = events.groupBy("user_id", "item_id").agg(
        F.round(1 - exp(-decayed_weight), 9).alias("score")
    )
    affinities.write.mode("overwrite").parquet(f"{destination}/affinities")
    affinities = spark.read.parquet(f"{destination}/affinities")

    # Count distinct users per link so that a bot has no more weight than any other user.
    link_window = Window.partitionBy("item_id").orderBy(
        desc("followers"), "next_item_id"
    )
    item_stats = affinities.groupBy("item_id").agg(
        count("*").alias("audience"), F.sum("score").alias("appeal")
    )
    links = (
        build_item_transitions(train_actions)
        .groupBy("item_id", "next_item_id")
        .agg(count_distinct("user_id").alias("followers"))
        .withColumn("link_rank", row_number().over(link_window))
        .filter(col("link_rank") <= list_length)
        .join(item_stats, "item_id")
        .select(
            "item_id",
            "next_item_id",
            (col("followers") / (col("audience") + LINK_SHRINKAGE)).alias("share"),
        )
    )
    links.write.mode("overwrite").parquet(f"{destination}/links")
    links = spark.read.parquet(f"{destination}/links")

    n_users = affinities.select("user_id").distinct().count()
    popular_items = (
        item_stats.select("item_id", F.round(col("appeal") / n_users, 9).alias("score"))
        .orderBy(desc("score"), "item_id")
        .take(list_length)
    )
    popular_ids = lit([item.item_id for item in popular_items]).cast("array<long>")
    popular_scores = lit([item.score for item in popular_items]).cast("array<double>")
    popular = arrays_zip(popular_ids.alias("item_id"), popular_scores.alias("score"))
    min_popular_score = min((item.score for item in popular_items), default=0.0)

    rank_window = Window.partitionBy("user_id").orderBy(desc("score"), "item_id")
    source_items = affinities.withColumn("place", row_number().over(rank_window))
    # Skip pruning if a popular item scores zero: links from zero-affinity items tie with their source and can rank.
    if min_popular_score > 0:
        source_items = source_items.filter(col("place") <= list_length)

    # The popular items alone fill a list, so candidates that score below all of them can be dropped.
    neighbors = links.groupBy("item_id").agg(
        collect_list(struct("next_item_id", "share")).alias("offers")
    )
    linked = transform(
        F.filter(
            "offers", lambda link: col("score") * link["share"] >= min_popular_score
        ),
        lambda link: struct(
            link["next_item_id"].alias("item_id"),
            (col("score") * link["share"]).alias("score"),
        ),
    )
    own_item = array(struct("item_id", "score"))
    candidates = flatten(
        array_compact(array(own_item, col("linked"), when(col("place") == 1, popular)))
    )
    # Shuffle the candidates as arrays and explode them only in the task that ranks them.
    n_candidates = min(affinities.count(), n_users * list_length) * (list_length + 1)
    return (
        source_items.join(neighbors, "item_id", "left")
        .select("user_id", "item_id", "score", "place", linked.alias("linked"))
        .transform(spread_by, n_candidates, "user_id")
        .select("user_id", inline(candidates))
        .groupBy("user_id", "item_id")
        .agg(F.max("score").alias("score"))
        .select(
            "user_id",
            row_number().over(rank_window).alias("item_rank"),
            "item_id",
            "score",
        )
        .filter(col("item_rank") <= list_length)
    )


def recommender_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the personalized recommender against the popularity baseline on the holdout period.

    For each list length, the hit rate is the share of users active in both the training and holdout periods who
    interacted with a recommended item during the holdout. The baseline is the first holdout day's popularity ranking.
    """
    actions = spark.read.parquet(f"{data_dir}/shop_actions.parquet")

    last_date = (
        actions.agg(F.max("timestamp_ms").alias("last_ms"))
        .select(utc_date("last_ms"))
        .first()[0]
    )
    holdout_start = date_sub(lit(last_date), HELD_OUT_DAYS - 1)
    baseline = (
        popularity_ranking(spark, data_dir)
        .filter(col("ranking_date") == holdout_start)
        .select("item_id", col("item_rank").alias("popular_rank"))
    )
    interactions = actions.withColumnsRenamed(EVENT_COLUMN_RENAMES).filter(
        col("event_type").isin(INTERACTIONS)
    )
    is_held_out = utc_date("timestamp_ms") >= holdout_start
    holdout_pairs = (
        interactions.filter(is_held_out).select("user_id", "item_id").distinct()
    )
    best_ranks = (
        holdout_pairs.join(broadcast(baseline), "item_id", "left")
        .join(item_recommender(spark, data_dir), ["user_id", "item_id"], "left")
        .groupBy("user_id")
        .agg(
            F.min("item_rank").alias("personal"),
            F.min("popular_rank").alias("popularity"),
        )
        .join(
            interactions.filter(~is_held_out).select("user_id").distinct(),
            "user_id",
            "left_semi",
        )
    )
    hit_flags = {
        name: (col(name) <= col("list_length")).eqNullSafe(True)
        for name in ("personal", "popularity")
    }
    return (
        best_ranks.withColumn(
            "list_length", explode(sequence(lit(1), lit(LIST_LENGTH)))
        )
        .groupBy("list_length")
        .agg(
            count("*").alias("total_users"),
            *[
                avg(is_hit.cast("int")).alias(f"{name}_hit_rate")
                for name, is_hit in hit_flags.items()
            ],
        )
    )


def find_top_copurchases(
    lines: DataFrame, order_key: list[str], top_n: int
) -> DataFrame:
    """Return each item's ``top_n`` co-purchased items, including itself, ranked by ``pair_orders`` and then ID.

    A bot's order may contain much of the catalogue, so this avoids a full self-join of the order lines. Ties go to
    the lower ID, so a partner that co-occurs once can rank only if it is among the ``top_n`` lowest IDs in that order.
    A partner that co-occurs more often must appear in an order other than the item's largest. Each item is therefore
    paired only with the lowest IDs in its orders and with the multi-order items in all but its largest order.
    Co-occurrence in the largest order is added by a later join.
    """
    spark = lines.sparkSession
    tmp_dir = new_run_folder(lines.sparkSession, "best_partners")
    order_sizes = lines.groupBy(*order_key).agg(count("*").alias("size"))
    (
        lines.join(order_sizes.hint("rebalance"), order_key)
        .groupBy("item_id")
        .agg(
            count("*").alias("item_orders"),
            max_by(struct(*order_key), struct("size", *order_key)).alias("largest"),
        )
        .write.parquet(f"{tmp_dir}/items")
    )
    item_stats = spark.read.parquet(f"{tmp_dir}/items")
    partners = item_stats.select(
        col("item_id").alias("partner_id"), col("item_orders").alias("partner_orders")
    )

    partner_lines = lines.withColumnRenamed("item_id", "partner_id")
    id_rank = row_number().over(Window.partitionBy(*order_key).orderBy("partner_id"))
    lowest_ids = partner_lines.withColumn("place", id_rank).filter(
        col("place") <= top_n
    )
    recurring_lines = partner_lines.join(
        partners.filter(col("partner_orders") > 1), "partner_id", "left_semi"
    )
    non_largest_lines = lines.join(item_stats, "item_id").filter(
        struct(*order_key) != col("largest")
    )
    candidate_pairs = (
        non_largest_lines.join(recurring_lines, order_key)
        .select("item_id", "partner_id", lit(1).alias("orders"))
        .unionByName(
            lines.join(lowest_ids, order_key).select(
                "item_id", "partner_id", lit(0).alias("orders")
            )
        )
    )

    in_largest = partner_lines.select(
        struct(*order_key).alias("largest"), "partner_id", lit(1).alias("in_largest")
    )
    rank_window = Window.partitionBy("item_id").orderBy(
        desc("pair_orders"), "partner_id"
    )
    return (
        candidate_pairs.groupBy("item_id", "partner_id")
        .agg(F.sum("orders").alias("orders"))
        .join(item_stats, "item_id")
        .join(in_largest, ["largest", "partner_id"], "left")
        .withColumn(
            "pair_orders",
            greatest(col("orders") + coalesce("in_largest", lit(0)), lit(1)),
        )
        .withColumn("partner_rank", row_number().over(rank_window))
        .filter(col("partner_rank") <= top_n)
        .join(partners, "partner_id")
        .select("item_id", "partner_id", "pair_orders", "item_orders", "partner_orders")
    )


def bought_together(
    spark: SparkSession, data_dir: str, list_length: int = LIST_LENGTH
) -> DataFrame:
    """Return each item's most frequently co-purchased items, with confidence and lift, for the cart page.

    Items that appear in exactly the same orders, such as those in a large retried order, have identical counts. They
    are grouped by a two-hash signature of those orders, and pairs are computed only for each group's lowest item ID.
    Only the ``list_length + 1`` lowest IDs per group are needed as partners; the extra one allows for the item itself.
    """
    actions = spark.read.parquet(f"{data_dir}/shop_actions.parquet").withColumnsRenamed(
        EVENT_COLUMN_RENAMES
    )
    order_key = ["user_id", "transaction_id"]
    purchases = actions.filter(
        (col("event_type") == PURCHASE) & col("transaction_id").isNotNull()
    )
    lines = write_scratch(
        purchases.select(*order_key, "item_id").distinct(), "order_lines"
    )

    signature = struct(
        *[
            bit_xor(xxhash64(lit(seed), *order_key)).alias(f"hash_{seed}")
            for seed in (0, 1)
        ]
    )
    items = write_scratch(
        lines.groupBy("item_id").agg(signature.alias("signature")), "item_signatures"
    )
    group_window = Window.partitionBy("signature").orderBy("item_id")
    lowest_ids = items.withColumn("place", row_number().over(group_window)).filter(
        col("place") <= list_length + 1
    )
    lowest_ids = write_scratch(
        lowest_ids.withColumn("group_id", F.min("item_id").over(group_window)),
        "first_ids",
    )
    groups = lowest_ids.filter(col("place") == 1).select("signature", "group_id")
    group_lines = write_scratch(
        lines.join(groups, col("item_id") == col("group_id"), "left_semi"),
        "group_lines",
    )

    rank_window = Window.orderBy(desc("pair_orders"), "partner_id")
    group_members = lowest_ids.select(
        col("group_id").alias("partner_group"), col("item_id").alias("partner_id")
    )
    group_rankings = (
        find_top_copurchases(group_lines, order_key, list_length + 1)
        .withColumnsRenamed({"item_id": "group_id", "partner_id": "partner_group"})
        .join(group_members, "partner_group")
        .withColumn("place", row_number().over(rank_window.partitionBy("group_id")))
        .filter(col("place") <= list_length + 1)
    )
    return (
        items.join(
            groups.join(group_rankings, "group_id").hint("rebalance"), "signature"
        )
        .filter(col("item_id") != col("partner_id"))
        .withColumn(
            "partner_rank", row_number().over(rank_window.partitionBy("item_id"))
        )
        .filter(col("partner_rank") <= list_length)
        .select(
            "item_id",
            "partner_rank",
            "partner_id",
            "pair_orders",
            "item_orders",
            "partner_orders",
        )
        .withColumn("confidence", col("pair_orders") / col("item_orders"))
        .withColumn(
            "lift",
            col("confidence")
            * lines.select(order_key).distinct().count()
            / col("partner_orders"),
        )
    )
