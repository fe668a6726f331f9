"""Spark ML models trained on sessions: adjusted treatment effects, propensity, uplift and user segmentation.

Training makes many passes over its input, so each job first materializes its training data in shared storage.
"""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    count,
    datediff,
    exp,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    log1p,
    log2,
    map_from_arrays,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from liftgauge.functions.clickstream import (
    ARMS,
    DAY_MS,
    EVENT_COLUMN_RENAMES,
    KEYWORDS,
    category_keyword,
    is_treatment,
    utc_date,
)
from liftgauge.functions.statistics import conversion_test
from liftgauge.operators.events import assign_categories, flag_context_days
from liftgauge.operators.models import (
    DEFAULT_TREND_SCORE,
    assign_provinces,
    get_trend_scores,
)
from liftgauge.operators.sessions import build_sessions
from liftgauge.workspace import new_run_folder

# Clip log odds to this magnitude so that predicted probabilities are never exactly 0 or 1.
MAX_LOG_ODDS = 20.0

# Models normally converge within a few dozen iterations. Reaching this limit is treated as a convergence failure.
RUNAWAY_ITERATIONS = 5000


def fit_conversion_model(train_df: DataFrame, feature_cols: list[str]) -> Column:
    """Fit a logistic regression of ``converted`` on the features and return the predicted probability as a column.

    Rows are weighted by the ``sessions`` column. The lasso penalty is two standard errors of the conversion rate,
    which drops features whose effect is indistinguishable from noise. If the training data lacks either class, no
    model is fitted and the smoothed conversion rate is returned as a constant.
    """
    class_counts = dict(train_df.groupBy("converted").agg(F.sum("sessions")).collect())
    total_sessions = sum(class_counts.values())
    base_rate = (class_counts.get(1, 0) + 1) / (total_sessions + 2)
    if len(class_counts) < 2:
        return lit(base_rate)

    penalty = 2 * math.sqrt(base_rate * (1 - base_rate) / total_sessions)
    lasso = LogisticRegression(
        labelCol="converted",
        weightCol="sessions",
        regParam=penalty,
        elasticNetParam=1,
        maxIter=RUNAWAY_ITERATIONS,
    )
    model = lasso.fit(
        VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
            train_df
        )
    )
    if model.summary.totalIterations >= RUNAWAY_ITERATIONS:
        raise ArithmeticError(
            f"The conversion model did not converge in {RUNAWAY_ITERATIONS} iterations."
        )
    coefficients = model.coefficients.toArray().tolist()
    log_odds = model.intercept + sum(
        coef * col(name) for coef, name in zip(coefficients, feature_cols)
    )
    return 1 / (
        1 + exp(-greatest(lit(-MAX_LOG_ODDS), least(lit(MAX_LOG_ODDS), log_odds)))
    )


def adjusted_treatment_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate conversion odds ratios for treatment, day context and their interaction, adjusted for user history.

    Sessions with identical covariates are aggregated into one weighted row, which doesn't change the likelihood. The
    odds ratios are null if all sessions have the same outcome.
    """
    scratch_dir = new_run_folder(spark, "adjusted_treatment_effect")
    actions = spark.read.parquet(f"{data_dir}/shop_actions.parquet")
    holidays = spark.read.parquet(f"{data_dir}/holiday_calendar.parquet")

    session_no = row_number().over(Window.partitionBy("user_id").orderBy("start_ms"))
    sessions = build_sessions(actions).withColumn("session_no", session_no)
    train_df = (
        flag_context_days(sessions, utc_date("start_ms"), holidays)
        .groupBy(
            is_treatment().cast("int").alias("treatment"),
            col("context_active").cast("int").alias("context"),
            (utc_date("start_ms") > utc_date("first_seen_ms"))
            .cast("int")
            .alias("returning"),
            log("session_no").alias("log_prior_sessions"),
        )
        .agg(count("*").alias("sessions"), avg("converted").alias("cvr"))
        .withColumn("treatment_x_context", col("treatment") * col("context"))
    )
    train_df.write.parquet(scratch_dir)
    train_df = spark.read.parquet(scratch_dir)

    feature_cols = [
        "treatment",
        "context",
        "treatment_x_context",
        "returning",
        "log_prior_sessions",
    ]
    total_sessions, min_cvr, max_cvr = train_df.agg(
        F.sum("sessions"), F.min("cvr"), F.max("cvr")
    ).first()
    coefficients = [None] * (1 + len(feature_cols))
    if total_sessions and min_cvr < 1 and max_cvr > 0:
        regression = GeneralizedLinearRegression(
            family="binomial", labelCol="cvr", weightCol="sessions", tol=1e-9
        )
        model = regression.fit(
            VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
                train_df
            )
        )
        coefficients = [model.intercept, *model.coefficients.toArray().tolist()]

    coefficient_map = map_from_arrays(
        lit(["intercept", *feature_cols]), lit(coefficients).cast("array<double>")
    )
    return spark.tvf.explode(coefficient_map).select(
        col("key").alias("term"),
        exp("value").alias("odds_ratio"),
        lit(total_sessions or 0).cast("long").alias("total_sessions"),
    )


def conversion_propensity(
    spark: SparkSession, data_dir: str, held_out_days: int = 28
) -> DataFrame:
    """Score the conversion probability of each recent session with a model trained only on earlier sessions.

    Features use only what is known at session start: the arm, the day context and the user's previous sessions.
    """
    scratch_dir = new_run_folder(spark, "conversion_propensity")
    actions = spark.read.parquet(f"{data_dir}/shop_actions.parquet")
    holidays = spark.read.parquet(f"{data_dir}/holiday_calendar.parquet")

    history_window = (
        Window.partitionBy("user_id")
        .orderBy("start_ms")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    history_cols = {
        "visits": count("*").over(history_window),
        "views": F.sum("items_viewed").over(history_window),
        "carts": F.sum("cart_count").over(history_window),
        "orders": F.sum("converted").over(history_window),
        "idle_days": (col("start_ms") - F.max("end_ms").over(history_window)) / DAY_MS,
    }
    features = {
        **{f"log_{name}": log1p(name) for name in history_cols},
        "is_first_visit": (col("visits") == 0).cast("double"),
        "carts_per_view": col("carts") / (col("carts") + col("views") + 10),
        "orders_per_visit": col("orders") / (col("visits") + 3),
        "treatment": is_treatment().cast("double"),
        "context": col("context_active").cast("double"),
        "treatment_x_context": (is_treatment() & col("context_active")).cast("double"),
    }
    sessions = (
        build_sessions(actions).withColumns(history_cols).fillna(0, list(history_cols))
    )
    examples = flag_context_days(sessions, utc_date("start_ms"), holidays).withColumns(
        features
    )
    examples.select(
        "session_id", "user_id", "converted", "start_ms", "end_ms", *features
    ).write.parquet(scratch_dir)
    examples = spark.read.parquet(scratch_dir)

    last_date = examples.agg(F.max(utc_date("end_ms"))).first()[0]
    is_held_out = datediff(lit(last_date), utc_date("start_ms")) < held_out_days
    train_df = examples.filter(~is_held_out).withColumn("sessions", lit(1))
    probability = fit_conversion_model(train_df, list(features))
    return examples.filter(is_held_out).select(
        "session_id", "user_id", "converted", probability.alias("score")
    )


def user_uplift_scores(spark: SparkSession, data_dir: str, folds: int = 2) -> DataFrame:
    """Estimate the treatment's uplift in conversion rate for each enrolled user.

    The model includes a treatment interaction for every feature. Each session is scored under both arms, and a user's
    uplift is the mean difference. Carts and purchases are excluded from the features because the treatment affects
    them. The features are the session's day context, the user's visit history, their province's income, and the
    keyword and search interest of the first item they interacted with.

    Scores are cross-fitted: users are split into folds, and each fold is scored by a model trained on the others. A
    user's own outcomes never leak into their score, so the scores can be validated against those outcomes.
    """
    scratch_dir = new_run_folder(spark, "user_uplift_scores")
    actions = spark.read.parquet(f"{data_dir}/shop_actions.parquet").withColumnsRenamed(
        EVENT_COLUMN_RENAMES
    )
    categories = spark.read.parquet(f"{data_dir}/category_tree.parquet")
    provinces = spark.read.parquet(f"{data_dir}/province_income.parquet")
    holidays = spark.read.parquet(f"{data_dir}/holiday_calendar.parquet")
    trends = spark.read.parquet(f"{data_dir}/search_trends.parquet")

    first_items = (
        actions.groupBy("user_id")
        .agg(F.min(struct("timestamp_ms", "item_id")).alias("arrival"))
        .select("user_id", "arrival.item_id")
    )
    users = assign_provinces(assign_categories(first_items, categories), provinces)
    session_no = row_number().over(Window.partitionBy("user_id").orderBy("start_ms"))
    sessions = (
        build_sessions(actions)
        .withColumn("session_no", session_no)
        .join(users, "user_id")
    )
    income = col("income_index")
    has_income = coalesce(F.abs(income) < float("inf"), lit(False))
    features = {
        "context": col("context_active").cast("double"),
        "returning": (utc_date("start_ms") > utc_date("first_seen_ms")).cast("double"),
        "visit_doublings": floor(log2("session_no")).cast("double"),
        "trend": coalesce("trend_score", lit(DEFAULT_TREND_SCORE)) / 100,
        "income": when(has_income, income).otherwise(0.0),
        "has_income": has_income.cast("double"),
        **{
            f"came_for_{keyword}": (col("keyword") == keyword).cast("double")
            for keyword in KEYWORDS
        },
    }
    user_cols = ["user_id", "experiment_variant", "province"]
    examples = (
        flag_context_days(sessions, utc_date("start_ms"), holidays)
        .withColumn("keyword", category_keyword())
        .join(get_trend_scores(trends), ["province", "keyword"], "left")
        .withColumn("fold", pmod(xxhash64("user_id"), lit(folds)))
        .withColumns(features)
    )
    examples.select(*user_cols, "fold", "converted", *features).write.parquet(
        f"{scratch_dir}/examples"
    )
    examples = spark.read.parquet(f"{scratch_dir}/examples")

    def build_treatment_terms(treated: Column) -> dict[str, Column]:
        return {
            "treated": treated,
            **{f"treated_x_{name}": treated * col(name) for name in features},
        }

    # The features have low cardinality, so aggregating identical examples greatly reduces the training set.
    treatment_terms = build_treatment_terms(
        (col("experiment_variant") == "treatment").cast("double")
    )
    train_df = examples.groupBy(
        "fold", "experiment_variant", "converted", *features
    ).agg(count("*").alias("sessions"))
    train_df.withColumns(treatment_terms).write.parquet(f"{scratch_dir}/pooled")
    train_df = spark.read.parquet(f"{scratch_dir}/pooled")

    feature_cols = [*features, *treatment_terms]
    fold_probs = [
        fit_conversion_model(train_df.filter(col("fold") != fold), feature_cols)
        for fold in range(folds)
    ]
    probability = get(array(*fold_probs), col("fold").cast("int"))
    return (
        examples.withColumns(build_treatment_terms(lit(0.0)))
        .withColumn("control_chance", probability)
        .withColumns(build_treatment_terms(lit(1.0)))
        .withColumn("treatment_chance", probability)
        .groupBy(*user_cols)
        .agg(
            count("*").alias("total_sessions"),
            F.sum("converted").alias("converted_sessions"),
            avg("control_chance").alias("expected_control_cvr"),
            avg("treatment_chance").alias("expected_treatment_cvr"),
        )
        .withColumn(
            "uplift", col("expected_treatment_cvr") - col("expected_control_cvr")
        )
    )


def uplift_calibration(
    spark: SparkSession, data_dir: str, band_basis_points: int = 100
) -> DataFrame:
    """Compare predicted uplift with the lift observed in the experiment, for each band of predicted uplift."""
    band_start = floor(col("uplift") * 10_000 / band_basis_points) * band_basis_points
    band_totals = (
        user_uplift_scores(spark, data_dir)
        .withColumn("from_basis_points", band_start.cast("int"))
        .groupBy("from_basis_points")
        .pivot("experiment_variant", ARMS)
        .agg(
            F.sum("total_sessions").alias("sessions"),
            F.sum("converted_sessions").alias("converted"),
            F.sum(col("uplift") * col("total_sessions")).alias("gain"),
        )
        .fillna(0)
    )
    total_sessions = col("control_sessions") + col("treatment_sessions")
    return conversion_test(band_totals).select(
        "from_basis_points",
        "control_sessions",
        "treatment_sessions",
        ((col("control_gain") + col("treatment_gain")) / total_sessions).alias(
            "predicted_lift"
        ),
        "lift",
        "z_stat",
        "p_value",
    )


def behaviour_segments(
    spark: SparkSession, data_dir: str, segments: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster users with k-means on their log-transformed session, view, cart and purchase counts.

    Users with identical counts are aggregated into one weighted point. Segments are numbered from least to most active.
    """
    scratch_dir = new_run_folder(spark, "behaviour_segments")
    actions = spark.read.parquet(f"{data_dir}/shop_actions.parquet")

    counts = {
        "total_sessions": count("*"),
        "view_count": F.sum("items_viewed"),
        "cart_count": F.sum("cart_count"),
        "purchase_count": F.sum("purchase_count"),
    }
    users = (
        build_sessions(actions)
        .groupBy("user_id")
        .agg(*[expr.alias(name) for name, expr in counts.items()])
    )
    users.withColumns({f"log_{name}": log1p(name) for name in counts}).write.parquet(
        f"{scratch_dir}/users"
    )
    users = spark.read.parquet(f"{scratch_dir}/users")

    # Sort the points so that the seeded centroid initialization doesn't depend on input order.
    features = [f"log_{name}" for name in counts]
    users.groupBy(*features).agg(count("*").alias("users")).sortWithinPartitions(
        *features
    ).write.parquet(f"{scratch_dir}/points")
    points = spark.read.parquet(f"{scratch_dir}/points")
    segments = min(segments, points.count())
    if segments < 2:
        return users.select("user_id", *counts, lit(0).alias("segment_no"))

    assembler = VectorAssembler(inputCols=features, outputCol="features")
    kmeans = KMeans(
        k=segments,
        weightCol="users",
        seed=seed,
        initSteps=segments,
        maxIter=RUNAWAY_ITERATIONS,
    )
    model = kmeans.fit(assembler.transform(points))
    if model.summary.numIter >= RUNAWAY_ITERATIONS:
        raise ArithmeticError(
            f"The segments did not settle in {RUNAWAY_ITERATIONS} iterations."
        )

    activity_scores = [centroid.sum() for centroid in model.clusterCenters()]
    clusters_by_activity = sorted(
        range(segments), key=lambda cluster: activity_scores[cluster]
    )
    segment_no = (
        array_position(lit(clusters_by_activity), col("prediction")) - 1
    ).cast("int")
    return model.transform(assembler.transform(users)).select(
        "user_id", *counts, segment_no.alias("segment_no")
    )
