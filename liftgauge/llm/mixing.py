"""Mix the sources of a corpus to target weights by upsampling small sources and downsampling large ones."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    nanvl,
    regexp_count,
    row_number,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from liftgauge.llm.classifiers import learn_quality_score
from liftgauge.workspace import MAX_BROADCAST_ROWS, new_run_folder

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Lower bound on quality weights, so even the lowest-quality documents get a finite sampling key and can fill a budget.
MIN_QUALITY = 1e-6


def allocate_budget(
    sources: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Add each source's ``target`` in words, given one row per source with its ``weight`` and ``source_size``.

    Uses water-filling: repeatedly redistributing the excess of capped sources converges to a single rate of words per
    unit of weight. Sources reach their caps in order of cap-to-weight ratio. Each source yields a candidate rate,
    assuming only the preceding sources are capped, and the final rate is the maximum of these.
    """
    cap = col("source_size") * float(max_epochs)
    cap_order = Window.orderBy(
        try_divide(cap, "weight").asc_nulls_last(), "weight", "source_size"
    )
    preceding = cap_order.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = cap_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    words_left = F.sum("source_size").over(all_rows) * budget_share - coalesce(
        F.sum(cap).over(preceding), lit(0)
    )
    weight_left = F.sum("weight").over(all_rows) - coalesce(
        F.sum("weight").over(preceding), lit(0)
    )
    return (
        sources.withColumn(
            "rate",
            when(col("weight") > 0, try_divide(words_left, weight_left)).otherwise(0.0),
        )
        .withColumn("target", least(cap, F.max("rate").over(all_rows) * col("weight")))
        .drop("rate")
    )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    quality: Column | None = None,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    columns: list[str] | None = None,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    ``weights`` has the columns ``source`` and ``weight``. The budget, ``budget_share`` of the total word count, is
    allocated to sources by weight and capped at ``max_epochs`` times each source's size. A source first contributes as
    many full epochs as fit its target. The remainder is an Efraimidis-Spirakis weighted sample: documents are ordered
    by an exponential variate divided by their ``quality``, such as ``learn_quality_score`` (uniform by default), and
    selected until the cumulative word count is closest to the target.

    To avoid sorting a whole source in one task, word counts are aggregated over narrow bins of the sampling key, and
    only the bin containing the target is sorted. This yields one cutoff per source, so the texts are not shuffled.
    Sampling is hash-based, so reruns are deterministic.

    Returns every row with its ``columns`` (all by default) plus ``size``, ``source_size``, ``target`` and ``copies``,
    which replace any existing columns with those names. A null source is treated as a regular source. Sources without
    a positive weight get no budget, and duplicate weight rows are summed. Null and blank texts get no copies, and long
    texts are never split. Null qualities are treated as the minimum. Null ids are allowed. Rows with the same id, text
    and quality tie and are selected together. Empty input returns no rows.
    """
    spark = documents.sparkSession
    folder = new_run_folder(spark, "mix")
    quality = lit(1.0) if quality is None else quality
    row = struct(*columns or ["*"])
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 12) + 0.5
    ) / 2.0**52
    keyed = documents.select(
        row.alias("row"),
        # Wrap the source in a struct to make joins on it null-safe.
        struct(col("source").alias("name")).alias("source"),
        coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0))
        .cast("long")
        .alias("size"),
        (-log(uniform) / greatest(nanvl(quality, lit(0.0)), lit(MIN_QUALITY))).alias(
            "key"
        ),
    )
    # Scoring a text costs more than storing it, so materialize the rows with their sampling keys.
    keyed.write.parquet(f"{folder}/draws")
    keyed = spark.read.schema(keyed.schema).parquet(f"{folder}/draws")
    sampling_keys = keyed.drop("row")

    # The density of log(key) is below 1 for any qualities, so a bin holds fewer than sqrt(n) of the n documents.
    key_bin = floor(
        log(greatest("key", lit(1e-300))) * math.sqrt(sampling_keys.count())
    )
    source_weights = weights.groupBy(
        struct(col("source").alias("name")).alias("source")
    ).agg(F.sum("weight").alias("weight"))
    sources = (
        sampling_keys.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "source", "left")
        .withColumn("weight", greatest("weight", lit(0.0)))
    )
    targets = (
        allocate_budget(sources, budget_share, max_epochs)
        .withColumn(
            "epochs", coalesce(floor(try_divide("target", "source_size")), lit(0))
        )
        .withColumn(
            "rest",
            greatest(col("target") - col("epochs") * col("source_size"), lit(0.0)),
        )
    )

    words = col("words")
    cutoff_bins = (
        sampling_keys.groupBy("source", key_bin.alias("last_bin"))
        .agg(F.sum("size").alias("words"))
        .withColumn(
            "words_before",
            F.sum(words).over(Window.partitionBy("source").orderBy("last_bin")) - words,
        )
        .join(targets, "source")
        .withColumn("room", col("rest") - col("words_before"))
        .filter((col("room") >= 0) & (col("room") < words))
        .select("source", "last_bin", "room")
    )
    cutoffs = (
        sampling_keys.withColumn("last_bin", key_bin)
        .join(cutoff_bins, ["source", "last_bin"])
        .groupBy("source", "last_bin", "room", "key")
        .agg(F.sum("size").alias("words"))
        .withColumn(
            "midpoint",
            F.sum(words).over(Window.partitionBy("source").orderBy("key")) - words / 2,
        )
        .groupBy("source", "last_bin")
        .agg(F.max(when(col("midpoint") <= col("room"), col("key"))).alias("last_key"))
    )
    targets.join(cutoffs, "source", "left").write.parquet(f"{folder}/sources")
    source_plans = spark.read.parquet(f"{folder}/sources")
    if source_plans.count() <= MAX_BROADCAST_ROWS:
        source_plans = broadcast(source_plans)

    is_sampled = coalesce(
        (key_bin < col("last_bin")) | (col("key") <= col("last_key")), lit(False)
    )
    plan_cols = ["size", "source_size", "target", "copies"]
    doc_cols = [
        col("row")[name].alias(name)
        for name in columns or documents.columns
        if name.lower() not in plan_cols
    ]
    return (
        keyed.join(source_plans, "source")
        .withColumn(
            "copies",
            when(col("size") > 0, col("epochs") + is_sampled.cast("long")).otherwise(0),
        )
        .select(*doc_cols, *plan_cols)
    )


def mix_documents(documents: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """Return the mixed corpus, with one row per copy assigned by ``plan_mix``, numbered from 1 in ``epoch``."""
    epochs = when(col("copies") > 0, sequence(lit(1), col("copies").cast("int")))
    return plan_mix(documents, weights, **options).withColumn("epoch", explode(epochs))


def assign_cyclic_weights(documents: DataFrame) -> DataFrame:
    """Assign the weights 1, 2, 3 round-robin to the sources, ordered by name with nulls last."""
    position = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return documents.select("source").distinct().withColumn("weight", position % 3 + 1)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a corpus-sized mix capped at three epochs.

    Sampling within a source is weighted by the quality classifier's score.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "text", "source"
    )
    quality = learn_quality_score(
        documents, spark.read.parquet(f"{data_dir}/labels.parquet")
    )
    return plan_mix(
        documents,
        assign_cyclic_weights(documents),
        quality,
        columns=["doc_id", "source"],
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * col("copies")).alias("taken"),
        "source",
        "copies",
    )
