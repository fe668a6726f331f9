"""Build a training mix from raw documents: filter toxic content, deduplicate, decontaminate, then mix sources by weight.

Each stage reads the Parquet table written by the previous stage. All but the last preserve the input schema,
regardless of column names, and every stage returns an empty table for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from liftgauge.llm.blocklists import find_contamination
from liftgauge.llm.classifiers import (
    TOXICITY_THRESHOLD,
    fit_toxicity,
    is_held_out,
    learn_quality_score,
    toxicity,
)
from liftgauge.llm.duplicates import (
    deduplicate_documents,
    group_exact_duplicates,
    group_near_duplicates,
)
from liftgauge.llm.mixing import assign_cyclic_weights, mix_documents
from liftgauge.workspace import new_run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents classified as toxic. The classifier is trained on all but the 25% holdout set.

    Each row is scored on its text only, so duplicate rows get the same result. Null and empty texts are kept, and
    long texts are not truncated.
    """
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = fit_toxicity(docs.filter(~is_held_out()), labels.filter(~is_held_out()))
    return docs.filter(toxicity(col("text"), model) < TOXICITY_THRESHOLD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest. Ties go to the smallest id (nulls last).

    Duplicate rows collapse to one row, as do all null and blank texts. Long texts are not truncated.
    """
    return deduplicate_documents(docs, group_exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id (nulls last) in each near-duplicate cluster.

    Duplicate rows collapse to one row, as do all null and blank texts. Long texts are not truncated.
    """
    return deduplicate_documents(docs, group_near_duplicates(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages.

    Each row is checked on its text only, so duplicate rows get the same result. Null and empty texts are kept, and
    long texts are not truncated.
    """
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return (
        find_contamination(docs, benchmark)
        .filter(~col("contaminated"))
        .select("document.*")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return one row per document per epoch in which it is sampled, with the mixing columns added.

    These overwrite existing columns of the same name. Sampling favours documents with high quality scores. A null
    source is treated as its own source, texts with no words are excluded, long texts are never truncated, and
    duplicate rows are sampled together.
    """
    quality = learn_quality_score(
        docs, spark.read.parquet(f"{data_dir}/labels.parquet")
    )
    return mix_documents(docs, assign_cyclic_weights(docs), quality=quality)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
]


def run(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Run all stages on the documents in ``data_dir`` and return the training mix.

    Each stage writes to a new directory named after it, under ``destination`` or, by default, a scratch directory.
    """
    destination = destination or new_run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{destination}/{name}")
        docs = spark.read.parquet(f"{destination}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir",
        help="folder of documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("destination", help="folder for the table of each stage")
    arguments = parser.parse_args()
    run(
        SparkSession.builder.appName("corpus pipeline").getOrCreate(),
        arguments.data_dir,
        arguments.destination,
    )
