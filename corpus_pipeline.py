"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory.
All but the last return documents with the same columns as their input. See each operator's
docstring for how it handles null text, null or duplicate ids, and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtally.llm import (
    decontamination,
    jaccard_join,
    quality_rules,
    secret_model,
    secret_scan,
)
from railtally.llm.columns import unique_column_name
from railtally.llm.queries import packing_plan, read_table
from railtally.llm.steps import CheckpointTables


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and outliers within each language and source."""
    return quality_rules.filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (word 5-grams, Jaccard threshold 0.8)."""
    return jaccard_join.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram, or an entire item, with the benchmark."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder, keeping all rows and updating ``n_chars`` if changed."""
    model = secret_model.train(secret_model.generate_labelled_samples(docs))
    original_col = unique_column_name(docs, "text_before")
    redacted = secret_scan.redact_secrets(
        docs.withColumn(original_col, F.col("text")), model
    )
    n_chars = F.when(F.col("text") != F.col(original_col), F.length("text")).otherwise(
        F.col("n_chars")
    )
    return redacted.withColumn("n_chars", n_chars).drop(original_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a 2048-token sequence."""
    return packing_plan(docs)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with CheckpointTables(spark) as checkpoints:
        for _, stage in upstream_stages:
            docs = checkpoints.keep(stage(spark, docs, sf_dir))
        return CheckpointTables(spark).keep(final_stage(spark, docs, sf_dir))
