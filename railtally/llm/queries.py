"""Queries that run each operator on a folder of tables and summarize results as counts and digests.

The folder holds ``documents``, ``pages``, ``benchmark`` and ``labels``, each as ``<name>.parquet``.
See each operator's docstring for how it handles edge cases.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railtally.llm import packing, quality_classifier, quality_rules, secret_model
from railtally.llm.columns import utf8_bytes
from railtally.llm.decontamination import find_contamination
from railtally.llm.jaccard_join import cluster_near_duplicates
from railtally.llm.main_text import extract_main_text
from railtally.llm.neighbourhoods import SimilarityConfig
from railtally.llm.repeated_spans import remove_repeats
from railtally.llm.sharding import assign_shards
from railtally.llm.web_archive import WebArchive
from railtally.sources.scratch import Scratch


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 40 shards balanced by byte size, co-locating identical texts."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "text", F.crc32(utf8_bytes()).alias("text_crc32")
    )
    return assign_shards(docs, n_shards=40).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics, outlier distance and quality filter flags."""
    return quality_rules.evaluate_quality(
        read_table(spark, folder, "documents")
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "distance",
    )


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    return extract_main_text(read_table(spark, folder, "pages"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeats of 400+ bytes and return each document's counts and remaining-text digest."""
    return remove_repeats(read_table(spark, folder, "documents"), min_bytes=400).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and a Jaccard threshold of 0.85."""
    docs = read_table(spark, folder, "documents")
    return cluster_near_duplicates(docs, SimilarityConfig(width=4, threshold=0.85))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with the kNN quality classifier, holding out 20% of the labels."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = quality_classifier.fit(docs, labels.filter(~held_out))
    return quality_classifier.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return the position of each piece."""
    return packing_plan(read_table(spark, folder, "documents"))


def packing_plan(docs: DataFrame) -> DataFrame:
    """Tokenize, split and pack ``docs``, replacing each piece's token ids with a checksum."""
    pieces = (
        packing.tokenize_and_split(docs)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )
    return packing.pack_pieces(pieces)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to a temporary WARC archive and read them back via the capture index."""
    pages = read_table(spark, folder, "pages")
    archive = WebArchive(spark, Scratch(spark).path("archive"))
    archive.write(pages, min_revisit_bytes=1000)
    return archive.fetch_pages(pages).select(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        "record_type",
        "refers_to",
    )
