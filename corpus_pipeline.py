"""Pipeline from raw documents to token files for training.

Every stage is a function of (spark, docs, data_dir) whose result is written
as Parquet and read back as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.llm import decontamination, mixing, near_dedup, quality, token_store
from wayfare.llm.queries import GOOD_FROM, read
from wayfare.session import stored


def drop_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that the quality classifier finds better than poor."""
    model = quality.train(docs, quality.grades_from_labels(read(spark, data_dir, "labels")))
    return quality.score(docs, model, docs.columns).where(F.col("reach")[0] >= GOOD_FROM).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of every class of near duplicates: the one with the smallest id, if any has one.

    Rows are told apart by a key of their own, so rows without an id or with
    the same id are judged by their texts like all others. A row without a
    text is a class of its own.
    """
    keyed = stored(docs.withColumn("row_key", F.monotonically_increasing_id()), "keyed-documents")
    classes = near_dedup.near_duplicates(keyed.select(F.col("row_key").alias("doc_id"), "text"))
    classes = classes.select(F.col("doc_id").alias("row_key"), "class_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key"))
    kept = keyed.select("row_key", "doc_id").join(classes, "row_key").groupBy("class_id").agg(first.alias("first"))
    return keyed.join(kept.select("first.row_key"), "row_key", "left_semi").select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that give away no test item.

    Whether one does depends on its text alone, so rows go by a hash of their
    text: a leak without an id goes too, and a clean row stays even if it
    shares an id with a leak. A row without a text stays.
    """
    keyed = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    leaks = decontamination.find_leaks(keyed, read(spark, data_dir, "benchmark")).select(F.col("doc_id").alias("leak")).distinct()
    leaks = stored(leaks, "leaks")
    return docs.join(leaks, F.xxhash64(docs["text"]) == leaks["leak"], "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents so that the sources reach their target weights."""
    return mixing.mix_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the token files and return each document's place in them."""
    return token_store.encode_documents(docs)


STAGES = [
    ("quality classifier", drop_poor),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_leaks),
    ("source mixing", mix_sources),
    ("token output", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
