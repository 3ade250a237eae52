"""Ready-made jobs over a folder of tables: functions of (spark, data_dir) with the parameters used in production.

``documents`` has doc_id, text, lang, source and n_chars, ``labels`` has
doc_id, quality and toxic, and ``benchmark`` has item_id and text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.llm import (class_ngrams, decontamination, license_scan, line_dedup, mixing, near_dedup, periodic_runs,
                         quality, quality_rules, sharding, token_alignment, token_store, toxicity)

SHARDS = 24
TOXIC_FROM = 0.3
#: Least chance of being better than poor for a document to be kept.
GOOD_FROM = 0.5


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines that many others repeat: line counts and the hash of the text that is left."""
    kept = line_dedup.drop_repeated_lines(read(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes, numbered within each shard."""
    records = sharding.shard_documents(read(spark, data_dir, "documents"), SHARDS)
    digest = records.select("shard", "virtual_slot", "doc_id", "size",
                            F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"))
    return sharding.positions(digest).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("position").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token files of all documents, read back: where each starts, its length and its ids' checksum."""
    return token_store.encode_documents(read(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document."""
    sizes = mixing.document_sizes(read(spark, data_dir, "documents"))
    planned = mixing.with_copies(sizes, mixing.source_rates(sizes))
    return planned.select("doc_id", "size", F.col("mix_source_size").alias("source_size"),
                          F.col("mix_target").alias("target"), (F.col("size") * F.col("mix_copies")).alias("taken"))


def graded_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of every document, the chance of each grade from 1 up, and whether it is kept."""
    docs = read(spark, data_dir, "documents")
    model = quality.train(docs, quality.grades_from_labels(read(spark, data_dir, "labels")))
    return quality.score(docs, model, ["doc_id"]).withColumn("kept", F.col("reach")[0] >= GOOD_FROM)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is held out to measure it."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    scored = toxicity.score_toxicity(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"), held_out)
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return license_scan.scan_licenses(read(spark, data_dir, "documents"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of copies and near copies that each document belongs to."""
    return near_dedup.near_duplicates(read(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts behind the quality rules and each document's verdict."""
    return quality_rules.judge_quality(read(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that give away test items, with the share of the item they hold."""
    return decontamination.find_leaks(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def collapsed_repetition(docs: DataFrame) -> DataFrame:
    """Periodic runs of every document: how many, the one with most repetitions, and hashes of all runs and of the text that is left."""
    run = lambda r: F.struct((r["length"] / r["period"]).alias("exponent"), (-r["start"]).alias("start"),
                             (-r["period"]).alias("period"), r["length"].alias("length"))
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    most = F.array_max(F.transform("runs", run))
    return periodic_runs.collapse_runs(docs).withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        (-F.col("most.start")).cast("long").alias("start"), F.col("most.length").cast("long").alias("length"),
        (-F.col("most.period")).cast("long").alias("period"),
        F.expr("1000L * most.length div -most.period").alias("exponent_milli"),
        F.sha2(F.encode(F.array_join(F.transform("runs", line), ""), "UTF-8"), 256).alias("runs_sha256"),
        F.sha2(F.encode("text", "UTF-8"), 256).alias("collapsed_sha256"))


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a word-piece vocabulary line up in every document."""
    aligned = token_alignment.align_tokens(read(spark, data_dir, "documents"))
    digest = F.when(F.col("n_a") == 0, "").otherwise(F.sha2(F.encode("groups", "UTF-8"), 256))
    return aligned.withColumn("groups_sha256", digest).drop("groups")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every text is under a model of the others; a seventh of them is held out from learning."""
    held_out = F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 7 == 2
    return class_ngrams.score_texts(read(spark, data_dir, "documents"), held_out)
