"""The training job: stored segments to a comparison of three mode classifiers.

Clean the segments, split once, fit the class index and scaler, train
logistic regression, a random forest and one-vs-rest boosted trees, and score
all three on the same test rows. Reports: row counts, one scores CSV,
a confusion table per model and the forest's feature importances.

Run as ``python -m wayfare.plans.training <segments> <output>``.
"""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.learning import evaluation, features, models
from wayfare.schemas import FEATURES, SCORES
from wayfare.sources.sinks import read_segments, write_report_csv

PROTOCOLS = ("hash", "users", "random_rows")
log = logging.getLogger("wayfare")


@dataclass
class Comparison:
    """Examples, fitted preparation, per-model predictions and fitted models."""

    examples: DataFrame
    preparation: features.Preparation
    predictions: dict[str, DataFrame] = field(default_factory=dict)
    fitted: dict[str, object] = field(default_factory=dict)

    def tagged(self) -> DataFrame:
        return evaluation.tag_predictions(self.predictions)

    def confusion(self) -> DataFrame:
        return evaluation.confusion_matrix(self.tagged())

    def scores(self) -> DataFrame:
        return evaluation.model_scores(self.confusion())

    def importance(self) -> DataFrame:
        return evaluation.feature_importance(self.fitted["random_forest"], FEATURES)


def prepare(segments: DataFrame, protocol: str = "hash"):
    if protocol == "hash":
        return features.prepare_examples(segments)
    if protocol == "users":
        return features.prepare_examples(segments, split_keys=["user_id"])
    if protocol == "random_rows":
        return features.prepare_random_split_examples(segments)
    raise ValueError(f"unknown protocol {protocol!r}; use one of {PROTOCOLS}")


def compare_models(segments: DataFrame, protocol: str = "hash",
                   names: Sequence[str] = tuple(models.MODEL_NAMES)) -> Comparison:
    """Train each model on the training side and predict the shared test side."""
    examples, prep = prepare(segments, protocol)
    examples = examples.cache()
    result = Comparison(examples, prep)
    for name in names:
        model, pred = models.fit_and_predict(name, examples, prep.index)
        result.fitted[name] = model
        result.predictions[name] = pred
    return result


@dataclass
class JobOutputs:
    """What the training job wrote, read back from storage."""

    scores: DataFrame
    confusion: DataFrame
    importance: DataFrame
    counts: dict


def count_split(segments: DataFrame, examples: DataFrame, protocol: str = "hash") -> DataFrame:
    """Cleaned rows and users, in all and on either side of the split: one row each for 'cleaned', 'train' and 'test'.

    Repeated rows count each time, though the models see a segment once. Rows
    that are split at random are counted as the ``examples`` they became.
    """
    if protocol != "random_rows":
        keys = ["user_id"] if protocol == "users" else features.SEGMENT_KEYS
        examples = features.hash_split(features.clean_segments(segments), keys=keys)
    sides = F.explode(F.array(F.lit("cleaned"), F.col("split"))).alias("split")
    counted = examples.select(sides, "user_id").groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("user_id").alias("users"))
    names = examples.sparkSession.createDataFrame([("cleaned",), ("train",), ("test",)], "split string")
    return names.join(counted, "split", "left").fillna(0)


def run_job(spark: SparkSession, segments: DataFrame, output: str, protocol: str = "hash") -> JobOutputs:
    """The whole job: counts, fits, one scores CSV, confusion per model, importances."""
    out = output.rstrip("/")
    result = compare_models(segments, protocol)
    count_split(segments, result.examples, protocol).write.mode("overwrite").parquet(f"{out}/row_counts")
    conf = result.confusion()
    conf.write.mode("overwrite").partitionBy("model").parquet(f"{out}/confusion")
    conf = spark.read.parquet(f"{out}/confusion").select("model", "actual", "predicted", "n")
    write_report_csv(evaluation.model_scores(conf), f"{out}/model_scores")
    result.importance().write.mode("overwrite").parquet(f"{out}/forest_feature_importance")
    return JobOutputs(
        scores=spark.read.schema(SCORES).option("header", True).csv(f"{out}/model_scores"),
        confusion=conf,
        importance=spark.read.parquet(f"{out}/forest_feature_importance"),
        counts={r["split"]: r["rows"] for r in spark.read.parquet(f"{out}/row_counts").collect()},
    )


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("segments", help="location of the labelled segment Parquet table")
    parser.add_argument("output", help="folder for the reports")
    parser.add_argument("--protocol", choices=PROTOCOLS, default="hash")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO)
    spark = SparkSession.builder.appName("wayfare-mode-classification").getOrCreate()
    out = run_job(spark, read_segments(spark, args.segments), args.output, args.protocol)
    print("rows:", out.counts)
    for r in out.scores.collect():
        print(f"{r['model']}: accuracy={r['accuracy']:.4f} f1={r['f1']:.4f}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
