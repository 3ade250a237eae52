"""How far the comparison of models can be trusted: score intervals, and what each model relies on."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfare.learning import models
from wayfare.learning.features import SEGMENT_KEYS, LabelIndex
from wayfare.schemas import FEATURES

RESAMPLES = 1_000
SHUFFLES = 5
SEED = 42
#: Rows among which a feature's values are dealt out anew by one task.
SHUFFLED_TOGETHER = 100_000


def _scores(weights: np.ndarray, actual: np.ndarray, predicted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Accuracy and support-weighted F1 for each row of weights over the outcomes."""
    total = weights.sum(1)
    accuracy = weights @ (actual == predicted) / total
    f1 = np.zeros(len(weights))
    for c in np.unique(actual):
        support, said = weights @ (actual == c), weights @ (predicted == c)
        f1 += support * 2 * (weights @ ((actual == c) & (predicted == c))) / np.maximum(support + said, 1)
    return accuracy, f1 / total


def score_intervals(predictions: Mapping[str, DataFrame], resamples: int = RESAMPLES, seed: int = SEED) -> DataFrame:
    """95% bootstrap intervals of every model's scores, and how often it scores best.

    A resample draws as many test rows as there are, the same for all models.
    Rows with the same true mode and the same predictions are alike to every
    score, so Spark counts these outcomes and the draws are made from the
    counts: at most one for each combination of modes, however many rows there
    are. Outcomes are sorted, so the result depends on nothing but the
    predictions. Without test rows the result is empty.
    """
    names = sorted(predictions)
    joined = None
    for k, name in enumerate(names):
        part = predictions[name].select(*SEGMENT_KEYS, F.coalesce("predicted", F.lit("")).alias(f"p{k}"))
        joined = part if joined is None else joined.join(part, SEGMENT_KEYS)
    columns = ["mode", *(f"p{k}" for k in range(len(names)))]
    rows = sorted(map(tuple, joined.groupBy(*columns).agg(F.count(F.lit(1)).alias("n")).collect()))
    spark = joined.sparkSession
    schema = "model string, metric string, value double, low double, high double, best_share double"
    if not rows:
        return spark.createDataFrame([], schema)
    counts = np.array([r[-1] for r in rows])
    outcomes = np.array([r[:-1] for r in rows])
    draws = np.random.default_rng(seed).multinomial(counts.sum(), counts / counts.sum(), resamples)
    weights = np.vstack([counts, draws])
    scored = np.array([_scores(weights, outcomes[:, 0], outcomes[:, k + 1]) for k in range(len(names))])
    out = []
    for m, metric in enumerate(("accuracy", "f1")):
        drawn = scored[:, m, 1:]
        best = drawn == drawn.max(0)
        share = (best / best.sum(0)).mean(1)
        for k, name in enumerate(names):
            low, high = np.percentile(drawn[k], [2.5, 97.5])
            out.append((name, metric, float(scored[k, m, 0]), float(low), float(high), float(share[k])))
    return spark.createDataFrame(out, schema)


def shuffled_examples(test: DataFrame, shuffles: int = SHUFFLES, seed: int = SEED,
                      together: int = SHUFFLED_TOGETHER) -> DataFrame:
    """Every test row once for each feature and shuffle, with that feature's value taken from another row.

    In each shuffle the rows stand in an order given by a hash of their keys,
    and every row takes the value of the next, the last that of the first. Each
    value is used once. Many rows are first dealt to groups by another hash, so
    that no task orders them all.
    """
    groups = max(1, -(-test.count() // together))
    z = models.Z_FEATURES
    x = test.select(*SEGMENT_KEYS, *z, F.explode(F.sequence(F.lit(1), F.lit(shuffles))).alias("shuffle"))
    x = x.withColumns({"_group": F.pmod(F.xxhash64(F.lit(-seed), "shuffle", *SEGMENT_KEYS), F.lit(groups)),
                       "_order": F.xxhash64(F.lit(seed), "shuffle", *SEGMENT_KEYS)})
    order = Window.partitionBy("shuffle", "_group").orderBy("_order", *SEGMENT_KEYS)
    first = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    values = F.struct(*z)
    x = x.withColumn("_other", F.coalesce(F.lead(values).over(order), F.first(values).over(first)))
    x = x.withColumn("feature", F.explode(F.array(*map(F.lit, FEATURES))))
    return x.select(*SEGMENT_KEYS, "shuffle", "feature", *[
        F.when(F.col("feature") == f, F.col(f"_other.z_{f}")).otherwise(F.col(f"z_{f}")).alias(f"z_{f}") for f in FEATURES])


def permutation_importance(fitted: Mapping[str, object], test: DataFrame, index: LabelIndex,
                           shuffles: int = SHUFFLES, seed: int = SEED) -> DataFrame:
    """Accuracy that each model loses when one feature is shuffled among the test rows, with its rank.

    Works for any fitted model, as it only predicts. A feature that is the same
    in all rows gets exactly 0.
    """
    changed = shuffled_examples(test, shuffles, seed)
    plain = test.select(*SEGMENT_KEYS, F.lit(0).alias("shuffle"), F.lit("").alias("feature"), *models.Z_FEATURES)
    found = None
    for name, model in fitted.items():
        right = models.predict_modes(model, plain.unionByName(changed), index, [*SEGMENT_KEYS, "feature"]).groupBy("feature").agg(
            F.avg(F.coalesce(F.col("predicted") == F.col("mode"), F.lit(False)).cast("int")).alias("accuracy"))
        right = right.select(F.lit(name).alias("model"), "feature", "accuracy")
        found = right if found is None else found.unionByName(right)
    # One row for each model and feature.
    found = found.withColumn("plain", F.max(F.when(F.col("feature") == "", F.col("accuracy"))).over(Window.partitionBy("model")))
    found = found.where(F.col("feature") != "").withColumn("importance", F.col("plain") - F.col("accuracy"))
    rank = F.row_number().over(Window.partitionBy("model").orderBy(F.desc("importance"), "feature"))
    return found.select("model", "feature", "importance", rank.cast("int").alias("rank"))
