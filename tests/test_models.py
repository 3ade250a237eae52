"""Classifiers on the sf0.01 stored segments: shapes, laws and agreement with MLlib."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from wayfare.learning import features, models
from wayfare.plans import training
from wayfare.schemas import FEATURES
from wayfare.sources import tables


@pytest.fixture(scope="module")
def segments(spark):
    return tables.trip_segments(spark, data_dir("sf0.01")).cache()


def test_split_is_disjoint_complete_and_repeatable(segments):
    ex1, _ = features.prepare_examples(segments)
    ex2, _ = features.prepare_examples(segments.repartition(7))
    keys = features.SEGMENT_KEYS
    rows1 = sorted(tuple(r) for r in ex1.select(*keys, "split").collect())
    rows2 = sorted(tuple(r) for r in ex2.select(*keys, "split").collect())
    assert rows1 == rows2
    assert len(set(r[:3] for r in rows1)) == len(rows1)
    counts = {r["split"]: r["n"] for r in features.split_counts(segments).collect()}
    assert counts["train"] + counts["test"] == counts["cleaned"]


def test_training_fit_uses_training_rows_only(segments):
    _, prep = features.prepare_examples(segments)
    # The scaler counts repeated rows, so its z-values average to 0 over them.
    train = features.hash_split(features.clean_segments(segments)).where(F.col("split") == "train")
    z = prep.transform(train).agg(*[F.avg(f"z_{f}").alias(f) for f in FEATURES]).first()
    assert all(abs(z[f]) < 1e-6 for f in FEATURES if z[f] is not None)
    assert list(prep.index.labels)[0] == "walk"


def test_forest_beats_majority_on_held_out_rows(spark):
    segs = tables.trip_segments(spark, data_dir("sf0.1"))
    result = training.compare_models(segs, names=["random_forest"])
    pred = result.predictions["random_forest"].cache()
    n = pred.count()
    assert n >= 400
    majority = pred.groupBy("mode").count().agg(F.max("count")).first()[0] / n
    acc = pred.where(F.col("mode") == F.col("predicted")).count() / n
    assert acc > majority


def test_users_protocol_keeps_users_on_one_side(segments):
    ex, _ = training.prepare(segments, "users")
    both = ex.groupBy("user_id").agg(F.countDistinct("split").alias("s")).where("s > 1").count()
    assert both == 0


def test_models_module_names():
    assert models.MODEL_NAMES == ["logistic_regression", "random_forest", "boosted_ovr"]


def test_few_tasks_read_the_model_to_predict(segments):
    examples, prep = features.prepare_examples(segments)
    examples = examples.repartition(50).cache()
    _, predicted = models.fit_and_predict("logistic_regression", examples, prep.index)
    assert predicted.rdd.getNumPartitions() == 1
    assert predicted.count() == examples.where(F.col("split") == "test").count()
