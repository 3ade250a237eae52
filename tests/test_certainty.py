"""Score intervals and permutation importance against plain resampling and shuffling in numpy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from wayfare.learning import certainty, features, models
from wayfare.schemas import FEATURES
from wayfare.sources import tables


@pytest.fixture(scope="module")
def fitted(spark):
    examples, prep = features.prepare_examples(tables.trip_segments(spark, data_dir("sf0.1")))
    examples = examples.withColumn("z_max_accel", F.lit(0.0)).cache()
    train = models.assemble(examples.where("split = 'train'")).select("features", "label")
    found = {"forest": models.random_forest(10, 5).fit(train), "logistic_regression": models.logistic(20).fit(train)}
    test = examples.where("split = 'test'").cache()
    return found, test, prep.index


def test_every_value_is_dealt_out_once(fitted):
    _, test, _ = fitted
    moved = certainty.shuffled_examples(test, shuffles=2, together=100).cache()
    assert moved.count() == 2 * len(FEATURES) * test.count()
    values = sorted(r[0] for r in test.select("z_max_speed").collect())
    one = moved.where("feature = 'max_speed' AND shuffle = 1")
    assert sorted(r[0] for r in one.select("z_max_speed").collect()) == values
    assert one.join(test, [*features.SEGMENT_KEYS, "z_max_speed"], "left_semi").count() < len(values) / 10
    assert one.join(test, [*features.SEGMENT_KEYS, "z_mean_accel"], "left_semi").count() == len(values)


def test_importance_equals_plain_shuffling(spark, fitted):
    found, test, index = fitted
    got = {(r["model"], r["feature"]): r for r in certainty.permutation_importance(found, test, index).collect()}
    assert len(got) == 2 * len(FEATURES)
    assert got["forest", "max_accel"]["importance"] == got["logistic_regression", "max_accel"]["importance"] == 0.0
    assert sorted(r["rank"] for (m, _), r in got.items() if m == "forest") == list(range(1, 10))
    top, = (f for (m, f), r in got.items() if m == "forest" and r["rank"] == 1)
    rows = test.select(*features.SEGMENT_KEYS, *models.Z_FEATURES).toPandas()
    accuracy = lambda df: models.predict_modes(found["forest"], spark.createDataFrame(df), index).agg(
        F.avg((F.col("mode") == F.col("predicted")).cast("int"))).first()[0]
    draw, losses = np.random.default_rng(3), []
    for _ in range(6):
        losses.append(accuracy(rows) - accuracy(rows.assign(**{f"z_{top}": draw.permutation(rows[f"z_{top}"].to_numpy())})))
    assert abs(got["forest", top]["importance"] - np.mean(losses)) < 0.05
