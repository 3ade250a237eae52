"""Running totals against plain Python, and the jobs that rank and compare by them."""

import random
from wayfare.learning import drift, features
from wayfare.schemas import FEATURES


def test_drift_of_small_samples(spark):
    def side(values, mode="bus"):
        return spark.createDataFrame([(mode, v) for v in values], "mode string, speed double")

    def distance(a, b):
        return drift.feature_drift(side(a), side(b), ["bus"], ["speed"]).first()["drift"]

    inf = float("inf")
    assert distance([1.0, 2.0], [3.0, 4.0]) == 1.0
    assert distance([1.0, 2.0], [1.0, 3.0]) == 0.5
    assert distance([1.0, 2.0], [1.0, 1.0, 2.0, 2.0]) == 0.0
    assert distance([-inf, 0.0, inf], [-0.0, inf, inf]) == distance([0.0, inf, inf], [-inf, 0.0, inf])
    assert distance([], [1.0]) is None
    rows = drift.feature_drift(side([1.0]), side([2.0], "walk"), ["bus", "walk"], ["speed"]).collect()
    assert {(r["mode"], r["n_stored"], r["n_fresh"], r["drift"]) for r in rows} == {("bus", 1, 0, None), ("walk", 0, 1, None)}
