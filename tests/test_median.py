"""The bracketed exact median equals Spark's exact median, big groups included."""

import random

from pyspark.sql import functions as F

from wayfare.operators.quantiles import exact_median


def test_matches_exact(spark):
    rnd = random.Random(7)
    rows = []
    for g in range(12):
        n = [1, 2, 3, 4, 10, 11, 500, 50_001, 0, 7, 20_000, 9][g]
        for _ in range(n):
            v = rnd.choice([0.0, 0.0, 1.5, rnd.random() * 50, rnd.random()])  # many ties at zero
            rows.append((f"g{g}", "a" if g % 2 else None, v))
        rows.append((f"g{g}", "a" if g % 2 else None, None))
    df = spark.createDataFrame(rows, "k string, k2 string, v double")
    keys = ["k", "k2"]
    got = {(r["k"], r["k2"]): r["median"] for r in exact_median(df, keys, "v").collect()}
    want = {(r["k"], r["k2"]): r["m"] for r in df.groupBy(*keys).agg(F.median("v").alias("m")).collect()}
    assert set(got) == set(want)
    for k in want:
        if want[k] is None:
            assert got[k] is None
        else:
            assert abs(got[k] - want[k]) <= 1e-12 * max(1, abs(want[k])), (k, got[k], want[k])
