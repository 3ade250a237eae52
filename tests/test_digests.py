"""Merged daily summaries against exact figures."""

import math

from pyspark.sql import functions as F
from wayfare.operators import digests
from wayfare.plans import steps


def within(value, speeds, q):
    """Whether some rank of ``value`` among the sorted speeds is near enough to the quantile."""
    ranks = [r for r, s in enumerate(speeds, 1) if s == value]
    return any(abs(r - q * len(speeds)) <= 0.02 * len(speeds) + 1 for r in ranks)


def test_days_without_speeds(spark):
    rows = [("u", "2010-01-01 00:00:00", 1.0, 2.0, None), ("v", "2010-01-01 00:00:00", 1.0, 2.0, float("nan"))]
    table = spark.createDataFrame(rows, "user_id string, t string, lat double, lon double, speed double")
    got = digests.merge_summaries(digests.daily_summaries(table.withColumn("timestamp", F.to_timestamp("t"))), F.trunc("day", "month"))
    assert [tuple(r)[2:] for r in got.collect()] == [(0, None, None, 1)] * 2
