"""Intervals in blocks of several sizes: few rows for endless labels, and the same matches as a plain join."""

import datetime as dt
import random

from pyspark.sql import functions as F

from wayfare.operators import intervals as iv
from wayfare.operators.sequence import CHUNK_COL, time_chunk

UTC = dt.timezone.utc
NOON = dt.datetime(2010, 5, 1, 12, tzinfo=UTC)


def labels(spark, rows):
    return spark.createDataFrame(rows, "user_id string, start_ts timestamp, end_ts timestamp, mode string")


def points(spark, times):
    rows = [(f"u{k % 2}", "t", k, t) for k, t in enumerate(times)]
    return spark.createDataFrame(rows, "user_id string, traj_id string, seq int, timestamp timestamp").withColumn(
        CHUNK_COL, time_chunk(F.col("timestamp")))


def some_intervals(seed, n):
    draw = random.Random(seed)
    for k in range(n):
        start = NOON + dt.timedelta(seconds=draw.randint(-10**8, 10**8))
        length = draw.choice([-5, 0, 1, 3600, 10**4, 512 * 3600, 10**7, 2 * 10**8, 5 * 10**9])
        yield f"u{k % 2}", start, start + dt.timedelta(seconds=length), draw.choice(["walk", "bus", "car", None])


def test_a_label_that_ends_in_the_far_future_takes_few_rows(spark):
    far = labels(spark, [("u0", NOON, dt.datetime(9998, 1, 1, tzinfo=UTC), "walk")])
    assert iv.interval_blocks(far).count() < 3000
    got = iv.attach_modes(points(spark, [NOON, NOON, NOON + dt.timedelta(days=10**6), NOON - dt.timedelta(seconds=1)]), far)
    assert sorted((r["seq"], r["mode"]) for r in got.collect()) == [(0, "walk"), (1, None), (2, "walk"), (3, None)]


def test_every_chunk_lies_in_one_block(spark):
    rows = [r for r in some_intervals(1, 60) if r[2] - r[1] < dt.timedelta(days=4000)]
    for r in iv.interval_blocks(labels(spark, rows)).groupBy("user_id", "start_ts", "end_ts", "mode").agg(
            F.collect_list(F.struct("level", "block")).alias("blocks")).collect():
        covered = sorted(c for level, b in r["blocks"] for c in range(b * 512**level, (b + 1) * 512**level))
        hour = lambda t: int(t.timestamp() // 3600)
        start, end = r["start_ts"].replace(tzinfo=UTC), r["end_ts"].replace(tzinfo=UTC)
        assert covered == list(range(hour(start), hour(end - dt.timedelta(microseconds=1)) + 1))


def test_matches_equal_a_plain_join(spark, monkeypatch):
    table = labels(spark, [*some_intervals(2, 120), *some_intervals(2, 10)]).cache()
    p = points(spark, [NOON + dt.timedelta(hours=997 * k, seconds=k) for k in range(-25, 60)]).cache()
    i = table.withColumnRenamed("user_id", "u")
    hit = (F.col("user_id") == F.col("u")) & (F.col("start_ts") <= F.col("timestamp")) & (F.col("timestamp") < F.col("end_ts"))
    rows = lambda df: sorted(map(tuple, df.select("user_id", "seq", "mode").collect()), key=str)
    want = rows(p.join(i, hit, "left"))
    assert len(want) > 300
    assert rows(iv.attach_modes(p, table)) == want
    monkeypatch.setattr(iv, "MOST_BROADCAST", 0)
    assert rows(iv.attach_modes(p, table)) == want

    a, b = (table.distinct().where("start_ts < end_ts").alias(x) for x in "ab")
    key = lambda x: F.struct(f"{x}.start_ts", f"{x}.end_ts", f"{x}.mode")
    pairs = a.join(b, (F.col("a.user_id") == F.col("b.user_id")) & (F.col("a.start_ts") < F.col("b.end_ts"))
                   & (F.col("b.start_ts") < F.col("a.end_ts")) & (key("a") < key("b")))
    got = iv.overlapping_intervals(table)
    assert got.count() == pairs.count() == got.distinct().count() > 100
