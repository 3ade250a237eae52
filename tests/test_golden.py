"""A hand-checkable trajectory: eleven points along a meridian, four intervals.

0.0001 degree of latitude is 11.119493 m, so every value can be checked by
hand. Chunk sizes that cut the trajectory at several places must give the
same result as one chunk holding it whole.
"""

import datetime as dt

import pytest

from wayfare.operators import intervals as iv
from wayfare.operators import segments as seg
from wayfare.operators.kinematics import step_kinematics
from wayfare.schemas import INTERVALS, POINTS
from wayfare.sources.labels import normalize_modes

T0 = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
LATS = [40.0000, 40.0001, 40.0001, 40.0002, 40.0012, 40.0032, 40.0042, 40.0043, 40.0044, 40.0046, 40.0050]
SECS = [0, 10, 20, 20, 30, 40, 50, 60, 70, 80, 90]

EXPECTED_STEPS = {  # seq: (dt, distance, speed, accel, stop_time)
    0: (None, None, None, None, 0.0),
    1: (10, 11.119493, 1.111949, 0.111195, 0.0),
    2: (10, 0.0, 0.0, -0.111195, 10.0),
    3: (None, 11.119493, None, None, 0.0),
    4: (10, 111.194927, 11.119493, 1.111949, 0.0),
    5: (10, 222.389853, 22.238985, 1.111949, 0.0),
    6: (10, 111.194927, 11.119493, -1.111949, 0.0),
    7: (10, 11.119493, 1.111949, -1.000754, 0.0),
    8: (10, 11.119493, 1.111949, 0.0, 0.0),
    9: (10, 22.238985, 2.223899, 0.111195, 0.0),
    10: (10, 44.477971, 4.447797, 0.222390, 0.0),
}
EXPECTED_MODES = {0: "walk", 1: "walk", 2: "walk", 3: "walk", 4: "car", 5: "car", 6: "car", 7: "walk",
                  8: None, 9: None, 10: "bus"}
# mode: (total_distance_m, max_speed, median_speed, var_speed, mean_accel, max_accel,
#        stop_duration_seconds, start s, end s, duration_seconds, mean_speed_calculated)
EXPECTED_SEGMENTS = {
    "walk": (33.358478, 1.111949, 1.111949, 0.412144, -0.333585, 0.111195, 10, 0, 60, 60, 0.555975),
    "car": (444.779707, 22.238985, 11.119493, 41.214372, 0.370650, 1.111949, 0, 30, 50, 20, 22.238985),
    None: (33.358478, 2.223899, 1.667924, 0.618216, 0.055597, 0.111195, 0, 70, 80, 10, 3.335848),
}


def _at(s):
    return T0 + dt.timedelta(seconds=s)


@pytest.fixture()
def golden(spark):
    pts = spark.createDataFrame(
        [("001", "t1", i, lat, 116.0, 100.0, 43831.0, _at(s)) for i, (lat, s) in enumerate(zip(LATS, SECS))],
        POINTS)
    ivs = spark.createDataFrame(
        [("001", _at(0), _at(30), "walk"), ("001", _at(30), _at(60), "taxi"),
         ("001", _at(60), _at(70), "walk"), ("001", _at(90), _at(100), "bus")], INTERVALS)
    return pts, normalize_modes(ivs)


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= 1e-6 * max(1.0, abs(b))


@pytest.mark.parametrize("chunk", [3600, 25, 10, 7])
def test_steps(golden, chunk):
    pts, _ = golden
    rows = {r["seq"]: r for r in step_kinematics(pts, chunk_seconds=chunk).collect()}
    assert sorted(rows) == list(range(11))
    for s, exp in EXPECTED_STEPS.items():
        r = rows[s]
        got = (r["dt"], r["distance"], r["speed"], r["accel"], r["stop_time"])
        assert all(_close(g, e) for g, e in zip(got, exp)), (s, got, exp)


@pytest.mark.parametrize("chunk", [3600, 25, 7])
def test_modes_and_segments(golden, chunk):
    pts, ivs = golden
    att = iv.attach_modes(step_kinematics(pts, chunk_seconds=chunk), ivs, chunk_seconds=chunk)
    modes = {r["seq"]: r["mode"] for r in att.collect()}
    assert modes == EXPECTED_MODES
    from pyspark.sql import functions as F
    t0 = int(T0.timestamp())
    both = (seg.segment_table(att)
            .withColumn("start_s", F.unix_seconds("start_time") - t0)
            .withColumn("end_s", F.unix_seconds("end_time") - t0).collect())
    got = {r["mode"]: r for r in both}
    assert set(got) == set(EXPECTED_SEGMENTS)  # the one-point bus segment lasts 0 s and is dropped
    for mode, exp in EXPECTED_SEGMENTS.items():
        r = got[mode]
        vals = (r["total_distance_m"], r["max_speed"], r["median_speed"], r["var_speed"], r["mean_accel"],
                r["max_accel"], r["stop_duration_seconds"], r["start_s"],
                r["end_s"], r["duration_seconds"], r["mean_speed_calculated"])
        assert all(_close(g, e) for g, e in zip(vals, exp)), (mode, vals, exp)


def test_walk_car_walk_gives_three_legs(golden):
    pts, ivs = golden
    latest = iv.attach_modes_latest(step_kinematics(pts, chunk_seconds=25), ivs, chunk_seconds=25)
    legs = seg.contiguous_mode_legs(latest).orderBy("leg_no").collect()
    assert [(r["leg_no"], r["mode"], r["first_seq"], r["n_points"]) for r in legs] == [
        (1, "walk", 0, 4), (2, "car", 4, 3), (3, "walk", 7, 1), (4, None, 8, 2), (5, "bus", 10, 1)]
    trans = {(r["from_mode"], r["to_mode"]): r["n"] for r in seg.mode_transition_counts(
        seg.contiguous_mode_legs(latest)).collect()}
    assert trans == {("walk", "car"): 1, ("car", "walk"): 1}
