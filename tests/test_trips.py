"""Trips kept current batch by batch, against plain Python over all fixes at once."""

import datetime as dt
import math
import random

import pytest

from wayfare import schemas
from wayfare.streaming.trips import TripStore

START = dt.datetime(2009, 12, 31, 22, 50, tzinfo=dt.timezone.utc)


def file_lines(user, name, fixes):
    """Made-up lines of one track file, from (seconds after START, lat, lon)."""
    at = lambda s: (START + dt.timedelta(seconds=s)).strftime("%Y-%m-%d,%H:%M:%S")
    return [(f"/data/Data/{user}/Trajectory/{name}.plt", k + 7, f"{lat},{lon},0,100,40000.5,{at(s)}", START)
            for k, (s, lat, lon) in enumerate(fixes)]


def metres(a, b):
    (p, x), (q, y) = [tuple(map(math.radians, c)) for c in (a, b)]
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((y - x) / 2) ** 2
    return 2 * 6371000 * math.asin(math.sqrt(h))


def test_late_and_copied_files_in_any_order(spark, tmp_path):
    draw = random.Random(4)
    files, at = [], 0
    for k in range(12):
        fixes = []
        for _ in range(25):
            at += draw.choice([0, 5, 60, 599, 600] if draw.random() < 0.3 else [20])
            fixes.append((at, round(40 + draw.random() / 100, 6), round(116 + draw.random() / 100, 6)))
        files.append((f"u{k % 2}", f"t{k}", fixes))
    files.append(("u0", "t0 (1)", files[0][2]))
    want = {}
    for user in ("u0", "u1"):
        trip = None
        for s, *place in sorted({f for u, _, fixes in files if u == user for f in fixes}):
            if trip is None or s - trip[1] >= 600:
                trip = want[user, s] = [s, s, 0, 0.0, place]
            trip[3] += metres(trip[4], place)
            trip[1:3], trip[4] = [s, trip[2] + 1], place
    draw.shuffle(files)
    store = TripStore(str(tmp_path / "trips"))
    batch = lambda part: spark.createDataFrame([x for f in part for x in file_lines(*f)], schemas.TRACK_LINES)
    assert store.trips(spark).count() == 0
    for run in range(3):
        assert store.add_lines(spark, batch(files[run::3]), run)
    assert not store.add_lines(spark, batch(files), 2)  # a replayed batch
    assert store.add_lines(spark, batch([]), 3)
    seconds = lambda t: int((t.astimezone(dt.timezone.utc) - START).total_seconds())
    got = {(r["user_id"], seconds(r["start_time"])): r for r in store.trips(spark).collect()}
    assert got.keys() == want.keys() and len(want) > 4
    for key, (_, end, n, distance, _) in want.items():
        assert (seconds(got[key]["end_time"]), got[key]["n_fixes"]) == (end, n)
        assert got[key]["distance_m"] == pytest.approx(distance, abs=1e-3)
