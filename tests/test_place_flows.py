"""Trips between places built from made-up stops."""

from pyspark.sql import functions as F

from wayfare.operators import place_flows


def test_places_join_by_corners_and_one_day_places_are_passed_over(spark):
    # Home lies in two cells that touch by a corner, at both sides of the meridian.
    home, porch, work, halt = (10.0005, -0.0005), (10.0015, 0.0005), (10.0205, -0.0305), (10.0105, 0.0105)
    day = 86_400
    stops = [("u", "1", 0, 100, home), ("u", "1", 300, 340, halt), ("u", "1", 400, 500, work), ("u", "1", 600, 700, home),
             ("u", "1", 800, 900, porch), ("v", "2", day, day + 10, porch), ("v", "2", day + 310, day + 400, work)]
    rows = [(u, t, k, s, e, *at) for k, (u, t, s, e, at) in enumerate(stops)]
    made = spark.createDataFrame(rows, "user_id string, traj_id string, first_seq int, s long, e long, lat double, lon double")
    made = made.withColumns({"start_time": F.timestamp_seconds("s"), "end_time": F.timestamp_seconds("e")})
    got = {tuple(r)[:7]: tuple(r)[7:] for r in place_flows.place_transitions(made).collect()}
    assert set(got) == {(10000, -1, 10020, -31, 2, 2, 300.0), (10020, -31, 10000, -1, 1, 1, 100.0)}
    centre = got[(10000, -1, 10020, -31, 2, 2, 300.0)]
    assert abs(centre[0] - 10.001) < 1e-9 and abs(centre[1]) < 1e-9 and abs(centre[3] + 0.0305) < 1e-9
    assert place_flows.place_transitions(made.limit(0)).count() == 0
