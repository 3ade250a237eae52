"""Per-point motion from the preceding fix of the same trajectory.

Definitions (one row per point, points ordered by timestamp then seq within
(user_id, traj_id)):

* ``dt``: whole seconds since the previous point; NULL on the first point and
  when not above zero (repeated timestamps).
* ``distance``: haversine metres from the previous point, computed even when
  ``dt`` is NULL; NULL on the first point.
* ``speed``: distance / dt.
* ``accel``: (speed - previous point's speed) / dt, a missing previous speed
  counting as 0.
* ``stop_time``: dt when speed is strictly below 0.5 m/s, else 0.0.

The previous point and the one before it come from
:func:`wayfare.operators.sequence.with_predecessors`, so everything here is
one shuffle of the points plus narrow expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.functions.geo import EARTH_RADIUS_M, haversine_m
from wayfare.operators.sequence import CHUNK_COL, DEFAULT_CHUNK_SECONDS, with_predecessors

STOP_BELOW_MPS = 0.5
TRAJECTORY_KEYS = ["user_id", "traj_id"]
POINT_ORDER = ["timestamp", "seq"]

STEP_COLUMNS = ["user_id", "traj_id", "seq", "timestamp", "lat", "lon", "dt", "distance",
                "speed", "accel", "stop_time"]


def _positive_seconds(later, earlier):
    d = F.unix_seconds(later) - F.unix_seconds(earlier)
    return F.when(d > 0, d)


def step_kinematics(points: DataFrame, radius_m: float = EARTH_RADIUS_M,
                    stop_below_mps: float = STOP_BELOW_MPS,
                    chunk_seconds: int = DEFAULT_CHUNK_SECONDS, n_rows: int = 0) -> DataFrame:
    """Steps: the points with dt, distance, speed, accel and stop_time.

    ``n_rows``, about how many points there are, keeps each task small however
    many there are; without it Spark chooses the number of tasks.

    Besides :data:`STEP_COLUMNS` the result keeps ``altitude_ft``,
    ``prev_timestamp``, ``prev_speed`` (the previous point's speed) and the
    time-chunk column for downstream operators; select what you need.
    """
    x = with_predecessors(points, TRAJECTORY_KEYS, POINT_ORDER, ["lat", "lon", "timestamp"],
                          shard_key="user_id", time_col="timestamp", chunk_seconds=chunk_seconds,
                          n_rows=n_rows)
    dt = _positive_seconds(F.col("timestamp"), F.col("p1_timestamp"))
    dist = haversine_m(F.col("p1_lat"), F.col("p1_lon"), F.col("lat"), F.col("lon"), radius_m)
    prev_dt = _positive_seconds(F.col("p1_timestamp"), F.col("p2_timestamp"))
    prev_dist = haversine_m(F.col("p2_lat"), F.col("p2_lon"), F.col("p1_lat"), F.col("p1_lon"), radius_m)
    x = x.select(
        "user_id", "traj_id", "seq", "timestamp", "lat", "lon", "altitude_ft", CHUNK_COL,
        F.col("p1_timestamp").alias("prev_timestamp"),
        dt.alias("dt"), dist.alias("distance"),
        F.try_divide(prev_dist, prev_dt).alias("prev_speed"),
    )
    x = x.withColumn("speed", F.try_divide(F.col("distance"), F.col("dt")))
    x = x.withColumn("accel", F.try_divide(F.col("speed") - F.coalesce(F.col("prev_speed"), F.lit(0.0)),
                                           F.col("dt")))
    x = x.withColumn("stop_time", F.when(F.col("speed") < F.lit(stop_below_mps), F.col("dt").cast("double"))
                     .otherwise(F.lit(0.0)))
    return x
