"""Events along a trajectory: stops, signal gaps and repeated timestamps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.operators.sequence import running_count

MIN_STOP_SECONDS = 120
MIN_GAP_SECONDS = 600


def stop_episodes(steps: DataFrame, min_seconds: int = MIN_STOP_SECONDS) -> DataFrame:
    """Maximal runs of consecutive stop steps (stop_time > 0) lasting ``min_seconds``+.

    A run starts at a stop step whose previous point was not a stop. The
    previous point is a stop exactly when its speed is below the stop limit,
    which the kinematics already carry as ``prev_speed``; runs are numbered
    with a chunked running count, so no trajectory is windowed whole.
    """
    is_stop = F.col("stop_time") > 0
    prev_stop = F.coalesce(F.col("prev_speed") < 0.5, F.lit(False))
    x = steps.withColumn("_start", is_stop & ~prev_stop)
    x = running_count(x, ["user_id", "traj_id"], ["timestamp", "seq"], "_start", "_run", "user_id")
    order = F.struct("timestamp", "seq")
    g = x.where(is_stop).groupBy("user_id", "traj_id", "_run").agg(
        F.sum("stop_time").alias("_dur"),
        F.min_by("seq", order).alias("first_seq"),
        F.min_by("prev_timestamp", order).alias("start_time"),
        F.max("timestamp").alias("end_time"),
        F.count(F.lit(1)).alias("n_steps"),
        F.min_by("lat", order).alias("lat"),
        F.min_by("lon", order).alias("lon"),
    )
    return g.where(F.col("_dur") >= min_seconds).select(
        "user_id", "traj_id", "first_seq", "start_time", "end_time",
        F.col("_dur").cast("bigint").alias("duration_seconds"), "n_steps", "lat", "lon")


def signal_gaps(steps: DataFrame, min_seconds: int = MIN_GAP_SECONDS) -> DataFrame:
    """Steps where no fix was logged for ``min_seconds`` or more."""
    return steps.where(F.col("dt") >= min_seconds).select(
        "user_id", "traj_id", "seq",
        F.col("prev_timestamp").alias("gap_start"), F.col("timestamp").alias("gap_end"),
        F.col("dt").alias("gap_seconds"), F.col("distance").alias("gap_distance_m"))


def repeated_timestamp_points(steps: DataFrame) -> DataFrame:
    """Points logged in the same second as their predecessor, with the step distance."""
    return steps.where(F.col("timestamp") == F.col("prev_timestamp")).select(
        "user_id", "traj_id", "seq", "timestamp", "distance")
