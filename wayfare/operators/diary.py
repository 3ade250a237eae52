"""A gapless diary: every trajectory cut into stays and moves.

A stay is a stop episode. A move is a maximal run of points outside stays with
the same noted mode. Points are first summed up in short runs that agree in
mode and in whether they are a stop; stays and moves are then put together from
these runs, which are far fewer. All numbering works on hour chunks, so one very
long trajectory is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.operators.episodes import MIN_STOP_SECONDS
from wayfare.operators.kinematics import POINT_ORDER, TRAJECTORY_KEYS
from wayfare.operators.sequence import CHUNK_COL, running_count, with_predecessors

DIARY_COLUMNS = ["user_id", "traj_id", "first_seq", "kind", "start_time", "end_time", "distance_m", "noted_mode"]


def _numbered(rows: DataFrame, order: list[str], same: list[str], out: str, prechunked: bool) -> DataFrame:
    """Number the maximal runs of rows of a trajectory that agree in all columns of ``same`` (NULL equal to NULL)."""
    x = with_predecessors(rows, TRAJECTORY_KEYS, order, [order[-1], *same], shard_key="user_id", time_col=order[0],
                          prechunked=prechunked)
    changed = F.col(f"p1_{order[-1]}").isNull()
    for c in same:
        changed = changed | ~F.col(c).eqNullSafe(F.col(f"p1_{c}"))
    x = x.withColumn("changed", changed).select(*rows.columns, *([] if CHUNK_COL in rows.columns else [CHUNK_COL]), "changed")
    return running_count(x, TRAJECTORY_KEYS, order, "changed", out, "user_id").drop("changed")


def number_runs(latest: DataFrame) -> DataFrame:
    """Steps with ``run_no``: runs of one mode that are all stops or all not.

    ``latest`` has one row per step with at most one mode, still partitioned by (user_id, chunk).
    """
    return _numbered(latest.withColumn("stopped", F.col("stop_time") > 0), POINT_ORDER, ["stopped", "mode"], "run_no", True)


def diary_entries(steps: DataFrame, min_stop_seconds: int = MIN_STOP_SECONDS) -> DataFrame:
    """The entry that each run of :func:`number_runs` belongs to: entry_no and whether it is a stay.

    Carries each run's first_seq, times, distance and mode.
    """
    order = F.struct(*POINT_ORDER)
    runs = steps.groupBy(*TRAJECTORY_KEYS, "run_no").agg(
        F.min("timestamp").alias("first_time"), F.min_by("seq", order).alias("first_seq"),
        F.coalesce(F.min_by("prev_timestamp", order), F.min("timestamp")).alias("start_time"),
        F.max("timestamp").alias("end_time"), F.sum("distance").alias("distance"), F.sum("stop_time").alias("stop_seconds"),
        F.max("stopped").alias("stopped"), F.max("mode").alias("mode"))
    by_run = ["first_time", "run_no"]
    runs = _numbered(runs, by_run, ["stopped"], "stop_no", False)
    long_stops = (runs.where("stopped").groupBy(*TRAJECTORY_KEYS, "stop_no").agg(F.sum("stop_seconds").alias("total"))
                  .where(F.col("total") >= min_stop_seconds).select(*TRAJECTORY_KEYS, "stop_no", F.lit(True).alias("stay")))
    runs = runs.join(long_stops, [*TRAJECTORY_KEYS, "stop_no"], "left").withColumn("stay", F.coalesce("stay", F.lit(False)))
    runs = runs.withColumn("noted_mode", F.when(~F.col("stay"), F.col("mode"))).drop("stop_no", CHUNK_COL)
    return _numbered(runs, by_run, ["stay", "noted_mode"], "entry_no", False)


def diary(entries: DataFrame) -> DataFrame:
    """One row per stay or move lasting over 0 seconds; each starts when the one before ends."""
    first = F.col("run_no")
    rows = entries.groupBy(*TRAJECTORY_KEYS, "entry_no").agg(
        F.min_by("first_seq", first).alias("first_seq"),
        F.when(F.bool_or("stay"), "stay").otherwise("move").alias("kind"),
        F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"),
        F.coalesce(F.sum("distance"), F.lit(0.0)).alias("distance_m"), F.max("noted_mode").alias("noted_mode"))
    return rows.where(F.unix_seconds("end_time") > F.unix_seconds("start_time"))
