"""Segment statistics: motion measures per group of labelled steps.

The eleven measures, in output order: total_distance_m (sum of step
distances), max_speed, median_speed (exact, interpolated), var_speed (sample
variance, NULL for one value), mean_accel, max_accel, stop_duration_seconds,
start_time, end_time, duration_seconds (whole seconds, end minus start) and
mean_speed_calculated (distance over duration). Every aggregate skips NULLs;
groups with a duration of zero are dropped.

A labelled segment groups by mode, not by contiguous run: walk, car, walk
gives one walk row whose duration spans the drive. Contiguous legs are
offered separately (:func:`contiguous_mode_legs`, :func:`leg_segments`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.operators.quantiles import bracket_counts, median_from_bracket, median_sketch_columns, with_bracket
from wayfare.operators.sequence import CHUNK_COL, running_count, with_predecessors

MEASURES = ["total_distance_m", "max_speed", "median_speed", "var_speed", "mean_accel", "max_accel",
            "stop_duration_seconds", "start_time", "end_time", "duration_seconds",
            "mean_speed_calculated"]


def _duration(start: str = "start_time", end: str = "end_time"):
    return (F.unix_seconds(F.col(end)) - F.unix_seconds(F.col(start))).cast("bigint")


def segment_measures(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The eleven measures per group of ``keys``; groups lasting 0 s are dropped.

    ``rows`` are steps carrying the time-chunk column and hash-partitioned by
    (user_id, chunk), as the kinematics leave them. Two partial aggregates:
    the first gives every measure but the median, plus a quantile sketch
    that brackets the middle ranks; each group's result then travels back to
    its own steps through a small per-(user, chunk) lookup (one row for each
    chunk that holds steps of the group, so a single wrong date adds one),
    and the steps are not shuffled again, and the second aggregate collects only the values
    inside the bracket. See :mod:`wayfare.operators.quantiles`.
    """
    first = rows.groupBy(*keys).agg(
        F.sum("distance").alias("total_distance_m"),
        F.max("speed").alias("max_speed"),
        F.var_samp("speed").alias("var_speed"),
        F.avg("accel").alias("mean_accel"),
        F.max("accel").alias("max_accel"),
        F.sum("stop_time").alias("stop_duration_seconds"),
        F.min("timestamp").alias("start_time"),
        F.max("timestamp").alias("end_time"),
        F.collect_set(CHUNK_COL).alias("_chunks"),
        *median_sketch_columns(F.col("speed")),
    )
    first = first.withColumn("duration_seconds", _duration()).where(F.col("duration_seconds") > 0)
    first = with_bracket(first)
    carried = ["total_distance_m", "max_speed", "var_speed", "mean_accel", "max_accel",
               "stop_duration_seconds", "start_time", "end_time", "duration_seconds", "_mn", "_lo", "_hi"]
    rest = [k for k in keys if k != "user_id"]
    spans = first.select(
        "user_id", F.struct(*rest).alias("_k"), F.struct(*carried).alias("_seg"),
        F.explode("_chunks").alias(CHUNK_COL))
    lookup = (spans.groupBy("user_id", CHUNK_COL)
              .agg(F.map_from_entries(F.collect_list(F.struct("_k", "_seg"))).alias("_segs")))
    joined = rows.select(*keys, CHUNK_COL, "speed").join(lookup, ["user_id", CHUNK_COL], "inner")
    joined = (joined.select(*keys, "speed", F.element_at("_segs", F.struct(*rest)).alias("_seg"))
              .where(F.col("_seg").isNotNull()))
    second = joined.groupBy(*keys, "_seg").agg(*bracket_counts(F.col("speed"), F.col("_seg._lo"), F.col("_seg._hi")))
    return second.select(
        *keys,
        F.col("_seg.total_distance_m").alias("total_distance_m"),
        F.col("_seg.max_speed").alias("max_speed"),
        median_from_bracket(F.col("_seg._mn"), F.col("_seg._lo"), F.col("_seg._hi")).alias("median_speed"),
        *[F.col(f"_seg.{c}").alias(c) for c in ["var_speed", "mean_accel", "max_accel", "stop_duration_seconds",
                                                 "start_time", "end_time", "duration_seconds"]],
        F.try_divide(F.col("_seg.total_distance_m"), F.col("_seg.duration_seconds")).alias("mean_speed_calculated"),
    )


def labeled_steps(attached: DataFrame) -> DataFrame:
    return attached.where(F.col("mode").isNotNull())


def unlabeled_steps(attached: DataFrame) -> DataFrame:
    return attached.where(F.col("mode").isNull())


def labelled_segments(attached: DataFrame) -> DataFrame:
    """Measures per (user_id, traj_id, mode) over steps that carry a mode."""
    return segment_measures(labeled_steps(attached), ["user_id", "traj_id", "mode"])


def unlabelled_segments(attached: DataFrame) -> DataFrame:
    """Measures per (user_id, traj_id) over steps no labelled interval covers."""
    return segment_measures(unlabeled_steps(attached), ["user_id", "traj_id"])


def segment_table(attached: DataFrame) -> DataFrame:
    """Labelled and unlabelled segments in one table, mode NULL for the latter.

    One grouping gives both, as the steps without a mode form a group of each trajectory.
    """
    return segment_measures(attached, ["user_id", "traj_id", "mode"])


def altitude_variation(attached: DataFrame) -> DataFrame:
    """Altitude spread (feet) per labelled segment; invalid altitudes are skipped."""
    g = labeled_steps(attached).groupBy("user_id", "traj_id", "mode").agg(
        F.min("altitude_ft").alias("alt_min"),
        F.max("altitude_ft").alias("alt_max"),
        F.stddev_samp("altitude_ft").alias("alt_stddev"),
        F.min("timestamp").alias("start_time"),
        F.max("timestamp").alias("end_time"),
    )
    return g.where(_duration() > 0).select(
        "user_id", "traj_id", "mode", "alt_min", "alt_max",
        (F.col("alt_max") - F.col("alt_min")).alias("alt_range"), "alt_stddev")


def with_leg_numbers(latest: DataFrame) -> DataFrame:
    """Number the contiguous runs of one mode (NULL equal to NULL) per trajectory.

    ``latest`` is one row per step with at most one mode
    (:func:`wayfare.operators.intervals.attach_modes_latest`), still
    partitioned by (user_id, chunk).
    """
    x = with_predecessors(latest, ["user_id", "traj_id"], ["timestamp", "seq"], ["seq", "mode"],
                          shard_key="user_id", time_col="timestamp", prechunked=True)
    new_leg = F.col("p1_seq").isNull() | ~F.col("mode").eqNullSafe(F.col("p1_mode"))
    x = x.withColumn("_new_leg", new_leg).drop("p1_seq", "p2_seq", "p1_mode", "p2_mode")
    x = running_count(x, ["user_id", "traj_id"], ["timestamp", "seq"], "_new_leg", "leg_no", "user_id")
    return x.withColumn("leg_no", F.col("leg_no").cast("int")).drop("_new_leg")


def contiguous_mode_legs(latest: DataFrame) -> DataFrame:
    """One row per contiguous leg: mode, first seq, time span, points and distance."""
    legs = with_leg_numbers(latest)
    order = F.struct("timestamp", "seq")
    g = legs.groupBy("user_id", "traj_id", "leg_no").agg(
        F.max("mode").alias("mode"),
        F.min_by("seq", order).alias("first_seq"),
        F.min("timestamp").alias("start_time"),
        F.max("timestamp").alias("end_time"),
        F.count(F.lit(1)).alias("n_points"),
        F.sum("distance").alias("distance_m"),
    )
    return g.select("user_id", "traj_id", "leg_no", "mode", "first_seq", "start_time", "end_time",
                    "n_points", "distance_m", _duration().alias("duration_seconds"))


def leg_segments(latest: DataFrame) -> DataFrame:
    """The eleven segment measures per contiguous leg that carries a mode."""
    legs = with_leg_numbers(latest).where(F.col("mode").isNotNull())
    return segment_measures(legs, ["user_id", "traj_id", "leg_no", "mode"])


def mode_transition_counts(legs: DataFrame) -> DataFrame:
    """Counts of mode pairs on consecutive legs of a trajectory, both labelled.

    Consecutive legs are paired with an equi-join on (user, trajectory,
    leg number), which stays balanced however many legs a trajectory has.
    """
    a = legs.where(F.col("mode").isNotNull()).select(
        "user_id", "traj_id", F.col("leg_no").alias("_k"), F.col("mode").alias("from_mode"))
    b = legs.where(F.col("mode").isNotNull()).select(
        F.col("user_id").alias("_u"), F.col("traj_id").alias("_t"),
        (F.col("leg_no") - 1).alias("_k1"), F.col("mode").alias("to_mode"))
    pairs = a.join(b, (a["user_id"] == b["_u"]) & (a["traj_id"] == b["_t"]) & (a["_k"] == b["_k1"]))
    return pairs.groupBy("from_mode", "to_mode").agg(F.count(F.lit(1)).alias("n"))
