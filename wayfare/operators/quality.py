"""Validation reports over raw track files and stored segment tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.schemas import SEGMENTS

LATE_AFTER_SECONDS = 30 * 86400


def late_track_files(file_summary: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Files with points that landed more than ``late_after_seconds`` after their last fix."""
    delay_us = F.unix_micros("file_modified") - F.unix_micros("last_fix")
    return (file_summary.where((F.col("n_points") > 0) & (delay_us > F.lit(int(late_after_seconds) * 1_000_000).cast("bigint")))
            .select("file_path", "user_id", "traj_id", "last_fix", "file_modified",
                    (delay_us / F.lit(86400.0 * 1_000_000)).alias("delay_days")))


def _content_fingerprint(points: DataFrame) -> DataFrame:
    """Order-independent fingerprint of each trajectory's (seq, fix) rows.

    Sums of three different row hashes (as exact decimals, so nothing
    overflows) plus the point count and time range: equal trajectories give
    equal fingerprints, and distinct ones collide with negligible chance.
    """
    cols = ["seq", "lat", "lon", "altitude_ft", "day_serial", "timestamp"]
    dec = "decimal(38,0)"
    return points.groupBy("user_id", "traj_id").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.min("timestamp").alias("_t0"), F.max("timestamp").alias("_t1"),
        F.sum(F.xxhash64(*cols).cast(dec)).alias("_h1"),
        F.sum(F.xxhash64(*reversed(cols)).cast(dec)).alias("_h2"),
        F.sum(F.hash(*cols).cast(dec)).alias("_h3"),
    )


def copied_track_files(points: DataFrame) -> DataFrame:
    """Pairs of trajectories of one user with identical fixes at identical positions.

    Trajectories are reduced to content fingerprints first; only trajectories
    sharing a user and fingerprint are paired, so no pairs are formed across
    unrelated trips.
    """
    fp = _content_fingerprint(points)
    keys = ["user_id", "n_points", "_t0", "_t1", "_h1", "_h2", "_h3"]
    a = fp.select(*keys, F.col("traj_id").alias("traj_a"))
    b = fp.select(*keys, F.col("traj_id").alias("traj_b"))
    pairs = a.join(b, on=keys).where(F.col("traj_a") < F.col("traj_b"))
    return pairs.select("user_id", "traj_a", "traj_b", "n_points")


def segment_invariant_violations(segments: DataFrame, rel_tol: float = 1e-9) -> DataFrame:
    """Stored segment rows whose measures contradict each other; first broken rule.

    A comparison with a NULL operand breaks no rule.
    """
    dur = F.col("duration_seconds")
    span = F.unix_seconds("end_time") - F.unix_seconds("start_time")
    stop = F.col("stop_duration_seconds")
    dist = F.col("total_distance_m")
    expected = dist / dur
    rules = [
        ("duration", dur <= 0),
        ("span", dur != span),
        ("stop", (stop < 0) | (stop > dur)),
        ("median", F.col("median_speed") > F.col("max_speed")),
        ("variance", F.col("var_speed") < 0),
        ("distance", (dist < 0) | F.isnan(dist)),
        ("mean_speed", F.abs(F.col("mean_speed_calculated") - expected) > F.lit(rel_tol) * F.abs(expected)),
    ]
    rule = None
    for name, broken in rules:
        cond = F.coalesce(broken, F.lit(False))
        rule = F.when(cond, F.lit(name)) if rule is None else rule.when(cond, F.lit(name))
    return (segments.select("user_id", "traj_id", "mode", rule.alias("rule"))
            .where(F.col("rule").isNotNull()))


def duplicate_segment_rows(segments: DataFrame) -> DataFrame:
    """Segment keys stored more than once, and whether all their copies agree.

    Two partial aggregates: first by every column (NULL equal to NULL and NaN
    equal to NaN in grouping), then by key.
    """
    keys = ["user_id", "traj_id", "mode"]
    others = [f.name for f in SEGMENTS.fields if f.name not in keys]
    variants = segments.groupBy(*keys, *others).agg(F.count(F.lit(1)).alias("_n"))
    return (variants.groupBy(*keys)
            .agg(F.sum("_n").alias("copies"), (F.count(F.lit(1)) == 1).alias("identical"))
            .where(F.col("copies") > 1))


def segments_preview(segments: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` stored segments in key order (mode NULL first)."""
    return segments.orderBy(F.col("user_id").asc(), F.col("traj_id").asc(),
                            F.col("mode").asc_nulls_first(), F.col("start_time").asc()).limit(n)


def points_preview(points: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` points in (user_id, traj_id, seq) order."""
    return points.orderBy("user_id", "traj_id", "seq").limit(n)
