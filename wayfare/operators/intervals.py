"""Point-in-interval labelling and label-interval diagnostics.

A point matches an interval of the same user when
``start_ts <= timestamp < end_ts``; the trajectory is not compared. Matching
on the user alone would compare each point with every interval of its user.
Instead every interval is stored in the blocks of time that it touches: hours
at its ends, blocks of 512 hours and of 512 times as many in between, so even
one that ends thousands of years ahead takes few rows. A point looks into its
own block of each size and tests the few intervals there by exact time.

Steps arrive partitioned by (user_id, hour), so only the interval side moves.
Few intervals last for weeks; while their number is small, as counted, the
lists of long blocks are broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfare.operators.sequence import CHUNK_COL, DEFAULT_CHUNK_SECONDS, time_chunk

ATTACHED_COLUMNS = ["user_id", "traj_id", "seq", "timestamp", "distance", "speed", "accel",
                    "stop_time", "mode"]
#: Chunks in a block of the next size.
BLOCK_CHUNKS = 512
#: Most rows of long blocks whose lists are broadcast.
MOST_BROADCAST = 200_000


def explode_intervals(intervals: DataFrame, active: DataFrame, chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """One row per interval and chunk of ``active`` (user_id, chunk) that it touches.

    Intervals are first cut into long blocks of chunks and only blocks with
    activity of the user are looked into, so an interval that ends in a
    far-off year adds few rows. Empty and reversed intervals match nothing.
    """
    index = lambda micros: F.floor(micros / F.lit(float(chunk_seconds) * 1_000_000)).cast("bigint")
    block = lambda c: F.floor(F.col(c) / BLOCK_CHUNKS).cast("bigint")
    spans = intervals.where(F.col("start_ts") < F.col("end_ts")).select(
        "user_id", "start_ts", "end_ts", "mode",
        index(F.unix_micros("start_ts")).alias("_first"), index(F.unix_micros("end_ts") - 1).alias("_last"))
    spans = spans.withColumn("_block", F.explode(F.sequence(block("_first"), block("_last"))))
    active = active.select("user_id", CHUNK_COL).distinct().withColumn("_block", block(CHUNK_COL))
    return (spans.join(active, ["user_id", "_block"]).where(F.col(CHUNK_COL).between(F.col("_first"), F.col("_last")))
            .select("user_id", "start_ts", "end_ts", "mode", CHUNK_COL))


def _whole_blocks(first: Column, last: Column) -> tuple[Column, Column]:
    """The first and last whole block of the next size among the blocks from ``first`` to ``last``."""
    size = F.lit(BLOCK_CHUNKS)
    return F.ceil(first / size).cast("bigint"), F.floor((last + 1) / size).cast("bigint") - 1


def _span(first: Column, last: Column) -> Column:
    return F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<bigint>"))


def interval_blocks(intervals: DataFrame, chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """One row per interval and block that it is stored in: ``level`` 0 for chunks, 1 and 2 for longer blocks.

    Every chunk that an interval touches lies in exactly one of its blocks.
    Empty and reversed intervals have none.
    """
    some = intervals.where(F.col("start_ts") < F.col("end_ts")).withColumns({
        "_f0": time_chunk(F.col("start_ts"), chunk_seconds),
        "_l0": F.floor((F.unix_micros("end_ts") - 1) / F.lit(float(chunk_seconds) * 1_000_000)).cast("bigint")})
    for k in (0, 1):
        first, last = _whole_blocks(F.col(f"_f{k}"), F.col(f"_l{k}"))
        some = some.withColumns({f"_f{k + 1}": first, f"_l{k + 1}": last})
    levels = []
    for k in (0, 1, 2):
        first, last = F.col(f"_f{k}"), F.col(f"_l{k}")
        at = _span(first, last)
        if k < 2:
            whole_first, whole_last = F.col(f"_f{k + 1}"), F.col(f"_l{k + 1}")
            ends = F.concat(_span(first, whole_first * BLOCK_CHUNKS - 1), _span((whole_last + 1) * BLOCK_CHUNKS, last))
            at = F.when(whole_first <= whole_last, ends).otherwise(at)
        levels.append(F.struct(F.lit(k).alias("level"), at.alias("blocks")))
    return some.select("user_id", "start_ts", "end_ts", "mode", F.inline(F.array(*levels))).select(
        "user_id", "start_ts", "end_ts", "mode", "level", F.explode("blocks").alias("block"))


def _with_matches(points: DataFrame, intervals: DataFrame, chunk_seconds: int) -> DataFrame:
    """Points with ``_found``, the list of all intervals (start_ts, end_ts, mode) that contain them.

    NULL stands for no interval in any of the point's blocks. Blocks longer
    than a chunk are looked into only where any interval has them.
    """
    blocks = interval_blocks(intervals, chunk_seconds)
    long_rows = blocks.where(F.col("level") > 0).limit(MOST_BROADCAST + 1).count()
    levels = (0, 1, 2) if long_rows else (0,)
    for level in levels:
        lists = blocks.where(F.col("level") == level).groupBy(F.col("user_id").alias("_user"), F.col("block").alias("_block")).agg(
            F.collect_list(F.struct("start_ts", "end_ts", "mode")).alias(f"_in{level}"))
        block = F.floor(F.col(CHUNK_COL) / BLOCK_CHUNKS ** level).cast("bigint") if level else F.col(CHUNK_COL)
        points = points.join(F.broadcast(lists) if level and long_rows <= MOST_BROADCAST else lists,
                             (F.col("user_id") == F.col("_user")) & (block == F.col("_block")), "left").drop("_user", "_block")
    lists = [f"_in{level}" for level in levels]
    none = F.array().cast("array<struct<start_ts:timestamp,end_ts:timestamp,mode:string>>")
    near = F.concat(*[F.coalesce(x, none) for x in lists]) if long_rows else F.col("_in0")
    inside = lambda i: (i["start_ts"] <= F.col("timestamp")) & (F.col("timestamp") < i["end_ts"])
    return points.withColumn("_found", F.when(F.coalesce(*lists).isNotNull(), F.filter(near, inside))).drop(*lists)


def attach_modes(steps: DataFrame, intervals: DataFrame,
                 chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Left point-in-interval match: one row per (point, matching interval).

    Repeated or overlapping intervals each give a row; a point matching no
    interval appears once with a NULL mode. ``steps`` must carry the chunk
    column of :func:`wayfare.operators.kinematics.step_kinematics` with the
    same ``chunk_seconds``.
    """
    return _with_matches(steps, intervals, chunk_seconds).select(
        *steps.columns, F.explode_outer(F.transform("_found", lambda i: i["mode"])).alias("mode"))


def attach_modes_latest(steps: DataFrame, intervals: DataFrame,
                        chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """At most one mode per point: the latest-starting containing interval.

    Only intervals with a non-NULL mode take part; ties go to the latest end,
    then to the smallest mode.
    """
    x = _with_matches(steps, intervals.where(F.col("mode").isNotNull()), chunk_seconds)
    x = x.withColumn("_last", F.array_max(F.transform("_found", lambda i: F.struct(i["start_ts"], i["end_ts"]))))
    same = lambda i: F.struct(i["start_ts"], i["end_ts"]) == F.col("_last")
    return x.select(*steps.columns, F.array_min(F.transform(F.filter("_found", same), lambda i: i["mode"])).alias("mode"))


def label_coverage(points: DataFrame, intervals: DataFrame,
                   chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Per user: points, points matched by an interval with a mode, and the share."""
    p = points.select("user_id", "timestamp", time_chunk(F.col("timestamp"), chunk_seconds).alias(CHUNK_COL))
    m = _with_matches(p, intervals.where(F.col("mode").isNotNull()), chunk_seconds)
    return (m.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("n_points"), F.count_if(F.size("_found") > 0).alias("n_labelled"))
            .withColumn("share", F.col("n_labelled") / F.col("n_points")))


def overlapping_intervals(intervals: DataFrame, chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Unordered pairs of distinct, non-empty intervals of a user that overlap.

    Of two such intervals, one contains the start of the other, so each start
    is looked up in the blocks of all intervals. The pair is written with the
    earlier one first; ties go by end, then mode.
    """
    d = intervals.where(F.col("start_ts") < F.col("end_ts")).distinct()
    columns = ["start_ts", "end_ts", "mode"]
    holder = interval_blocks(d, chunk_seconds).select("user_id", "level", "block", F.struct(*columns).alias("x"))
    chunk = time_chunk(F.col("start_ts"), chunk_seconds)
    at = F.array(*[F.struct(F.lit(k).alias("level"), F.floor(chunk / BLOCK_CHUNKS ** k).cast("bigint").alias("block"))
                   for k in (0, 1, 2)])
    starting = d.select("user_id", F.struct(*columns).alias("y"), F.inline(at))
    pairs = starting.join(holder, ["user_id", "level", "block"]).where(
        (F.col("x.start_ts") <= F.col("y.start_ts")) & (F.col("y.start_ts") < F.col("x.end_ts"))
        & ((F.col("x.start_ts") < F.col("y.start_ts")) | (F.col("x") < F.col("y"))))
    overlap = F.unix_micros(F.least("x.end_ts", "y.end_ts")) - F.unix_micros("y.start_ts")
    return pairs.select(
        "user_id", F.col("x.start_ts").alias("a_start"), F.col("x.end_ts").alias("a_end"), F.col("x.mode").alias("a_mode"),
        F.col("y.start_ts").alias("b_start"), F.col("y.end_ts").alias("b_end"), F.col("y.mode").alias("b_mode"),
        F.floor(overlap / F.lit(1_000_000)).cast("bigint").alias("overlap_seconds"))


def unmatched_intervals(points: DataFrame, intervals: DataFrame,
                        chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Distinct intervals containing no point of their user, with their row counts."""
    counted = intervals.groupBy("user_id", "start_ts", "end_ts", "mode").agg(F.count(F.lit(1)).alias("n_rows"))
    keyed = counted
    active = points.select("user_id", time_chunk(F.col("timestamp"), chunk_seconds).alias(CHUNK_COL))
    ex = explode_intervals(keyed, active, chunk_seconds)
    p = (points.select(F.col("user_id").alias("_pu"), F.col("timestamp").alias("_t"))
         .withColumn("_pc", time_chunk(F.col("_t"), chunk_seconds)))
    hit = ex.join(p, (ex["user_id"] == p["_pu"]) & (ex[CHUNK_COL] == p["_pc"])
                  & (ex["start_ts"] <= p["_t"]) & (p["_t"] < ex["end_ts"]), "left_semi")
    hit_keys = hit.select("user_id", "start_ts", "end_ts", "mode").distinct()
    return keyed.join(hit_keys, on=[
        keyed["user_id"].eqNullSafe(hit_keys["user_id"]), keyed["start_ts"].eqNullSafe(hit_keys["start_ts"]),
        keyed["end_ts"].eqNullSafe(hit_keys["end_ts"]), keyed["mode"].eqNullSafe(hit_keys["mode"])],
        how="left_anti").select("user_id", "start_ts", "end_ts", "mode", "n_rows")
