"""Ordered-sequence primitives that stay balanced when one sequence is huge.

A trajectory is an ordered run of points. A plain window partitioned by
(user, trajectory) sends a whole trajectory to one task, so a single very long
trajectory would serialize the job. Here every sequence is cut into fixed time
chunks (an hour by default). Windows run per (sequence, chunk); only the few
rows at each chunk boundary need information from the previous chunk, and
that comes from a small per-chunk summary table. The summary is regrouped by
(shard key, chunk), the same hash partitioning as the rows, so stitching it
back on does not move the rows again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK_COL = "time_chunk"
DEFAULT_CHUNK_SECONDS = 3600
#: Rows a task sorts at once where their number is known; several sorts follow each other in one task.
ROWS_PER_TASK = 200_000
#: Up to so many rows Spark chooses the number of tasks.
FEW_ROWS = 1_000_000


def time_chunk(ts: Column, chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> Column:
    """Index of the fixed-length time chunk holding a timestamp (floor)."""
    return F.floor(F.unix_micros(ts) / F.lit(float(chunk_seconds) * 1_000_000)).cast("bigint")


def chunk_rows(df: DataFrame, shard_key: str, time_col: str,
               chunk_seconds: int = DEFAULT_CHUNK_SECONDS, n_rows: int = 0) -> DataFrame:
    """Add the chunk column and hash-partition rows by (shard key, chunk).

    ``n_rows``, about how many rows there are, sets the number of tasks, so
    that the memory of one task does not grow with the table. There are never
    fewer than ``spark.sql.shuffle.partitions``, else joins would deal the rows anew.

    Rows without a shard key or time belong to no sequence and are left out.
    Stating this before the exchange also keeps later joins from inferring it
    for one consumer only, which would stop Spark from sharing the exchange
    between the window and the chunk summary.
    """
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = [max(least, -(-n_rows // ROWS_PER_TASK))] if n_rows > FEW_ROWS else []
    return (df.withColumn(CHUNK_COL, time_chunk(F.col(time_col), chunk_seconds))
            .where(F.col(shard_key).isNotNull() & F.col(CHUNK_COL).isNotNull())
            .repartition(*tasks, shard_key, CHUNK_COL))


def _boundary_map(summary: DataFrame, shard_key: str, seq_keys: Sequence[str], info: Column) -> DataFrame:
    """Regroup per-(sequence, chunk) info into one map per (shard key, chunk).

    The map is keyed by the sequence keys other than the shard key. Its size
    is the number of sequences of one shard key inside one chunk, which for
    GPS tracks is the handful of trips a user makes within an hour.
    """
    rest = [k for k in seq_keys if k != shard_key]
    map_key = F.col(rest[0]) if len(rest) == 1 else F.struct(*rest)
    return (summary.groupBy(shard_key, CHUNK_COL)
            .agg(F.map_from_entries(F.collect_list(F.struct(map_key.alias("k"), info.alias("v"))))
                 .alias("_bmap")))


def _lookup(shard_key: str, seq_keys: Sequence[str]) -> Column:
    rest = [k for k in seq_keys if k != shard_key]
    map_key = F.col(rest[0]) if len(rest) == 1 else F.struct(*rest)
    return F.element_at(F.col("_bmap"), map_key)


def with_predecessors(df: DataFrame, seq_keys: Sequence[str], order: Sequence[str],
                      cols: Sequence[str], shard_key: str, time_col: str,
                      chunk_seconds: int = DEFAULT_CHUNK_SECONDS, prechunked: bool = False, n_rows: int = 0) -> DataFrame:
    """Add ``p1_<c>`` and ``p2_<c>``: values of the first and second preceding row.

    Rows are ordered by ``order`` within ``seq_keys`` (which must start with
    ``time_col`` so chunks follow the order). The result keeps the chunk
    column and stays hash-partitioned by (shard key, chunk). With
    ``prechunked`` the rows already carry the chunk column and partitioning,
    and are not moved again. For ``n_rows`` see :func:`chunk_rows`.
    """
    x = df if prechunked else chunk_rows(df, shard_key, time_col, chunk_seconds, n_rows)
    w = Window.partitionBy(*seq_keys, CHUNK_COL).orderBy(*order)
    x = x.select(
        "*",
        F.row_number().over(w).alias("_rn"),
        *[F.lag(c, 1).over(w).alias(f"_l1_{c}") for c in cols],
        *[F.lag(c, 2).over(w).alias(f"_l2_{c}") for c in cols],
    )
    # Last row of every chunk, together with the row before it in that chunk.
    last = F.max_by(F.struct("_rn", *cols, *[f"_l1_{c}" for c in cols]), F.struct(*order))
    summary = x.groupBy(*seq_keys, CHUNK_COL).agg(last.alias("_last"))
    ws = Window.partitionBy(*seq_keys).orderBy(CHUNK_COL)
    prev_last = F.lag("_last", 1).over(ws)
    prev_prev_last = F.lag("_last", 2).over(ws)
    info = F.struct(
        *[prev_last[c].alias(f"b1_{c}") for c in cols],
        *[F.when(prev_last["_rn"] >= 2, prev_last[f"_l1_{c}"])
          .otherwise(prev_prev_last[c]).alias(f"b2_{c}") for c in cols],
    )
    summary = summary.select(*seq_keys, CHUNK_COL, info.alias("_info"))
    bmap = _boundary_map(summary, shard_key, seq_keys, F.col("_info"))
    joined = x.join(bmap, on=[shard_key, CHUNK_COL], how="left")
    b = _lookup(shard_key, seq_keys)
    out = joined.select(
        *[c for c in x.columns if not c.startswith("_")],
        *[F.when(F.col("_rn") >= 2, F.col(f"_l1_{c}")).otherwise(b[f"b1_{c}"]).alias(f"p1_{c}")
          for c in cols],
        *[F.when(F.col("_rn") >= 3, F.col(f"_l2_{c}"))
          .when(F.col("_rn") == 2, b[f"b1_{c}"])
          .otherwise(b[f"b2_{c}"]).alias(f"p2_{c}") for c in cols],
    )
    return out


def running_count(df: DataFrame, seq_keys: Sequence[str], order: Sequence[str],
                  flag: str, out: str, shard_key: str) -> DataFrame:
    """Add ``out``: number of rows with ``flag`` true up to and including this row.

    ``df`` must already carry the chunk column (see :func:`with_predecessors`).
    Counts are taken per chunk with a window, and each chunk is offset by the
    total of all earlier chunks of its sequence, from a per-chunk summary.
    """
    w = (Window.partitionBy(*seq_keys, CHUNK_COL).orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    x = df.withColumn("_inchunk", F.sum(F.col(flag).cast("bigint")).over(w))
    totals = x.groupBy(*seq_keys, CHUNK_COL).agg(F.sum(F.col(flag).cast("bigint")).alias("_tot"))
    ws = (Window.partitionBy(*seq_keys).orderBy(CHUNK_COL)
          .rowsBetween(Window.unboundedPreceding, -1))
    totals = totals.select(*seq_keys, CHUNK_COL,
                           F.coalesce(F.sum("_tot").over(ws), F.lit(0)).alias("_offset"))
    bmap = _boundary_map(totals, shard_key, seq_keys, F.col("_offset"))
    joined = x.join(bmap, on=[shard_key, CHUNK_COL], how="left")
    offset = F.coalesce(_lookup(shard_key, seq_keys), F.lit(0))
    return joined.select(*[c for c in x.columns if c != "_inchunk"],
                         (F.col("_inchunk") + offset).alias(out))
