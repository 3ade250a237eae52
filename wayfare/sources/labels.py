"""Label rows to typed time intervals, with a quarantine for rows that fail."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.functions.parsing import (
    LABEL_TIME_FORMAT,
    LABEL_TIME_SHAPE,
    label_user_from_path,
    utc_time,
)

# Recoding applied to the noted mode: taxi and car are both driving.
DEFAULT_MODE_MAPPING = {"taxi": "car"}

INTERVAL_COLUMNS = ["user_id", "start_ts", "end_ts", "mode"]


def normalize_modes(df: DataFrame, mapping: dict[str, str] | None = None, col: str = "mode") -> DataFrame:
    """Exact, case-sensitive recoding of mode values; others pass unchanged."""
    mapping = DEFAULT_MODE_MAPPING if mapping is None else mapping
    expr = F.col(col)
    for src, dst in mapping.items():
        expr = F.when(F.col(col) == F.lit(src), F.lit(dst)).otherwise(expr)
    return df.withColumn(col, expr)


def classify_label_rows(rows: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Label rows with user, parsed bounds, recoded mode and a reject reason."""
    start = utc_time(F.col("start_time"), LABEL_TIME_FORMAT, LABEL_TIME_SHAPE)
    end = utc_time(F.col("end_time"), LABEL_TIME_FORMAT, LABEL_TIME_SHAPE)
    staged = rows.select(
        "file_path", "start_time", "end_time", "transport_mode",
        label_user_from_path(F.col("file_path")).alias("user_id"),
        start.alias("start_ts"), end.alias("end_ts"),
        F.col("transport_mode").alias("mode"),
    )
    reason = (
        F.when(F.coalesce(F.col("user_id"), F.lit("")) == "", F.lit("no user folder after /Data/"))
        .when(F.col("start_time").isNull(), F.lit("start time missing"))
        .when(F.col("end_time").isNull(), F.lit("end time missing"))
        .when(F.col("start_ts").isNull(), F.lit("start time is not a real time"))
        .when(F.col("end_ts").isNull(), F.lit("end time is not a real time"))
    )
    return normalize_modes(staged.withColumn("reason", reason), mapping)


def parse_label_intervals(rows: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Typed intervals ``[start_ts, end_ts)`` per user with the recoded mode.

    Repeated rows stay repeated; reversed and empty intervals are kept (they
    match no point later).
    """
    return classify_label_rows(rows, mapping).where(F.col("reason").isNull()).select(*INTERVAL_COLUMNS)


def label_row_rejects(rows: DataFrame) -> DataFrame:
    """Label rows that cannot become intervals, copied unchanged with a reason."""
    return (classify_label_rows(rows).where(F.col("reason").isNotNull())
            .select("file_path", "start_time", "end_time", "transport_mode", "reason"))


def mode_vocabulary(intervals: DataFrame) -> DataFrame:
    """Distinct modes (NULL included) with their interval counts."""
    return intervals.groupBy("mode").agg(F.count(F.lit(1)).alias("n_intervals"))
