"""Track lines to typed GPS points, with a quarantine for lines that fail.

A track file has six header lines, then one fix per line:
``lat,lon,0,altitude_ft,day_serial,yyyy-MM-dd,HH:mm:ss``. A line after the
header is a point when its trimmed text matches one anchored pattern for the
whole line (:data:`wayfare.functions.parsing.FIX_LINE_SHAPE`), its date and
time are a real time, and its path yields both ids. Everything is a narrow
projection or filter over the lines, with no shuffle.

The point test is written so that Spark evaluates it once per line: filters
reuse cheap building blocks, and the detailed reject reason is computed only
for lines already known to be rejects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfare.functions.parsing import (
    FIX_LINE_SHAPE,
    TRACK_TIME_FORMAT,
    TRACK_TIME_SHAPE,
    is_plain_decimal,
    strip_ws,
    track_ids_from_path,
    utc_time,
    utc_time_of_iso_text,
)

HEADER_LINES = 6
INVALID_ALTITUDE_FT = -777.0

POINT_COLUMNS = ["user_id", "traj_id", "seq", "lat", "lon", "altitude_ft", "day_serial", "timestamp"]
REJECT_COLUMNS = ["file_path", "line_no", "value", "reason"]


def _staged(lines: DataFrame) -> DataFrame:
    """Lines with their ids, trimmed text and, if shaped like a fix, ``_fields``.

    The ids and fields pass through ``inline``, as a filter on a plain column
    would be moved below the projection and compute them a second time.
    """
    user, traj = track_ids_from_path(F.col("file_path"))
    fields = F.when(F.col("_text").rlike(FIX_LINE_SHAPE), F.split(F.col("_text"), ",", -1))
    once = F.struct(user.alias("user_id"), traj.alias("traj_id"), fields.alias("_fields"))
    return (lines.select("file_path", "line_no", "value", "file_modified", strip_ws(F.col("value")).alias("_text"))
            .select("*", F.inline(F.array(once))))


def _field(i: int) -> Column:
    return F.get(F.col("_fields"), i)


def _fix_time() -> Column:
    return utc_time_of_iso_text(F.concat_ws(" ", _field(5), _field(6)))


def _is_point(header_lines: int) -> Column:
    return ((F.col("line_no") > header_lines) & F.col("_fields").isNotNull() & (F.col("user_id") != "")
            & (F.col("traj_id") != "") & _fix_time().isNotNull())


def _is_reject(header_lines: int) -> Column:
    return (F.col("line_no") > header_lines) & (F.col("_text") != "") & ~_is_point(header_lines)


def _reason() -> Column:
    """The first failed check of a rejected line."""
    fields = F.split(F.col("_text"), ",", -1)
    f = [F.get(fields, i) for i in range(7)]
    numbers_ok = is_plain_decimal(f[0]) & is_plain_decimal(f[1]) & is_plain_decimal(f[3]) & is_plain_decimal(f[4])
    real_time = utc_time(F.concat_ws(" ", f[5], f[6]), TRACK_TIME_FORMAT, TRACK_TIME_SHAPE)
    return (F.when(F.size(fields) < 7, F.lit("fewer than 7 fields"))
            .when(~numbers_ok, F.lit("field 0, 1, 3 or 4 is not a plain decimal"))
            .when(real_time.isNull(), F.lit("date and time are not a real time"))
            .otherwise(F.lit("empty user or trajectory id")))


def _point_values(header_lines: int) -> list[Column]:
    altitude = _field(3).try_cast("double")
    return [
        "user_id", "traj_id",
        (F.col("line_no") - (header_lines + 1)).cast("int").alias("seq"),
        _field(0).try_cast("double").alias("lat"),
        _field(1).try_cast("double").alias("lon"),
        F.when(altitude != INVALID_ALTITUDE_FT, altitude).alias("altitude_ft"),
        _field(4).try_cast("double").alias("day_serial"),
        _fix_time().alias("timestamp"),
    ]


def parse_track_points(lines: DataFrame, header_lines: int = HEADER_LINES) -> DataFrame:
    """Typed points from track lines; headers, blanks and bad lines are left out.

    Columns: user_id, traj_id, seq (line_no - 7), lat, lon, altitude_ft (NULL
    for -777), day_serial, timestamp (UTC). Coordinates are not range-checked.
    """
    return _staged(lines).where(_is_point(header_lines)).select(*_point_values(header_lines))


def track_line_rejects(lines: DataFrame, header_lines: int = HEADER_LINES) -> DataFrame:
    """Lines after the header that are not blank and cannot become a point,
    copied unchanged with the first failed check as ``reason``."""
    return (_staged(lines).where(_is_reject(header_lines))
            .select("file_path", "line_no", "value", _reason().alias("reason")))


def classify_track_lines(lines: DataFrame, header_lines: int = HEADER_LINES) -> DataFrame:
    """Every line with its ``kind`` (header, blank, point or reject) in one projection.

    Point columns hold parsed values on point rows only; ``reason`` is set on
    reject rows. Meant to be aggregated or written partitioned by ``kind``.
    """
    kind = (F.when(F.col("line_no") <= header_lines, F.lit("header"))
            .when(F.col("_text") == "", F.lit("blank"))
            .when(_is_point(header_lines), F.lit("point"))
            .otherwise(F.lit("reject")))
    x = _staged(lines).select("*", kind.alias("kind"))
    is_point = F.col("kind") == "point"
    vals = _point_values(header_lines)
    return x.select(
        "file_path", "line_no", "value", "file_modified", "kind",
        F.when(F.col("kind") == "reject", _reason()).alias("reason"),
        *[F.when(is_point, v).alias(n) if not isinstance(v, str) else F.col(v)
          for v, n in zip(vals, POINT_COLUMNS)],
    )


def points_of(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("kind") == "point").select(*POINT_COLUMNS)


def rejects_of(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("kind") == "reject").select(*REJECT_COLUMNS)


def track_file_summary(lines: DataFrame, header_lines: int = HEADER_LINES) -> DataFrame:
    """One validation row per track file: counts by kind, fix range, landing time.

    A single partial aggregate per file, so a very long file never has to sit
    in one task before it is reduced.
    """
    user, traj = track_ids_from_path(F.col("file_path"))
    kind = (F.when(F.col("line_no") <= header_lines, F.lit("header"))
            .when(F.col("_text") == "", F.lit("blank"))
            .when(_is_point(header_lines), F.lit("point"))
            .otherwise(F.lit("reject")))
    x = _staged(lines).select("file_path", "value", "file_modified", kind.alias("kind"),
                              _fix_time().alias("_ts"))
    k = F.col("kind")
    point_ts = F.when(k == "point", F.col("_ts"))
    agg = x.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(k == "point").alias("n_points"),
        F.count_if(k == "reject").alias("n_rejected"),
        F.count_if(k == "blank").alias("n_blank"),
        F.min(point_ts).alias("first_fix"),
        F.max(point_ts).alias("last_fix"),
        F.max("file_modified").alias("file_modified"),
        F.bool_or(F.col("value").endswith("\r")).alias("crlf"),
    )
    return agg.select(
        "file_path", user.alias("user_id"), traj.alias("traj_id"),
        "n_lines", "n_points", "n_rejected", "n_blank", "first_fix", "last_fix",
        "file_modified", "crlf",
    )
