"""Parsing helpers for track and label text, all native Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional minus sign, digits, optional fraction.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?$"

# The shape of a whole fix line in one anchored pattern: fields 0, 1, 3 and
# 4 plain decimals, field 2 anything, then date and time, then any extra
# fields. One match decides the shape; only real-time validity remains.
_DEC = r"-?[0-9]+(?:\.[0-9]+)?"
FIX_LINE_SHAPE = (r"(?s)^" + _DEC + "," + _DEC + ",[^,]*," + _DEC + "," + _DEC
                  + r",[0-9]{4}-[0-9]{2}-[0-9]{2},[0-9]{2}:[0-9]{2}:[0-9]{2}(?:,.*)?$")

# White space trimmed from both ends of a line: the characters of Java's \s.
WHITE_SPACE = " \t\n\u000b\f\r"

# Shape checks that keep a lenient date parser from accepting odd widths.
TRACK_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
LABEL_TIME_SHAPE = r"^[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

TRACK_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
LABEL_TIME_FORMAT = "yyyy/MM/dd HH:mm:ss"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space, carriage returns included."""
    return F.trim(col, F.lit(WHITE_SPACE))


def is_plain_decimal(col: Column) -> Column:
    return F.coalesce(col.rlike(PLAIN_DECIMAL), F.lit(False))


def utc_time_of_iso_text(text: Column) -> Column:
    """Parse text already known to look like ``yyyy-MM-dd HH:mm:ss`` as a UTC instant.

    The text is read as a zone-less local time (NULL when it is not a real
    time) and turned into epoch seconds, which treat it as UTC; a plain cast
    is several times cheaper than a pattern parser.
    """
    return F.timestamp_seconds(F.unix_timestamp(text.try_cast("timestamp_ntz")))


def utc_time(text: Column, fmt: str, shape: str) -> Column:
    """Parse wall-clock text as a UTC instant, NULL when it is not a real time.

    A 'Z' suffix pins the zone, so the result does not depend on the session
    time zone. The shape check rejects texts the pattern parser would stretch.
    """
    parsed = F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(fmt + "X"))
    return F.when(F.coalesce(text.rlike(shape), F.lit(False)), parsed)


TRAJECTORY_FOLDER = "/Trajectory/"


def track_ids_from_path(path: Column) -> tuple[Column, Column]:
    """(user_id, traj_id) of a track file ``.../<user>/Trajectory/<traj>.plt``.

    The user is the folder directly before the last ``/Trajectory/``; the
    trajectory is the file name after it without its final ``.plt``. Either
    is '' when absent. Plain substring functions, no regular expression, as
    this runs once per line.
    """
    tail = F.substring_index(path, TRAJECTORY_FOLDER, -1)
    found = (F.locate(TRAJECTORY_FOLDER, path) > 0) & ~tail.contains("/")
    head = F.substring(path, F.lit(1), F.length(path) - F.length(tail) - len(TRAJECTORY_FOLDER))
    user = F.when(found & head.contains("/"), F.substring_index(head, "/", -1)).otherwise(F.lit(""))
    is_plt = tail.endswith(".plt") & (F.length(tail) > 4)
    traj = F.when(found & is_plt, F.substring(tail, F.lit(1), F.length(tail) - 4)).otherwise(F.lit(""))
    return user, traj


def label_user_from_path(path: Column) -> Column:
    """The user of a label file: the folder directly after ``/Data/``."""
    return F.regexp_extract(path, r"/Data/([^/]+)/", 1)
