"""Compare a Spark DataFrame with a DuckDB result as unordered bags of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("track_lines", "day_track_lines", "label_rows", "trip_segments"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return float(f"{v:.{digits}g}") + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def spark_rows(df):
    """Rows of a Spark DataFrame with timestamps as naive UTC datetimes."""
    from pyspark.sql import functions as F
    from pyspark.sql.types import TimestampType
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, TimestampType):
            cols.append(F.date_format(F.col(f.name), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias(f.name))
        else:
            cols.append(F.col(f.name))
    out = []
    ts_fields = {i for i, f in enumerate(df.schema.fields) if isinstance(f.dataType, TimestampType)}
    for r in df.select(*cols).collect():
        vals = list(r)
        for i in ts_fields:
            if vals[i] is not None:
                vals[i] = dt.datetime.strptime(vals[i], "%Y-%m-%d %H:%M:%S.%f")
        out.append(tuple(vals))
    return out


def assert_same_rows(sdf, duck_cols, duck_rows, digits: int = 9, close_digits: int = 6):
    """Same columns in the same order, and the same multiset of rows.

    Floats are compared at ``digits`` significant digits; rows that still
    differ are matched again at ``close_digits``.
    """
    assert sdf.columns == duck_cols, (sdf.columns, duck_cols)
    a = [tuple(_norm(v, digits) for v in r) for r in spark_rows(sdf)]
    b = [tuple(_norm(v, digits) for v in r) for r in duck_rows]
    assert len(a) == len(b), f"row counts differ: spark {len(a)} duckdb {len(b)}"
    a.sort(key=_key)
    b.sort(key=_key)
    if a == b:
        return
    a2 = sorted([tuple(_norm(v, close_digits) for v in r) for r in a], key=_key)
    b2 = sorted([tuple(_norm(v, close_digits) for v in r) for r in b], key=_key)
    diffs = [(x, y) for x, y in zip(a2, b2) if x != y]
    assert not diffs, f"{len(diffs)} rows differ, e.g. {diffs[:3]}"
