"""Exact and approximate medians that never hold a huge group in one buffer.

Spark's exact ``median`` keeps every distinct value of a group in a single
aggregation buffer, which fails when one group holds a large share of the
data. :func:`exact_median` instead brackets the two middle ranks:

1. one partial aggregate per group gives the count and an approximate
   quantile sketch (bounded memory, merged map-side);
2. sketch quantiles just below and above the middle enclose the middle ranks,
   whatever the group's size;
3. a second partial aggregate counts values below and at the bracket ends and
   collects only values strictly inside it, a small fraction of a big group.

The middle value(s) are then read off by rank, and the median is the mean of
the two middle values when their number is even, as Spark's ``percentile``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SKETCH_ACCURACY = 10_000
_MARGIN = 4.0 / SKETCH_ACCURACY


def median_sketch_columns(value: Column) -> list[Column]:
    """Aggregate columns to add to a group's first pass for :func:`exact_median`."""
    return [
        F.count(value).alias("_mn"),
        F.percentile_approx(value, F.array(F.lit(0.5 - _MARGIN), F.lit(0.5 + _MARGIN)),
                            SKETCH_ACCURACY).alias("_msk"),
    ]


def with_bracket(first: DataFrame) -> DataFrame:
    """Replace the sketch column of a first pass by the bracket ``_lo``, ``_hi`` around the middle."""
    return first.withColumns({"_lo": F.col("_msk")[0], "_hi": F.col("_msk")[1]}).drop("_msk")


def bracket_counts(v: Column, lo: Column, hi: Column) -> list[Column]:
    """Second-pass aggregates: values below and at the lower end, sorted values inside."""
    return [
        F.count_if(v < lo).alias("_below"),
        F.count_if(v == lo).alias("_at_lo"),
        F.sort_array(F.collect_list(F.when((v > lo) & (v < hi), v))).alias("_mid"),
    ]


def _value_at(rank: Column, lo: Column, hi: Column) -> Column:
    r = rank - F.col("_below")
    r2 = r - F.col("_at_lo")
    return (F.when(r < F.col("_at_lo"), lo)
            .when(r2 < F.size("_mid"), F.element_at("_mid", (r2 + 1).cast("int")))
            .otherwise(hi))


def median_from_bracket(n: Column, lo: Column, hi: Column) -> Column:
    """The interpolated median from the second-pass counts (NULL when n is 0)."""
    k_lo = F.floor((n - 1) / 2)
    k_hi = F.ceil((n - 1) / 2)
    a = _value_at(k_lo, lo, hi)
    b = _value_at(k_hi, lo, hi)
    return F.when(n > 0, F.when(k_lo == k_hi, a).otherwise(F.lit(0.5) * a + F.lit(0.5) * b))


def exact_median(df: DataFrame, keys: Sequence[str], value: str, out: str = "median") -> DataFrame:
    """Exact interpolated median of ``value`` per group of ``keys``.

    A general form for any grouping: the bracket is joined back on the group
    keys (null-safe). Segment statistics use a variant that routes the
    bracket back without moving the rows (see
    :func:`wayfare.operators.segments.segment_measures`).
    """
    first = with_bracket(df.groupBy(*keys).agg(*median_sketch_columns(F.col(value))))
    br = first.select(*[F.col(k).alias(f"_bk_{k}") for k in keys], "_mn", "_lo", "_hi")
    cond = [F.col(k).eqNullSafe(F.col(f"_bk_{k}")) for k in keys]
    second = (df.select(*keys, value).join(br, on=cond, how="inner")
              .groupBy(*keys, "_mn", "_lo", "_hi")
              .agg(*bracket_counts(F.col(value), F.col("_lo"), F.col("_hi"))))
    return second.select(*keys, median_from_bracket(F.col("_mn"), F.col("_lo"), F.col("_hi")).alias(out))


def approx_median(value: Column, accuracy: int = 10_000) -> Column:
    """Median with rank error at most n / accuracy (one bounded sketch per group)."""
    return F.percentile_approx(value, 0.5, accuracy)
