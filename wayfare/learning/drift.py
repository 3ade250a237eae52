"""How far the features of new segments have moved from those a classifier was trained on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.learning.features import MODELLED_MODES
from wayfare.operators.running import running_totals
from wayfare.schemas import FEATURES
from wayfare.session import stored


def feature_drift(trained_on: DataFrame, fresh: DataFrame, modes: Sequence[str] = MODELLED_MODES,
                  features: Sequence[str] = FEATURES) -> DataFrame:
    """The two-sample Kolmogorov-Smirnov distance of every feature, per mode.

    Both inputs are cleaned segments
    (:func:`wayfare.learning.features.clean_segments`). ``drift`` is the largest
    difference between the shares of both sides at or below any value: 0 where
    they are distributed alike, 1 where they do not overlap. There is one row
    for every mode and feature; drift is NULL where a side has no segment.
    """
    def values(segments: DataFrame, side: int) -> DataFrame:
        kept = segments.where(F.col("mode").isin(list(modes)))
        return kept.select("mode", *[F.col(f).cast("double").alias(f) for f in features]).unpivot(
            "mode", list(features), "feature", "value").withColumn("fresh", F.lit(side))

    group = ["mode", "feature"]
    counts = stored(values(trained_on, 0).unionByName(values(fresh, 1)).groupBy(*group, "value").agg(
        F.count_if(F.col("fresh") == 0).alias("stored"), F.count_if(F.col("fresh") == 1).alias("new")), "feature-values")
    sizes = counts.groupBy(*group).agg(F.sum("stored").alias("n_stored"), F.sum("new").alias("n_fresh"))
    ranked = running_totals(counts, group, ["value"], {"stored_below": F.col("stored"), "fresh_below": F.col("new")})
    apart = F.abs(F.try_divide("stored_below", "n_stored") - F.try_divide("fresh_below", "n_fresh"))
    drift = ranked.join(sizes, group).groupBy(*group, "n_stored", "n_fresh").agg(F.max(apart).alias("drift"))
    every = counts.sparkSession.createDataFrame([(m, f) for m in modes for f in features], "mode string, feature string")
    return every.join(drift, group, "left").select(
        *group, F.coalesce("n_stored", F.lit(0)).alias("n_stored"), F.coalesce("n_fresh", F.lit(0)).alias("n_fresh"), "drift")
