"""Daily travel summaries of bounded size that merge for any period.

A summary holds a quantile sketch of the day's step speeds and a distinct-count
sketch of the grid cells visited. Questions about months or years are answered
from the stored summaries alone, without reading a point again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfare.functions.geo import grid_cell

#: Size of the speed sketch: its quantiles are off by under 1% of the ranks.
SPEED_SKETCH = 400
#: log2 of the cell sketch's buckets: its counts are off by about 1%.
CELL_SKETCH = 13


def daily_summaries(steps: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """One row per user and UTC day: exact number of speeds, and sketches of speeds and cells.

    Speeds that are NULL or NaN are left out. Both sketches are built before
    rows are moved, so a user with very many points is no burden.
    """
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds("timestamp") / 86400).cast("int"))
    speed = F.when(~F.isnan("speed"), F.col("speed"))
    cell = F.xxhash64(grid_cell(F.col("lat"), cells_per_degree), grid_cell(F.col("lon"), cells_per_degree))
    return steps.groupBy("user_id", day.alias("day")).agg(
        F.count(speed).alias("n_speeds"), F.kll_sketch_agg_double(speed, SPEED_SKETCH).alias("speeds"),
        F.hll_sketch_agg(cell, CELL_SKETCH).alias("cells"))


def merge_summaries(daily: DataFrame, period: Column, name: str = "period") -> DataFrame:
    """Median and 90th percentile of speed and the number of cells, per user and ``period`` of days."""
    merged = daily.groupBy("user_id", period.alias(name)).agg(
        F.sum("n_speeds").alias("n_speeds"), F.kll_merge_agg_double("speeds").alias("speeds"),
        F.hll_sketch_estimate(F.hll_union_agg("cells")).alias("approx_cells"))
    filled = F.when(F.col("n_speeds") > 0, F.col("speeds"))
    quantile = lambda q: F.kll_sketch_get_quantile_double(filled, F.lit(q))
    return merged.select("user_id", name, "n_speeds", quantile(0.5).alias("p50"), quantile(0.9).alias("p90"), "approx_cells")
