"""Travel flows between grid cells: the origin-destination matrix of labelled legs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.functions.geo import grid_cell
from wayfare.operators.segments import with_leg_numbers

FLOW_KEYS = ["mode", "from_y", "from_x", "to_y", "to_x"]


def leg_cells(latest: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """One row per contiguous leg with a mode: the cells of its first and last point, and its whole seconds."""
    order = F.struct("timestamp", "seq")
    cell = F.struct(grid_cell(F.col("lat"), cells_per_degree).alias("y"), grid_cell(F.col("lon"), cells_per_degree).alias("x"))
    legs = with_leg_numbers(latest).where(F.col("mode").isNotNull()).groupBy("user_id", "traj_id", "leg_no").agg(
        F.max("mode").alias("mode"), F.min_by(cell, order).alias("_from"), F.max_by(cell, order).alias("_to"),
        (F.unix_seconds(F.max("timestamp")) - F.unix_seconds(F.min("timestamp"))).alias("duration_seconds"))
    return legs.select("user_id", "traj_id", "leg_no", "mode", F.col("_from.y").alias("from_y"), F.col("_from.x").alias("from_x"),
                       F.col("_to.y").alias("to_y"), F.col("_to.x").alias("to_x"), "duration_seconds")


def origin_destination_flows(latest: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Legs, users and median duration per mode and directed pair of cells.

    Legs that end in the cell where they start count too. The exact median
    keeps one entry for each distinct number of seconds, so a pair of cells
    with very many legs stays small. Users are made distinct before they are
    counted, which spreads a busy pair over tasks.
    """
    return leg_cells(latest, cells_per_degree).groupBy(*FLOW_KEYS).agg(
        F.count(F.lit(1)).alias("n_legs"), F.count_distinct("user_id").alias("n_users"),
        F.median("duration_seconds").alias("median_duration_seconds"))
