"""Recurring places: stop episodes of all users grouped by spatial proximity.

Stops are snapped to a grid (about 200 m cells by default). Every occupied
cell belongs with the touching cell, diagonals included, that holds the most
stops, itself counted; following these links leads uphill to a local peak, and
the cells of one peak are a place. A long row of equally visited cells is one
place, while a dense city splits into its peaks. The work is on a table with
one row per cell, so a hot cell (a home visited by many users) is one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.operators.components import connected_components
from wayfare.session import stored

DEFAULT_CELL_DEGREES = 0.002
ROW = 1 << 32


def with_cells(stops: DataFrame, cell_degrees: float = DEFAULT_CELL_DEGREES) -> DataFrame:
    """Add ``cell``, the number of the stop's grid cell: row times 2^32 plus column."""
    index = lambda c: F.floor(F.col(c) / F.lit(cell_degrees)).cast("bigint")
    return stops.withColumn("cell", index("lat") * ROW + index("lon"))


def place_of_cells(celled: DataFrame) -> DataFrame:
    """(cell, place_id) for every occupied cell; a place is named by its smallest cell."""
    counted = stored(celled.groupBy("cell").agg(F.count(F.lit(1)).alias("stops")), "cells")
    steps = F.array(*[F.lit(dy * ROW + dx) for dy in (-1, 0, 1) for dx in (-1, 0, 1)])
    height = F.struct("stops", (-F.col("cell")).alias("order"), "cell")
    # Each cell offers itself to the cells around it, and each keeps the highest offer.
    offers = counted.select(F.explode(F.transform(steps, lambda d: F.col("cell") + d)).alias("near"), height.alias("top"))
    uphill = (offers.join(counted.select(F.col("cell").alias("near")), "near")
              .groupBy("near").agg(F.max("top")["cell"].alias("top")))
    places = connected_components(uphill, "near", "top")
    return (counted.select("cell").join(places, F.col("cell") == F.col("node"), "left")
            .select("cell", F.coalesce("component", "cell").alias("place_id")))


def place_visits(stops: DataFrame, cell_degrees: float = DEFAULT_CELL_DEGREES) -> DataFrame:
    """Every stop episode with the ``place_id`` it belongs to."""
    celled = stored(with_cells(stops, cell_degrees), "stops")
    return celled.join(place_of_cells(celled), "cell")


def stop_location_clusters(stops: DataFrame, cell_degrees: float = DEFAULT_CELL_DEGREES) -> DataFrame:
    """One row per place: visits, distinct users, centre and time range.

    ``stops`` are stop episodes (:func:`wayfare.operators.episodes.stop_episodes`).
    """
    return place_visits(stops, cell_degrees).groupBy("place_id").agg(
        F.count(F.lit(1)).alias("n_visits"),
        F.count_distinct("user_id").alias("n_users"),
        F.avg("lat").alias("lat"), F.avg("lon").alias("lon"),
        F.sum("duration_seconds").alias("total_stop_seconds"),
        F.min("start_time").alias("first_visit"), F.max("end_time").alias("last_visit"),
        F.count_distinct("cell").alias("n_cells"),
    )
