"""Trips between recurring places, the table behind a commuting map.

A place is a set of touching grid cells (about 100 m wide by default) in which
users of any kind stopped on more than one day. Places are found on a table
with one row per cell, so a station with millions of stops is a single row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfare.functions.geo import grid_cell
from wayfare.operators.components import connected_components
from wayfare.operators.places import ROW
from wayfare.operators.summaries import utc_day
from wayfare.session import stored

CELLS_PER_DEGREE = 1000
# Half of the neighbours of a cell; the other half have the cell as theirs.
FORWARD = [1, ROW - 1, ROW, ROW + 1]


def touching_places(celled: DataFrame) -> DataFrame:
    """(cell, place) for every cell of ``celled``: cells that touch by side or corner share a place.

    A place is named by its smallest cell.
    """
    cells = stored(celled.select("cell").distinct(), "cells")
    near = cells.select("cell", F.explode(F.array(*[F.col("cell") + F.lit(step) for step in FORWARD])).alias("near"))
    links = near.join(cells.select(F.col("cell").alias("near")), "near")
    joined = connected_components(links, "cell", "near").withColumnRenamed("node", "cell")
    return cells.join(joined, "cell", "left").select("cell", F.coalesce("component", "cell").alias("place"))


def place_transitions(stops: DataFrame, cells_per_degree: int = CELLS_PER_DEGREE) -> DataFrame:
    """One row per directed pair of places that a trajectory links by two successive stops.

    ``stops`` are stop episodes (:func:`wayfare.operators.episodes.stop_episodes`).
    Places whose stops all began on one UTC day are left out before stops are
    put in order, so a halt on the way does not break a commute in two. The
    travel time runs from the end of one stop to the start of the next; its
    exact median keeps one entry for each distinct number of seconds.
    """
    cell = grid_cell(F.col("lat"), cells_per_degree) * ROW + grid_cell(F.col("lon"), cells_per_degree)
    celled = stored(stops.select("user_id", "traj_id", "first_seq", "start_time", "end_time", "lat", "lon", cell.alias("cell")), "stops")
    # One row per cell first: what a place needs is then summed over its cells.
    by_cell = celled.groupBy("cell").agg(
        F.count(F.lit(1)).alias("n"), F.sum("lat").alias("lat"), F.sum("lon").alias("lon"),
        F.min("start_time").alias("first"), F.max("start_time").alias("last"))
    place_of = stored(touching_places(celled), "places")
    recurring = by_cell.join(place_of, "cell").groupBy("place").agg(
        (F.sum("lat") / F.sum("n")).alias("lat"), (F.sum("lon") / F.sum("n")).alias("lon"),
        F.min("first").alias("first"), F.max("last").alias("last")).where(utc_day(F.col("first")) < utc_day(F.col("last")))
    y = F.floor((F.col("place") + ROW // 2) / ROW)
    place = F.struct(y.alias("y"), (F.col("place") - y * ROW).alias("x"), "lat", "lon").alias("place")
    places = stored(place_of.join(recurring, "place").select("cell", place), "recurring-places")
    visits = celled.drop("lat", "lon").join(places, "cell")
    ordered = Window.partitionBy("user_id", "traj_id").orderBy("start_time", "first_seq")
    trips = visits.select("user_id", F.col("place").alias("from"), F.lead("place").over(ordered).alias("to"),
                          (F.unix_seconds(F.lead("start_time").over(ordered)) - F.unix_seconds("end_time")).alias("seconds"))
    ends = [F.col(f"{end}.{part}").alias(f"{end}_{part}") for end in ("from", "to") for part in ("y", "x", "lat", "lon")]
    pairs = ["from_y", "from_x", "to_y", "to_x"]
    centres = ["from_lat", "from_lon", "to_lat", "to_lon"]
    return trips.where("from.y <> to.y OR from.x <> to.x").select("user_id", "seconds", *ends).groupBy(*pairs, *centres).agg(
        F.count(F.lit(1)).alias("n_transitions"), F.count_distinct("user_id").alias("n_users"),
        F.median("seconds").alias("median_travel_seconds")).select(
        *pairs, "n_transitions", "n_users", "median_travel_seconds", *centres)
