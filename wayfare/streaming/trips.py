"""Trips of every user, kept current while track files land in any order.

A trip is a series of one user's fixes in which each comes less than ten
minutes after the one before, whatever files they came from. Equal fixes count
once, so a copied file adds nothing. A late file may add, lengthen or join
trips, so no fix is ever dropped for being late, and there is no watermark.

Trips are put together from pieces, the parts of a trip within one hour. A run
reads only the fixes of hours that got new ones, makes the pieces of these
hours anew, and joins the pieces of the users concerned, a few an hour at most,
to trips. However many fixes a user has, no task holds more than an hour of them.

Layout under the store root, where every write attempt has a fresh id A::

    fixes/attempt=A/month=M/  different new fixes; months count from year 0
    pieces/attempt=A/         pieces of every (user, hour) with new fixes
    trips/attempt=A/          all trips of every user with new fixes
    runs/run=R/               commit log: run id, landing cutoff, attempt
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wayfare.functions.geo import haversine_m
from wayfare.operators.sequence import time_chunk
from wayfare.sources import tracks
from wayfare.streaming.store import TableStore

TRIP_GAP_SECONDS = 600

FIXES = (StructType().add("user_id", "string").add("hour", "long").add("timestamp", "timestamp")
         .add("lat", "double").add("lon", "double").add("attempt", "string").add("month", "integer"))
TRIPS = (StructType().add("user_id", "string").add("start_time", "timestamp").add("end_time", "timestamp")
         .add("n_fixes", "long").add("distance_m", "double"))
_PLACE = StructType().add("lat", "double").add("lon", "double")
PIECES = StructType([*TRIPS.fields]).add("hour", "long").add("first", _PLACE).add("last", _PLACE).add("attempt", "string")


def distinct_fixes(lines: DataFrame) -> DataFrame:
    """The different fixes in track lines, with their hour and month."""
    month = F.year("timestamp") * 12 + F.month("timestamp") - 1
    return tracks.parse_track_points(lines).select(
        "user_id", time_chunk(F.col("timestamp")).alias("hour"), "timestamp", "lat", "lon", month.alias("month")).distinct()


def hourly_pieces(fixes: DataFrame, gap_seconds: int = TRIP_GAP_SECONDS) -> DataFrame:
    """Parts of trips within each hour of a user, from different fixes."""
    w = Window.partitionBy("user_id", "hour").orderBy("timestamp", "lat", "lon")
    waited = F.unix_seconds("timestamp") - F.lag(F.unix_seconds("timestamp")).over(w)
    step = haversine_m(F.lag("lat").over(w), F.lag("lon").over(w), F.col("lat"), F.col("lon"))
    x = fixes.withColumn("goes_on", F.coalesce(waited < gap_seconds, F.lit(False))).withColumn("step", step)
    x = x.withColumn("piece", F.sum((~F.col("goes_on")).cast("int")).over(w))
    place, order = F.struct("lat", "lon"), F.struct("timestamp", "lat", "lon")
    return x.groupBy("user_id", "hour", "piece").agg(
        F.min("timestamp").alias("start_time"), F.max("timestamp").alias("end_time"), F.count(F.lit(1)).alias("n_fixes"),
        F.sum(F.when(F.col("goes_on"), F.col("step")).otherwise(0.0)).alias("distance_m"),
        F.min_by(place, order).alias("first"), F.max_by(place, order).alias("last")).drop("piece")


def joined_trips(pieces: DataFrame, gap_seconds: int = TRIP_GAP_SECONDS) -> DataFrame:
    """Trips from their hourly pieces."""
    w = Window.partitionBy("user_id").orderBy("start_time")
    waited = F.unix_seconds("start_time") - F.lag(F.unix_seconds("end_time")).over(w)
    before = F.lag("last").over(w)
    x = pieces.withColumn("goes_on", F.coalesce(waited < gap_seconds, F.lit(False))).withColumn(
        "step", haversine_m(before["lat"], before["lon"], F.col("first.lat"), F.col("first.lon")))
    x = x.withColumn("trip", F.sum((~F.col("goes_on")).cast("int")).over(w))
    return x.groupBy("user_id", "trip").agg(
        F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"), F.sum("n_fixes").alias("n_fixes"),
        F.sum(F.col("distance_m") + F.when(F.col("goes_on"), F.col("step")).otherwise(0.0)).alias("distance_m")).drop("trip")


class TripStore(TableStore):
    """A folder of fixes, pieces and trips."""

    def _newest(self, spark: SparkSession, name: str, schema: StructType, keys: list[str], runs: DataFrame) -> DataFrame:
        """Rows of the newest run that wrote each key."""
        rows = self.table(spark, name, schema).join(F.broadcast(runs.select("run", "attempt")), "attempt")
        newest = rows.groupBy(*keys).agg(F.max("run").alias("run"))
        return rows.join(newest, [*keys, "run"], "left_semi")

    def trips(self, spark: SparkSession) -> DataFrame:
        """Current trips of all users."""
        schema = StructType([*TRIPS.fields]).add("attempt", "string")
        return self._newest(spark, "trips", schema, ["user_id"], self.runs(spark)).select(*TRIPS.fieldNames())

    def add_lines(self, spark: SparkSession, lines: DataFrame, run: int) -> bool:
        """Add one batch of landed track lines; False if ``run`` already committed.

        Readers see a run once it is committed; one stopped midway is simply done again.
        """
        if not self.runs(spark).where(F.col("run") == run).isEmpty():
            return False
        attempt = "a" + uuid.uuid4().hex
        distinct_fixes(lines).write.partitionBy("month").parquet(self.path(f"fixes/attempt={attempt}"))
        this = spark.createDataFrame([(run, attempt)], "run long, attempt string")
        runs = self.runs(spark).select("run", "attempt").unionByName(this)
        fixes = self.table(spark, "fixes", FIXES)
        new = fixes.where(F.col("attempt") == attempt)
        months = [r["month"] for r in new.select("month").distinct().collect()]
        known = (fixes.where(F.col("month").isin(months)).join(F.broadcast(runs), "attempt", "left_semi")
                 .join(new.select("user_id", "hour").distinct(), ["user_id", "hour"], "left_semi"))
        known = known.select("user_id", "hour", "timestamp", "lat", "lon").distinct()
        hourly_pieces(known).write.parquet(self.path(f"pieces/attempt={attempt}"))
        pieces = self._newest(spark, "pieces", PIECES, ["user_id", "hour"], runs)
        changed = pieces.join(new.select("user_id").distinct(), "user_id", "left_semi")
        joined_trips(changed).write.parquet(self.path(f"trips/attempt={attempt}"))
        self.commit(spark, run, None, attempt)
        return True
