"""Structured Streaming jobs over track lines landing as Parquet files.

The source is a folder where track-line files land; Spark's file source
takes them in landing (modification time) order. Each micro-batch is
classified once and written with ``foreachBatch``:

* :func:`start_point_ingest` appends typed points and rejected lines, each
  micro-batch into its own ``batch=<id>`` partition with dynamic overwrite,
  so a batch replayed after a failure replaces rather than duplicates;
* :func:`start_segment_maintenance` feeds each micro-batch to a
  :class:`wayfare.streaming.store.SegmentStore`, which computes the segments
  of every trajectory with new files again; label rows are a static
  table read in full;
* :func:`start_trip_maintenance` feeds each micro-batch to a
  :class:`wayfare.streaming.trips.TripStore`, which cuts every user's fixes into trips.

Late files are never dropped: there is no watermark, since segments and trips
depend on all of their points.

Progress is checkpointed by Spark; together with idempotent batch writes the
tables end up exactly once after any stop and restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wayfare import schemas
from wayfare.sources import tracks
from wayfare.streaming.store import SegmentStore, apply_batch
from wayfare.streaming.trips import TripStore


def track_line_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.TRACK_LINES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def _write_batch(points_path: str, rejects_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        c = tracks.classify_track_lines(batch).where(F.col("kind").isin("point", "reject")).cache()
        try:
            (tracks.points_of(c).withColumn("batch", F.lit(batch_id))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch").parquet(points_path))
            (tracks.rejects_of(c).withColumn("batch", F.lit(batch_id))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch").parquet(rejects_path))
        finally:
            c.unpersist()
    return write


def start_point_ingest(spark: SparkSession, landing: str, points_path: str, rejects_path: str,
                       checkpoint: str, files_per_batch: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Start the point ingest stream; returns the running query."""
    w = (track_line_stream(spark, landing, files_per_batch).writeStream
         .foreachBatch(_write_batch(points_path, rejects_path))
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def read_points(spark: SparkSession, points_path: str) -> DataFrame:
    return spark.read.parquet(points_path).select(*tracks.POINT_COLUMNS)


def start_segment_maintenance(spark: SparkSession, landing: str, label_rows: DataFrame, store: SegmentStore,
                              checkpoint: str, files_per_batch: int | None = None,
                              available_now: bool = True) -> StreamingQuery:
    """Start the stream that keeps the store's segment tables current."""
    def process(batch: DataFrame, batch_id: int) -> None:
        top = batch.agg(F.max(F.unix_micros("file_modified"))).first()[0]
        apply_batch(spark, store, batch, label_rows, run=batch_id, cutoff_us=top)

    w = (track_line_stream(spark, landing, files_per_batch).writeStream
         .foreachBatch(process).option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def start_trip_maintenance(spark: SparkSession, landing: str, store: TripStore, checkpoint: str,
                           files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the stream that keeps the store's trips current."""
    w = (track_line_stream(spark, landing, files_per_batch).writeStream
         .foreachBatch(lambda batch, batch_id: store.add_lines(spark, batch, batch_id) and None)
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()
