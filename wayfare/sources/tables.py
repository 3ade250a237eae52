"""Load the input tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayfare import schemas


def _read(spark: SparkSession, folder: str, name: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def track_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per line of a track file: file_path, line_no, value, file_modified."""
    return _read(spark, folder, "track_lines", schemas.TRACK_LINES)


def day_track_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of whole-day track files, in the form of :func:`track_lines`."""
    return _read(spark, folder, "day_track_lines", schemas.TRACK_LINES)


def label_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One row per data row of a label file: file_path, start/end text, mode."""
    return _read(spark, folder, "label_rows", schemas.LABEL_ROWS)


def trip_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Stored segment statistics of an earlier preprocessing run."""
    return _read(spark, folder, "trip_segments", schemas.SEGMENTS)
