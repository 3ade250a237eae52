"""Readers for raw track and label files in a per-user folder tree.

Track files live at ``<root>/Data/<user>/Trajectory/<traj>.plt``; label files
at ``<root>/Data/<user>/labels.txt`` (tab-separated with a header). Both
readers return the same row shapes as the ``track_lines`` and ``label_rows``
tables, so every operator works on files and tables alike.

A track file is read whole (one file per task) so that each line keeps its
position; trajectory files are a single trip each. The folder walk is
recursive and filtered by name, and the path of every row is the decoded
file path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare import schemas


def _plain_path() -> Column:
    """The scanned file's path without URL escapes; a plus sign stands for itself."""
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def scan_track_lines(spark: SparkSession, root: str, pattern: str = "*.plt") -> DataFrame:
    """Every line of every track file under ``root``: file_path, line_no, value, file_modified.

    Line breaks are ``\\n``; a trailing carriage return stays in ``value``. The
    empty string after a final line break is not a line.
    """
    raw = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", pattern)
           .text(root, wholetext=True)
           .select(_plain_path().alias("path"),
                   F.col("_metadata.file_modification_time").alias("file_modified"),
                   F.col("value")))
    raw = raw.withColumn("path", F.regexp_replace("path", "^file:(//)?", ""))
    # All that looks at the whole text comes before the explode, which would repeat it for every line.
    text = F.when(F.endswith("value", F.lit("\n")), F.expr("left(value, length(value) - 1)")).otherwise(F.col("value"))
    lines = raw.where(F.col("value") != "").select("path", "file_modified", F.posexplode(F.split(text, "\n", -1)).alias("pos", "value"))
    return lines.select(
        F.col("path").alias("file_path"), (F.col("pos") + 1).cast("int").alias("line_no"),
        "value", "file_modified")


def scan_label_rows(spark: SparkSession, root: str, pattern: str = "labels.txt") -> DataFrame:
    """Data rows of every label file under ``root``, shaped like ``label_rows``."""
    schema = "start_time string, end_time string, transport_mode string"
    rows = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", pattern)
            .csv(root, schema=schema, sep="\t", header=True)
            .select(_plain_path().alias("file_path"),
                    "start_time", "end_time", "transport_mode"))
    rows = rows.withColumn("file_path", F.regexp_replace("file_path", "^file:(//)?", ""))
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in schemas.LABEL_ROWS.fields])
