"""The preprocessing job: raw track lines and label rows to segment tables.

Stages and what they cost:

1. classify every track line once (narrow) and write points and rejects in
   one pass, partitioned by kind; label rows likewise (small);
2. kinematics, interval match and both segment aggregates as one plan: the
   points shuffle once by (user, hour); labelled and unlabelled statistics
   share that exchange and are written together to a staging folder;
3. the two segment tables are rewritten from the staging folder (segment
   rows only, far fewer than points), read back and their counts checked.

Written tables cut the lineage, so a lost executor re-runs only the stage it
belonged to. Output folders are replaced on every run.

Run as ``python -m wayfare.plans.preprocess <folder> <output>``, where the folder
holds ``Data/<user>/Trajectory/<traj>.plt`` and ``Data/<user>/labels.txt``.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.operators import intervals as iv
from wayfare.operators import segments as seg
from wayfare.operators.kinematics import step_kinematics
from wayfare.sources import files, labels, tracks
from wayfare.sources.sinks import read_segments, write_segments


@dataclass(frozen=True)
class SegmentOutputs:
    labelled: str
    unlabelled: str
    track_rejects: str
    label_rejects: str
    points: str


def outputs_in(out_dir: str) -> SegmentOutputs:
    """Where the job keeps its tables below ``out_dir``."""
    out_dir = out_dir.rstrip("/")
    return SegmentOutputs(
        labelled=f"{out_dir}/labelled_segments",
        unlabelled=f"{out_dir}/unlabelled_segments",
        track_rejects=f"{out_dir}/track_line_rejects",
        label_rejects=f"{out_dir}/label_row_rejects",
        points=f"{out_dir}/_staging/lines",
    )


def stage_track_lines(lines: DataFrame, path: str) -> None:
    """Write points and rejected lines of one scan, partitioned by kind."""
    c = tracks.classify_track_lines(lines).where(F.col("kind").isin("point", "reject"))
    is_rej = F.col("kind") == "reject"
    out = c.select(
        "kind",
        *[F.col(x) for x in tracks.POINT_COLUMNS],
        F.when(is_rej, F.col("file_path")).alias("file_path"),
        F.when(is_rej, F.col("line_no")).alias("line_no"),
        F.when(is_rej, F.col("value")).alias("value"),
        "reason",
    )
    out.write.mode("overwrite").partitionBy("kind").parquet(path)


def run(spark: SparkSession, lines: DataFrame, label_rows: DataFrame, out_dir: str) -> SegmentOutputs:
    """Run the job into ``out_dir``; returns the locations of the written tables."""
    out_dir = out_dir.rstrip("/")
    o = outputs_in(out_dir)
    stage_track_lines(lines, o.points)
    staged = spark.read.parquet(o.points)
    points = staged.where(F.col("kind") == "point").select(*tracks.POINT_COLUMNS)
    staged.where(F.col("kind") == "reject").select(*tracks.REJECT_COLUMNS) \
        .write.mode("overwrite").parquet(o.track_rejects)

    classified = labels.classify_label_rows(label_rows)
    intervals_path = f"{out_dir}/_staging/intervals"
    classified.where(F.col("reason").isNull()).select(*labels.INTERVAL_COLUMNS) \
        .write.mode("overwrite").parquet(intervals_path)
    classified.where(F.col("reason").isNotNull()) \
        .select("file_path", "start_time", "end_time", "transport_mode", "reason") \
        .write.mode("overwrite").parquet(o.label_rejects)
    intervals = spark.read.parquet(intervals_path)

    attached = iv.attach_modes(step_kinematics(points, n_rows=points.count()), intervals)
    both = seg.segment_table(attached).withColumn(
        "labelled", F.when(F.col("mode").isNotNull(), F.lit("yes")).otherwise(F.lit("no")))
    staging = f"{out_dir}/_staging/segments"
    both.write.mode("overwrite").partitionBy("labelled").parquet(staging)
    st = spark.read.parquet(staging)
    lab = st.where(F.col("labelled") == "yes").drop("labelled")
    unl = st.where(F.col("labelled") == "no").drop("labelled", "mode")
    write_segments(lab, o.labelled)
    write_segments(unl, o.unlabelled)
    n_lab, n_unl = (st.groupBy().agg(F.count_if(F.col("labelled") == "yes"),
                                     F.count_if(F.col("labelled") == "no")).first())
    back_lab = read_segments(spark, o.labelled).count()
    back_unl = read_segments(spark, o.unlabelled, labelled=False).count()
    if (back_lab, back_unl) != (n_lab, n_unl):
        raise RuntimeError(f"segment tables read back {back_lab}/{back_unl} rows, wrote {n_lab}/{n_unl}")
    return o


def segment_table_of(spark: SparkSession, outputs: SegmentOutputs) -> DataFrame:
    """Labelled and unlabelled tables as one table, mode NULL for unlabelled rows."""
    lab = read_segments(spark, outputs.labelled)
    unl = read_segments(spark, outputs.unlabelled, labelled=False).withColumn("mode", F.lit(None).cast("string"))
    return lab.unionByName(unl)


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("folder", help="folder tree of raw track and label files")
    parser.add_argument("output", help="folder for the segment tables and rejected lines")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("wayfare-preprocessing").getOrCreate()
    out = run(spark, files.scan_track_lines(spark, args.folder), files.scan_label_rows(spark, args.folder), args.output)
    for path in (out.labelled, out.unlabelled, out.track_rejects, out.label_rejects):
        print(f"{path}: {spark.read.parquet(path).count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
