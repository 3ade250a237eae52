"""A folder of point and segment tables kept current as track files land.

Layout under the store root, where every write attempt has a fresh id A::

    files/attempt=A/          the landed track files: path, landing time, trajectory
    lines/attempt=A/kind=K/   their typed points (K = point) and quarantined lines (K = reject)
    segments/attempt=A/       segments of every trajectory that these files belong to
    runs/run=R/               commit log: run id, landing cutoff, attempt

Nothing written is ever changed. A run recomputes only the trajectories with
newly landed files, and commits by adding its attempt to the log, which it does
last; until then readers see none of it, and a run stopped midway is simply
done again. Readers take a trajectory's segments from the newest committed run
that touched it.

A file that lands again with a later time replaces its earlier version. Parts
of one file that arrive in several batches with the same time count together.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wayfare import schemas
from wayfare.functions.parsing import track_ids_from_path
from wayfare.operators import intervals as iv
from wayfare.operators import segments as seg
from wayfare.operators.kinematics import step_kinematics
from wayfare.sources import labels, tracks

RUNS = StructType().add("run", "long").add("cutoff", "timestamp").add("attempt", "string")
FILES = (StructType().add("file_path", "string").add("landed", "long").add("user_id", "string")
         .add("traj_id", "string").add("attempt", "string"))
LINES = (StructType(list(schemas.POINTS.fields)).add("file_path", "string").add("landed", "long")
         .add("line_no", "integer").add("value", "string").add("reason", "string")
         .add("attempt", "string").add("kind", "string"))
SEGMENTS = StructType(list(schemas.SEGMENTS.fields)).add("attempt", "string")

#: What identifies one version of a file within an attempt.
VERSION = ["attempt", "file_path", "landed"]


@dataclass(frozen=True)
class TableStore:
    """Tables under one folder, with a log of the runs that committed."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def table(self, spark: SparkSession, name: str, schema: StructType) -> DataFrame:
        try:
            return spark.read.schema(schema).parquet(self.path(name))
        except AnalysisException as e:
            if e.getCondition() == "PATH_NOT_FOUND":  # nothing written yet
                return spark.createDataFrame([], schema)
            raise

    def runs(self, spark: SparkSession) -> DataFrame:
        """The commit log."""
        return self.table(spark, "runs", RUNS)

    def progress(self, spark: SparkSession) -> tuple[int | None, int | None]:
        """The last committed run and the latest cutoff in epoch microseconds."""
        return tuple(self.runs(spark).agg(F.max("run"), F.max(F.unix_micros("cutoff"))).first())

    def commit(self, spark: SparkSession, run: int, cutoff_us: int | None, attempt: str) -> None:
        row = spark.createDataFrame([(run, cutoff_us, attempt)], "run long, cutoff_us long, attempt string")
        (row.select(F.timestamp_micros("cutoff_us").alias("cutoff"), "attempt").coalesce(1)
         .write.parquet(self.path(f"runs/run={run}")))


class SegmentStore(TableStore):
    """A folder of track files, points and segments."""

    def current_files(self, spark: SparkSession, attempts: DataFrame) -> DataFrame:
        """The latest version of every track file among ``attempts`` (attempt)."""
        files = self.table(spark, "files", FILES).join(attempts.select("attempt"), "attempt", "left_semi")
        latest = files.groupBy("file_path").agg(F.max("landed").alias("landed"))
        return files.join(latest, ["file_path", "landed"], "left_semi")

    def _lines(self, spark: SparkSession, kind: str, files: DataFrame) -> DataFrame:
        lines = self.table(spark, "lines", LINES).where(F.col("kind") == kind)
        return lines.join(files.select(*VERSION), VERSION, "left_semi")

    def points_of_few(self, spark: SparkSession, files: DataFrame) -> tuple[DataFrame, int]:
        """Points of ``files`` that few attempts wrote, and about how many there are.

        Only the folders of these attempts are read, so a run does not read
        the points of all runs before it again.
        """
        attempts = [r["attempt"] for r in files.select("attempt").distinct().collect()]
        lines = self.table(spark, "lines", LINES).where((F.col("kind") == "point") & F.col("attempt").isin(attempts))
        return lines.join(files.select(*VERSION), VERSION, "left_semi").select(*tracks.POINT_COLUMNS), lines.count()

    def points(self, spark: SparkSession, files: DataFrame | None = None) -> DataFrame:
        """Points of ``files``, by default of all committed ones."""
        files = self.current_files(spark, self.runs(spark)) if files is None else files
        return self._lines(spark, "point", files).select(*tracks.POINT_COLUMNS)

    def rejects(self, spark: SparkSession) -> DataFrame:
        """Quarantined lines of all committed files."""
        return (self._lines(spark, "reject", self.current_files(spark, self.runs(spark)))
                .select(*tracks.REJECT_COLUMNS))

    def segment_versions(self, spark: SparkSession) -> DataFrame:
        """Current segments with the attempt that computed them (mode NULL when unlabelled)."""
        touched = self.table(spark, "files", FILES).join(self.runs(spark).select("run", "attempt"), "attempt")
        newest = touched.groupBy("user_id", "traj_id").agg(F.max_by("attempt", "run").alias("attempt"))
        return self.table(spark, "segments", SEGMENTS).join(newest, ["user_id", "traj_id", "attempt"], "left_semi")

    def segments(self, spark: SparkSession) -> DataFrame:
        """Labelled and unlabelled segments of all committed files as one table."""
        return self.segment_versions(spark).select(*schemas.SEGMENTS.fieldNames())


def stage_lines(store: SegmentStore, new_lines: DataFrame, attempt: str) -> None:
    """Write the files, points and quarantined lines of one batch under ``attempt``.

    A missing path is kept as ''; a missing landing time counts as the earliest.
    """
    landed = F.coalesce(F.unix_micros("file_modified"), F.lit(0)).alias("landed")
    lines = new_lines.withColumn("file_path", F.coalesce("file_path", F.lit("")))
    user, traj = track_ids_from_path(F.col("file_path"))
    (lines.select("file_path", landed).distinct().select("*", user.alias("user_id"), traj.alias("traj_id"))
     .write.parquet(store.path(f"files/attempt={attempt}")))
    (tracks.classify_track_lines(lines).where(F.col("kind").isin("point", "reject"))
     .select(*tracks.POINT_COLUMNS, "file_path", landed, "line_no",
             F.when(F.col("kind") == "reject", F.col("value")).alias("value"), "reason", "kind")
     .write.partitionBy("kind").parquet(store.path(f"lines/attempt={attempt}")))


def rebuild_segments(spark: SparkSession, store: SegmentStore, label_rows: DataFrame, attempt: str) -> None:
    """Compute the segments of all trajectories that have files in ``attempt``."""
    this = spark.createDataFrame([(attempt,)], "attempt string")
    changed = (store.table(spark, "files", FILES).where(F.col("attempt") == attempt)
               .select("user_id", "traj_id").distinct())
    files = store.current_files(spark, store.runs(spark).select("attempt").unionByName(this))
    points, n_rows = store.points_of_few(spark, files.join(changed, ["user_id", "traj_id"], "left_semi"))
    attached = iv.attach_modes(step_kinematics(points, n_rows=n_rows), labels.parse_label_intervals(label_rows))
    seg.segment_table(attached).write.parquet(store.path(f"segments/attempt={attempt}"))


def apply_batch(spark: SparkSession, store: SegmentStore, new_lines: DataFrame, label_rows: DataFrame,
                run: int, cutoff_us: int | None = None) -> bool:
    """Add one batch of landed lines to the store; False if ``run`` already committed."""
    if not store.runs(spark).where(F.col("run") == run).isEmpty():
        return False
    attempt = "a" + uuid.uuid4().hex
    stage_lines(store, new_lines, attempt)
    rebuild_segments(spark, store, label_rows, attempt)
    store.commit(spark, run, cutoff_us, attempt)
    return True


def refresh(spark: SparkSession, store: SegmentStore, lines: DataFrame, label_rows: DataFrame) -> bool:
    """Process track files that landed after the last committed cutoff.

    The cutoff moves to the latest ``file_modified`` processed, and only after
    the run's tables are written. Returns False when nothing new landed.
    """
    last, cutoff = store.progress(spark)
    landed = F.unix_micros("file_modified")
    new = lines if cutoff is None else lines.where(landed > F.lit(cutoff))
    top = new.agg(F.max(landed)).first()[0]
    if top is None:
        return False
    return apply_batch(spark, store, new.where(landed <= F.lit(top)), label_rows, (last or 0) + 1, top)
