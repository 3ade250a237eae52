"""The diary job: raw tracks and labels to stays and moves, with a mode for every move that allows one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.learning import scoring
from wayfare.operators import diary
from wayfare.operators.kinematics import TRAJECTORY_KEYS
from wayfare.operators.segments import segment_measures
from wayfare.operators.sequence import CHUNK_COL
from wayfare.plans import steps

STEP_COLUMNS = [*TRAJECTORY_KEYS, "seq", "timestamp", "prev_timestamp", "distance", "speed", "accel", "stop_time",
                "stopped", "mode", "run_no", CHUNK_COL]


def write_diary(spark: SparkSession, lines: DataFrame, label_rows: DataFrame, segments: DataFrame, out_dir: str) -> DataFrame:
    """Write the table ``diary`` below ``out_dir``, replacing an earlier one, and return it read back.

    A forest trained on the labelled ``segments`` predicts the mode of moves
    without a noted one. It needs all nine features, so a move with fewer than
    two measured speeds gets no prediction.
    """
    out = out_dir.rstrip("/")
    diary.number_runs(steps.attached_latest(lines, label_rows)).select(*STEP_COLUMNS).write.mode("overwrite").parquet(
        f"{out}/_staging/steps")
    numbered = spark.read.parquet(f"{out}/_staging/steps")
    diary.diary_entries(numbered).write.mode("overwrite").parquet(f"{out}/_staging/entries")
    entries = spark.read.parquet(f"{out}/_staging/entries")
    rows = diary.diary(entries)

    keys = [*TRAJECTORY_KEYS, "entry_no"]
    unnoted = entries.where(~F.col("stay") & F.col("noted_mode").isNull()).select(*TRAJECTORY_KEYS, "run_no", "entry_no")
    moves = segment_measures(numbered.drop("mode").join(unnoted, [*TRAJECTORY_KEYS, "run_no"]), keys)
    predicted = scoring.train_forest(segments).predict(moves, keys)
    rows.join(predicted, keys, "left").select(*diary.DIARY_COLUMNS, "predicted_mode").write.mode("overwrite").parquet(f"{out}/diary")
    return spark.read.parquet(f"{out}/diary")
