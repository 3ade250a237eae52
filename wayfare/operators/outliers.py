"""GPS jumps: steps far faster than the steps around them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfare.operators.kinematics import POINT_ORDER, TRAJECTORY_KEYS
from wayfare.operators.sequence import running_count

NEIGHBOURS = 5
ABOVE_MPS = 50.0
BLOCK_ROWS = 10_000


def speed_outliers(steps: DataFrame, neighbours: int = NEIGHBOURS, above_mps: float = ABOVE_MPS,
                   block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Steps over ``above_mps`` faster than the median of themselves and their neighbours on either side.

    Steps without a speed take no part. The others are numbered along their
    trajectory and dealt to blocks of ``block_rows``; each block borrows the
    rows just before and after it. The sliding median is then exact, while one
    huge trajectory spreads over many tasks.
    """
    measured = steps.where(F.col("speed").isNotNull() & ~F.isnan("speed")).withColumn("_one", F.lit(True))
    x = running_count(measured, TRAJECTORY_KEYS, POINT_ORDER, "_one", "_n", "user_id")
    blocks = lambda n: F.floor(n / F.lit(block_rows)).cast("bigint")
    x = x.select(*TRAJECTORY_KEYS, "seq", "timestamp", "speed", "_n", F.explode(F.sequence(
        blocks(F.col("_n") - neighbours), blocks(F.col("_n") + neighbours))).alias("_block"))
    around = Window.partitionBy(*TRAJECTORY_KEYS, "_block").orderBy("_n").rowsBetween(-neighbours, neighbours)
    x = x.withColumn("_near", F.sort_array(F.collect_list("speed").over(around))).where(F.col("_block") == blocks(F.col("_n")))
    n = F.size("_near")
    middle = (F.get("_near", F.floor((n - 1) / 2).cast("int")) + F.get("_near", F.floor(n / 2).cast("int"))) / 2
    return x.withColumn("local_median", middle).where(F.col("speed") - F.col("local_median") > above_mps).select(
        *TRAJECTORY_KEYS, "seq", "timestamp", "speed", "local_median")
