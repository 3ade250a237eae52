"""Tasks of ordered work stay small, however many rows there are."""

from pyspark.sql import functions as F

from wayfare.operators.kinematics import step_kinematics
from wayfare.operators.sequence import ROWS_PER_TASK, chunk_rows


def _points(spark):
    return spark.range(300).select(
        (F.col("id") % 3).cast("string").alias("user_id"), F.lit("trip").alias("traj_id"), F.col("id").cast("int").alias("seq"),
        F.timestamp_seconds(F.col("id") * 60).alias("timestamp"), (F.col("id") / 1000).alias("lat"), F.lit(1.0).alias("lon"),
        F.lit(0.0).alias("altitude_ft"))


def test_tasks_grow_in_number_with_the_rows(spark):
    tasks = lambda n: chunk_rows(_points(spark), "user_id", "timestamp", n_rows=n * ROWS_PER_TASK).rdd.getNumPartitions()
    assert (tasks(50), tasks(100)) == (50, 100)


def test_steps_do_not_depend_on_the_number_of_tasks(spark):
    few, many = step_kinematics(_points(spark)), step_kinematics(_points(spark), n_rows=20 * ROWS_PER_TASK)
    assert few.count() == 300 and few.exceptAll(many).count() == 0
