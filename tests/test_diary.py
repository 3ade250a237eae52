"""The diary of stays and moves: against SQL, without gaps, and with modes where they can be predicted."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, duck
from tests.test_oracle import DATASETS, _dataset
from wayfare.learning.features import MODELLED_MODES
from wayfare.plans import queries as q
from wayfare.plans import queries_sql as sql


@pytest.mark.parametrize("dataset", DATASETS)
def test_diary(spark, dataset):
    path = _dataset(dataset)
    diary = q.mobility_diary(spark, path).cache()
    assert_same_rows(diary.drop("predicted_mode"), *duck(path, sql.MOBILITY_DIARY))
    order = Window.partitionBy("user_id", "traj_id").orderBy("start_time", "end_time")
    gaps = diary.withColumn("before", F.lag("end_time").over(order)).where(F.col("before") != F.col("start_time"))
    assert gaps.count() == 0

    steps = q.attach_modes_latest(spark, path).where("speed IS NOT NULL").select("user_id", "traj_id", F.col("timestamp").alias("t"))
    moves = diary.where("kind = 'move' AND noted_mode IS NULL")
    speeds = moves.join(steps, ["user_id", "traj_id"]).where("start_time < t AND t <= end_time").groupBy(
        "user_id", "traj_id", "first_seq").count().where("count >= 2")
    predicted = diary.where("predicted_mode IS NOT NULL")
    assert {r[0] for r in predicted.select("predicted_mode").distinct().collect()} <= set(MODELLED_MODES)
    keys = ["user_id", "traj_id", "first_seq"]
    assert predicted.count() == speeds.count() == predicted.join(speeds, keys, "left_semi").count() > 0
    assert predicted.join(moves, keys, "left_anti").count() == 0
