from pyspark.sql import functions as F

from wayfare.functions.geo import grid_cell, haversine_m
from wayfare.functions.hashing import key_bucket


def test_haversine_edge_cases(spark):
    df = spark.createDataFrame(
        [(0.0, 179.9999, 0.0, -179.9999), (0.0, 0.0, 0.0, 180.0), (10.0, 20.0, -10.0, -160.0),
         (None, None, 1.0, 1.0), (1.0, 2.0, 1.0, 2.0)], "a double, b double, c double, d double")
    r = df.select(haversine_m(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("m")).collect()
    assert abs(r[0]["m"] - 22.239) < 0.01
    assert abs(r[1]["m"] - 20015086.8) < 1.0
    assert abs(r[2]["m"] - 20015086.8) < 1.0
    assert r[3]["m"] is None
    assert r[4]["m"] == 0.0


def test_grid_and_bucket(spark):
    df = spark.createDataFrame([(-0.001, 0.0, "001", "7", "walk")], "lat double, lon double, u string, t string, m string")
    r = df.select(grid_cell(F.col("lat")).alias("y"), grid_cell(F.col("lon")).alias("x"),
                  key_bucket("u", "t", "m").alias("b")).first()
    assert (r["y"], r["x"], r["b"]) == (-1, 0, 46)
