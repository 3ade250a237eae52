"""The training job from its command line, with all three models, and inputs that it refuses."""

import csv
import glob

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from wayfare.learning import features
from wayfare.plans import training
from wayfare.sources import tables


def test_command_line_writes_all_reports(spark, tmp_path, capsys):
    d, out = data_dir("sf0.001"), str(tmp_path / "out")
    segments = tables.trip_segments(spark, d)
    segments.unionByName(segments.limit(5)).write.parquet(str(tmp_path / "segments"))
    assert training.main([str(tmp_path / "segments"), out]) == 0
    counts = {r["split"]: r["rows"] for r in spark.read.parquet(f"{out}/row_counts").collect()}
    stored = spark.read.parquet(str(tmp_path / "segments"))
    assert counts == {r["split"]: r["n"] for r in features.split_counts(stored).collect()}
    path, = glob.glob(f"{out}/model_scores/*.csv")
    with open(path) as f:
        scores = list(csv.DictReader(f))
    assert sorted(r["model"] for r in scores) == ["boosted_ovr", "logistic_regression", "random_forest"]
    assert all(0 <= float(r[m]) <= 1 for r in scores for m in ("accuracy", "f1"))
    tested = spark.read.parquet(f"{out}/confusion").groupBy("model").agg(F.sum("n")).collect()
    assert len(tested) == 3 and len({r[1] for r in tested}) == 1
    assert spark.read.parquet(f"{out}/forest_feature_importance").count() == 9
    assert "random_forest: accuracy=" in capsys.readouterr().out


def test_infinite_features_are_named(spark):
    segments = tables.trip_segments(spark, data_dir("sf0.001")).where("mode = 'walk'")
    wrong = segments.withColumn("max_speed", F.lit(float("inf")))
    n = features.clean_segments(wrong).count()
    with pytest.raises(ValueError, match=f"max_speed in {n} rows"):
        features.fit_standardizer(features.clean_segments(wrong))
