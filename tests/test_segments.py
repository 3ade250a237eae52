"""Segment statistics on the sf0.01 tables: the sketch-bracketed median path
gives the same result as the exact one, and results do not depend on how the
steps are chunked or partitioned."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from wayfare.operators import intervals as iv
from wayfare.operators import segments as seg
from wayfare.operators.kinematics import step_kinematics
from wayfare.sources import labels, tables, tracks


def _rounded(df):
    return df.select(*[F.round(c, 6).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes])


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _close(a, b, keys, rel=1e-9):
    """Same keys, equal non-double columns, doubles equal within ``rel``
    (sums taken in another order may differ in their last bits)."""
    assert a.count() == b.count() and a.count() > 0
    cols = [c for c in a.columns if c not in keys]
    j = a.alias("a").join(b.alias("b"), [F.col("a." + k).eqNullSafe(F.col("b." + k)) for k in keys])
    assert j.count() == a.count()
    cond = F.lit(True)
    for c, t in a.dtypes:
        if c in keys:
            continue
        x, y = F.col("a." + c), F.col("b." + c)
        ok = x.eqNullSafe(y)
        if t == "double":
            ok = ok | (F.abs(x - y) <= F.lit(rel) * F.greatest(F.abs(x), F.abs(y)))
        cond = cond & ok
    assert j.where(~cond).count() == 0


@pytest.fixture(scope="module")
def inputs(spark):
    d = data_dir("sf0.01")
    pts = tracks.parse_track_points(tables.track_lines(spark, d)).cache()
    ivs = labels.parse_label_intervals(tables.label_rows(spark, d)).cache()
    return pts, ivs


def test_medians_equal_the_built_in_one(inputs):
    pts, ivs = inputs
    att = seg.labeled_steps(iv.attach_modes(step_kinematics(pts), ivs))
    keys = ["user_id", "traj_id", "mode"]
    got = seg.segment_measures(att, keys).select(*keys, "median_speed")
    want = att.groupBy(*keys).agg(F.median("speed").alias("median_speed"))
    _close(got, want.join(got.select(*keys), keys, "left_semi"), keys)


def test_far_off_dates_add_few_rows(spark, inputs):
    """A label that ends in 9998 is spread over its user's active hours only."""
    pts, _ = inputs
    steps = step_kinematics(pts)
    user = pts.select("user_id").first()[0]
    label = spark.createDataFrame([(user, "2000-01-01 00:00:00", "9998-01-01 00:00:00", "walk")],
                                  "user_id string, s string, e string, mode string")
    label = label.select("user_id", F.to_timestamp("s").alias("start_ts"), F.to_timestamp("e").alias("end_ts"), "mode")
    hours = steps.where(F.col("user_id") == user).select(iv.CHUNK_COL).distinct().count()
    assert iv.explode_intervals(label, steps).count() == hours
    assert iv.unmatched_intervals(pts, label).count() == 0


def test_chunking_and_partitioning_do_not_matter(spark, inputs):
    pts, ivs = inputs
    base = seg.segment_table(iv.attach_modes(step_kinematics(pts), ivs))
    shuffled = pts.repartition(5, "seq").orderBy(F.rand(3))
    other = seg.segment_table(iv.attach_modes(step_kinematics(shuffled, chunk_seconds=600), ivs,
                                              chunk_seconds=600))
    _close(base, other, ["user_id", "traj_id", "mode"])


def test_latest_match_is_one_row_per_point(inputs):
    pts, ivs = inputs
    latest = iv.attach_modes_latest(step_kinematics(pts), ivs)
    assert latest.count() == pts.count()
    assert latest.select("user_id", "traj_id", "seq").distinct().count() == pts.count()
