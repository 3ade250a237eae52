"""The incremental segment store: runs in any grouping, replays and a stopped
run all end equal to one full rebuild."""

import datetime as dt

from pyspark.sql import functions as F

from tests.conftest import data_dir
from wayfare.operators import intervals as iv
from wayfare.operators import segments as seg
from wayfare.operators.kinematics import step_kinematics
from wayfare.sources import labels, tables, tracks
from wayfare.streaming.store import FILES, SegmentStore, apply_batch, rebuild_segments, refresh, stage_lines


def _full(lines, label_rows):
    pts = tracks.parse_track_points(lines)
    return seg.segment_table(iv.attach_modes(step_kinematics(pts), labels.parse_label_intervals(label_rows)))


def _rounded(df):
    return df.select(*[F.round(c, 6).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes])


def _same(a, b):
    b = b.select(*a.columns)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_refresh_with_a_stopped_run(spark, tmp_path):
    d = data_dir("sf0.001")
    lines, label_rows = tables.track_lines(spark, d), tables.label_rows(spark, d)
    store = SegmentStore(str(tmp_path / "store"))
    cut = dt.datetime(2010, 1, 1, tzinfo=dt.timezone.utc)
    assert refresh(spark, store, lines.where(F.col("file_modified") <= F.lit(cut)), label_rows)
    last, cutoff = store.progress(spark)
    assert last == 1 and cutoff is not None and cutoff <= int(cut.timestamp()) * 1_000_000
    before = store.segments(spark).count()
    # A run that wrote its points and segments but stopped before committing.
    stage_lines(store, lines.where(F.unix_micros("file_modified") > F.lit(cutoff)), "stopped")
    rebuild_segments(spark, store, label_rows, "stopped")
    assert store.segments(spark).count() == before
    assert refresh(spark, store, lines, label_rows)
    assert not refresh(spark, store, lines, label_rows)  # nothing new landed
    assert _same(_rounded(store.segments(spark)), _rounded(_full(lines, label_rows)))
    assert store.points(spark).count() == tracks.parse_track_points(lines).count()
    assert store.rejects(spark).count() == tracks.track_line_rejects(lines).count()


def test_a_file_that_lands_again_replaces_its_points(spark, tmp_path):
    d = data_dir("sf0.001")
    lines, label_rows = tables.track_lines(spark, d), tables.label_rows(spark, d)
    store = SegmentStore(str(tmp_path / "store"))
    assert apply_batch(spark, store, lines, label_rows, run=0)
    assert not apply_batch(spark, store, lines, label_rows, run=0)  # a replayed batch
    points, old = store.points(spark).count(), store.segment_versions(spark)
    first = old.select("attempt").distinct().first()[0]
    # The same file with a later landing time, and only half of its lines.
    path = tracks.track_file_summary(lines).orderBy(F.desc("n_points")).first()["file_path"]
    again = (lines.where((F.col("file_path") == path) & (F.col("line_no") % 2 == 0))
             .withColumn("file_modified", F.lit(dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc))))
    assert apply_batch(spark, store, again, label_rows, run=1)
    gone = tracks.parse_track_points(lines.where(F.col("file_path") == path)).count()
    assert store.points(spark).count() == points - gone + tracks.parse_track_points(again).count()
    new = store.segment_versions(spark)
    one_trajectory = new.where(F.col("attempt") != first).select("user_id", "traj_id").distinct()
    assert one_trajectory.count() == 1
    rest = lines.where(F.col("file_path") != path).unionByName(again)
    assert _same(_rounded(store.segments(spark)), _rounded(_full(rest, label_rows)))


def test_a_run_reads_only_the_attempts_it_needs(spark, tmp_path):
    d = data_dir("sf0.001")
    lines = tables.track_lines(spark, d)
    store = SegmentStore(str(tmp_path / "store"))
    paths = [r[0] for r in lines.select("file_path").distinct().orderBy("file_path").limit(2).collect()]
    for attempt, path in zip(("a1", "a2"), paths):
        stage_lines(store, lines.where(F.col("file_path") == path), attempt)
    files = store.table(spark, "files", FILES).where(F.col("attempt") == "a2")
    points, n = store.points_of_few(spark, files)
    assert points.count() == n == tracks.parse_track_points(lines.where(F.col("file_path") == paths[1])).count()
