"""Plan shapes: no Python evaluation anywhere, filters reach the scans, and
the points cross the network once on their way to segment statistics."""

from pyspark.sql import functions as F

from tests.conftest import data_dir
from wayfare.operators import segments as seg
from wayfare.plans import queries as q
from wayfare.plans import steps
from wayfare.sources import tables, tracks


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_and_one_points_shuffle(spark):
    d = data_dir("sf0.001")
    df = seg.labelled_segments(steps.attached(tables.track_lines(spark, d), tables.label_rows(spark, d)))
    df.collect()
    final = _plan(df).split("== Initial Plan ==")[0]
    assert "Python" not in final and "ArrowEval" not in final
    # The only exchange of whole point rows is the (user, hour) repartition;
    # every other branch that needs the points reuses it.
    lines = [x for x in final.split("\n") if "REPARTITION_BY_COL" in x]
    assert len([x for x in lines if "Reused" not in x]) == 1
    assert len([x for x in lines if "Reused" in x]) >= 1


def test_one_grouping_gives_both_segment_tables(spark):
    d = data_dir("sf0.001")
    attached = steps.attached(tables.track_lines(spark, d), tables.label_rows(spark, d))
    sketches = lambda df: df._jdf.queryExecution().optimizedPlan().toString().count("percentile_approx")
    assert sketches(seg.segment_table(attached)) == sketches(seg.labelled_segments(attached)) > 0


def test_each_track_line_is_matched_once(spark):
    lines = tables.track_lines(spark, data_dir("sf0.001"))
    kept = tracks.classify_track_lines(lines).where(F.col("kind").isin("point", "reject"))
    for df in (kept, tracks.parse_track_points(lines)):
        assert df._jdf.queryExecution().optimizedPlan().toString().count("RLIKE(_text") == 1


def test_scans_read_only_needed_columns(spark):
    plan = _plan(q.mode_vocabulary(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<file_path:string,start_time:string,end_time:string,transport_mode:string>" in plan
    plan = _plan(q.hash_split(spark, data_dir("sf0.001")))
    assert "start_time" not in plan.split("ReadSchema:")[1].split("\n")[0]
