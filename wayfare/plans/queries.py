"""Catalog of ready-made queries over a folder holding the input tables.

Every function takes ``(spark, data_dir)``, reads ``track_lines``,
``day_track_lines``, ``label_rows`` and/or ``trip_segments`` from ``data_dir`` and returns a lazy
DataFrame (model fits and job runs happen when called). They are thin
compositions of the operators in :mod:`wayfare.operators`,
:mod:`wayfare.sources` and :mod:`wayfare.learning`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.learning import certainty, drift, features
from wayfare.operators import digests, episodes, flows, outliers, place_flows, quality
from wayfare.operators import intervals as iv
from wayfare.operators import segments as seg
from wayfare.operators.kinematics import STEP_COLUMNS
from wayfare.plans import diary, preprocess, steps, training
from wayfare.schemas import SCORES
from wayfare.session import fresh_dir
from wayfare.sources import labels, tables, tracks

# --- raw track lines -------------------------------------------------------


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.parse_track_points(tables.track_lines(spark, data_dir))


def track_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.track_line_rejects(tables.track_lines(spark, data_dir))


def track_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.track_file_summary(tables.track_lines(spark, data_dir))


def points_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.points_preview(_points(spark, data_dir))


def late_track_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_track_files(track_file_summary(spark, data_dir))


def copied_track_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.copied_track_files(_points(spark, data_dir))


# --- label rows --------------------------------------------------------------


def _intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.parse_label_intervals(tables.label_rows(spark, data_dir))


def label_row_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.label_row_rejects(tables.label_rows(spark, data_dir))


def mode_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.mode_vocabulary(_intervals(spark, data_dir))


def overlapping_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return iv.overlapping_intervals(_intervals(spark, data_dir))


# --- steps -------------------------------------------------------------------


def _steps(spark: SparkSession, data_dir: str) -> DataFrame:
    return steps.steps(tables.track_lines(spark, data_dir))


def _attached(spark: SparkSession, data_dir: str) -> DataFrame:
    return steps.attached(tables.track_lines(spark, data_dir), tables.label_rows(spark, data_dir))


def _latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return steps.attached_latest(tables.track_lines(spark, data_dir), tables.label_rows(spark, data_dir))


def step_kinematics(spark: SparkSession, data_dir: str) -> DataFrame:
    return _steps(spark, data_dir).select(*STEP_COLUMNS)


def stop_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return episodes.stop_episodes(_steps(spark, data_dir))


def signal_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return episodes.signal_gaps(_steps(spark, data_dir))


def repeated_timestamp_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return episodes.repeated_timestamp_points(_steps(spark, data_dir))


def speed_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return outliers.speed_outliers(_steps(spark, data_dir))


def stop_location_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    from wayfare.operators.places import stop_location_clusters as clusters
    return clusters(episodes.stop_episodes(_steps(spark, data_dir)))


def place_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stop episode with the recurring place it belongs to."""
    from wayfare.operators.places import place_visits as visits
    return visits(episodes.stop_episodes(_steps(spark, data_dir))).select(
        "user_id", "traj_id", "first_seq", "place_id", "start_time", "end_time", "duration_seconds", "lat", "lon")


def place_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often users of whole-day loggers go from one recurring place straight to another."""
    return place_flows.place_transitions(episodes.stop_episodes(steps.steps(tables.day_track_lines(spark, data_dir))))


# --- labelled steps ----------------------------------------------------------

ATTACHED = ["user_id", "traj_id", "seq", "timestamp", "distance", "speed", "accel", "stop_time", "mode"]


def attach_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _attached(spark, data_dir).select(*ATTACHED)


def attach_modes_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _latest(spark, data_dir).select(*ATTACHED)


def altitude_variation_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return seg.altitude_variation(_attached(spark, data_dir))


def label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return iv.label_coverage(_points(spark, data_dir), _intervals(spark, data_dir))


def unmatched_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return iv.unmatched_intervals(_points(spark, data_dir), _intervals(spark, data_dir))


def contiguous_mode_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    return seg.contiguous_mode_legs(_latest(spark, data_dir))


def leg_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return seg.leg_segments(_latest(spark, data_dir))


def mode_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return seg.mode_transition_counts(contiguous_mode_legs(spark, data_dir))


def origin_destination_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return flows.origin_destination_flows(_latest(spark, data_dir))


def segment_tables_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the preprocessing job into a fresh work folder and reads its tables."""
    out = preprocess.run(spark, tables.track_lines(spark, data_dir), tables.label_rows(spark, data_dir),
                         fresh_dir(spark, "segment-tables"))
    return preprocess.segment_table_of(spark, out)


# --- stored segments -----------------------------------------------------------


def _segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.trip_segments(spark, data_dir)


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.clean_segments(_segments(spark, data_dir))


def mode_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.mode_counts_index(_clean(spark, data_dir))


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = _clean(spark, data_dir)
    prep = features.fit_preparation(clean)
    return prep.transform(features.distinct_segments(clean))


def hash_split(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = features.distinct_segments(_clean(spark, data_dir))
    return features.hash_split(clean).select(*features.SEGMENT_KEYS, "bucket", "split")


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.split_counts(_segments(spark, data_dir))


def prepare_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    examples, _ = features.prepare_examples(_segments(spark, data_dir))
    return examples.select(*features.SEGMENT_KEYS, "split", "label", *[f"z_{f}" for f in features.FEATURES])


def mode_feature_means(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = _clean(spark, data_dir)
    return clean.groupBy("mode").agg(F.count(F.lit(1)).alias("n"),
                                     *[F.avg(f).cast("double").alias(f"mean_{f}") for f in features.FEATURES])


def duplicate_segment_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_segment_rows(_segments(spark, data_dir))


def segments_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.segments_preview(_segments(spark, data_dir))


def segment_invariant_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.segment_invariant_violations(_segments(spark, data_dir))


def _predictions(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    result = training.compare_models(_segments(spark, data_dir), names=[name])
    return result.predictions[name]


def logistic_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _predictions(spark, data_dir, "logistic_regression")


def forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _predictions(spark, data_dir, "random_forest")


def boosted_ovr_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _predictions(spark, data_dir, "boosted_ovr")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of the three models; one table per model is written."""
    out = training.run_job(spark, tables.trip_segments(spark, data_dir), fresh_dir(spark, "comparison"))
    return out.confusion


def mode_classifier_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole training job, as run from its command line, over the stored segments."""
    out = training.run_job(spark, tables.trip_segments(spark, data_dir), fresh_dir(spark, "comparison"))
    return out.scores


def holdout_users_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    segments = _segments(spark, data_dir)
    result = training.compare_models(segments, protocol="users")
    training.count_split(segments, result.examples, "users").write.parquet(f"{fresh_dir(spark, 'split-counts')}/row_counts")
    return result.scores()


def reference_protocol_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    out = training.run_job(spark, tables.trip_segments(spark, data_dir), fresh_dir(spark, "comparison"),
                           protocol="random_rows")
    return out.scores


def score_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap intervals for the scores of the three models."""
    return certainty.score_intervals(training.compare_models(_segments(spark, data_dir)).predictions)


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of the three models relies on, measured on the test rows."""
    result = training.compare_models(_segments(spark, data_dir))
    return certainty.permutation_importance(result.fitted, result.examples.where(F.col("split") == "test"), result.preparation.index)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the features of segments from the raw lines lie from those of the stored ones."""
    fresh = features.clean_segments(seg.labelled_segments(_attached(spark, data_dir)))
    return drift.feature_drift(_clean(spark, data_dir), fresh)


def mobility_diary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays and moves of every trajectory, written as a table and read back."""
    return diary.write_diary(spark, tables.track_lines(spark, data_dir), tables.label_rows(spark, data_dir),
                             _segments(spark, data_dir), fresh_dir(spark, "diary"))
