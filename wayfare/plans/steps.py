"""Shared building blocks: points, steps and labelled steps from the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wayfare.operators import intervals as iv
from wayfare.operators.kinematics import step_kinematics
from wayfare.sources import labels, tracks


def points(lines: DataFrame) -> DataFrame:
    return tracks.parse_track_points(lines)


def steps(lines: DataFrame) -> DataFrame:
    """Steps of all points; the lines are counted first, which stored tables answer without reading them."""
    return step_kinematics(points(lines), n_rows=lines.count())


def attached(lines: DataFrame, label_rows: DataFrame) -> DataFrame:
    return iv.attach_modes(steps(lines), labels.parse_label_intervals(label_rows))


def attached_latest(lines: DataFrame, label_rows: DataFrame) -> DataFrame:
    return iv.attach_modes_latest(steps(lines), labels.parse_label_intervals(label_rows))
