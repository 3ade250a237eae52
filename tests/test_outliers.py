"""The sliding median with tiny blocks equals one over whole trajectories."""

from tests.conftest import data_dir
from wayfare.operators.outliers import speed_outliers
from wayfare.plans import steps
from wayfare.sources import tables


def test_block_size_does_not_matter(spark):
    found = steps.steps(tables.track_lines(spark, data_dir("sf0.001"))).cache()
    whole = sorted(map(tuple, speed_outliers(found, above_mps=0.5).collect()))
    assert len(whole) > 50
    assert sorted(map(tuple, speed_outliers(found, above_mps=0.5, block_rows=3).collect())) == whole
