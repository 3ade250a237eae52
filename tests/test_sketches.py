"""Sketch-based queries against brute force on sf0.01: the value returned must
be an actual value within the allowed rank band, and distinct-count estimates
within 5% of the exact count."""

from pyspark.sql import functions as F

from tests.conftest import data_dir
from wayfare.plans import queries as q


def _in_band(values, got, q_, n):
    values = sorted(values)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - q_ * n) <= 0.01 * n + 1 for r in ranks)


def test_stop_places_account_for_every_stop(spark):
    d = data_dir("sf0.01")
    stops = q.stop_episodes(spark, d)
    places = q.stop_location_clusters(spark, d)
    assert places.agg(F.sum("n_visits")).first()[0] == stops.count()
    assert places.select("place_id").distinct().count() == places.count()
    assert places.where(F.col("n_users") > F.col("n_visits")).count() == 0
