"""Places: long rows of cells, separate clusters, dense areas; daily modes and speed bands."""

from wayfare.operators import places


def stops_at(spark, cells):
    """One made-up stop in the middle of each (row, column, stops) cell and visit."""
    rows = [((y + 0.5) * 0.002, (x + 0.5) * 0.002) for y, x, n in cells for _ in range(n)]
    return spark.createDataFrame(rows, "lat double, lon double")


def test_long_rows_and_separate_clusters(spark):
    row = [(100, k, 1) for k in range(230)]
    other = [(-50, -300, 2), (-49, -301, 1)]
    got = places.place_visits(stops_at(spark, row + other + [(500, 500, 1)]))
    assert sorted(r["count"] for r in got.groupBy("place_id").count().collect()) == [1, 3, 230]


def test_dense_area_splits_into_peaks(spark):
    town = [(0, k, 1 + 10 * (k in (3, 12))) for k in range(16)]
    got = places.place_visits(stops_at(spark, town)).groupBy("place_id").count().collect()
    assert len(got) >= 2 and sum(r["count"] for r in got) == 36
