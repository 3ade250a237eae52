"""Every query that SQL can state is compared with its DuckDB statement."""

import os

import pytest

from tests.compare import assert_same_rows, duck
from tests.conftest import data_dir
from wayfare.plans import queries as q
from wayfare.plans import queries_sql as sql

CASES = sorted(sql.ORACLE)
DATASETS = ["sf0.01", "odd"]


def _dataset(name):
    path = data_dir(name)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(os.environ["TEST_DATA_DIR"].rstrip("/")), name)
    if not os.path.isdir(path):
        pytest.skip(f"no {name} tables")
    return path


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", CASES)
def test_query_matches_sql(spark, name, dataset):
    path = _dataset(dataset)
    cols, rows = duck(path, sql.ORACLE[name])
    sdf = getattr(q, name)(spark, path)
    assert_same_rows(sdf, cols, rows)
