"""Each query against its reference SQL, run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import pytest

from support import assert_same_rows, data_dir, duckdb_rows
from tillroll import jobs
from tillroll.plans.sql import available, reference_sql

NAMES = [n for n in available() if hasattr(jobs, n)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, name, folder):
    path = data_dir(folder)
    df = getattr(jobs, name)(spark, path)
    rows = df.collect()
    cols, expected = duckdb_rows(reference_sql(name), path)
    assert df.columns == cols
    assert_same_rows(rows, expected, cols)
