"""Every job that SQL can state is checked against its DuckDB statement on the test tables."""

from __future__ import annotations

import pytest

from solstice import jobs
from solstice.plans import sql

from .compare import assert_same_rows, duckdb_rows

NAMES = sorted(sql.sql_statements())


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, medium_tables, name):
    cols, rows = duckdb_rows(sql.sql_statements()[name], medium_tables)
    df = getattr(jobs, name)(spark, medium_tables)
    assert_same_rows(df, cols, rows)
