"""Every job entry point runs over the smallest tables and returns its columns."""

from __future__ import annotations

import inspect

import pytest

from solstice import jobs

NAMES = sorted(
    n for n, f in inspect.getmembers(jobs, inspect.isfunction)
    if not n.startswith("_") and f.__module__ == jobs.__name__
)


@pytest.mark.parametrize("name", [n for n in NAMES if n != "ingest_archives"])
def test_job_runs(spark, small_tables, name):
    df = getattr(jobs, name)(spark, small_tables)
    assert len(df.columns) >= 1
    assert df.count() >= 0


def test_fail_whole_ingest_fails_on_the_truncated_bundle(spark, small_tables):
    with pytest.raises(Exception, match="corrupt archive"):
        jobs.ingest_archives(spark, small_tables)
