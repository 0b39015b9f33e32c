"""Approximate and archive-derived jobs checked against brute force."""

from __future__ import annotations

import bisect

from solstice import jobs
from solstice.plans import sql

from .compare import duckdb_rows



def test_quantiles_are_within_one_percent_of_the_exact_rank(spark, medium_tables):
    _, rows = duckdb_rows(sql.KEPT_WINTER_VALUES_SQL, medium_tables)
    values = {}
    for station, _year, value in rows:
        values.setdefault(station, []).append(value)
    got = {r["station_id"]: r for r in jobs.winter_value_quantiles(spark, medium_tables).collect()}
    assert set(got) == set(values)
    for station, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[station]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = q * n
            lo = bisect.bisect_left(vals, got[station][col])
            hi = bisect.bisect_right(vals, got[station][col])
            # Some position holding the returned value lies within 1% of n of the exact rank.
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (station, col)
