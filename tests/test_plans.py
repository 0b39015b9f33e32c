"""Physical plans of the headline jobs: broadcast joins, no Python on the hot path, pushed filters."""

from __future__ import annotations

from solstice import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_winter_job_broadcasts_stations_and_runs_no_python(spark, small_tables):
    plan = _plan(jobs.max_value_by_year(spark, small_tables))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
    for python_node in ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "PythonUDF"):
        assert python_node not in plan


def test_winter_job_reads_only_needed_columns(spark, small_tables):
    df = jobs.station_year_totals(spark, small_tables)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<station_id:bigint,year:int,line:string>" in plan or (
        "struct<station_id:bigint,year:int,line:string>" in plan)
    assert "StringStartsWith(line,YYYY-MM-DD)" in plan


def test_line_is_parsed_once(spark, small_tables):
    plan = _plan(jobs.station_year_totals(spark, small_tables))
    filters = [line for line in plan.splitlines() if line.strip(" +-:").startswith("Filter")]
    assert filters
    # Predicates test parsed columns; the parsing itself happens once, in a projection.
    assert not any("NaN|Infinity" in line or "regexp_extract" in line for line in filters)


def test_broadcast_only_below_the_size_bound(spark):
    from solstice.operators import stations as S

    ids = spark.range(100).withColumnRenamed("id", "station_id")
    hinted = S.bounded_broadcast(ids)
    too_big = S.bounded_broadcast(ids, max_bytes=10 * S.estimated_row_bytes(ids))
    assert "broadcast" in hinted._jdf.queryExecution().logical().toString().lower()
    assert "broadcast" not in too_big._jdf.queryExecution().logical().toString().lower()


def test_top_k_limits_each_group_before_the_shuffle(spark, small_tables):
    plan = _plan(jobs.top_stations_per_year(spark, small_tables))
    assert "WindowGroupLimit" in plan


def test_gaps_shrink_to_a_number_a_day_before_the_shuffle(spark, small_tables):
    plan = _plan(jobs.station_year_gaps(spark, small_tables))
    # Plans print top-down: what stands after the last exchange runs before any shuffle.
    before_shuffles = plan[plan.rindex("Exchange hashpartitioning"):]
    assert "partial_bit_or" in before_shuffles


def test_reports_on_hours_move_the_lines_once(spark, small_tables):
    plan = _plan(jobs.panel_energy(spark, small_tables))
    moving_lines = [row for row in plan.splitlines() if "Exchange" in row and "REPARTITION" in row]
    assert len(moving_lines) == 1
    assert "Python" not in plan
