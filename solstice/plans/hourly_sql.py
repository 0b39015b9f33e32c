"""DuckDB statements that restate the clean hourly table, the reports on it and the audits, for tests.

They state each result in the plainest way, all pairs included, and so suit small tables only.
"""

from __future__ import annotations

from solstice.plans.hourly import MEASURES
from solstice.plans.sql import STATIONS_CTE, _date, _double, _with, readings_cte


def _measure(index: int) -> str:
    value = _double(f"f[{index + 1}]")
    return f"CASE WHEN isfinite({value}) AND {value} >= 0 THEN {value} END"


HOURS_CTE = f"""
dated AS (
  SELECT *, string_split(rtrim(line, ','), ',') AS f
  FROM reading_lines WHERE length(line) > 0 AND NOT starts_with(line, 'YYYY-MM-DD')
),
timed AS (
  SELECT *, {_date('f[1]')} AS date, TRY_CAST(regexp_extract(f[2], '^([0-9]+):', 1) AS INTEGER) AS hour FROM dated
),
hours AS (
  SELECT station_id, date, hour, {', '.join(f'{_measure(index)} AS "{name}"' for name, index in MEASURES.items())}
  FROM timed WHERE year(date) BETWEEN 1 AND 9999 AND hour BETWEEN 1 AND 24
  QUALIFY row_number() OVER (
    PARTITION BY station_id, date, hour ORDER BY ingested_at NULLS LAST, source, line_no, line) = 1
)"""

HOURLY_READINGS_SQL = _with(STATIONS_CTE, HOURS_CTE) + f"""
SELECT station_id, date, hour, date + to_hours(hour - timezone) AS utc, {', '.join(f'"{name}"' for name in MEASURES)}
FROM hours LEFT JOIN stations USING (station_id)"""

FILLED_HOURS_SQL = _with(HOURS_CTE) + """,
years AS (SELECT DISTINCT station_id, year FROM dated WHERE year BETWEEN 1 AND 9999),
grid AS (
  SELECT station_id, year, CAST(day AS DATE) AS date, CAST(hour AS INTEGER) AS hour
  FROM years, unnest(generate_series(make_date(year, 1, 1), make_date(year, 12, 31), INTERVAL 1 DAY)) AS d(day),
    range(1, 25) AS h(hour)
),
known AS (SELECT grid.*, "global" AS v FROM grid LEFT JOIN hours USING (station_id, date, hour)),
sides AS (
  SELECT *, last_value(CASE WHEN v IS NOT NULL THEN {'d': date, 'v': v} END IGNORE NULLS) OVER before AS a,
    first_value(CASE WHEN v IS NOT NULL THEN {'d': date, 'v': v} END IGNORE NULLS) OVER after AS b
  FROM known
  WINDOW before AS (PARTITION BY station_id, year, hour ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
    after AS (PARTITION BY station_id, year, hour ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT station_id, date, hour, CASE WHEN v IS NOT NULL THEN v WHEN a IS NULL THEN b.v WHEN b IS NULL THEN a.v
    ELSE a.v + (b.v - a.v) * (date - a.d) / (b.d - a.d) END AS "global", v IS NULL AS filled
FROM sides"""

TYPICAL_YEAR_SQL = _with(HOURS_CTE) + """,
lit AS (
  SELECT station_id, CAST(month(date) AS INTEGER) AS month, CAST(year(date) AS INTEGER) AS year,
    CAST(day(date) AS INTEGER) AS day, hour, "global" AS g
  FROM hours WHERE "global" IS NOT NULL AND NOT (month(date) = 2 AND day(date) = 29)
),
sums AS (SELECT station_id, month, year, day, round(sum(g), 3) AS s FROM lit GROUP BY ALL),
scores AS (
  SELECT x.station_id, x.month, y.year, round(avg(abs(
      (SELECT count(*) FILTER (WHERE o.s <= x.s) / count(*) FROM sums o WHERE o.station_id = x.station_id AND o.month = x.month)
      - (SELECT count(*) FILTER (WHERE o.s <= x.s) / count(*) FROM sums o
         WHERE o.station_id = x.station_id AND o.month = x.month AND o.year = y.year))), 9) AS score
  FROM sums x JOIN (SELECT DISTINCT station_id, month, year FROM sums) y USING (station_id, month)
  GROUP BY ALL
),
best AS (SELECT * FROM scores QUALIFY row_number() OVER (PARTITION BY station_id, month ORDER BY score, year) = 1)
SELECT station_id, month, day, hour, year AS source_year, g AS "global", score FROM lit JOIN best USING (station_id, month, year)"""

CLEARNESS_TREND_SQL = _with(HOURS_CTE) + """,
clear AS (
  SELECT station_id, CAST(year(date) AS INTEGER) AS year, month(date) AS month, sum("global") / sum(extraterrestrial) AS k
  FROM hours WHERE "global" IS NOT NULL AND extraterrestrial > 0 GROUP BY ALL
),
series AS (SELECT *, k - avg(k) OVER (PARTITION BY station_id, month) AS anomaly FROM clear)
SELECT station_id, count(*) AS months, min(year) AS first_year, max(year) AS last_year,
  regr_slope(anomaly, year + month / 12) * 10 AS trend
FROM series GROUP BY station_id HAVING min(year) < max(year)"""

PANEL_ENERGY_SQL = _with(STATIONS_CTE, HOURS_CTE) + """,
lit AS (
  SELECT station_id, CAST(year(date) AS INTEGER) AS year, "global" AS g, direct, diffuse,
    radians(zenith) AS z, radians(azimuth - 180) AS a, radians(CAST(latitude AS DOUBLE)) AS t
  FROM hours JOIN stations USING (station_id)
  WHERE zenith < 90 AND azimuth IS NOT NULL AND "global" IS NOT NULL AND direct IS NOT NULL AND diffuse IS NOT NULL
),
energy AS (
  SELECT station_id, year, g, direct * greatest(0, cos(z) * cos(t) + sin(z) * sin(t) * cos(a))
    + diffuse * (1 + cos(t)) / 2 + 0.2 * g * (1 - cos(t)) / 2 AS e FROM lit
)
SELECT station_id, year, sum(e) AS tilted_wh_m2, sum(g) AS flat_wh_m2, sum(e) / nullif(sum(g), 0) AS gain, count(*) AS hours
FROM energy GROUP BY station_id, year"""

RADIATION_CHECKS_SQL = _with(HOURS_CTE) + """,
kinds AS (
  SELECT station_id, date, hour, 'modeled' AS kind, zenith, "global" AS g, direct AS b, diffuse AS d FROM hours
  UNION ALL
  SELECT station_id, date, hour, 'measured', zenith, measured_global, measured_direct, measured_diffuse FROM hours
),
due AS (
  SELECT *, zenith < 75 AS high, round(d + b * cos(radians(zenith)), 6) AS e FROM kinds
  WHERE zenith < 93 AND g IS NOT NULL AND b IS NOT NULL AND d IS NOT NULL
),
ratios AS (
  SELECT *, CASE WHEN e > 50 THEN round(g / e, 6) END AS closure, CASE WHEN g > 50 THEN round(d / g, 6) END AS diffuse_share FROM due
),
failures AS (
  SELECT *, list_concat(
    CASE WHEN closure < if(high, 0.92, 0.85) OR closure > if(high, 1.08, 1.15) THEN ['closure'] ELSE [] END,
    CASE WHEN diffuse_share >= if(high, 1.05, 1.1) THEN ['diffuse_share'] ELSE [] END) AS failed
  FROM ratios
)
SELECT station_id, date, hour, kind, closure, diffuse_share, failed FROM failures WHERE len(failed) > 0"""

MISFILED_STATION_YEARS_SQL = _with(readings_cte()) + """,
days AS (
  SELECT station_id, year, date,
    list_sort(list_distinct(list(CASE WHEN contains(line, ',') THEN substr(line, instr(line, ',') + 1) ELSE '' END))) AS texts
  FROM readings WHERE date IS NOT NULL GROUP BY station_id, year, date
  HAVING count(*) FILTER (WHERE value > 0 AND NOT isnan(value)) > 0
),
pairs AS (
  SELECT DISTINCT a.station_id, a.year, a.date, b.station_id AS twin_station_id, b.year AS twin_year
  FROM days a JOIN days b ON a.texts = b.texts AND (a.station_id, a.year) <> (b.station_id, b.year)
),
twins AS (
  SELECT station_id, year, twin_station_id, twin_year, count(*) AS twin_days FROM pairs
  GROUP BY station_id, year, twin_station_id, twin_year
  QUALIFY row_number() OVER (PARTITION BY station_id, year ORDER BY count(*) DESC, twin_station_id, twin_year) = 1
),
shared AS (SELECT station_id, year, count(DISTINCT date) AS shared_days FROM pairs GROUP BY ALL)
SELECT station_id, year, count(*) AS days, coalesce(any_value(shared_days), 0) AS shared_days,
  any_value(twin_station_id) AS twin_station_id, any_value(twin_year) AS twin_year, coalesce(any_value(twin_days), 0) AS twin_days
FROM days LEFT JOIN twins USING (station_id, year) LEFT JOIN shared USING (station_id, year)
GROUP BY station_id, year"""

NEAREST_ELIGIBLE_STATION_SQL = _with(STATIONS_CTE) + """,
stored AS (
  SELECT DISTINCT station_id, year FROM reading_lines WHERE length(line) > 0 AND NOT starts_with(line, 'YYYY-MM-DD')
),
placed AS (
  SELECT station_id, year, radians(CAST(latitude AS DOUBLE)) AS lat, radians(CAST(longitude AS DOUBLE)) AS lon,
    station_id IN (SELECT station_id FROM eligible) AS ok
  FROM stored JOIN stations USING (station_id)
),
distances AS (
  SELECT a.station_id, a.year, b.station_id AS nearest_id, CASE WHEN b.ok THEN round(2 * 6371 * asin(least(1, sqrt(
    power(sin((b.lat - a.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * power(sin((b.lon - a.lon) / 2), 2)))), 3) END AS distance_km
  FROM placed a LEFT JOIN placed b ON b.ok AND a.year = b.year
  WHERE NOT a.ok
)
SELECT station_id, year, nearest_id, distance_km FROM distances
QUALIFY row_number() OVER (PARTITION BY station_id, year ORDER BY distance_km, nearest_id) = 1"""
