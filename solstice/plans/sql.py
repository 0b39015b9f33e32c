"""DuckDB statements that restate what the jobs return, used to test them.

Each constant is a complete query over the input tables registered as views
under their own names (``reading_lines``, ``station_csv``, ``archives``,
``landed_files``).  The statements share common table expressions that restate
the parsing rules in SQL: Java-style numbers (validated by the same literal
grammar, then cast), lenient dates by calendar arithmetic, trailing empty
fields dropped before splitting.  DuckDB cannot read hexadecimal floats, so
those stay covered by unit tests only.
"""

from __future__ import annotations

from solstice.functions.parsing import JAVA_FLOAT_LITERAL, JAVA_INTEGER_LITERAL
from solstice.operators.stations import LOWER_48

_STATES = ", ".join(f"'{s}'" for s in LOWER_48)
# RE2 has no look-ahead: the day must be followed by a non-digit or the end.
_DATE_RE = r"^[ \t]*(\d+)-[ \t]*(-?\d+)-[ \t]*(-?\d+)(\D|$)"
_FLOAT = JAVA_FLOAT_LITERAL.replace("(?:", "(")
_INT = JAVA_INTEGER_LITERAL


def _trim(x: str) -> str:
    return rf"regexp_replace({x}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def _double(x: str) -> str:
    t = _trim(x)
    return f"(CASE WHEN regexp_matches({t}, '{_FLOAT}') THEN TRY_CAST(regexp_replace({t}, '[fFdD]$', '') AS DOUBLE) END)"


def _is_double(x: str) -> str:
    return f"regexp_matches({_trim(x)}, '{_FLOAT}')"


def _typed(x: str, kind: str, pattern: str) -> str:
    t = _trim(x)
    if pattern == _FLOAT:
        t2 = f"regexp_replace({t}, '[fFdD]$', '')"
    else:
        t2 = t
    return f"(CASE WHEN regexp_matches({t}, '{pattern}') THEN TRY_CAST({t2} AS {kind}) END)"


def _date(x: str) -> str:
    y, m, d = (f"regexp_extract({x}, '{_DATE_RE}', {i})" for i in (1, 2, 3))
    return (
        f"(CASE WHEN {y} <> '' THEN CAST(make_date(CAST({y} AS INT), 1, 1) "
        f"+ to_months(CAST({m} AS INT) - 1) + to_days(CAST({d} AS INT) - 1) AS DATE) END)"
    )


STATIONS_CTE = f"""
st_lines AS (
  SELECT line_no, line, string_split(line, ',') AS p
  FROM station_csv
  WHERE length(line) > 0 AND NOT starts_with(line, 'USAF')
),
st_typed AS (
  SELECT line_no, line, len(p) AS n_fields,
    {_typed('p[1]', 'BIGINT', _INT)} AS station_id,
    {_typed('p[2]', 'SMALLINT', _INT)} AS classification,
    p[3] = '1' AS solar,
    p[4] AS name,
    p[5] AS state,
    {_typed('p[6]', 'FLOAT', _FLOAT)} AS latitude,
    {_typed('p[7]', 'FLOAT', _FLOAT)} AS longitude,
    {_typed('p[8]', 'INTEGER', _INT)} AS elevation,
    {_typed('p[9]', 'INTEGER', _INT)} AS timezone,
    {_typed('p[10]', 'FLOAT', _FLOAT)} AS ish_latitude,
    {_typed('p[11]', 'FLOAT', _FLOAT)} AS ish_longitude,
    {_typed('p[12]', 'INTEGER', _INT)} AS ish_elevation
  FROM st_lines
),
st_valid AS (
  SELECT * FROM st_typed
  WHERE n_fields >= 12 AND station_id IS NOT NULL AND classification IS NOT NULL
    AND latitude IS NOT NULL AND longitude IS NOT NULL AND elevation IS NOT NULL
    AND timezone IS NOT NULL AND ish_latitude IS NOT NULL AND ish_longitude IS NOT NULL
    AND ish_elevation IS NOT NULL
),
stations AS (
  SELECT station_id, classification, solar, name, state, latitude, longitude, elevation, timezone,
         ish_latitude, ish_longitude, ish_elevation
  FROM st_valid
  QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY line_no DESC) = 1
),
eligible AS (
  SELECT * FROM stations WHERE classification <= 2 AND state IN ({_STATES})
)"""

STATION_COLUMNS = (
    "station_id, classification, solar, name, state, latitude, longitude, elevation, timezone, "
    "ish_latitude, ish_longitude, ish_elevation"
)


def readings_cte(column: int = 6) -> str:
    """Data lines with ``f`` (fields), ``value``, ``data_error``, ``date`` and ``month``."""
    raw = f"f[{column + 1}]"
    return f"""
data_lines AS (
  SELECT station_id, year, source, line_no, line, string_split(rtrim(line, ','), ',') AS f
  FROM reading_lines
  WHERE length(line) > 0 AND NOT starts_with(line, 'YYYY-MM-DD')
),
readings AS (
  SELECT *,
    {_double(raw)} AS value,
    ({raw} IS NOT NULL AND NOT {_is_double(raw)}) AS data_error,
    {_date('f[1]')} AS date
  FROM data_lines
),
typed AS (
  SELECT *, CAST(month(date) AS INTEGER) AS month, date IS NULL AS date_error FROM readings
)"""


def _kept(months: str | None, eligible_only: bool = True, table: str = "eligible") -> str:
    cond = "value > 0 AND NOT isnan(value)"
    if months is not None:
        cond += f" AND month IN ({months})"
    else:
        cond += " AND month IS NOT NULL"
    if eligible_only:
        cond += f" AND station_id IN (SELECT station_id FROM {table})"
    return f"kept AS (SELECT * FROM typed WHERE {cond})"


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes)


WINTER = "12, 1, 2"
SUMMER = "6, 7, 8"


def _totals_sql(column: int = 6, months: str | None = WINTER, table: str = "eligible", by_source: bool = False) -> str:
    keys = "year, station_id" + (", source" if by_source else "")
    return _with(STATIONS_CTE, readings_cte(column), _kept(months, True, table)) + f"""
, totals AS (SELECT {keys}, sum(value) AS total, count(value) AS n FROM kept GROUP BY {keys})"""


def _max_by_year(column: int = 6, months: str = WINTER, table: str = "eligible") -> str:
    return _totals_sql(column, months, table) + f"""
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY total DESC, station_id ASC) AS rk FROM totals
)
SELECT r.year, s.station_id, s.classification, s.solar, s.name, s.state, s.latitude, s.longitude,
       s.elevation, s.timezone, s.ish_latitude, s.ish_longitude, s.ish_elevation, r.total
FROM ranked r JOIN stations s USING (station_id)
WHERE rk = 1"""


KEPT_WINTER_VALUES_SQL = _with(STATIONS_CTE, readings_cte(), _kept(WINTER)) + """
SELECT station_id, year, value FROM kept"""

READ_STATIONS_SQL = _with(STATIONS_CTE) + f"\nSELECT {STATION_COLUMNS} FROM stations"

ELIGIBLE_STATIONS_SQL = _with(STATIONS_CTE) + f"\nSELECT {STATION_COLUMNS} FROM eligible"

STATION_CSV_REJECTS_SQL = _with(STATIONS_CTE) + """
SELECT line_no, line FROM st_typed
WHERE line_no NOT IN (SELECT line_no FROM st_valid)"""

STATION_TEXT_SQL = _with(STATIONS_CTE) + """
SELECT station_id, concat_ws(',', station_id, classification, CASE WHEN solar THEN 'true' ELSE 'false' END,
  name, state, CAST(latitude AS VARCHAR), CAST(longitude AS VARCHAR), elevation, timezone,
  CAST(ish_latitude AS VARCHAR), CAST(ish_longitude AS VARCHAR), ish_elevation) AS text
FROM stations"""

_REVISED = ["classification", "solar", "name", "state", "latitude", "longitude", "elevation", "timezone",
            "ish_latitude", "ish_longitude", "ish_elevation"]

STATION_REVISIONS_SQL = _with(STATIONS_CTE) + """
SELECT station_id, count(*) AS n_lines, max(line_no) AS winning_line_no,
  list_filter([""" + ", ".join(
    f"CASE WHEN count(DISTINCT {c}) > 1 THEN '{c}' END" for c in _REVISED
) + """], lambda x: x IS NOT NULL) AS changed
FROM st_valid GROUP BY station_id HAVING count(*) >= 2"""

STATIONS_BY_STATE_CLASS_SQL = _with(STATIONS_CTE) + f"""
SELECT state, classification, count(*) AS stations,
  count(*) FILTER (WHERE classification <= 2 AND state IN ({_STATES})) AS eligible
FROM stations GROUP BY state, classification"""

MAX_VALUE_BY_YEAR_SQL = _max_by_year()
MAX_VALUE_BY_YEAR_DIRECT_SQL = _max_by_year(column=9)
MAX_VALUE_BY_YEAR_DIFFUSE_SQL = _max_by_year(column=12)
MAX_VALUE_BY_YEAR_SUMMER_SQL = _max_by_year(months=SUMMER)
MAX_VALUE_BY_YEAR_ALL_STATIONS_SQL = _max_by_year(table="stations")

STATION_YEAR_TOTALS_SQL = _totals_sql() + "\nSELECT year, station_id, total, n FROM totals"
FILE_TOTALS_SQL = _totals_sql(by_source=True) + "\nSELECT year, station_id, source, total, n FROM totals"
ANNUAL_TOTALS_SQL = _totals_sql(months=None) + "\nSELECT year, station_id, total, n FROM totals"

TOP_STATIONS_PER_YEAR_SQL = _totals_sql() + """
SELECT year, CAST(rk AS INTEGER) AS rank, station_id, total FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY total DESC, station_id ASC) AS rk FROM totals
) WHERE rk <= 10"""

WINNER_MARGIN_SQL = _totals_sql() + """
, ranked AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY total DESC, station_id ASC) AS rk FROM totals)
SELECT year,
  max(station_id) FILTER (WHERE rk = 1) AS winner, max(total) FILTER (WHERE rk = 1) AS winner_total,
  max(station_id) FILTER (WHERE rk = 2) AS runner_up, max(total) FILTER (WHERE rk = 2) AS runner_up_total,
  max(total) FILTER (WHERE rk = 1) - max(total) FILTER (WHERE rk = 2) AS margin
FROM ranked WHERE rk <= 2 GROUP BY year"""

WINNER_COUNTS_SQL = _totals_sql() + """
, ranked AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY total DESC, station_id ASC) AS rk FROM totals)
SELECT station_id, count(*) AS years_won, min(year) AS first_year, max(year) AS last_year
FROM ranked WHERE rk = 1 GROUP BY station_id"""

STATE_YEAR_WINTER_TOTALS_SQL = _totals_sql() + """
SELECT s.state, t.year, sum(t.total) AS total, count(DISTINCT t.station_id) AS stations
FROM totals t JOIN stations s USING (station_id) GROUP BY s.state, t.year"""

WINTER_TOTAL_BOUNDS_SQL = _with(STATIONS_CTE, readings_cte(), _kept(WINTER)) + f"""
, unc AS (SELECT *, {_double('f[8]')} AS u FROM kept),
totals AS (
  SELECT year, station_id, sum(value) AS total,
    sum(value * (1 - CASE WHEN u IS NOT NULL AND NOT isnan(u) THEN u / 100 ELSE 0 END)) AS low,
    sum(value * (1 + CASE WHEN u IS NOT NULL AND NOT isnan(u) THEN u / 100 ELSE 0 END)) AS high,
    count(*) FILTER (WHERE u IS NULL OR isnan(u)) AS unbounded
  FROM unc GROUP BY year, station_id
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY total DESC, station_id) AS rk FROM totals),
g AS (
  SELECT year,
    max(station_id) FILTER (WHERE rk = 1) AS winner, max(total) FILTER (WHERE rk = 1) AS winner_total,
    max(low) FILTER (WHERE rk = 1) AS winner_low, max(unbounded) FILTER (WHERE rk = 1) AS winner_unbounded,
    max(station_id) FILTER (WHERE rk = 2) AS runner_up, max(total) FILTER (WHERE rk = 2) AS runner_up_total,
    max(high) FILTER (WHERE rk = 2) AS runner_up_high
  FROM ranked WHERE rk <= 2 GROUP BY year
)
SELECT *, runner_up IS NULL OR winner_low > runner_up_high AS clear FROM g"""

HOURLY_WINTER_PROFILE_SQL = _with(STATIONS_CTE, readings_cte(), _kept(WINTER)) + r"""
, hourly AS (
  SELECT *, TRY_CAST(regexp_extract(f[2], '^[\x00-\x20]*([+-]?\d+)[\x00-\x20]*:', 1) AS INTEGER) AS hour FROM kept
)
SELECT station_id, hour, avg(value) AS mean, count(value) AS n FROM hourly WHERE hour IS NOT NULL
GROUP BY station_id, hour"""

READING_VALUES_SQL = _with(readings_cte()) + """
SELECT station_id, year, source, line_no, value, data_error, month, date_error FROM typed"""

QUALITY_COUNTERS_SQL = _with(STATIONS_CTE, readings_cte()) + """
SELECT
  (SELECT count(DISTINCT source) FROM reading_lines WHERE station_id NOT IN (SELECT station_id FROM eligible))
    AS station_ignored,
  (SELECT count(*) FROM typed WHERE data_error AND station_id IN (SELECT station_id FROM eligible))
    AS data_parse_error,
  (SELECT count(*) FROM typed WHERE value > 0 AND NOT isnan(value) AND date IS NULL
     AND station_id IN (SELECT station_id FROM eligible)) AS date_parse_error"""

PARSE_ERROR_LINES_SQL = _with(STATIONS_CTE, readings_cte()) + """
SELECT station_id, year, source, line_no, f[7] AS field FROM typed
WHERE data_error AND station_id IN (SELECT station_id FROM eligible)"""

DATE_ERROR_LINES_SQL = _with(STATIONS_CTE, readings_cte()) + """
SELECT station_id, year, source, line_no, f[1] AS date FROM typed
WHERE value > 0 AND NOT isnan(value) AND date IS NULL AND station_id IN (SELECT station_id FROM eligible)"""

IGNORED_FILES_SQL = _with(STATIONS_CTE) + f"""
, files AS (SELECT source, min(station_id) AS station_id, min(year) AS year FROM reading_lines GROUP BY source)
SELECT f.source, f.station_id, f.year,
  CASE WHEN s.station_id IS NULL THEN 'unknown' WHEN s.classification > 2 THEN 'class' ELSE 'state' END AS reason
FROM files f LEFT JOIN stations s USING (station_id)
WHERE s.station_id IS NULL OR s.classification > 2 OR s.state NOT IN ({_STATES})"""

UNKNOWN_STATION_IDS_SQL = _with(STATIONS_CTE) + """
SELECT station_id, count(DISTINCT source) AS files, count(*) AS lines, list_sort(list(DISTINCT year)) AS years
FROM reading_lines WHERE station_id NOT IN (SELECT station_id FROM stations) GROUP BY station_id"""

STATION_YEAR_COVERAGE_SQL = _with(readings_cte()) + """
, per_file AS (
  SELECT source, count(*) AS data_lines, count(*) FILTER (WHERE f[7] IS NULL) AS short,
    count(*) FILTER (WHERE data_error) AS data_errors, count(*) FILTER (WHERE date_error) AS date_errors,
    list_sort(list(DISTINCT month) FILTER (WHERE month IS NOT NULL)) AS months
  FROM typed GROUP BY source
),
all_lines AS (SELECT source, min(station_id) AS station_id, min(year) AS year, count(*) AS lines
              FROM reading_lines GROUP BY source)
SELECT a.source, a.station_id, a.year, a.lines, coalesce(p.data_lines, 0) AS data_lines,
  coalesce(p.short, 0) AS short, coalesce(p.data_errors, 0) AS data_errors,
  coalesce(p.date_errors, 0) AS date_errors, coalesce(p.months, []) AS months
FROM all_lines a LEFT JOIN per_file p USING (source)"""

MONTHLY_STATION_TOTALS_SQL = _with(readings_cte(), _kept(None, eligible_only=False)) + """
SELECT station_id, year, month, sum(value) AS total, count(value) AS n FROM kept GROUP BY station_id, year, month"""

DAILY_TOTALS_SQL = _with(readings_cte(), _kept(None, eligible_only=False)) + """
SELECT station_id, date, sum(value) AS wh_m2, count(value) AS hours FROM kept GROUP BY station_id, date"""

CLEARNESS_BY_MONTH_SQL = _with(readings_cte()) + f"""
, usable AS (
  SELECT station_id, year, month, {_double('f[5]')} AS etr, {_double('f[7]')} AS glo FROM typed
)
SELECT station_id, year, month, sum(glo) / sum(etr) AS clearness, count(*) AS hours FROM usable
WHERE etr > 0 AND glo >= 0 AND isfinite(etr) AND isfinite(glo) AND month IS NOT NULL
GROUP BY station_id, year, month"""

CLOUD_COVER_BY_MONTH_SQL = _with(readings_cte()) + f"""
, usable AS (SELECT station_id, year, month, {_typed('f[22]', 'INTEGER', _INT)} AS tenths FROM typed)
SELECT station_id, year, month, avg(tenths) AS mean_tenths, count(*) AS hours FROM usable
WHERE tenths BETWEEN 0 AND 10 AND month IS NOT NULL GROUP BY station_id, year, month"""

MEASURED_VS_MODELED_SQL = _with(readings_cte()) + f"""
, pairs AS (SELECT station_id, year, {_double('f[7]')} AS m, {_double('f[16]')} AS s FROM typed)
SELECT station_id, year, count(*) AS n, avg(s - m) AS mean_diff, avg(abs(s - m)) AS mean_abs_diff FROM pairs
WHERE isfinite(m) AND isfinite(s) AND s <> -9900 GROUP BY station_id, year"""

STATION_DAYLIGHT_HOURS_SQL = _with(readings_cte()) + rf"""
, z AS (SELECT station_id, year, month, date, {_double('f[3]')} AS zenith,
    TRY_CAST(regexp_extract(f[2], '^[\x00-\x20]*([+-]?\d+)[\x00-\x20]*:', 1) AS INTEGER) AS hour
  FROM typed WHERE month IS NOT NULL),
hours AS (SELECT station_id, year, month, date, hour, bool_or(coalesce(isfinite(zenith) AND zenith < 90, false)) AS daylight
  FROM z WHERE hour BETWEEN 0 AND 24 GROUP BY ALL)
SELECT station_id, year, month, count(*) AS hours, count(*) FILTER (WHERE daylight) AS daylight_hours,
  count(*) FILTER (WHERE daylight) / count(*) AS daylight_share
FROM hours GROUP BY station_id, year, month"""

GLO_SOURCE_MIX_SQL = _with(readings_cte()) + f"""
, flags AS (SELECT station_id, year, {_typed('f[9]', 'INTEGER', _INT)} AS flag FROM typed),
counts AS (SELECT station_id, year, flag, count(*) AS n FROM flags GROUP BY ALL)
SELECT station_id, year, flag, n, n / sum(n) OVER (PARTITION BY station_id, year) AS share FROM counts"""

SOLAR_NOON_OFFSET_SQL = _with(readings_cte(), _kept(None, eligible_only=False)) + r"""
, hourly AS (
  SELECT station_id, value,
    TRY_CAST(regexp_extract(f[2], '^[\x00-\x20]*([+-]?\d+)[\x00-\x20]*:', 1) AS INTEGER) AS hour
  FROM kept
),
means AS (SELECT station_id, hour, avg(value) AS mean, count(value) AS n FROM hourly WHERE hour IS NOT NULL
          GROUP BY station_id, hour)
SELECT station_id, hour AS peak_hour, mean AS peak_mean, n, hour - 12 AS offset_hours FROM means
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY mean DESC, hour ASC) = 1"""

STATION_YEAR_GAPS_SQL = _with(readings_cte()) + r"""
, stamped AS (
  SELECT station_id, year,
    CAST(date - DATE '1970-01-01' AS BIGINT) * 24
      + TRY_CAST(regexp_extract(f[2], '^[\x00-\x20]*([+-]?\d+)[\x00-\x20]*:', 1) AS INTEGER) AS ts,
    coalesce(value >= 0 AND NOT isnan(value) AND NOT isinf(value), false) AS ok,
    TRY_CAST(regexp_extract(f[2], '^[\x00-\x20]*([+-]?\d+)[\x00-\x20]*:', 1) AS INTEGER) AS hour
  FROM typed
  WHERE date IS NOT NULL AND year(date) = year
),
spans AS (
  SELECT station_id, year, CAST(make_date(year, 1, 1) - DATE '1970-01-01' AS BIGINT) * 24 + 1 AS first,
    CAST(make_date(year + 1, 1, 1) - DATE '1970-01-01' AS BIGINT) * 24 AS last
  FROM (SELECT DISTINCT station_id, year FROM stamped WHERE hour BETWEEN 0 AND 24
    AND ts > CAST(make_date(year, 1, 1) - DATE '1970-01-01' AS BIGINT) * 24)
),
hours AS (
  SELECT DISTINCT s.station_id, s.year, ts FROM stamped s JOIN spans p ON s.station_id = p.station_id AND s.year = p.year
  WHERE ok AND hour BETWEEN 0 AND 24 AND ts >= first
),
edges AS (
  SELECT station_id, year, ts FROM hours
  UNION ALL SELECT station_id, year, first - 1 FROM spans
  UNION ALL SELECT station_id, year, last + 1 FROM spans
),
gaps AS (
  SELECT station_id, year, ts - lag(ts) OVER (PARTITION BY station_id, year ORDER BY ts) - 1 AS gap FROM edges
)
SELECT b.station_id, b.year, any_value(last - first + 1) AS span_hours, count(*) - 2 AS present_hours,
  any_value(last - first + 1) - count(*) + 2 AS missing_hours, max(gap) AS longest_gap
FROM spans b JOIN gaps g ON b.station_id = g.station_id AND b.year = g.year
GROUP BY b.station_id, b.year"""

EXPORT_BY_YEAR_SQL = """
SELECT year, CAST(station_id AS VARCHAR) || ',' || line AS record FROM reading_lines
WHERE length(line) > 0 AND NOT starts_with(line, 'YYYY-MM-DD')"""

COMPACT_STORE_SQL = "SELECT station_id, year, source, line_no, line, ingested_at FROM reading_lines"

DEDUPE_STORE_SQL = """
WITH files AS (
  SELECT station_id, year, source, min(ingested_at) AS first_at FROM reading_lines GROUP BY ALL
),
chosen AS (
  SELECT * FROM files
  QUALIFY row_number() OVER (PARTITION BY station_id, year ORDER BY first_at ASC NULLS LAST, source) = 1
)
SELECT DISTINCT ON (r.station_id, r.year, r.line_no) r.station_id, r.year, r.source, r.line_no, r.line,
       r.ingested_at
FROM reading_lines r JOIN chosen c USING (station_id, year, source)
ORDER BY r.station_id, r.year, r.line_no, r.ingested_at ASC NULLS LAST, r.line"""

REBUILD_STATION_FILES_SQL = """
WITH uniq AS (
  SELECT DISTINCT ON (source, line_no) source, line_no, line FROM reading_lines
  ORDER BY source, line_no, ingested_at ASC NULLS LAST, line
),
keys AS (SELECT source, min(station_id) AS station_id, min(year) AS year FROM reading_lines GROUP BY source)
SELECT u.source, k.station_id, k.year,
  string_agg(u.line || chr(10), '' ORDER BY u.line_no) AS text, count(*) AS lines
FROM uniq u JOIN keys k USING (source) GROUP BY u.source, k.station_id, k.year"""

DUPLICATE_STATION_YEARS_SQL = """
SELECT station_id, year, count(DISTINCT source) AS n_sources, list_sort(list(DISTINCT source)) AS sources
FROM reading_lines GROUP BY station_id, year HAVING count(DISTINCT source) >= 2"""

STORE_YEAR_COUNTS_SQL = """
SELECT year, count(DISTINCT source) AS files, count(DISTINCT station_id) AS stations, count(*) AS lines,
  count(*) FILTER (WHERE length(line) > 0 AND NOT starts_with(line, 'YYYY-MM-DD')) AS data_lines
FROM reading_lines GROUP BY year"""

LATE_FILES_SQL = """
WITH files AS (
  SELECT source, min(station_id) AS station_id, min(year) AS year, max(ingested_at) AS ingested_at,
         count(*) AS lines FROM reading_lines GROUP BY source
)
SELECT * FROM files
WHERE ingested_at IS NULL
   OR ingested_at > (SELECT min(ingested_at) FROM reading_lines) + INTERVAL 180 DAY"""

APPROX_STATIONS_PER_YEAR_SQL = """
SELECT year, CAST(count(DISTINCT station_id) AS DOUBLE) AS stations FROM reading_lines
WHERE length(line) > 0 AND NOT starts_with(line, 'YYYY-MM-DD') GROUP BY year"""

SCAN_ARCHIVES_SQL = """
SELECT path, regexp_extract(path, '[^/]*$') AS name, length FROM archives WHERE ends_with(path, '.tar.gz')"""

ARCHIVE_DUPLICATES_SQL = """
SELECT list_sort(list(path)) AS paths, min(length) AS length FROM archives WHERE length > 0
GROUP BY content, length HAVING count(*) >= 2"""


def sql_statements() -> dict[str, str]:
    """Job name to its DuckDB statement, for every job whose result SQL can state exactly."""
    from solstice.plans import hourly_sql as H

    return {
        "hourly_readings": H.HOURLY_READINGS_SQL,
        "filled_hours": H.FILLED_HOURS_SQL,
        "typical_year": H.TYPICAL_YEAR_SQL,
        "clearness_trend": H.CLEARNESS_TREND_SQL,
        "panel_energy": H.PANEL_ENERGY_SQL,
        "radiation_checks": H.RADIATION_CHECKS_SQL,
        "misfiled_station_years": H.MISFILED_STATION_YEARS_SQL,
        "nearest_eligible_station": H.NEAREST_ELIGIBLE_STATION_SQL,
        "read_stations": READ_STATIONS_SQL,
        "eligible_stations": ELIGIBLE_STATIONS_SQL,
        "station_csv_rejects": STATION_CSV_REJECTS_SQL,
        "station_text": STATION_TEXT_SQL,
        "station_revisions": STATION_REVISIONS_SQL,
        "stations_by_state_class": STATIONS_BY_STATE_CLASS_SQL,
        "max_value_by_year": MAX_VALUE_BY_YEAR_SQL,
        "max_value_by_year_direct": MAX_VALUE_BY_YEAR_DIRECT_SQL,
        "max_value_by_year_diffuse": MAX_VALUE_BY_YEAR_DIFFUSE_SQL,
        "max_value_by_year_summer": MAX_VALUE_BY_YEAR_SUMMER_SQL,
        "max_value_by_year_all_stations": MAX_VALUE_BY_YEAR_ALL_STATIONS_SQL,
        "station_year_totals": STATION_YEAR_TOTALS_SQL,
        "file_totals": FILE_TOTALS_SQL,
        "annual_totals": ANNUAL_TOTALS_SQL,
        "top_stations_per_year": TOP_STATIONS_PER_YEAR_SQL,
        "winner_margin": WINNER_MARGIN_SQL,
        "winner_counts": WINNER_COUNTS_SQL,
        "state_year_winter_totals": STATE_YEAR_WINTER_TOTALS_SQL,
        "hourly_winter_profile": HOURLY_WINTER_PROFILE_SQL,
        "winter_total_bounds": WINTER_TOTAL_BOUNDS_SQL,
        "reading_values": READING_VALUES_SQL,
        "quality_counters": QUALITY_COUNTERS_SQL,
        "parse_error_lines": PARSE_ERROR_LINES_SQL,
        "date_error_lines": DATE_ERROR_LINES_SQL,
        "ignored_files": IGNORED_FILES_SQL,
        "unknown_station_ids": UNKNOWN_STATION_IDS_SQL,
        "station_year_coverage": STATION_YEAR_COVERAGE_SQL,
        "monthly_station_totals": MONTHLY_STATION_TOTALS_SQL,
        "daily_totals": DAILY_TOTALS_SQL,
        "clearness_by_month": CLEARNESS_BY_MONTH_SQL,
        "cloud_cover_by_month": CLOUD_COVER_BY_MONTH_SQL,
        "measured_vs_modeled": MEASURED_VS_MODELED_SQL,
        "station_daylight_hours": STATION_DAYLIGHT_HOURS_SQL,
        "glo_source_mix": GLO_SOURCE_MIX_SQL,
        "solar_noon_offset": SOLAR_NOON_OFFSET_SQL,
        "station_year_gaps": STATION_YEAR_GAPS_SQL,
        "export_by_year": EXPORT_BY_YEAR_SQL,
        "compact_store": COMPACT_STORE_SQL,
        "dedupe_store": DEDUPE_STORE_SQL,
        "rebuild_station_files": REBUILD_STATION_FILES_SQL,
        "duplicate_station_years": DUPLICATE_STATION_YEARS_SQL,
        "store_year_counts": STORE_YEAR_COUNTS_SQL,
        "late_files": LATE_FILES_SQL,
        "approx_stations_per_year": APPROX_STATIONS_PER_YEAR_SQL,
        "scan_archives": SCAN_ARCHIVES_SQL,
        "archive_duplicates": ARCHIVE_DUPLICATES_SQL,
    }
