"""Entry points: one function per job, each taking (spark, tables_folder).

``tables_folder`` holds the input tables as Parquet (``reading_lines``,
``station_csv``, ``archives``, ``index_pages``, ``landed_files``, ``legacy_store``).  Each function
returns a lazy DataFrame; jobs whose purpose is to write (stores, exports,
quarantine tables) write under the session's shared folder first and return
what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solstice.functions.formatting import station_text as render_station
from solstice.operators import readings as R
from solstice.operators import stations as S
from solstice.plans import audits as AU
from solstice.plans import climate as C
from solstice.plans import downloads as D
from solstice.plans import hourly as H
from solstice.plans import ingest as I
from solstice.plans import legacy as LG
from solstice.plans import quality as Q
from solstice.plans import refresh as RF
from solstice.plans import results
from solstice.plans import store as SP
from solstice.plans import winter as W
from solstice.session import run_dir
from solstice.sources import archives as A
from solstice.sources import pages as PG
from solstice.sources import stations as ST
from solstice.sources import store as io
from solstice.sources import tables as T
from solstice.streaming import sinks
from solstice.streaming import store_streams as SS


def _stations(spark: SparkSession, folder: str) -> DataFrame:
    return ST.read_stations(T.station_lines(spark, folder))


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return T.store_lines(spark, folder)


# --- station metadata -------------------------------------------------------------


def read_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Typed station metadata, one row per id (last line wins)."""
    return _stations(spark, folder)


def eligible_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Stations the winter job uses: class at most 2 in the 48 contiguous states."""
    return S.eligible_stations(_stations(spark, folder))


def station_csv_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the non-empty, non-header metadata lines that cannot be read as a station.

    The rejects are written as their own table and returned from it;
    ``sources.stations.station_rejects(..., fail_fast=True)`` stops a load instead.
    """
    out = run_dir(spark, "station_csv_rejects")
    ST.station_rejects(T.station_lines(spark, folder)).write.parquet(out)
    return spark.read.parquet(out)


def station_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Ids listed on several valid lines: line count, winning line and changed fields."""
    return ST.station_revisions(T.station_lines(spark, folder))


def station_text(spark: SparkSession, folder: str) -> DataFrame:
    """Each station rendered as the comma-joined text the result files print."""
    return _stations(spark, folder).select("station_id", render_station().alias("text"))


def stations_by_state_class(spark: SparkSession, folder: str) -> DataFrame:
    """Station counts per (state, class), and how many of them are eligible."""
    st = _stations(spark, folder)
    return st.groupBy("state", "classification").agg(
        F.count(F.lit(1)).alias("stations"), F.count_if(S.is_eligible()).alias("eligible")
    )


# --- the winter maximum and its variants --------------------------------------------


def max_value_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per year, the eligible station with the largest winter global-radiation sum."""
    return W.max_value_by_year(_lines(spark, folder), _stations(spark, folder))


def max_value_by_year_direct(spark: SparkSession, folder: str) -> DataFrame:
    """The winter maximum on direct normal radiation (field 9)."""
    return W.max_value_by_year(_lines(spark, folder), _stations(spark, folder), column=R.DIRECT_MODELED)


def max_value_by_year_diffuse(spark: SparkSession, folder: str) -> DataFrame:
    """The winter maximum on diffuse radiation (field 12)."""
    return W.max_value_by_year(_lines(spark, folder), _stations(spark, folder), column=R.DIFFUSE_MODELED)


def max_value_by_year_summer(spark: SparkSession, folder: str) -> DataFrame:
    """The June-August maximum of modeled global radiation per year."""
    return W.max_value_by_year(_lines(spark, folder), _stations(spark, folder), months=R.SUMMER)


def max_value_by_year_all_stations(spark: SparkSession, folder: str) -> DataFrame:
    """The winter maximum over every station with metadata, without class or state filter."""
    return W.max_value_by_year(_lines(spark, folder), _stations(spark, folder), max_class=None, states=None)


def station_year_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Winter sum and count of kept readings per eligible (year, station)."""
    return W.seasonal_totals(_lines(spark, folder), _stations(spark, folder))


def file_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Winter sum and count per stored file, before files of one station-year merge."""
    return W.seasonal_totals(_lines(spark, folder), _stations(spark, folder), by_source=True).select(
        "year", "station_id", "source", "total", "n"
    )


def annual_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-year sum and count of kept readings per eligible (year, station)."""
    return W.seasonal_totals(_lines(spark, folder), _stations(spark, folder), months=None)


def top_stations_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest eligible winter totals of each year, ranked."""
    return W.top_stations_per_year(_lines(spark, folder), _stations(spark, folder))


def winner_margin(spark: SparkSession, folder: str) -> DataFrame:
    """How far each year's winner is ahead of the runner-up."""
    return W.winner_margin(_lines(spark, folder), _stations(spark, folder))


def winner_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Years won per station."""
    return W.winner_counts(_lines(spark, folder), _stations(spark, folder))


def state_year_winter_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Winter totals per state and year over eligible stations."""
    return W.state_year_totals(_lines(spark, folder), _stations(spark, folder))


def winter_total_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Each year's winner and runner-up with uncertainty bounds, and whether the win is clear."""
    return W.winter_total_bounds(_lines(spark, folder), _stations(spark, folder))


def winter_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of kept winter readings per station."""
    return W.winter_value_quantiles(_lines(spark, folder), _stations(spark, folder))


def hourly_winter_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean kept winter value by hour of day per eligible station."""
    return W.hourly_winter_profile(_lines(spark, folder), _stations(spark, folder))


# --- data quality -------------------------------------------------------------------


def reading_values(spark: SparkSession, folder: str) -> DataFrame:
    """Every data line typed: measure value, month and error flags."""
    return Q.reading_values(_lines(spark, folder))


def quality_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Ignored station files, measure parse errors and date parse errors of the winter job."""
    return Q.quality_counters(_lines(spark, folder), _stations(spark, folder))


def parse_error_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine of eligible data lines whose measure is not a number, written as a table."""
    out = run_dir(spark, "parse_error_lines")
    Q.parse_error_lines(_lines(spark, folder), _stations(spark, folder)).write.parquet(out)
    return spark.read.parquet(out)


def date_error_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine of eligible, positive data lines whose date cannot be read, written as a table."""
    out = run_dir(spark, "date_error_lines")
    Q.date_error_lines(_lines(spark, folder), _stations(spark, folder)).write.parquet(out)
    return spark.read.parquet(out)


def ignored_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stored files the winter job skips, with the reason."""
    return Q.ignored_files(_lines(spark, folder), _stations(spark, folder))


def unknown_station_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Store station ids missing from the metadata file, with their volume."""
    return Q.unknown_station_ids(_lines(spark, folder), _stations(spark, folder))


def station_year_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Completeness of every stored file."""
    return Q.station_year_coverage(_lines(spark, folder))


def station_year_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Missing hours and the longest run of them in every stored file, to rank files by completeness."""
    return Q.station_year_gaps(_lines(spark, folder))


# --- climate summaries --------------------------------------------------------------


def monthly_station_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Positive modeled global sum and count per station, file year and month."""
    return C.monthly_station_totals(_lines(spark, folder))


def daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Daily radiation energy per station and calendar date."""
    return C.daily_totals(_lines(spark, folder))


def clearness_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sky clearness per station."""
    return C.clearness_by_month(_lines(spark, folder))


def cloud_cover_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly mean cloud cover per station."""
    return C.cloud_cover_by_month(_lines(spark, folder))


def measured_vs_modeled(spark: SparkSession, folder: str) -> DataFrame:
    """Measured against modeled global radiation per station and year."""
    return C.measured_vs_modeled(_lines(spark, folder))


def station_daylight_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Stored and daylight hours per station and month, to find files missing daytime data."""
    return C.station_daylight_hours(_lines(spark, folder))


def glo_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Share of readings per source flag of the modeled global value, per station and year."""
    return C.glo_source_mix(_lines(spark, folder))


def solar_noon_offset(spark: SparkSession, folder: str) -> DataFrame:
    """Peak hour of mean global radiation per station and its offset from noon."""
    return C.solar_noon_offset(_lines(spark, folder))


# --- the store ----------------------------------------------------------------------


def export_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Write every data line as ``year<TAB>station,line`` text and return it read back."""
    out = run_dir(spark, "export_by_year")
    SP.write_export_by_year(_lines(spark, folder), out)
    return io.read_keyed_text(spark, out, "year", "record")


def compact_store(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the store into year partitions of bounded, station-sorted files; return it read back."""
    out = run_dir(spark, "compact_store") + "/store"
    io.write_store(_lines(spark, folder), out, io.DEFAULT_MAX_ROWS_PER_FILE)
    return io.read_store(spark, out)


def dedupe_store(spark: SparkSession, folder: str) -> DataFrame:
    """Write the store with one source per station-year and no repeated rows; return it read back."""
    out = run_dir(spark, "dedupe_store") + "/store"
    io.write_store(SP.dedupe_store(_lines(spark, folder)), out, layout=None)
    return io.read_store(spark, out)


def rebuild_station_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write one text file per stored source under its year, and return each file's text."""
    out = run_dir(spark, "rebuild_station_files")
    SP.rebuild_station_files(_lines(spark, folder)).write.option("compression", "zstd").parquet(out + "/texts")
    files = spark.read.parquet(out + "/texts")
    SP.write_file_texts(files, out + "/files")
    return files


def duplicate_station_years(spark: SparkSession, folder: str) -> DataFrame:
    """Station-years stored from more than one source file."""
    return SP.duplicate_station_years(_lines(spark, folder))


def store_year_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Files, stations, lines and data lines per year."""
    return SP.store_year_counts(_lines(spark, folder))


def late_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files loaded more than 180 days after the store's first load, or never dated."""
    return SP.late_files(_lines(spark, folder))


def approx_stations_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct stations with data lines per year."""
    return SP.approx_stations_per_year(_lines(spark, folder))


def legacy_store_import(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the old key/value store into a line store, with its broken files listed in ``_rejects``."""
    out = run_dir(spark, "legacy_store_import") + "/store"
    LG.import_legacy_store(T.legacy_files(spark, folder), out)
    return io.read_store(spark, out).drop("ingested_at")


def merge_legacy_store(spark: SparkSession, folder: str) -> DataFrame:
    """Write the store with the station-years that only the old one holds; report where the two differ."""
    return LG.merge_legacy_store(_lines(spark, folder), T.legacy_files(spark, folder), run_dir(spark, "merge_legacy_store"))


# --- the clean hourly table and reports on it -----------------------------------------


def hourly_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Write the clean hourly table, and data lines without a date or hour beside it; return the table."""
    out = run_dir(spark, "hourly_readings")
    lines = _lines(spark, folder)
    H.hourly_readings(lines, _stations(spark, folder)).write.parquet(out + "/hours")
    H.undated_lines(lines).write.parquet(out + "/undated")
    return spark.read.parquet(out + "/hours")


def filled_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Global radiation of every hour of each stored station-year, missing ones interpolated."""
    return H.filled_hours(_lines(spark, folder))


def typical_year(spark: SparkSession, folder: str) -> DataFrame:
    """A typical solar year per station, joined from real months."""
    return H.typical_year(_lines(spark, folder))


def clearness_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Change of sky clearness per decade at each station."""
    return H.clearness_trend(_lines(spark, folder))


def panel_energy(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly energy on a panel tilted at the station's latitude, against flat ground."""
    return H.panel_energy(_lines(spark, folder), _stations(spark, folder))


def radiation_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Hours whose global, direct and diffuse radiation contradict each other."""
    return H.radiation_checks(_lines(spark, folder))


def storage_need(spark: SparkSession, folder: str) -> DataFrame:
    """Days of load that an off-grid site must store in each year."""
    return H.storage_need(_lines(spark, folder))


def misfiled_station_years(spark: SparkSession, folder: str) -> DataFrame:
    """How many days of each station-year also occur under another one."""
    return AU.misfiled_station_years(_lines(spark, folder))


def nearest_eligible_station(spark: SparkSession, folder: str) -> DataFrame:
    """The closest usable station for each station-year that the winter job ignores."""
    return AU.nearest_eligible_station(_lines(spark, folder), _stations(spark, folder))


def instrument_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Periods of level gaps between measured and modeled radiation at each station."""
    return AU.instrument_breaks(_lines(spark, folder))


# --- result files -------------------------------------------------------------------


def max_value_by_year_text(spark: SparkSession, folder: str) -> DataFrame:
    """Write the winter maximum as ``year<TAB>text`` into 2 year-sorted parts; return it read back."""
    out = run_dir(spark, "max_value_by_year_text")
    results.run_max_value_by_year(
        spark, T.table_path(folder, T.STORE_TABLE), out, T.table_path(folder, T.STATION_TABLE), 2
    )
    return io.read_keyed_text(spark, out, "year", "text")


def refresh_winners(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the landed bundles into a copy of the store, and report how the yearly winners change."""
    return RF.refresh_winners(_lines(spark, folder), T.archives(spark, folder), _stations(spark, folder),
                              run_dir(spark, "refresh_winners"))


# --- landed archives ----------------------------------------------------------------


def scan_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Landed ``.tar.gz`` files an ingest would read, with their sizes."""
    return A.scan_archives(T.archives(spark, folder))


def archive_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Every entry of the readable landed bundles, its key and whether ingest keeps it."""
    return I.archive_entries(T.archives(spark, folder))


def archive_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files with identical bytes under different paths."""
    return I.archive_duplicates(T.archives(spark, folder))


def new_station_years(spark: SparkSession, folder: str) -> DataFrame:
    """Station-years in the readable bundles, marked as already stored or new."""
    return I.new_station_years(T.archives(spark, folder), _lines(spark, folder))


def _ingest(spark: SparkSession, folder: str, job: str, on_corrupt: str) -> DataFrame:
    store = run_dir(spark, job) + "/store"
    I.ingest_archives(spark, T.archives(spark, folder), store, on_corrupt=on_corrupt)
    if not io.path_exists(spark, store):
        return spark.createDataFrame([], "station_id bigint, year int, source string, line_no int, line string")
    return io.read_store(spark, store).drop("ingested_at")


def ingest_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Unpack every landed bundle into a new store; the run fails as a whole on a corrupt archive."""
    return _ingest(spark, folder, "ingest_archives", "fail")


def ingest_archives_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Unpack landed bundles into a new store, setting unreadable archives aside."""
    return _ingest(spark, folder, "ingest_archives_quarantine", "quarantine")


def upsert_store(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the landed bundles into a copy of the store, replacing the station-years they carry."""
    out = run_dir(spark, "upsert_store") + "/store"
    I.merge_archives(_lines(spark, folder), T.archives(spark, folder), out)
    return io.read_store(spark, out)


# --- index pages and downloads ------------------------------------------------------


def extract_links(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct archive links per index page."""
    return PG.extract_links(T.index_pages(spark, folder))


def plan_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """Archive links not yet landed (or landed empty), with the URL to fetch."""
    return D.plan_downloads(T.index_pages(spark, folder), T.landed_files(spark, folder))


def landing_report(spark: SparkSession, folder: str) -> DataFrame:
    """One-row summary of the download folder against the linked archives."""
    return D.landing_report(T.index_pages(spark, folder), T.landed_files(spark, folder))


def link_status(spark: SparkSession, folder: str) -> DataFrame:
    """Download state of every linked archive."""
    return D.link_status(T.index_pages(spark, folder), T.landed_files(spark, folder))


# --- streams ------------------------------------------------------------------------


def _store_stream(spark: SparkSession, folder: str):
    return SS.read_store_stream(spark, T.table_path(folder, T.STORE_TABLE))


def export_by_year_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the store into appended ``year<TAB>record`` text; return the text written."""
    base = run_dir(spark, "export_by_year_stream")
    SS.start_export_stream(_store_stream(spark, folder), base + "/out", base + "/checkpoint").awaitTermination()
    return io.read_keyed_text(spark, base + "/out", "year", "record")


def max_value_by_year_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the winter maximum current over the store read as a stream; return the latest result."""
    base = run_dir(spark, "max_value_by_year_stream")
    SS.start_winter_stream(
        _store_stream(spark, folder), _stations(spark, folder), base + "/result", base + "/checkpoint"
    ).awaitTermination()
    return sinks.read_latest(spark, base + "/result")


def quality_counters_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Running quality counters over the store read as a stream; return the latest counters."""
    base = run_dir(spark, "quality_counters_stream")
    SS.start_counters_stream(
        _store_stream(spark, folder), _stations(spark, folder), base + "/result", base + "/checkpoint"
    ).awaitTermination()
    return sinks.read_latest(spark, base + "/result")
