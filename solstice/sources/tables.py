"""Loading the input tables from a folder of Parquet files.

A table ``name`` is stored as ``<folder>/<name>.parquet`` (a file or a folder of
part files).  Reads go through ``spark.read.parquet`` so filters and column
selections downstream are pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

STORE_TABLE = "reading_lines"
STATION_TABLE = "station_csv"
ARCHIVE_TABLE = "archives"
PAGE_TABLE = "index_pages"
LANDED_TABLE = "landed_files"
LEGACY_TABLE = "legacy_store"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def store_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The line store: station_id, year, source, line_no, line, ingested_at."""
    return read_table(spark, folder, STORE_TABLE)


def station_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The station metadata file as (line_no, line) rows."""
    return read_table(spark, folder, STATION_TABLE)


def archives(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files as (path, length, landed_at, content) rows."""
    return read_table(spark, folder, ARCHIVE_TABLE)


def legacy_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files of the old key/value store as (path, length, content) rows."""
    return read_table(spark, folder, LEGACY_TABLE)


def index_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PAGE_TABLE)


def landed_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LANDED_TABLE)
