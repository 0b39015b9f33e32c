"""Result files of the winter maximum: ``year<TAB>text`` lines in N year-sorted parts.

``run_max_value_by_year`` is the batch job a scheduler calls with an input store,
an output folder, the station metadata and a part count.  It fails before doing
any work when the metadata is missing, since no station could be eligible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from solstice.plans import winter as W
from solstice.sources import stations as ST
from solstice.sources import store as io

DEFAULT_PARTS = 2


def load_station_lines(spark: SparkSession, path: str) -> DataFrame:
    """Station metadata from a Parquet table of (line_no, line) or from the CSV file itself."""
    if not io.path_exists(spark, path):
        raise FileNotFoundError(f"station metadata not found: {path}")
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path).select("line_no", "line")
    return ST.read_station_file(spark, path)


def load_lines(spark: SparkSession, path: str) -> DataFrame:
    """The line store at ``path`` (a Parquet file or a year-partitioned folder)."""
    return spark.read.parquet(path)


def write_results(results: DataFrame, output: str, num_parts: int = DEFAULT_PARTS) -> None:
    """Write (year, text) as ``year<TAB>text`` into ``num_parts`` parts, each sorted by year."""
    io.write_keyed_text(W.arrange_by_year(results, num_parts), "year", "text", output)


def run_max_value_by_year(spark: SparkSession, input_path: str, output: str, stations_path: str,
                          num_parts: int = DEFAULT_PARTS, column: int = 6) -> None:
    """Run the winter maximum from files to files."""
    station_lines = load_station_lines(spark, stations_path)
    stations = ST.read_stations(station_lines)
    results = W.max_value_by_year_text(load_lines(spark, input_path), stations, column=column)
    write_results(results, output, num_parts)
