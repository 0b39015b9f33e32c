"""Refresh of the winter winners after new bundles have landed.

One run merges the bundles into the store, works out the winners again and compares them with
those of the store before.  Its output folder holds everything that belongs together::

    <output>/store/      the merged store, with the paths of unreadable bundles in _rejects
    <output>/winners/    year<TAB>text lines of the new winners
    <output>/changes/    one row per year: the winner before and after

The folder appears, or replaces that of the last run, in one step at the end.  A run that stops
halfway leaves it as it was and can simply be repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solstice.operators import readings as R
from solstice.plans import ingest, results
from solstice.plans import winter as W
from solstice.sources import store as io


def winner_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per year of either result (year, station_id, total): both winners, and whether the station differs."""
    sides = [side.select("year", F.col("station_id").alias(f"{name}_station_id"), F.col("total").alias(f"{name}_total"))
             for name, side in (("old", old), ("new", new))]
    both = sides[0].join(sides[1], "year", "full")
    return both.withColumn("changed", ~F.col("old_station_id").eqNullSafe(F.col("new_station_id")))


def refresh_winners(store_lines: DataFrame, archives: DataFrame, stations: DataFrame, output: str,
                    column: int = R.GLOBAL_MODELED, max_rows_per_file: int = io.DEFAULT_MAX_ROWS_PER_FILE,
                    num_parts: int = results.DEFAULT_PARTS) -> DataFrame:
    """Merge ``archives`` into the store and publish store, winners and changes in ``output``; return the changes.

    ``store_lines`` may be read from ``output`` itself: a second run with the same bundles then
    finds nothing changed.
    """
    spark: SparkSession = store_lines.sparkSession
    staged = io.staging_path(output)
    ingest.merge_archives(store_lines, archives, f"{staged}/store", max_rows_per_file)
    merged = io.read_store(spark, f"{staged}/store")
    before, after = (W.yearly_winners(W.seasonal_totals(lines, stations, column)) for lines in (store_lines, merged))
    winner_changes(before, after).write.parquet(f"{staged}/changes")
    winners = spark.read.parquet(f"{staged}/changes").where("new_station_id is not null").select(
        "year", F.col("new_station_id").alias("station_id"), F.col("new_total").alias("total"))
    results.write_results(W.winners_text(winners, stations), f"{staged}/winners", num_parts)
    io.replace_folder(spark, staged, output)
    return spark.read.parquet(f"{output}/changes")
