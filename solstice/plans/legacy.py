"""Moving from the old key/value store to the line store.

``import_legacy_store`` converts the whole old store; ``merge_legacy_store`` adds what only the old
store holds to a line store in use, before the old one is retired.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solstice.operators import readings as R
from solstice.operators import stations as S
from solstice.sources import legacy as L
from solstice.sources import store as io


@contextmanager
def decoded(files: DataFrame, near: str) -> Iterator[DataFrame]:
    """The records of ``files``, decoded once into a hidden folder beside ``near`` that goes again at the end."""
    path = io.staging_path(near)
    try:
        L.read_legacy_files(files).write.parquet(path)
        yield files.sparkSession.read.schema(L.RECORDS).parquet(path)
    finally:
        io.remove_staged(files.sparkSession, path)


def import_legacy_store(files: DataFrame, path: str, max_rows_per_file: int = io.DEFAULT_MAX_ROWS_PER_FILE) -> None:
    """Write every record of the old store's ``files`` as a line store at ``path``.

    Files that can't be read to their end are listed in its ``_rejects``, with the reason.
    """
    with decoded(files, path) as records:
        io.write_store(L.legacy_lines(records), path, max_rows_per_file, side_tables={"_rejects": L.broken_files(records)})


def compare_station_years(old: DataFrame, stored: DataFrame) -> DataFrame:
    """Per station-year of ``old``: whether ``stored`` lacks it, holds the same data lines or others, and how many.

    Data lines are compared as sets, so headers, order and copies don't matter.
    """
    key = ["station_id", "year"]
    years = S.bounded_broadcast(old.select(*key).distinct())
    there = stored.join(years, key, "left_semi").select(*key, "line", F.lit(False).alias("is_old"))
    rows = there.union(old.select(*key, "line", F.lit(True)))
    lines = rows.groupBy(*key, F.when(R.P.is_data_line(F.col("line")), F.col("line")).alias("line")).agg(
        F.max("is_old").alias("in_old"), F.max(~F.col("is_old")).alias("in_stored"))
    only = {"only_old": "in_old and not in_stored", "only_stored": "in_stored and not in_old"}
    counts = lines.groupBy(*key).agg(F.max("in_stored").alias("known"), *(
        F.count_if(F.expr(f"line is not null and {test}")).alias(name) for name, test in only.items()))
    status = F.when(~F.col("known"), "added").when(F.col("only_old") + F.col("only_stored") == 0, "same").otherwise("differs")
    return counts.select(*key, status.alias("status"), *only)


def merge_legacy_store(store_lines: DataFrame, files: DataFrame, output: str,
                       max_rows_per_file: int = io.DEFAULT_MAX_ROWS_PER_FILE) -> DataFrame:
    """Write ``<output>/store``: the line store and the station-years that only the old store has; return the report.

    Of several old records for a station-year, the one with the smallest ``source`` counts.  Rows
    already stored are never changed.  The report, also in ``<output>/report``, is that of
    ``compare_station_years``; unreadable old files are listed in the store's ``_rejects``.
    """
    spark, key = store_lines.sparkSession, ["station_id", "year"]
    staged = io.staging_path(output)
    with decoded(files, output) as records:
        first = records.groupBy(*key).agg(F.min("source").alias("source"))
        old = L.legacy_lines(records.join(first, [*key, "source"], "left_semi"))
        compare_station_years(old, store_lines).write.parquet(f"{staged}/report")
        added = spark.read.parquet(f"{staged}/report").where("status = 'added'").select(*key)
        new = old.join(S.bounded_broadcast(added), key, "left_semi")
        io.write_store(store_lines.select(*io.STORE_COLUMNS).unionByName(new), f"{staged}/store", max_rows_per_file,
                       side_tables={"_rejects": L.broken_files(records)})
    io.replace_folder(spark, staged, output)
    return spark.read.parquet(f"{output}/report")
