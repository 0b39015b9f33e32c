"""Aggregation and ranking operators shared by the reports.

Sums are grouped by (year, station) or finer keys, so Spark's partial
aggregation collapses each task's readings before the shuffle: a station that
holds a large share of all rows costs one partial row per task, not a hot
shuffle partition.  Ranking runs on those small totals only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sum_values(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``total`` = sum and ``n`` = count of ``value`` per ``keys``."""
    return readings.groupBy(*keys).agg(F.sum("value").alias("total"), F.count("value").alias("n"))


def best_per_group(totals: DataFrame, group: str = "year") -> DataFrame:
    """The row with the largest ``total`` per ``group``; ties go to the lowest station_id.

    Output: group, station_id, total.
    """
    best = F.max(F.struct(F.col("total").alias("t"), (-F.col("station_id")).alias("neg_id")))
    return totals.groupBy(group).agg(best.alias("b")).select(
        group, (-F.col("b.neg_id")).alias("station_id"), F.col("b.t").alias("total")
    )


def rank_per_group(totals: DataFrame, group: str = "year", k: int | None = None) -> DataFrame:
    """Add ``rank`` (1 = largest total, ties to the lowest station_id) within ``group``.

    With ``k`` only ranks 1..k are kept.  Runs on per-station totals, whose size
    is bounded by the number of stations per group.
    """
    w = Window.partitionBy(group).orderBy(F.col("total").desc(), F.col("station_id").asc())
    ranked = totals.withColumn("rank", F.row_number().over(w))
    if k is not None:
        ranked = ranked.filter(F.col("rank") <= k)
    return ranked


def merge_totals(totals: DataFrame) -> DataFrame:
    """Add up partial totals (e.g. one per stored file) into one total per (year, station_id).

    Every partial counts, so a station-year stored from two archives counts twice.
    """
    return totals.groupBy("year", "station_id").agg(F.sum("total").alias("total"))
