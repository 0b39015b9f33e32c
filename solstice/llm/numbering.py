"""Gapless numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from solstice.llm.components import unused

ROWS_PER_BUCKET = 20_000


def number_rows(rows: DataFrame, group: str, key: str, into: str,
                rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """``rows`` with ``into``: a number from 0 without gaps inside each ``group``.

    A group may hold any share of the rows, so it is cut into buckets by the hash of
    ``key``; a bucket's rows are numbered together and start where the buckets before it
    end.  Rows with equal keys get different numbers in no promised order.
    """
    buckets = max(1, -(-rows.count() // rows_per_bucket))
    bucket, start, place = (unused(name, rows) for name in ("bucket", "start", "place"))
    dealt = rows.withColumn(bucket, F.pmod(F.xxhash64(key), F.lit(buckets)))
    before = Window.partitionBy(group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy(group, bucket).agg(F.count("*").alias(place)).select(
        group, bucket, F.coalesce(F.sum(place).over(before), F.lit(0)).alias(start))
    own = F.row_number().over(Window.partitionBy(group, bucket).orderBy(key)) - 1
    return (dealt.withColumn(place, own).join(starts, [group, bucket])
            .withColumn(into, F.col(start) + F.col(place)).drop(bucket, start, place))
