"""Replay-safe result tables for ``foreachBatch`` sinks.

A micro-batch that fails after writing is replayed with the same batch id and
the same input.  Each batch therefore writes its result to its own folder,
``<root>/batch_id=<n>``, staged and renamed into place; a replay finds the
folder already committed and skips it.  Readers take the newest committed
batch, so they always see a complete result table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from solstice.sources import store as io

_PREFIX = "batch_id="


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{_PREFIX}{batch_id:012d}"


def write_batch_result(df: DataFrame, root: str, batch_id: int) -> bool:
    """Write ``df`` as the result of ``batch_id`` unless that batch is already committed."""
    spark = df.sparkSession
    target = batch_folder(root, batch_id)
    if io.path_exists(spark, target):
        return False
    staged = f"{root.rstrip('/')}/_staging-{batch_id:012d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(staged)
    io.replace_folder(spark, staged, target)
    return True


def latest_batch(spark: SparkSession, root: str) -> str | None:
    """The newest committed batch folder under ``root``, or None."""
    if not io.path_exists(spark, root):
        return None
    fs, p = io.hadoop_path(spark, root)
    names = sorted(
        s.getPath().getName() for s in fs.listStatus(p)
        if s.isDirectory() and s.getPath().getName().startswith(_PREFIX)
    )
    return f"{root.rstrip('/')}/{names[-1]}" if names else None


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    folder = latest_batch(spark, root)
    return spark.read.parquet(folder) if folder else None
