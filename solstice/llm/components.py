"""Connected components of links between ids, without gathering them anywhere."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solstice.operators.stations import MAX_BROADCAST_BYTES
from solstice.session import run_dir


def saved(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to the folder that all executors share, and read back.

    Cuts the plan, computes each row once, and outlives lost executors.
    """
    path = run_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def small_batches(spark: SparkSession, most_bytes: int = 4 << 20) -> None:
    """From now on, this session hands rows to Python in batches of at most ``most_bytes``.

    Spark's own limit is 10,000 rows or 64 MB.  With long texts, a worker would hold several times that
    at once, and the memory stays with it for later stages.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", most_bytes)


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Queries built in this block free the disk of their shuffles as soon as they end.

    Otherwise these files stay until the JVM happens to collect the query.  Spark computes them anew
    where a query is run again.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def unused(name: str, rows: DataFrame) -> str:
    """``name``, with as many underscores after it as it takes to clash with no column of ``rows``."""
    while name.lower() in map(str.lower, rows.columns):
        name += "_"
    return name


def broadcast_arrays(rows: DataFrame, column: str, item_bytes: int) -> DataFrame:
    """``rows`` marked for broadcast if their arrays in ``column`` are small enough together, else as they are."""
    size = rows.agg(F.sum(F.size(column) * item_bytes + 32)).first()[0] or 0
    return F.broadcast(rows) if size <= MAX_BROADCAST_BYTES else rows


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable, for all ids in ``links`` (``a``, ``b``).

    Each id hooks onto its smallest neighbour if that is smaller; chains of hooks are halved
    until they end at a root; then links between roots are the next round's links.  Rounds
    are few, as each leaves at most half of the ids that still have links.  Every step is
    written, so neither plans nor recovery grow with the number of rounds.
    """
    links = saved(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), "links")
    found = None
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        hooks = saved(both.groupBy("a").agg(F.min("b").alias("b")).select(
            F.col("a").alias("id"), F.least("a", "b").alias("root")), "hooks")
        while True:
            above = hooks.select(F.col("id").alias("root"), F.col("root").alias("above"))
            halved = saved(hooks.join(above, "root").select(
                "id", F.col("above").alias("root"), (F.col("above") != F.col("root")).alias("moved")), "hooks")
            hooks = halved.select("id", "root")
            if halved.where("moved").isEmpty():
                break
        if found is None:
            found = hooks.withColumnRenamed("root", "component")
        else:
            onto = hooks.select(F.col("id").alias("component"), "root")
            found = found.join(onto, "component", "left").select("id", F.coalesce("root", "component").alias("component"))
        ends = [hooks.select(F.col("id").alias(end), F.col("root").alias(f"{end}_root")) for end in "ab"]
        links = saved(links.join(ends[0], "a").join(ends[1], "b").where("a_root != b_root")
                      .select(F.greatest("a_root", "b_root").alias("a"), F.least("a_root", "b_root").alias("b"))
                      .distinct(), "links")
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")) if found is None else found
