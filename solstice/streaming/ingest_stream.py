"""Continuous ingest: bundles landing in a folder are unpacked into the store as they arrive.

The landing folder is read as a ``binaryFile`` stream of ``*.tar.gz`` files,
oldest first; the stream's checkpoint records which files were taken.  Each
micro-batch becomes one store batch folder named after the batch id, written
with its manifest and rejects and renamed into place at the end.  A replayed
batch finds its folder committed and skips it, so a restart at any point
neither loses nor repeats an archive.  Unreadable bundles are set aside in the
batch's rejects list; the rest of the batch loads normally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType, TimestampType

from solstice.plans import ingest as I
from solstice.sources import archives as A
from solstice.sources import store as io

# Columns of Spark's binaryFile source.
BINARY_FILE = StructType(
    [
        StructField("path", StringType(), False),
        StructField("modificationTime", TimestampType(), False),
        StructField("length", LongType(), False),
        StructField("content", BinaryType(), True),
    ]
)


def read_landing_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed ``*.tar.gz`` files as a stream of (path, length, landed_at, content), oldest first."""
    reader = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE)
        .option("pathGlobFilter", "*" + A.ARCHIVE_SUFFIX)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(landing).select(
        "path", "length", F.col("modificationTime").alias("landed_at"), "content"
    )


def start_ingest_stream(archives: DataFrame, store: str, checkpoint: str, available_now: bool = True,
                        interval: str = "1 minute") -> StreamingQuery:
    """Unpack each micro-batch of landed archives into ``store`` exactly once."""

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        target = f"{store.rstrip('/')}/batch=stream-{batch_id:012d}"
        spark = batch.sparkSession
        if io.path_exists(spark, target):
            return
        candidates = A.readable_archives(batch)
        if candidates.limit(1).count() == 0:
            return
        I.write_batch(spark, candidates, target, on_corrupt="quarantine")

    writer = archives.writeStream.foreachBatch(ingest_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
