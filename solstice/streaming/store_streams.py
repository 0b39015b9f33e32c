"""Structured Streaming jobs over the line store as it grows.

The store is read as a file stream: every new Parquet file of lines is picked
up once, in the order files appeared, and progress lives in the checkpoint.

* ``start_export_stream`` appends ``year<TAB>record`` text through Spark's file
  sink, which commits each batch exactly once.
* ``start_winter_stream`` keeps running (year, station) winter totals in the
  state store, with no watermark so files loaded a year late still count, and
  republishes the per-year winners after every batch.
* ``start_counters_stream`` keeps per-file quality counts in state and
  republishes the three counters after every batch.

Result tables are written per batch id (see ``sinks``), so a restart from the
checkpoint never double counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from solstice.operators import aggregates as A
from solstice.operators import readings as R
from solstice.operators import stations as S
from solstice.plans import quality as Q
from solstice.plans import store as SP
from solstice.schemas import STATION_FIELDS
from solstice.sources import store as io
from solstice.streaming import sinks


def read_store_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The line store at ``path`` (a folder of Parquet files, or one file) as a stream."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fs, p = io.hadoop_path(spark, path)
    if fs.getFileStatus(p).isFile():
        # A single-file table: stream its folder, restricted to that file name.
        return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return reader.parquet(path)


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def start_export_stream(lines: DataFrame, output: str, checkpoint: str, available_now: bool = True,
                        interval: str = "1 minute", compression: str = "none") -> StreamingQuery:
    """Append every arriving data line as ``year<TAB>station,line`` text.

    With ``compression="gzip"`` the text files take about a tenth of the space; Spark reads them like plain ones.
    """
    records = SP.export_by_year(lines).select(
        F.concat_ws("\t", F.col("year").cast("string"), F.col("record")).alias("value")
    )
    writer = records.writeStream.format("text").option("path", output).option("checkpointLocation", checkpoint)
    writer = writer.option("compression", compression)
    return _trigger(writer.outputMode("append"), available_now, interval).start()


def start_winter_stream(lines: DataFrame, stations: DataFrame, output: str, checkpoint: str,
                        available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Keep the winter maximum per year current as store files arrive."""
    eligible = S.bounded_broadcast(S.eligible_stations(stations).select("station_id").distinct())
    kept = R.kept_readings(lines.join(eligible, "station_id", "left_semi"))
    totals = A.sum_values(kept, ["year", "station_id"])
    meta = S.bounded_broadcast(stations)

    def publish(batch: DataFrame, batch_id: int) -> None:
        winners = A.best_per_group(batch, "year").join(meta, "station_id", "left")
        sinks.write_batch_result(
            winners.select("year", "station_id", *STATION_FIELDS[1:], "total"), output, batch_id
        )

    writer = totals.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def start_counters_stream(lines: DataFrame, stations: DataFrame, output: str, checkpoint: str,
                          available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Keep the winter job's three quality counters current as store files arrive."""
    per_file = Q.quality_by_file(lines, stations)

    def publish(batch: DataFrame, batch_id: int) -> None:
        counters = batch.agg(
            F.count_if(F.col("ignored")).alias("station_ignored"),
            F.coalesce(F.sum("data_errors"), F.lit(0)).cast("bigint").alias("data_parse_error"),
            F.coalesce(F.sum("date_errors"), F.lit(0)).cast("bigint").alias("date_parse_error"),
        )
        sinks.write_batch_result(counters, output, batch_id)

    writer = per_file.writeStream.outputMode("complete").foreachBatch(publish).option(
        "checkpointLocation", checkpoint
    )
    return _trigger(writer, available_now, interval).start()
