"""Schemas of the tables the library reads and writes."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The line store: one row per text line of a station-year CSV file.
STORE = StructType(
    [
        StructField("station_id", LongType()),
        StructField("year", IntegerType()),
        StructField("source", StringType()),
        StructField("line_no", IntegerType()),
        StructField("line", StringType()),
        StructField("ingested_at", TimestampType()),
    ]
)

STORE_COLUMNS = [f.name for f in STORE.fields]

# The station metadata file as text lines.
STATION_LINES = StructType(
    [StructField("line_no", LongType()), StructField("line", StringType())]
)

# One typed station, in the metadata file's field order.
STATION = StructType(
    [
        StructField("station_id", LongType()),
        StructField("classification", ShortType()),
        StructField("solar", BooleanType()),
        StructField("name", StringType()),
        StructField("state", StringType()),
        StructField("latitude", FloatType()),
        StructField("longitude", FloatType()),
        StructField("elevation", IntegerType()),
        StructField("timezone", IntegerType()),
        StructField("ish_latitude", FloatType()),
        StructField("ish_longitude", FloatType()),
        StructField("ish_elevation", IntegerType()),
    ]
)

STATION_FIELDS = [f.name for f in STATION.fields]

# Landed files as bytes.
ARCHIVES = StructType(
    [
        StructField("path", StringType()),
        StructField("length", LongType()),
        StructField("landed_at", TimestampType()),
        StructField("content", BinaryType()),
    ]
)

# One entry of a tar bundle, as listed by the unpacker.
ARCHIVE_ENTRY = StructType(
    [
        StructField("path", StringType()),
        StructField("entry", StringType()),
        StructField("is_dir", BooleanType()),
        StructField("size", LongType()),
        StructField("body", BinaryType()),
        StructField("readable", BooleanType()),
    ]
)

# Anchor hrefs found on an index page.
PAGE_LINK = StructType([StructField("page_id", LongType()), StructField("href", StringType())])
