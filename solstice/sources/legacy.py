"""The old key/value store: block-compressed SequenceFiles of whole station-year CSV files.

A file is a header and blocks, each after a mark that is the same throughout the file.  A block
holds the keys and the values of some records, both compressed by zlib.  The key is the station id
(8 bytes) and the year (4 bytes), the value the length of a body (4 bytes) and the body.

A task reads one file at a time, block by block.  A stopped run leaves a file that ends inside a
block.  What its whole blocks hold is read, as they are checksummed one by one, and the file is
listed as broken.  Empty files are broken too; a header without blocks is a store without records.
"""

from __future__ import annotations

import struct
import zlib
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solstice.sources import archives as A

MAGIC = b"SEQ\x06"
SYNC_ESCAPE = b"\xff\xff\xff\xff"
CODEC = b"org.apache.hadoop.io.compress.DefaultCodec"
KEY = struct.Struct(">qi")
BODY_LENGTH = struct.Struct(">i")

RECORDS = "path string, source string, station_id long, year int, body binary, error string"


class Cursor:
    """Reads numbers and byte strings off a buffer; ``EOFError`` past its end."""

    def __init__(self, data: bytes):
        self.data, self.at = memoryview(data), 0

    def take(self, n: int) -> memoryview:
        if n < 0 or self.at + n > len(self.data):
            raise EOFError("file ends inside a record or header")
        self.at += n
        return self.data[self.at - n:self.at]

    def number(self) -> int:
        """A length: one byte up to 127, else 144 less the count of big-endian bytes that follow."""
        first = self.take(1)[0]
        return first if first < 128 else int.from_bytes(self.take(144 - first), "big")

    def part(self) -> memoryview:
        return self.take(self.number())


def read_records(content: bytes) -> Iterator[tuple[int, int, bytes]]:
    """(station id, year, body) of each record, in file order; an error where the file is not readable."""
    file = Cursor(content)
    if file.take(4) != MAGIC:
        raise ValueError("not a SequenceFile of version 6")
    file.part(), file.part()
    if file.take(2) != b"\1\1" or file.part() != CODEC:
        raise ValueError("not block-compressed by zlib")
    for _ in range(2 * int.from_bytes(file.take(4), "big")):
        file.part()
    mark = SYNC_ESCAPE + bytes(file.take(16))
    while file.at < len(content):
        if file.take(len(mark)) != mark:
            raise ValueError("no block where one should start")
        count = file.number()
        packed = [file.part() for _ in range(4)]
        _, keys, _, values = (Cursor(zlib.decompress(part)) for part in packed)
        for _ in range(count):
            station, year = KEY.unpack(keys.take(KEY.size))
            yield station, year, bytes(values.take(*BODY_LENGTH.unpack(values.take(BODY_LENGTH.size))))


def _read_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["path", "source", "station_id", "year", "body", "error"]
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            seen: Counter = Counter()
            try:
                for station, year, body in read_records(content):
                    seen[station, year] += 1
                    again = f"#{seen[station, year]}" if seen[station, year] > 1 else ""
                    yield pd.DataFrame([[path, f"{path}!{station}_{year}{again}", station, year, body, None]], columns=columns)
            except (EOFError, ValueError, struct.error, zlib.error) as error:
                yield pd.DataFrame([[path, None, None, None, None, f"{type(error).__name__}: {error}"]], columns=columns)


def read_legacy_files(files: DataFrame) -> DataFrame:
    """The records of old store files (``path``, ``content``), and one row with ``error`` for each broken file.

    ``source`` is the file's path, ``!`` and ``<station>_<year>``; further records of that key in
    the file have ``#2``, ``#3`` and so on after it.
    """
    return files.select("path", "content").mapInPandas(_read_files, RECORDS)


def legacy_lines(records: DataFrame) -> DataFrame:
    """Line-store rows of all records; ``ingested_at`` is null, as the old store kept no load times."""
    lines = A.body_lines(records.where("error is null").select("station_id", "year", "source", "body"))
    return lines.withColumn("ingested_at", F.lit(None).cast("timestamp"))


def broken_files(records: DataFrame) -> DataFrame:
    """``path`` and ``error`` of the files that could not be read to their end."""
    return records.where("error is not null").select("path", "error")


def read_legacy_folder(spark: SparkSession, folder: str) -> DataFrame:
    """All files below ``folder`` as (``path``, ``length``, ``content``); Spark reads files of up to 2 GB so."""
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("path", "length", "content")
