"""Token ids of all documents in one order, coded in files that Spark writes and reads.

A store is a Parquet table.  Each row is a segment: some documents in ascending id order,
the number of their tokens, and the tokens as blocks of the range coder.  ``part`` numbers
the segments' writers in document order and ``before`` counts the tokens that the same
writer put down earlier, so a reader needs one total per writer to place any document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from solstice.llm.id_coder import Block, decode_blocks, encode_blocks
from solstice.llm.word_tokens import word_tokens

SEGMENT_IDS = 6_000_000
SEGMENT = pa.schema([
    ("part", pa.int32()), ("before", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
    ("blocks", pa.list_(pa.struct([("n", pa.int32()), ("crc32", pa.int64()), ("data", pa.binary())]))),
])


def write_tokens(documents: DataFrame, path: str, tokenizer_file: str, end_id: int, id_column: str = "doc_id",
                 text_column: str = "text") -> None:
    """Encode every text, add ``end_id``, and write the store to the new folder ``path``.

    A null text is encoded like an empty one.  Documents with equal ids are all kept, side
    by side; those without an id come first.  A document is never split over segments, so
    the longest text sets the memory that a task needs.
    """
    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = word_tokens(tokenizer_file), np.uint32(end_id).tobytes()
        part, before = TaskContext.get().partitionId(), 0
        doc_ids, texts, held = [], [], 0

        def segment() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(texts), np.uint32)
            blocks = [block._asdict() for block in encode_blocks(ids)]
            row = {"part": part, "before": before, "doc_ids": doc_ids, "lengths": [len(t) // 4 for t in texts],
                   "blocks": blocks}
            return pa.RecordBatch.from_pylist([row], SEGMENT)

        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), words.encode_all(batch.column(1))):
                doc_ids.append(doc_id)
                texts.append(ids + end)
                held += len(texts[-1]) // 4
                if held >= SEGMENT_IDS:
                    yield segment()
                    before += held
                    doc_ids, texts, held = [], [], 0
        if texts:
            yield segment()

    ordered = (documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    ordered.mapInArrow(segments, "part int, before long, doc_ids array<long>, lengths array<long>, "
                       "blocks array<struct<n: int, crc32: long, data: binary>>").write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Per document: ``doc_id``, ``start`` (tokens of all documents before it), ``n_tokens`` and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers.  A damaged block raises an error.
    """
    fields = pa.schema([("part", pa.int32()), ("doc_id", pa.int64()), ("place", pa.int64()), ("n_tokens", pa.int64()),
                        ("ids", pa.binary())])

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, before, doc_ids, lengths, blocks = (column[row].as_py() for column in batch.columns)
                packed = decode_blocks([Block(**block) for block in blocks]).astype("<u4").tobytes()
                ends = np.cumsum([0, *lengths])
                for at in range(0, len(doc_ids), 1000):
                    some = range(at, min(at + 1000, len(doc_ids)))
                    yield pa.RecordBatch.from_arrays([
                        pa.array([part] * len(some), pa.int32()), pa.array([doc_ids[i] for i in some], pa.int64()),
                        pa.array(ends[at:some.stop] + before), pa.array(lengths[at:some.stop], pa.int64()),
                        pa.array([packed[4 * ends[i]:4 * ends[i + 1]] for i in some], pa.binary())], schema=fields)

    store = spark.read.parquet(path)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = store.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("size"))
    starts = sizes.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("start"))
    rows = store.select("part", "before", "doc_ids", "lengths", "blocks").mapInArrow(
        documents, "part int, doc_id long, place long, n_tokens long, ids binary")
    # One row for each partition that wrote the store, however much it holds.
    return (rows.join(F.broadcast(starts), "part")
            .select("doc_id", (F.col("start") + F.col("place")).alias("start"), "n_tokens", "ids"))
