"""Removing long byte strings that occur more than once, by sorting suffixes.

A byte goes if a string of ``length`` bytes that covers it also starts anywhere else.
Such a string is the head of a suffix, so it would do to sort all suffixes and compare the
heads of neighbours.  Sorting every suffix is seldom needed, though:

1. Of each ``length`` bytes, the start whose next ``LEAD`` bytes have the least fingerprint
   stands for them.  Equal strings have equal representatives at equal places.  Strings in
   a row with one representative make a run, about one for each hundred bytes.
2. Suffixes at representatives are sorted by their lead, then by all that their run covers.
   Runs equal to a neighbour repeat whole; runs whose lead no neighbour shares don't repeat.
3. Only for runs that share a lead but differ elsewhere, each single suffix is sorted.

Both sorts deal suffixes out by sampled splitters, down to document and place, so that a
passage found everywhere spreads over many buckets; the first and last suffix of each
bucket are compared across its edges.  Heads are compared by 64-bit fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from solstice.llm.components import broadcast_arrays, saved, unused
from solstice.llm.span_hashes import SpanHashes

LEAD = 200
#: Long texts are taken in slices, which bounds memory; runs merely end at a slice's end.
SLICE = 1 << 19
#: For cuts at the edges of words.
BLANKS, LONGEST_WORD = b" \t\n\v\f\r", 100
PLACE = np.uint64((1 << 32) - 1)
SUFFIX = "lead long, whole long, doc_id long, start long, n long"


def runs(text: bytes, length: int) -> Iterator[np.ndarray]:
    """Rows (lead, whole, start, n): n strings in a row that share a representative."""
    lead = min(LEAD, max(1, length // 2))  # a longer one leaves few starts to choose from
    for at in range(0, len(text) - length + 1, SLICE):
        hashes = SpanHashes(text[at:at + SLICE + length - 1])
        leads = hashes.windows(lead)
        strings, width = len(leads) - (length - lead), length - lead + 1
        least, span = (leads & ~PLACE) | np.arange(len(leads), dtype=np.uint64), 1
        while 2 * span <= width:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        least = np.minimum(least[:strings], least[width - span:width - span + strings]) & PLACE
        first = np.flatnonzero(np.diff(least, prepend=PLACE))
        n = np.diff(first, append=strings)
        yield np.stack([leads[least[first].astype(np.int64)].view(np.int64),
                        hashes.of(first, first + n - 1 + length).view(np.int64), first + at, n])


def batch(columns: list[np.ndarray], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column) for column in columns], names=names)


def with_neighbours(suffixes: DataFrame) -> DataFrame:
    """Sorted suffixes that share their lead with a neighbour: ``same`` if all of it, ``asks`` if not all.

    A suffix between an equal and a merely similar one is both.  ``later`` marks those equal to one
    with a smaller (document, place).
    """
    names = ["lead", "whole", "doc_id", "start", "n"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, held, before, at_edge = TaskContext.get().partitionId(), None, (False, False), 0

        def flagged(rows, same, near, edge):
            asks = (near[0] & ~same[0]) | (near[1] & ~same[1])
            later, same = same[0], same[0] | same[1]
            keep = same | asks | (edge >= 0)
            return batch([column[keep] for column in [*rows, same, later, asks, np.full(len(same), bucket), edge]],
                         [*names, "same", "later", "asks", "bucket", "edge"])

        for new in batches:
            if not new.num_rows:
                continue
            rows = [column.to_numpy() for column in new.columns]
            if held:
                rows = [np.concatenate(both) for both in zip(held, rows)]
            near, same = rows[0][1:] == rows[0][:-1], rows[0][1:] == rows[0][:-1]
            same = same & (rows[1][1:] == rows[1][:-1])
            if len(near):
                edge = np.full(len(near), -1)
                edge[0], at_edge = at_edge, -1
                yield flagged([column[:-1] for column in rows], (np.append(before[0], same[:-1]), same),
                              (np.append(before[1], near[:-1]), near), edge)
                before = same[-1], near[-1]
            held = [column[-1:] for column in rows]
        if held:  # the last suffix of the bucket: 1, or 2 if it is the first too
            none = np.zeros(1, bool)
            yield flagged(held, (np.array([before[0]]), none), (np.array([before[1]]), none), np.array([2 if at_edge == 0 else 1]))

    found = saved(suffixes.select(*names).repartitionByRange(*names[:4]).sortWithinPartitions(*names[:4])
                  .mapInArrow(compare, f"{SUFFIX}, same boolean, later boolean, asks boolean, bucket long, edge long"), "suffixes")
    # Two rows at most for each bucket, in bucket order.
    order = Window.orderBy("bucket", "edge")
    beside = {"lag": F.col("edge").isin(0, 2), "lead": F.col("edge").isin(1, 2)}
    same, later, asks = F.col("same"), F.col("later"), F.col("asks")
    for name, counts in beside.items():
        alike = [F.coalesce(getattr(F, name)(key).over(order) == F.col(key), F.lit(False)) & counts for key in names[:2]]
        same, asks = same | (alike[0] & alike[1]), asks | (alike[0] & ~alike[1])
        if name == "lag":
            later = later | (alike[0] & alike[1])
    closed = found.where("edge >= 0").select(*names[2:], same.alias("same"), later.alias("later"), asks.alias("asks"))
    return found.where("edge < 0").select(*names[2:], "same", "later", "asks").union(closed)


def merged(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """(start, length) of what some spans cover, overlapping and touching ones as one."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    first = np.flatnonzero(np.append(True, starts[1:] > ends[:-1]))
    last = np.append(first[1:] - 1, len(starts) - 1)
    return [(int(starts[a]), int(ends[b] - starts[a])) for a, b in zip(first, last)]


def repeated_spans(documents: DataFrame, length: int = 400, id_column: str = "doc_id",
                   text_column: str = "text", keep_first: bool = False) -> DataFrame:
    """``doc_id`` and ``removed``: spans (start, length) in UTF-8 bytes, of documents that have any."""
    repeats = "later" if keep_first else "same"
    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("binary").alias("text"))
    texts = texts.where(F.length("text") >= length)

    def all_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for doc_id, text in zip(rows.column(0).to_pylist(), rows.column(1)):
                for lead, whole, start, n in runs(text.as_py(), length):
                    yield batch([lead, whole, np.full(len(n), doc_id), start, n], ["lead", "whole", "doc_id", "start", "n"])

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for doc_id, text, asked in zip(rows.column(0).to_pylist(), rows.column(1), rows.column(2).to_pylist()):
                text = text.as_py()
                for start, size in merged(*np.array([(run["start"], run["start"] + run["n"]) for run in asked]).T):
                    heads = SpanHashes(text[start:start + size + length - 1]).windows(length).view(np.int64)
                    yield batch([heads, heads, np.full(size, doc_id), np.arange(start, start + size), np.ones(size, np.int64)],
                                ["lead", "whole", "doc_id", "start", "n"])

    grouped = saved(with_neighbours(saved(texts.mapInArrow(all_runs, SUFFIX), "runs")), "neighbours")
    asked = grouped.where("asks").groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("asked"))
    singles = texts.join(broadcast_arrays(asked, "asked", 16), "doc_id").select("doc_id", "text", "asked").mapInArrow(single, SUFFIX)
    repeated = grouped.where(repeats).union(with_neighbours(saved(singles, "singles")).where(repeats))

    spans = F.pandas_udf(lambda found: found.map(lambda rows: [
        {"start": start, "length": size} for start, size in merged(
            np.array([row["start"] for row in rows]), np.array([row["start"] + row["n"] - 1 + length for row in rows]))]),
        "array<struct<start: long, length: long>>")
    return repeated.groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("found")).select(
        "doc_id", spans("found").alias("removed"))


def word_edges(text: bytes, start: int, end: int) -> tuple[int, int]:
    """The span with the words that its ends cut apart, so that one blank stays between the words around it.

    Where no word ends nearby, as in texts without blanks, the end stays where it is.
    """
    def outward(at: int, step: int) -> int:
        for place in range(at, at + step * LONGEST_WORD, step):
            if not 0 < place < len(text) or text[place - 1] in BLANKS or text[place] in BLANKS:
                return place
        return at

    start, end = outward(start, -1), outward(end, 1)
    before, after = start == 0 or text[start - 1] in BLANKS, end == len(text) or text[end] in BLANKS
    if before and after and end < len(text):
        end += 1
    elif before and after:
        start = max(0, start - 1)
    elif not before and not after and text[start] in BLANKS:
        start += 1
    return start, end


def without_repeats(documents: DataFrame, length: int = 400, id_column: str = "doc_id", text_column: str = "text",
                    keep_first: bool = False, whole_words: bool = False) -> DataFrame:
    """``documents`` with ``kept``, the bytes left of each text, and ``removed``, the spans taken out.

    Every copy of a repeated string goes, the first too unless ``keep_first`` is set, and strings are
    judged on the input.  First is the copy with the smallest id and place.  With ``whole_words``, words
    that a span cuts apart go with it (``removed`` lists the spans as found).  A null text counts as empty; shorter texts than ``length`` stay whole, with no
    spans.  Ids must be unique; a text without an id stays whole.  Columns of these two
    names are replaced.
    """
    def cut(texts: pd.Series, removed: pd.Series) -> pd.Series:
        out = []
        for text, spans in zip(texts, removed):
            at, kept = 0, []
            for span in () if spans is None else spans:
                start, end = span["start"], span["start"] + span["length"]
                if whole_words:
                    start, end = word_edges(text, start, end)
                kept.append(text[at:max(at, start)])
                at = max(at, end)
            out.append(b"".join([*kept, text[at:]]))
        return pd.Series(out, dtype=object)

    documents = documents.drop("removed", "kept")
    own = unused("found_id", documents)
    found = saved(repeated_spans(documents, length, id_column, text_column, keep_first), "spans").withColumnRenamed("doc_id", own)
    joined = documents.join(broadcast_arrays(found, "removed", 16), F.col(id_column) == F.col(own), "left")
    text = F.coalesce(F.col(text_column).cast("binary"), F.lit(b""))
    return joined.drop(own).withColumn("kept", F.pandas_udf(cut, "binary")(text, "removed"))
