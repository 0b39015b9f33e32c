"""Packing pieces of documents into sequences of a fixed capacity, with as few as possible.

Only lengths matter, and there are at most ``capacity`` of them, so the plan is made from
the count of each length, whatever the number of pieces.  Large lengths are put into
groups of equal cardinality and rounded up to the largest in their group; sequences are
laid out for these few sizes; the actual lengths take the places of the rounded ones; and
small pieces go where the least room is left that holds them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solstice.llm.numbering import number_rows
from solstice.llm.word_tokens import word_tokens

GROUPS = 256


class Stretch(NamedTuple):
    """Sequences in a row that are filled alike."""

    first: int
    count: int
    used: int


class Slot(NamedTuple):
    """Pieces of one length, by rank, one for each of some sequences in a row, at one offset."""

    length: int
    rank: int
    count: int
    sequence: int
    offset: int


class Plan:
    """Places for all pieces of each length."""

    def __init__(self, counts: dict[int, int], capacity: int, groups: int = GROUPS):
        self.capacity, self.slots, self.sequences = capacity, [], 0
        self.left, self.next = dict(counts), defaultdict(int)
        self.room: dict[int, list[Stretch]] = defaultdict(list)  # stretches by what they can still take
        self.lay_out_large(groups, capacity // 8)
        self.fit_small()

    def put(self, stretch: Stretch, length: int) -> Stretch:
        """One piece of ``length`` at the end of each sequence of a stretch."""
        self.slots.append(Slot(length, self.next[length], stretch.count, stretch.first, stretch.used))
        self.next[length] += stretch.count
        self.left[length] -= stretch.count
        return stretch._replace(used=stretch.used + length)

    def open(self, count: int) -> Stretch:
        self.sequences += count
        return Stretch(self.sequences - count, count, 0)

    def close(self, stretch: Stretch) -> None:
        self.room[self.capacity - stretch.used].append(stretch)

    def lay_out_large(self, groups: int, small: int) -> None:
        large = sorted((n for n, count in self.left.items() if n > small and count), reverse=True)
        share = max(1, -(-sum(self.left[n] for n in large) // groups))
        members: list[list[list[int]]] = []  # of each group: [length, pieces], longest first
        free = 0
        for length in large:
            count = self.left[length]
            while count:
                if not free:
                    members.append([])
                    free = share
                taken = min(count, free)
                members[-1].append([length, taken])
                count, free = count - taken, free - taken
        sizes = np.array([group[0][0] for group in members], int)
        amounts = np.array([sum(n for _, n in group) for group in members], int)
        while amounts.any():
            chosen = self.configuration(sizes, amounts)
            kinds, times = np.unique(chosen, return_counts=True)
            count = int((amounts[kinds] // times).min())
            amounts[kinds] -= count * times
            stretches = [self.open(count)]
            for kind in chosen:
                stretches = [part for stretch in stretches for part in self.substitute(stretch, members[kind])]
            for stretch in stretches:
                self.close(stretch)

    def configuration(self, sizes: np.ndarray, amounts: np.ndarray) -> list[int]:
        """Groups whose rounded sizes fill a sequence: the largest left, then what fits best."""
        left = amounts.copy()
        chosen, room = [], self.capacity
        while (fitting := np.flatnonzero((left > 0) & (sizes <= room))).size:
            own = sizes[fitting]
            if chosen and room < 3 * own[0]:
                # The fullest pair, or one alone where no pair is fuller.
                sums = own[:, None] + own[None, :]
                sums[np.arange(len(own)), np.arange(len(own))] *= left[fitting] > 1
                sums[sums > room] = 0
                one, two = divmod(int(sums.argmax()), len(own))
                if sums[one, two] > own[0]:
                    pair = [int(fitting[one]), int(fitting[two])]
                    return chosen + pair
                return chosen + [int(fitting[0])]
            chosen.append(int(fitting[0]))
            left[chosen[-1]] -= 1
            room -= int(own[0])
        return chosen

    def substitute(self, stretch: Stretch, members: list[list[int]]) -> Iterator[Stretch]:
        """Actual pieces of a group in place of its rounded size."""
        first, count = stretch.first, stretch.count
        while count:
            length, left = members[0]
            taken = min(left, count)
            yield self.put(Stretch(first, taken, stretch.used), length)
            first, count = first + taken, count - taken
            members[0][1] -= taken
            if not members[0][1]:
                members.pop(0)

    def fit_small(self) -> None:
        for length in sorted((n for n, count in self.left.items() if count), reverse=True):
            while self.left[length]:
                fitting = min((room for room, held in self.room.items() if held and room >= length), default=None)
                if fitting is None:
                    stretch = self.open(-(-self.left[length] * length // self.capacity))
                else:
                    stretch = self.room[fitting].pop()
                count = min(stretch.count, self.left[length])
                if count < stretch.count:
                    self.close(Stretch(stretch.first + count, stretch.count - count, stretch.used))
                self.close(self.put(stretch._replace(count=count), length))


def pack(pieces: DataFrame, key: str, length: str = "length", capacity: int = 2048) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, new or replaced; ``key`` spreads pieces for numbering.

    Lengths run from 1 to ``capacity``; others, nulls too, raise an error.  ``pieces`` is
    read three times, so hand in a written table.  Equal rows get places of their own.
    """
    counts = {row[length]: row["count"] for row in pieces.groupBy(length).count().collect()}  # capacity rows at most
    if any(n is None or not 0 < n <= capacity for n in counts):
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    plan = Plan(counts, capacity)
    slots = pieces.sparkSession.createDataFrame(
        [tuple(map(int, slot)) for slot in plan.slots],
        f"`{length}` long, _rank long, _count long, _sequence long, offset long")
    ranked = number_rows(pieces.drop("sequence_id", "offset"), length, key, "_number")
    # The plan's size depends on the capacity, not on the number of pieces.
    here = (F.col("_number") >= F.col("_rank")) & (F.col("_number") < F.col("_rank") + F.col("_count"))
    return (ranked.join(F.broadcast(slots), length).where(here)
            .withColumn("sequence_id", F.col("_sequence") + F.col("_number") - F.col("_rank"))
            .drop("_rank", "_count", "_sequence", "_number"))


def token_pieces(documents: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 2048,
                 id_column: str = "doc_id", text_column: str = "text", names_are_text: bool = False) -> DataFrame:
    """Each document's tokens and end id in pieces of at most ``capacity``.

    Gives ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian unsigned
    32-bit integers).  All pieces but a document's last are full; a null or empty text gives
    one piece with the end id alone.
    """
    fields = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                        ("ids", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end, size = word_tokens(tokenizer_file, names_are_text), np.uint32(end_id).tobytes(), 4 * capacity
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), words.encode_all(batch.column(1))):
                ids += end
                rows += [(doc_id, at // size, at // 4, min(size, len(ids) - at) // 4, ids[at:at + size])
                         for at in range(0, len(ids), size)]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), fields)], schema=fields)

    return documents.select(F.col(id_column).cast("long"), text_column).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary")
