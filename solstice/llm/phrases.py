"""Words that stand together more often than chance would have it.

Phrases are counted in a trie of containers.  A container is a sorted list of phrases that begin alike
and their counts; one that grows too large bursts into containers for longer beginnings.  A full
trie is written as one run, container by container, and starts anew.  Runs are cut into ranges
of phrases and merged there, so a common first word takes several tasks.

Most phrases are rare, and a phrase is at most as frequent as any part of it.  So words and pairs
are first counted by their hashes, and those frequent enough are marked in a bitmap of fixed size.
Only phrases whose pairs are all marked are counted in the trie; hashes that fall together let some
rare ones through, but lose none.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import compress
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solstice.llm.components import saved, shuffles_freed
from solstice.llm.shingles import hashed
from solstice.llm.span_hashes import mix

#: Where phrases end, and how many words are taken at a time.
STOPS = re.compile(rb"[.,;:!?\n-\r]")
BATCH = 200_000
#: Bits of the bitmap (16 MB), in blocks.
BITS, BLOCK_BITS = 27, 17
#: Phrases in a container before it bursts, and in all containers before the trie is written.
BURST, FULL = 1 << 15, 2_000_000
#: Hashes that are counted at a time, and rows handed to Spark at a time.
HELD, ROWS = 2_000_000, 100_000
#: Bits for a word's number in a trie, so that three fit in a phrase's code, and how many of them choose a branch.
ID_BITS, BRANCH_BITS = 21, 7
ID = (1 << ID_BITS) - 1
END = hashed([b""])[0]


def word_batches(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[str, list[bytes]]]:
    """(language, words) of many texts at a time, with an empty word after each piece between stops."""
    for frame in frames:
        for lang, texts in frame.groupby("lang")["text"]:
            words: list[bytes] = []
            for text in texts:
                for piece in STOPS.split(text.encode("utf-8", "surrogatepass").lower()):
                    words += piece.split()
                    words.append(b"")
                if len(words) > BATCH:
                    yield lang, words
                    words = []
            yield lang, words


def sequence_hashes(lang: str, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each word and each pair of neighbours in this language, and which words are real."""
    own = hashed(words)
    real = own != END
    single = mix(own ^ hashed([lang.encode()])[0])
    pair = np.append(mix(single[:-1] + own[1:]), np.uint64(0)) if len(own) else single
    return np.stack([single, pair]), np.stack([real, np.append(real[:-1] & real[1:], False) if len(real) else real])


def hash_counts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``hash`` and ``n``: how often each word and pair occurs, by their hashes."""
    def counted(parts):
        found, times = np.unique(np.concatenate(parts), return_counts=True)
        for at in range(0, len(found), ROWS):
            yield pd.DataFrame({"hash": found[at:at + ROWS].view(np.int64), "n": times[at:at + ROWS]})

    parts, size = [], 0
    for lang, words in word_batches(frames):
        hashes, real = sequence_hashes(lang, words)
        parts.append(hashes[real])
        size += len(parts[-1])
        if size > HELD:
            yield from counted(parts)
            parts, size = [], 0
    if parts:
        yield from counted(parts)


def frequent_bitmap(texts: DataFrame, least: int) -> np.ndarray:
    """A bit for each hash that occurs at least ``least`` times; its size is the same for any table."""
    counts = texts.mapInPandas(hash_counts, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
    place = F.col("hash").bitwiseAND((1 << BITS) - 1)
    marked = counts.where(F.col("n") >= least).select(
        F.shiftright(place, BLOCK_BITS).alias("block"), place.bitwiseAND((1 << BLOCK_BITS) - 1).cast("int").alias("bit"))

    def packed(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        bits = np.zeros(1 << BLOCK_BITS, bool)
        bits[rows["bit"]] = True
        return pd.DataFrame([[key[0], np.packbits(bits, bitorder="little").tobytes()]], columns=["block", "bits"])

    bitmap = np.zeros((1 << BITS - BLOCK_BITS, 1 << BLOCK_BITS - 3), np.uint8)
    for row in marked.distinct().groupBy("block").applyInPandas(packed, "block long, bits binary").collect():
        bitmap[row["block"]] = np.frombuffer(row["bits"], np.uint8)
    return bitmap.ravel()


class WordNumbers(dict):
    """Numbers words in the order in which they are first asked for; the empty word is 0."""

    def __init__(self) -> None:
        super().__init__({b"": 0})

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


class Container(NamedTuple):
    """Distinct codes from ``first`` on, in ascending order, that differ in their last ``bits`` only, and their counts."""

    first: int
    bits: int
    codes: np.ndarray
    times: np.ndarray

    def grown(self, codes: np.ndarray, times: np.ndarray) -> list[Container]:
        """This container with some codes counted so many more times, or those that it bursts into."""
        codes = np.concatenate([self.codes, codes])
        order = np.argsort(codes, kind="stable")  # merges what is in order already
        codes = codes[order]
        starts = np.flatnonzero(np.diff(codes, prepend=-1))
        codes, times = codes[starts], np.add.reduceat(np.concatenate([self.times, times])[order], starts)
        if len(codes) <= BURST or not self.bits:
            return [self._replace(codes=codes, times=times)]
        bits = self.bits - BRANCH_BITS
        firsts = self.first + (np.arange(1 << BRANCH_BITS) << bits)
        cuts = np.searchsorted(codes, firsts[1:])
        return [Container(first, bits, *part) for first, *part in zip(firsts.tolist(), np.split(codes, cuts), np.split(times, cuts))]


class PhraseTrie:
    """Counts phrases of up to three words.

    A phrase is a code: the numbers of its words side by side, 0 where it has fewer.
    """

    def __init__(self) -> None:
        self.ids = WordNumbers()
        self.boxes = [Container(0, 3 * ID_BITS, *np.zeros((2, 0), np.int64))]
        self.size = 0

    def add(self, codes: np.ndarray, times: np.ndarray) -> None:
        """Count distinct codes, in ascending order, so many more times."""
        cuts = np.searchsorted(codes, [box.first for box in self.boxes[1:]]).tolist()
        boxes = []
        for box, start, end in zip(self.boxes, [0, *cuts], [*cuts, len(codes)]):
            boxes += box.grown(codes[start:end], times[start:end]) if start < end else [box]
        self.boxes, self.size = boxes, sum(len(box.codes) for box in boxes)

    def run(self) -> Iterator[tuple[pa.Array, pa.Array]]:
        """Phrases and their counts, those with the same first words side by side."""
        names = pa.array([word.decode("utf-8", "replace") or None for word in self.ids], pa.string())
        codes, times = (np.concatenate([box[i] for box in self.boxes]) for i in (2, 3))
        for at in range(0, len(codes), ROWS):
            words = [names.take(pa.array(codes[at:at + ROWS] >> shift & ID)) for shift in (2 * ID_BITS, ID_BITS, 0)]
            yield pc.binary_join_element_wise(*words, " ", null_handling="skip"), pa.array(times[at:at + ROWS])


def phrase_runs(bitmap: np.ndarray, longest: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts phrases with marked words and pairs; ``lang``, ``phrase`` and ``n``, and all words under the empty phrase."""
    def marked(hashes: np.ndarray) -> np.ndarray:
        place = hashes & np.uint64((1 << BITS) - 1)
        return (bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)

    def rows(langs: list[str], phrases: pa.Array, times: pa.Array) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), phrases, times], ["lang", "phrase", "n"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tries: dict[str, PhraseTrie] = {}
        totals: dict[str, int] = {}

        def run(lang: str) -> Iterator[pa.RecordBatch]:
            for phrases, times in tries.pop(lang).run():
                yield rows([lang] * len(times), phrases, times)

        for lang, words in word_batches(batch.to_pandas() for batch in batches):
            hashes, real = sequence_hashes(lang, words)
            totals[lang] = totals.get(lang, 0) + int(real[0].sum())
            single, pair = marked(hashes) & real
            pair[:-1] &= single[:-1] & single[1:]
            trie = tries.setdefault(lang, PhraseTrie())
            ids = np.zeros(len(words) + 2, np.int64)
            known = np.flatnonzero(single)
            ids[known] = np.fromiter(map(trie.ids.__getitem__, compress(words, single.tolist())), np.int64, len(known))
            codes = [ids[known] << 2 * ID_BITS]
            at = np.flatnonzero(pair)
            for length in range(2, longest + 1):
                codes.append(ids[at] << 2 * ID_BITS | ids[at + 1] << ID_BITS | (ids[at + 2] if length == 3 else 0))
                at = at[pair[at + 1]]
            trie.add(*np.unique(np.concatenate(codes), return_counts=True))
            # All languages' tries share the room.
            if sum(other.size for other in tries.values()) > FULL:
                yield from run(max(tries, key=lambda name: tries[name].size))
            elif len(trie.ids) > ID - 2 * BATCH:
                yield from run(lang)
        for lang in list(tries):
            yield from run(lang)
        yield rows(list(totals), pa.array([""] * len(totals), pa.string()), pa.array(totals.values(), pa.int64()))

    return counted


def phrase_counts(texts: DataFrame, least: int, longest: int) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` of all phrases that occur at least ``least`` times, and of the empty one: all words."""
    with shuffles_freed(texts.sparkSession):
        bitmap = frequent_bitmap(texts, least)
        runs = saved(texts.mapInArrow(phrase_runs(bitmap, longest), "lang string, phrase string, n long"), "phrase_runs")
        merged = runs.repartitionByRange("lang", "phrase").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
        return saved(merged.where((F.col("n") >= least) | (F.col("phrase") == "")), "phrases")


def collocations(documents: DataFrame, least: int = 10, longest: int = 3, covered_percent: int = 50, top: int = 2000,
                 text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """Each language's ``top`` phrases of 2 to ``longest`` (2 or 3) words by how much more often than chance they occur.

    Words are lower-cased from A to Z and separated by blanks; phrases end at punctuation and line
    ends.  A phrase that occurs ``a`` times is cut where its parts, which occur ``l`` and ``r`` times,
    explain it best; ``score`` is 1,000,000 a^2 / (l r), rounded down, and ties go to the earliest cut.  A
    phrase goes if a longer one around it has at least ``covered_percent`` of its occurrences.  Ties in
    rank go to the more frequent phrase, then to the first in byte order.  Null texts are empty, and a
    null language is ``und``.  Columns: lang, rank, phrase, a, l, r, n (all words of the language), score.
    """
    if longest not in (2, 3):
        raise ValueError("longest must be 2 or 3")
    texts = documents.select(F.coalesce(F.col(lang_column), F.lit("und")).alias("lang"),
                             F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    counts = phrase_counts(texts, least, longest)
    parts = counts.where("phrase != ''")
    words = F.split("phrase", " ")
    candidates = parts.select("lang", "phrase", F.col("n").alias("a"), words.alias("words")).where(F.size("words") > 1)

    join = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1))).select(
        "lang", "phrase", "a", "k", join(F.lit(1), F.col("k")).alias("first"), join(F.col("k") + 1, F.size("words")).alias("rest"))
    for name, side in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(parts.select("lang", F.col("phrase").alias(name), F.col("n").alias(side)), ["lang", name])
    # 14 digits each keep all products within the 38 that decimals have.
    a, l, r = (F.col(name).cast("decimal(14,0)") for name in "alr")
    scored = cuts.withColumns({"_top": a * a * F.lit(1_000_000).cast("decimal(7,0)"), "_under": l * r}).withColumn(
        "score", F.expr("_top div _under"))
    best = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    shorter = candidates.where(F.size("words") > 2).select("lang", "a", F.explode(F.array(
        join(F.lit(1), F.size("words") - 1), join(F.lit(2), F.size("words") - 1))).alias("phrase"))
    around = shorter.groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    kept = best.join(around, ["lang", "phrase"], "left").where(
        F.col("around").isNull() | (100 * F.col("around") < covered_percent * F.col("a"))).select("lang", "phrase", "a", "cut.*")

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # Ranked in parts first, so that no task sees all phrases of a language.
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    ahead = kept.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
    ranked = ahead.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    totals = counts.where("phrase = ''").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
