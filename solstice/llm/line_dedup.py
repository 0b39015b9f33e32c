"""Stretches of lines that occur in several places are kept once, where they come first.

Lines are compared sentence by sentence, so a passage is also found where it starts or ends within
a line.  Sentences are compared by a digest of their words in lower case, over all documents.  A
single one often agrees with another by chance, so those that an earlier place has go only where they
and their neighbours, repeated too, hold enough words together.  What is removed is given as spans of
the original text.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solstice.llm.components import saved, unused
from solstice.operators.stations import bounded_broadcast

#: A sentence found more often than this is looked up apart, so that its places don't meet in one task.
COMMON = 1000
#: Where the next sentence of a line starts.
NEXT_SENTENCE = re.compile(r"(?<=[.!?]\s)(?=\s*\S)")
#: A sentence of fewer words is taken together with the next in its line, as it says too little alone.
FEWEST_WORDS = 4


def sentence_digests(text: str | None) -> list[tuple[int, int, int, int, bool, int, bytes]]:
    """(number, start, length, words, inner, line_end, digest) of each sentence.

    ``inner`` tells whether the sentence follows another in its line.  ``line_end`` counts the
    characters of the line end, part of the length, if the sentence is the last in its line.
    """
    found, start = [], 0
    for line in (text or "").splitlines(keepends=True):
        if line.isspace():
            start += len(line)
            continue
        sentences, inner = NEXT_SENTENCE.split(line), False
        line_end = len(line) - len(line.splitlines()[0])
        words, length = [], 0
        for left, sentence in zip(range(len(sentences) - 1, -1, -1), sentences):
            words += sentence.lower().split()
            length += len(sentence)
            if left and len(words) < FEWEST_WORDS:
                continue
            digest = hashlib.blake2b(" ".join(words).encode("utf-8", "surrogatepass"), digest_size=16).digest()
            found.append((len(found), start, length, len(words), inner, 0 if left else line_end, digest))
            start, inner, words, length = start + length, True, [], 0
    return found


def long_stretches(sentences: list[dict], min_words: int) -> list[dict]:
    """(start, length) of what to cut: sentences, in order, that stand in a row of at least ``min_words`` words.

    Neighbours in a line make one span.  A line end goes only with the whole line.
    """
    numbers, words = (np.array([sentence[name] for sentence in sentences]) for name in ("number", "words"))
    first = np.flatnonzero(np.diff(numbers, prepend=-2) != 1)
    enough = np.repeat(np.add.reduceat(words, first) >= min_words, np.diff(first, append=len(sentences)))
    spans, whole = [], False
    for sentence, cut in zip(sentences, enough):
        if not cut:
            continue
        start, length = sentence["start"], sentence["length"]
        if sentence["inner"] and spans and spans[-1]["start"] + spans[-1]["length"] == start:
            spans[-1]["length"] += length
        else:
            spans.append({"start": start, "length": length})
            whole = not sentence["inner"]
        if not whole:
            spans[-1]["length"] -= sentence["line_end"]
    return spans


def without_spans(texts: pd.Series, spans: pd.Series) -> pd.Series:
    def cut(text, removed):
        if text is None or removed is None:
            return text
        kept, at = [], 0
        for span in removed:
            kept.append(text[at:span["start"]])
            at = span["start"] + span["length"]
        return "".join([*kept, text[at:]])

    return pd.Series([cut(*pair) for pair in zip(texts, spans)], dtype=object)


def remove_repeated_lines(documents: DataFrame, min_words: int = 20, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """``documents`` with repeated lines cut from the text, and ``removed``: their spans, or null.

    Of equal sentences, the first by (id, position) stays.  The others go if they and the repeated ones
    right before and after them hold at least ``min_words`` words; lines without words don't part them, and stay.
    Spans count characters of the original text; that of a whole line takes the line end with it.  A text
    that loses every line is left empty; null texts and rows with a null id stay as they
    are.  Rows with the same id count as one document.
    """
    sentences = F.pandas_udf(lambda texts: texts.map(sentence_digests), "array<struct<number: int, start: int, "
                             "length: int, words: int, inner: boolean, line_end: int, digest: binary>>")
    stretches = F.pandas_udf(lambda found: found.map(lambda sentences: long_stretches(sentences, min_words)),
                             "array<struct<start: int, length: int>>")
    rows = saved(documents.select(F.col(id_column).alias("id"), F.inline(sentences(text_column))).where("id is not null"),
                 "sentences")
    place = F.struct("id", "start")
    # Partial counts make a sentence found everywhere one row of each task.
    repeated = saved(rows.groupBy("digest").agg(F.min(place).alias("first"), F.count("*").alias("n"))
                     .where("n > 1"), "repeated_sentences")
    # At most one sentence in COMMON is a common one, so these few are sent to the others.
    common = bounded_broadcast(repeated.where(F.col("n") > COMMON).select("digest", F.col("first").alias("common")))
    marked = rows.join(common, "digest", "left")
    rare = marked.where("common is null").join(repeated.where(F.col("n") <= COMMON).select("digest", "first"), "digest")
    known = rare.drop("common").unionByName(marked.where("common is not null").withColumnRenamed("common", "first"))
    later = known.where(place != F.col("first")).groupBy("id").agg(
        F.array_sort(F.collect_set(F.struct("number", "start", "length", "words", "inner", "line_end"))).alias("sentences"))
    own = unused("found_id", documents)
    removed = later.select(F.col("id").alias(own), stretches("sentences").alias("removed")).where(F.size("removed") > 0)
    joined = documents.drop("removed").join(removed, F.col(id_column) == F.col(own), "left").drop(own)
    return joined.withColumn(text_column, F.pandas_udf(without_spans, "string")(text_column, "removed"))
