"""Line-first cleaning: drop bad lines, then documents that lost too much text with them.

Each line with a word is held against three kinds of rules: punctuation, navigation and
boilerplate.  A document stays if what is left of it is at least ``min_kept`` of its
characters and its word statistics are sound.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solstice.llm.components import unused

SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
#: Marks that end or divide sentences; a line of prose has one, if not always at its end.
MARKS = re.compile(r"[.!?:;,…。！？、，।؟،]")
#: Repeated exclamation or question marks, and runs of symbols.
NOISE = re.compile(r"[!?]{2,}|[#*$%&<>]{2,}")
MENU = re.compile(r"\s[|»›•>·]\s")
#: Phrases of page furniture, in lower case.
BOILERPLATE = re.compile(
    r"all rights reserved|cookie policy|privacy policy|terms of (?:use|service)|enable javascript|"
    r"accept (?:all )?cookies|click here|sign up for our newsletter|subscribe to our|share on (?:facebook|twitter)|"
    r"skip to (?:main )?content|back to top|lorem ipsum")

RESULT = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, kept_share double, kept boolean, clean_text string")


def repeated_window_words(words: list[bytes], size: int = WINDOW) -> int:
    """How many words lie in windows of ``size`` words that occur at least twice."""
    windows = len(words) - size + 1
    if windows < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    keys = np.zeros(windows, np.uint64)
    for k in range(size):
        keys = keys * np.uint64(0x9E3779B97F4A7C15) + hashes[k:k + windows]
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    # Equal windows have equal keys; the words themselves rule out chance.
    places = np.flatnonzero(np.isin(keys, twice)).tolist()
    counts = Counter(tuple(words[i:i + size]) for i in places)
    covered = np.zeros(len(words), bool)
    for i in places:
        if counts[tuple(words[i:i + size])] > 1:
            covered[i:i + size] = True
    return int(covered.sum())


def good_line(line: str) -> bool:
    """Whether a line with a word passes the punctuation, navigation and boilerplate rules."""
    words = line.count(" ") + 1
    if words >= 4 and not MARKS.search(line):
        return False
    if len(NOISE.findall(line)) * 10 > words:
        return False
    if len(MENU.findall(line)) * 5 > words:
        return False
    return not BOILERPLATE.search(line.lower()) or words > 40


def judge(text: str | None, min_kept: float) -> tuple:
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()
    lines = text.split("\n")
    full = [line for line in lines if line.strip(SPACE)]
    repeats = repeated_window_words(words)
    failed = len(words) < 20 or 100 * repeats > 30 * len(words)
    bad = {line for line in full if not good_line(line)}
    share = sum(len(line) for line in full if line not in bad) / max(1, sum(map(len, full)))
    return (len(words), len(text) - sum(map(text.count, SPACE)), sum(map(text.count, SYMBOLS)),
            len(full) - len(set(full)), repeats, failed, share, not failed and share >= min_kept,
            "\n".join(line for line in lines if line not in bad))


def line_quality(text: Column | str, min_kept: float = 0.5) -> Column:
    """Word statistics, the text without its bad lines and the verdict, as one struct.

    Words are runs of anything but ASCII white space.  A null or empty text has no words
    and is rejected (``base_failed``); so is one under 20 words, or with over 30 % of its
    words in repeated windows.  Long texts are read whole.
    """
    names = [field.split()[0] for field in RESULT.split(", ")]

    @F.pandas_udf(RESULT)
    def judged(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([judge(text, min_kept) for text in texts], columns=names)

    return judged(text)


def clean_documents(documents: DataFrame, text_column: str = "text", min_kept: float = 0.5) -> DataFrame:
    """The documents that pass, with their columns, and texts without their bad lines."""
    # Filters can't cross the generator, so each text is judged once.
    found = unused("found", documents)
    judged = documents.withColumn(found, F.explode(F.array(line_quality(F.col(text_column), min_kept))))
    return judged.where(F.col(found)["kept"]).withColumn(text_column, F.col(found)["clean_text"]).drop(found)
