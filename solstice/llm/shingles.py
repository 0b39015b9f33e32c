"""The set of five-word runs of a text, as 64-bit fingerprints that are the same in every process."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd

from solstice.llm.span_hashes import mix

WORDS = 5
#: Bytes of a text that are split into words at a time.
SLICE = 1 << 20
BLANK = re.compile(rb"[\t-\r ]")


def hashed(words: list[bytes]) -> np.ndarray:
    return pd.util.hash_array(np.array(words, dtype=object), categorize=False)


def word_hashes(text: str | None) -> np.ndarray:
    """A hash of each word, with A to Z in lower case; words end at ASCII white space."""
    data, found, start = (text or "").encode("utf-8", "surrogatepass"), [np.zeros(0, np.uint64)], 0
    while start < len(data):
        blank = BLANK.search(data, start + SLICE)
        end = blank.start() if blank else len(data)
        if words := data[start:end].lower().split():
            found.append(hashed(words))
        start = end
    return np.concatenate(found)


def shingles(text: str | None) -> np.ndarray:
    """Sorted fingerprints of a text's distinct runs of five words.

    A shorter text is one run; one without words has none.
    """
    words = word_hashes(text)
    if not len(words):
        return words
    runs = max(1, len(words) - WORDS + 1)
    found = mix(words[:runs])
    for at in range(1, min(WORDS, len(words))):
        found = mix(found + words[at:at + runs])
    return np.unique(found)
