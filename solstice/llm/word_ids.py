"""Encoding many texts word by word, where each distinct word is worked out once.

Words are cut at bytes of the texts.  Arrow tells them apart, finds those that are known, and joins
the ids of a text from those of its words, so Python only meets new words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Looking words up takes a pass over all known ones, which pays if these are at most this many times as many.
PAYS = 64


def cut_words(data: np.ndarray, starts: np.ndarray, space: bytes) -> np.ndarray:
    """Where words start in the bytes of some texts: at each text, run of spaces and line end, and after a line end."""
    cut = np.zeros(len(data) + 1, bool)
    marks = data == space[0]
    for i in range(1, len(space)):
        marks[:-i] &= data[i:] == space[i]
        marks[-i:] = False
    cut[:-1] = marks
    cut[len(space):-1] &= ~marks[:-len(space)]
    lines = np.flatnonzero(data == ord("\n"))
    cut[lines] = cut[lines + 1] = cut[starts] = True
    cut[-1] = False
    return np.flatnonzero(cut)


class WordIds:
    """Ids of words, as bytes of 32-bit integers, worked out when first met."""

    #: How a space is spelled in the texts; None if they are not to be cut at all.
    space: bytes | None = b" "
    #: How many words are kept; beyond that, only those of the latest texts stay.
    most_known = 2_000_000
    #: Bytes of text taken at once, which bounds memory; a longer text is taken alone.
    together = 1 << 24

    def __init__(self):
        self.known_words, self.known_ids = pa.array([], pa.large_string()), pa.array([], pa.large_binary())

    def work_out(self, word: str) -> bytes:
        raise NotImplementedError

    def of(self, words: pa.Array) -> pa.Array:
        """The ids of some distinct words."""
        if len(self.known_words) > PAYS * len(words):
            return self.worked_out(words)
        at = pc.index_in(words, value_set=self.known_words)
        new = words.filter(at.is_null())
        ids = self.worked_out(new)
        is_new = at.is_null().to_numpy(zero_copy_only=False)
        places = np.where(is_new, len(self.known_ids) + np.cumsum(is_new) - 1, at.fill_null(0).to_numpy())
        found = pa.concat_arrays([self.known_ids, ids]).take(pa.array(places))
        if len(self.known_words) + len(new) > self.most_known:
            self.known_words, self.known_ids, new, ids = self.known_words[:0], self.known_ids[:0], words, found
        short = pc.less(pc.binary_length(new), 100)
        self.known_words = pa.concat_arrays([self.known_words, new.filter(short)])
        self.known_ids = pa.concat_arrays([self.known_ids, ids.filter(short)])
        return found

    def worked_out(self, words: pa.Array) -> pa.Array:
        return pa.array(map(self.work_out, words.to_numpy(zero_copy_only=False)), pa.large_binary())

    def join_words(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text's words in a row; a null text has none."""
        texts = texts.cast(pa.large_string()).fill_null("")
        first, ends = 0, np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(ends, ends[first] + self.together, "right")) - 1)
            yield from self.join_some(texts.buffers()[2], ends[first:last + 1])
            first = last

    def join_some(self, data: pa.Buffer, ends: np.ndarray) -> list[bytes]:
        if ends[0] == ends[-1]:
            return [b""] * (len(ends) - 1)
        data, ends = data.slice(int(ends[0]), int(ends[-1] - ends[0])), ends - ends[0]
        starts = cut_words(np.frombuffer(data, np.uint8), ends[:-1], self.space) if self.space else np.unique(ends)[:-1]
        starts = np.append(starts, ends[-1])
        words = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), data).dictionary_encode()
        joined = self.of(words.dictionary).take(words.indices)
        ids = memoryview(joined.buffers()[2])
        places = np.frombuffer(joined.buffers()[1], np.int64)[np.searchsorted(starts, ends)].tolist()
        return [bytes(ids[start:end]) for start, end in zip(places, places[1:])]
