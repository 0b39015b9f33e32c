"""SentencePiece encoding for merge-type models, by backtracking instead of a merge queue.

An encoding is the right one exactly if each two neighbouring pieces are what merging
their joined text gives.  So each word is covered from the left with the longest piece
that fits the piece before it; where none fits, the position is marked as failed and the
search steps back.  An Aho-Corasick automaton finds the pieces at every position.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from solstice.llm.word_ids import WordIds

SPACE = "▁"
#: The score of two parts that no merge joins.
NEVER = float("-inf")


class PieceEncoder(WordIds):
    """Ids of words, as bytes of 32-bit integers, worked out when first asked for."""

    def __init__(self, model_file: str):
        super().__init__()
        self.model = SentencePieceProcessor(model_file=model_file)
        reserved = (self.model.is_control, self.model.is_unknown, self.model.is_byte)
        self.ids = {self.model.id_to_piece(i): i for i in range(len(self.model)) if not any(f(i) for f in reserved)}
        if any(self.model.is_unused(i) for i in self.ids.values()):
            raise ValueError("models with unused pieces are not supported")
        self.scores = {piece: self.model.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [self.model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.found = ahocorasick.Automaton()
        for piece in self.ids:
            self.found.add_word(piece, piece)
        self.found.make_automaton()
        #: What to try after a piece at the same place: the next shorter piece there, or else its first character.
        self.shorter = {piece: next(piece[:n] for n in range(len(piece) - 1, 0, -1) if n == 1 or piece[:n] in self.ids)
                        for piece in self.ids if len(piece) > 1}
        # No piece goes on past a space or holds a line end, so merges never cross these.
        inner = any(SPACE in piece.lstrip(SPACE) or "\n" in piece for piece in self.ids)
        self.space = None if inner else SPACE.encode()
        self.steps = lru_cache(1 << 16)(self._steps)
        self.fits = lru_cache(1 << 18)(self._fits)

    def _steps(self, piece: str) -> list[tuple[float, str, str]]:
        """How merging makes a piece: each next merge's score, and the first and last part before it.

        The best pair is merged first, the leftmost if equal.  Empty if merging never makes this piece.
        """
        parts, steps = list(piece), []
        while len(parts) > 1:
            scores = [self.scores.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
            if (best := max(scores)) == NEVER:
                return []
            steps.append((best, parts[0], parts[-1]))
            i = scores.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return [*steps, (NEVER, piece, piece)]

    def _fits(self, left: str, right: str) -> bool:
        """Whether merging the joined text gives these two pieces: no merge across their seam is ever the best."""
        ahead, behind = self.steps(left), self.steps(right)
        if not ahead or not behind:
            return False
        i = j = 0
        while True:
            (own, _, end), (other, start, _) = ahead[i], behind[j]
            across = self.scores.get(end + start, NEVER)
            if across > own and across >= other:
                return False
            if own == other == NEVER:
                return True
            if own >= other:
                i += 1
            else:
                j += 1

    def longest(self, word: str, at: int) -> str:
        """The longest piece at a place; a character without a piece stands alone."""
        end, piece = next(self.found.iter_long(word, at), (0, ""))
        return piece if end - len(piece) + 1 == at and piece else word[at]

    def pieces(self, word: str) -> list[str]:
        longest = {end - len(piece) + 1: piece for end, piece in self.found.iter_long(word)}
        failed = bytearray(len(word) + 1)
        out: list[str] = []
        at, piece = 0, longest.get(0) or word[0]
        while True:
            end = at + len(piece)
            if not failed[end] and (not out or self.fits(out[-1], piece)):
                out.append(piece)
                if end == len(word):
                    return out
                at, piece = end, longest.get(end) or self.longest(word, end)
                continue
            while (shorter := self.shorter.get(piece)) is None:
                failed[at] = 1
                piece = out.pop()
                at -= len(piece)
            piece = shorter

    def work_out(self, word: str) -> bytes:
        ids: list[int] = []
        for piece in self.pieces(word):
            known = self.ids.get(piece)
            ids += [self.bytes[b] for b in piece.encode()] if known is None else [known]
        return array("i", ids).tobytes()

    def encode_all(self, texts: pa.Array) -> Iterator[bytes]:
        """Ids of each text with the end id, as bytes of 32-bit integers; a null text has the end id alone."""
        end = np.int32(self.model.eos_id()).tobytes()
        normal = pa.array((self.model.normalize(text.as_py() or "") for text in texts), pa.large_string())
        return (ids + end for ids in self.join_words(normal))

    def encode(self, text: str) -> bytes:
        return next(self.encode_all(pa.array([text])))


@lru_cache(2)
def encoder(model_file: str) -> PieceEncoder:
    """One encoder for each worker process, so that its words stay known from task to task."""
    return PieceEncoder(model_file)


def lists(parts: list[bytes], kind: type = np.int32) -> pa.ListArray:
    """An Arrow list of integers for each packed part."""
    ends = np.cumsum([0, *map(len, parts)]) // np.dtype(kind).itemsize
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(parts), kind)))


def encode_pieces(text: Column | str, model_file: str) -> Column:
    """Piece ids of each text, with the end id last, as the sentencepiece library gives them.

    A null text is encoded like an empty one: the end id alone.
    """
    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        own = encoder(model_file)
        return lists(list(own.encode_all(texts)))

    return encoded(text)


def decode_pieces(ids: Column | str, model_file: str) -> Column:
    """The text that the ids stand for; null gives an empty text."""
    @F.arrow_udf("string")
    def decoded(lists_of_ids: pa.Array) -> pa.Array:
        model = encoder(model_file).model
        # Lists are read through numpy, which is much faster than number by number.
        return pa.array([model.decode(ids.values.to_numpy(zero_copy_only=False).tolist() if ids.is_valid else [])
                         for ids in lists_of_ids], pa.string())

    return decoded(ids)
