"""A text-quality score from two compression dictionaries.

One zstandard dictionary is built from texts marked good, one from texts marked bad.  A
text that packs smaller with the good one resembles good texts; the difference of the two
packed sizes over the text's size, put through a logistic curve fitted on labelled texts
that neither dictionary has seen, is the score.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solstice.llm.components import saved

LEVEL = 3
DICTIONARY_BYTES = 64_000
#: Texts are packed in pieces, as later parts of a long one would match its own beginning, not the dictionary.
PIECE_BYTES = 4096


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of bad and good text, and the logistic curve's offset and slope."""

    bad: bytes
    good: bytes
    offset: float = 0.0
    slope: float = 0.0

    def difference(self, text: str | None) -> float:
        """Bytes that the good dictionary saves against the bad one, per byte of text."""
        raw = (text or "").encode("utf-8", "surrogatepass")
        pieces = [raw[at:at + PIECE_BYTES] for at in range(0, len(raw), PIECE_BYTES)] or [raw]
        bad, good = (sum(len(compressor(words).compress(piece)) for piece in pieces) for words in (self.bad, self.good))
        return (bad - good) / (len(raw) + 50)

    def score(self, difference):
        return 1 / (1 + np.exp(-np.clip(self.offset + self.slope * difference, -30, 30)))


@lru_cache(4)
def compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    known = zstandard.ZstdCompressionDict(dictionary)
    known.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=known, write_checksum=False, write_content_size=False,
                                    write_dict_id=False)


def build_dictionary(texts: list[bytes]) -> bytes:
    """A trained dictionary; where the texts are too few to train one, the texts themselves."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, texts).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(texts)[:DICTIONARY_BYTES] or b"\n" * 8


def fit_curve(values: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Offset and slope of a slightly damped logistic regression on one value."""
    scale = values.std() or 1.0
    data = np.stack([np.ones(len(values)), values / scale], 1)
    weights = np.zeros(2)
    damping = np.diag([1e-3, 1e-1])
    for _ in range(steps):
        guess = 1 / (1 + np.exp(-np.clip(data @ weights, -30, 30)))
        slope = data.T @ (labels - guess) - damping @ weights
        weights += np.linalg.solve((data.T * (guess * (1 - guess))) @ data + damping, slope)
    return float(weights[0]), float(weights[1] / scale)


def labelled_sample(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text",
                    label: str = "quality", samples: int = 4000, longest: int = 32_768) -> DataFrame:
    """The texts and labels that ``fit_quality_model`` learns from with the same bounds.

    Only ids, text hashes and labels are joined and ranked.  Texts are then read for the
    chosen ids alone, so none passes through a shuffle.
    """
    hashed = documents.where(F.length(text) <= longest).select(id_column, F.xxhash64(text).alias("_place"))
    marked = hashed.join(labels.where(F.col(label).isin(0, 1)).select(id_column, label), id_column).distinct()
    lowest = [marked.where(F.col(label) == mark).orderBy("_place", id_column).limit(samples) for mark in (0, 1)]
    chosen = saved(lowest[0].union(lowest[1]), "labelled_ids")  # two times ``samples`` rows at most
    texts = documents.select(id_column, text).withColumn("_place", F.xxhash64(text))
    return saved(texts.join(F.broadcast(chosen), [id_column, "_place"]).select(text, label), "labelled_texts")


def fit_quality_model(labelled: DataFrame, text: str = "text", label: str = "quality", samples: int = 4000,
                      longest: int = 32_768) -> QualityModel:
    """Learn from at most ``samples`` texts of each label, each up to ``longest`` characters.

    The sample is the lowest text hashes, the same in every run.  Three of four sampled
    texts go into the dictionaries, the rest into the curve.  Rows without text or label
    are left out; with only one label or none, every text gets about the same score.
    """
    usable = (labelled.where(F.col(label).isin(0, 1) & (F.length(text) <= longest))
              .select(F.col(text).alias("text"), F.col(label).cast("int").alias("label"),
                      F.xxhash64(text).alias("place")))
    rows = [row for mark in (0, 1)
            for row in usable.where(F.col("label") == mark).orderBy("place", "text").limit(samples).collect()]
    build = [row for row in rows if row.place % 4]
    model = QualityModel(*(build_dictionary([row.text.encode() for row in build if row.label == mark])
                           for mark in (0, 1)))
    rest = [row for row in rows if not row.place % 4] or rows
    if not rest:
        return model
    curve = fit_curve(np.array([model.difference(row.text) for row in rest]), np.array([row.label for row in rest]))
    return QualityModel(model.bad, model.good, *curve)


def quality_score(text: Column | str, model: QualityModel) -> Column:
    """From 0 to 1, higher for better text.  A null text is scored like an empty one."""
    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([model.difference(text) for text in texts], float)))

    return scored(text)
