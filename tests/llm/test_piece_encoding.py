from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest

from solstice.llm.piece_encoding import PieceEncoder, decode_pieces, encode_pieces


@pytest.fixture(scope="module")
def model_file(tokenizers_dir):
    return os.path.join(tokenizers_dir, "piece_bpe_32k.model")


def test_same_ids_as_the_library_on_random_texts(model_file):
    own, draw = PieceEncoder(model_file), random.Random(5)
    parts = list(" ▁\n\tabcdeé日😀<>0x1\0") + ["the ", "ing", "  ", "tion ", "aaa", "    "]
    for _ in range(3000):
        text = "".join(draw.choice(parts) for _ in range(draw.randint(0, 40)))
        assert np.frombuffer(own.encode(text), np.int32).tolist() == own.model.encode(text, add_eos=True), repr(text)


def test_a_word_in_many_texts_is_covered_once(model_file, monkeypatch):
    own, met = PieceEncoder(model_file), []
    pieces = own.pieces
    monkeypatch.setattr(own, "pieces", lambda word: met.append(word) or pieces(word))
    texts = [None, "one and  two\n", "", "two and one", *["and one"] * 50]
    for _ in range(2):
        found = [np.frombuffer(ids, np.int32).tolist() for ids in own.encode_all(pa.array(texts))]
        assert found == own.model.encode([text or "" for text in texts], add_eos=True)
    assert len(met) == len(set(met))


def test_seams_agree_with_merging_the_joined_text(model_file):
    own, draw = PieceEncoder(model_file), random.Random(7)

    def merged(text):
        parts = list(text)
        while len(parts) > 1:
            scores = [own.scores.get(a + b, float("-inf")) for a, b in zip(parts, parts[1:])]
            if max(scores) == float("-inf"):
                break
            i = scores.index(max(scores))
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    pieces = sorted(own.ids)
    short = [piece for piece in pieces if len(piece) < 4]
    found = set()
    for _ in range(20000):
        left, right = draw.choice(pieces), draw.choice(short)
        found.add(own.fits(left, right))
        assert own.fits(left, right) == (merged(left + right) == [left, right]), (left, right)
    assert found == {True, False}


def test_columns_agree_with_the_library(spark, odd_documents, model_file):
    model = PieceEncoder(model_file).model
    encoded = odd_documents.select("text", encode_pieces("text", model_file).alias("ids"))
    rows = encoded.select("text", "ids", decode_pieces("ids", model_file).alias("back")).collect()
    assert len(rows) == odd_documents.count()
    for row in rows:
        assert row.ids == model.encode(row.text or "", add_eos=True)
        assert row.back == model.decode(row.ids)
    assert encoded.limit(0).count() == 0
