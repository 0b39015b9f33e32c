from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from solstice.llm.packing import Plan, pack, token_pieces


def check(rows, capacity):
    """Every sequence is filled from 0 without gaps or overlaps."""
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for held in sequences.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


def test_sequences_are_near_the_lower_bound(spark):
    draw = np.random.default_rng(4)
    lengths = np.minimum(512, np.maximum(1, draw.lognormal(4.6, 1.0, 20_000).astype(int))).tolist()
    pieces = spark.createDataFrame(list(enumerate(lengths)), "doc_id long, length long")
    rows = pack(pieces, "doc_id", capacity=512).collect()
    assert sorted(r.doc_id for r in rows) == list(range(20_000))
    assert check(rows, 512) <= 1.005 * sum(lengths) / 512 + 1


def test_perfect_fits_are_found():
    plan = Plan({70: 30, 30: 30, 60: 12, 40: 12, 100: 5}, 100)
    assert plan.sequences == 47


def test_odd_pieces(spark):
    pieces = spark.createDataFrame([(1, 5, 3), (1, 5, 3), (None, 10, 3)], "doc_id long, length long, offset int")
    rows = pack(pieces, "doc_id", capacity=10).collect()
    assert len(rows) == 3 and check(rows, 10) == 2
    assert pack(pieces.limit(0), "doc_id", capacity=10).count() == 0
    with pytest.raises(ValueError):
        pack(pieces, "doc_id", capacity=9)


def test_pieces_join_to_the_librarys_tokens(odd_documents, tokenizers_dir):
    file = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    library = Tokenizer.from_file(file)
    found = defaultdict(list)
    for row in token_pieces(odd_documents, file, end_id=0, capacity=16).collect():
        found[row.doc_id].append((row.piece, row.start, row.length, np.frombuffer(row.ids, "<u4").tolist()))
    for row in odd_documents.collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids + [0]
        assert sorted(found[row.doc_id]) == [(at // 16, at, len(ids[at:at + 16]), ids[at:at + 16])
                                             for at in range(0, len(ids), 16)]
