"""What the jobs over a folder of tables return, worked out again with plain library calls."""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from solstice.llm import jobs


@pytest.fixture(scope="module")
def texts(spark, small_tables) -> dict[int, str]:
    return {row.doc_id: row.text or "" for row in jobs.documents(spark, small_tables).collect()}


def by_id(rows) -> dict:
    return {row.doc_id: row for row in rows.collect()}


def crc32(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_pieces_match_the_sentencepiece_library(spark, small_tables, texts):
    library = sentencepiece.SentencePieceProcessor(model_file=jobs.tokenizer_file("piece_bpe_32k.model"))
    found = by_id(jobs.piece_encoding(spark, small_tables))
    for doc_id, text in texts.items():
        ids = library.encode(text, add_eos=True)
        digests = [hashlib.sha256(value.encode()).hexdigest() for value in (" ".join(map(str, ids)), library.decode(ids))]
        assert list(found[doc_id][1:4]) == [len(ids), *digests]


def test_shards_describe_their_texts_and_number_them(spark, small_tables, texts):
    rows = jobs.shards(spark, small_tables).collect()
    assert {(row.doc_id, row.size, row.text_crc32) for row in rows} == {
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode())) for doc_id, text in texts.items()}
    sizes = Counter(row.shard for row in rows)
    assert {(row.shard, row.slot) for row in rows} == {(shard, slot) for shard, n in sizes.items() for slot in range(n)}
    assert all(row.grown_shard in (row.shard, 24) for row in rows)


def test_token_files_and_packed_pieces_match_the_tokenizers_library(spark, small_tables, texts):
    library, before = Tokenizer.from_file(jobs.tokenizer_file("byte_bpe_50k.json")), 0
    found = by_id(jobs.token_files(spark, small_tables))
    for doc_id in sorted(texts):
        ids = library.encode(texts[doc_id], add_special_tokens=False).ids + [2]
        assert tuple(found[doc_id]) == (doc_id, before, len(ids), crc32(ids))
        before += len(ids)
    library = Tokenizer.from_file(jobs.tokenizer_file("word_bpe_49k.json"))
    expected = set()
    for doc_id, text in texts.items():
        ids = library.encode(text, add_special_tokens=False).ids + [0]
        expected |= {(doc_id, at // 2048, at, len(ids[at:at + 2048]), crc32(ids[at:at + 2048])) for at in range(0, len(ids), 2048)}
    packed = jobs.packed_sequences(spark, small_tables).collect()
    assert {tuple(row)[:5] for row in packed} == expected and len(packed) == len(expected)
    filled = Counter()
    for row in sorted(packed, key=lambda row: (row.sequence_id, row.offset)):
        assert row.offset == filled[row.sequence_id]
        filled[row.sequence_id] += row.length
    assert max(filled.values()) <= 2048


def test_repeated_strings_count_what_they_remove(spark, small_tables, texts):
    raw = {doc_id: text.encode() for doc_id, text in texts.items()}
    seen = Counter(hash(text[at:at + 400]) for text in raw.values() for at in range(len(text) - 399))
    found = by_id(jobs.repeated_strings(spark, small_tables))
    for doc_id, text in raw.items():
        gone = np.zeros(len(text) + 1, bool)
        for at in range(len(text) - 399):
            if seen[hash(text[at:at + 400])] > 1:
                gone[at:at + 400] = True
        kept = np.frombuffer(text, np.uint8)[~gone[:-1]].tobytes()
        spans = int((gone[1:] < gone[:-1]).sum())
        assert tuple(found[doc_id]) == (doc_id, len(text), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest())


def test_scores_mark_what_the_model_has_not_seen(spark, small_tables, texts):
    for row in jobs.quality_scores(spark, small_tables).collect():
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)


def test_word_statistics(spark, small_tables, texts):
    found = by_id(jobs.line_quality(spark, small_tables))
    for doc_id, text in texts.items():
        words = text.encode().split()
        assert found[doc_id].n_words == len(words)
        assert found[doc_id].word_chars == sum(len(word.decode()) for word in words)
        assert found[doc_id].n_symbols == sum(map(text.count, "#*$%&|<>"))
