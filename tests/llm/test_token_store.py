from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from solstice.llm.id_coder import decode_blocks, encode_blocks
from solstice.llm.token_store import read_tokens, write_tokens


def test_ids_survive_the_coder():
    draw = np.random.default_rng(3)
    for n in (0, 1, 5, 256, 257, 900):
        for top in (1, 2, 300, 50_257, 1 << 28):
            ids = draw.integers(0, top, n).astype(np.uint32)
            ids[n // 2:] = ids[:n - n // 2]
            assert (decode_blocks(encode_blocks(ids, 256)) == ids).all()
    with pytest.raises(ValueError):
        encode_blocks(np.array([1 << 28]))


def test_rare_large_ids_survive_the_coder():
    for start in (np.zeros(3000), np.arange(3000) % 31, np.arange(3000) * 7 % 60_000):
        ids = np.concatenate([start, [(1 << 28) - 1, 0, 1 << 20, (1 << 20) - 1, 1 << 27], start]).astype(np.uint32)
        assert (decode_blocks(encode_blocks(ids)) == ids).all()


def test_any_block_reads_alone_and_damage_shows():
    ids = np.arange(1000) % 70
    blocks = encode_blocks(ids, 300)
    assert (decode_blocks([blocks[2]]) == ids[600:900]).all()
    assert sum(len(block.data) for block in blocks) < 1000
    data = bytearray(blocks[1].data)
    data[20] ^= 4
    with pytest.raises(ValueError, match="block 1"):
        decode_blocks([blocks[0], blocks[1]._replace(data=bytes(data))])


def test_store_gives_back_each_documents_tokens(spark, odd_documents, tokenizers_dir, scratch):
    file = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    library = Tokenizer.from_file(file)
    twice = odd_documents.union(odd_documents.where("doc_id = 5"))
    write_tokens(twice, f"{scratch}/store", file, end_id=2)
    rows = sorted(read_tokens(spark, f"{scratch}/store").collect(), key=lambda r: r.start)
    texts = sorted((r.doc_id, r.text or "") for r in twice.collect())
    start = 0
    assert [r.doc_id for r in rows] == [doc_id for doc_id, _ in texts]
    for row, (_, text) in zip(rows, texts):
        ids = library.encode(text, add_special_tokens=False).ids + [2]
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert (row.start, row.n_tokens) == (start, len(ids))
        start += len(ids)


def test_empty_store(spark, odd_documents, tokenizers_dir, scratch):
    write_tokens(odd_documents.limit(0), f"{scratch}/none", os.path.join(tokenizers_dir, "byte_bpe_50k.json"), end_id=2)
    assert read_tokens(spark, f"{scratch}/none").count() == 0
