from __future__ import annotations

import random

import pytest

from solstice.llm import suffix_dedup
from solstice.llm.suffix_dedup import without_repeats


def expected(texts: list[str | None], length: int):
    """Bytes left and removed spans of each text, from all strings of ``length`` bytes."""
    raw = [(text or "").encode() for text in texts]
    seen: dict[bytes, int] = {}
    for text in raw:
        for at in range(len(text) - length + 1):
            seen[text[at:at + length]] = seen.get(text[at:at + length], 0) + 1
    for text in raw:
        gone = bytearray(len(text))
        for at in range(len(text) - length + 1):
            if seen[text[at:at + length]] > 1:
                gone[at:at + length] = b"\1" * length
        spans = [at for at in range(len(text)) if gone[at] and (at == 0 or not gone[at - 1])]
        yield bytes(byte for byte, out in zip(text, gone) if not out), len(spans)


def made_up_texts(seed: int) -> list[str | None]:
    """Random letters with shared passages, near copies, overlaps, runs of one letter; all invented."""
    draw = random.Random(seed)
    word = lambda n: "".join(draw.choice("abcdefghé") for _ in range(n))
    passage, base = word(130), word(400)
    texts = [None, "", "short", word(39), "a" * 300, "ab" * 90, base, base, base[:200] + "X" + base[200:], word(50) + base[100:141]]
    texts += [word(draw.randint(0, 90)) + passage[draw.randint(0, 60):] + word(draw.randint(0, 90)) for _ in range(30)]
    return texts + [word(500) for _ in range(5)]


@pytest.mark.parametrize("slice_size", [4 << 20, 64])
def test_same_bytes_as_comparing_all_strings(spark, monkeypatch, slice_size):
    monkeypatch.setattr(suffix_dedup, "LEAD", 16)
    monkeypatch.setattr(suffix_dedup, "SLICE", slice_size)
    texts = made_up_texts(slice_size)
    rows = spark.createDataFrame([(i, text, 1) for i, text in enumerate(texts)], "doc_id long, text string, kept int")
    found = {r.doc_id: r for r in without_repeats(rows.repartition(4), length=40).collect()}
    assert len(found) == len(texts)
    for i, (kept, spans) in enumerate(expected(texts, 40)):
        assert bytes(found[i].kept) == kept, i
        assert len(found[i].removed or []) == spans


def test_first_copies_can_stay_and_words_go_whole(spark):
    passage = " ".join(f"w{i:02}" for i in range(30))
    texts = [f"One {passage} ends.", f"Two x{passage}y ends.", f"{passage}", f"Four {passage[5:60]}"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: bytes(r.kept).decode() for r in without_repeats(rows, length=50, keep_first=True, whole_words=True).collect()}
    assert found == {0: texts[0], 1: "Two ends.", 2: "", 3: "Four"}


def test_regular_texts_without_a_common_string_stay_whole(spark):
    # Two patterns of 1,024 letters whose fingerprints are equal modulo powers of two.
    signs = [bin(i).count("1") % 2 for i in range(1024)]
    texts = ["".join("ab"[sign] for sign in signs), "".join("ba"[sign] for sign in signs)]
    found = without_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), length=1024).collect()
    assert sorted(bytes(row.kept).decode() for row in found) == sorted(texts)


def test_empty_table(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
