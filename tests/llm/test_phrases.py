from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from solstice.llm import phrases
from solstice.llm.phrases import PhraseTrie, collocations


def expected(texts, least, longest, top):
    counts, words = {}, Counter()
    for lang, text in texts:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            found = re.findall(r"[^ \t]+", piece)
            words[lang] += len(found)
            counts.setdefault(lang, Counter()).update(
                tuple(found[i:i + k]) for k in range(1, longest + 1) for i in range(len(found) - k + 1))
    for lang, count in counts.items():
        candidates = {phrase: a for phrase, a in count.items() if len(phrase) > 1 and a >= least}
        covered = {part for phrase, a in candidates.items() if len(phrase) == 3 for part in (phrase[:2], phrase[1:]) if 2 * a >= count[part]}
        rows = []
        for phrase, a in candidates.items():
            if phrase not in covered:
                score, _, l, r = min((10**6 * a * a // (count[phrase[:k]] * count[phrase[k:]]), k, count[phrase[:k]], count[phrase[k:]])
                                     for k in range(1, len(phrase)))
                rows.append((-score, -a, " ".join(phrase).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:top], 1):
            yield lang, rank, phrase.decode(), -a, l, r, words[lang], -score


@pytest.mark.parametrize("longest", [2, 3])
def test_same_phrases_as_counting_them_all(spark, monkeypatch, longest):
    monkeypatch.setattr(phrases, "BURST", 5)
    monkeypatch.setattr(phrases, "FULL", 60)
    monkeypatch.setattr(phrases, "BATCH", 50)
    draw = random.Random(longest)
    words = ["New", "york", "CITY", "the", "Éa", "éa", "x y", "日本", "a", "b"]
    texts = [(draw.choice(["en", "de", None]), "".join(
        draw.choice(words) + draw.choice([" ", " ", " ", "\t", ", ", "\n", "  "]) for _ in range(draw.randint(0, 60)))) for _ in range(60)]
    texts += [("en", None), ("fr", ""), ("en", " ".join(words * 30)), ("en", "the the the the")]
    rows = spark.createDataFrame([(*row, 0, 0) for row in texts], "lang string, text string, n int, phrase int")
    found = collocations(rows.repartition(3), least=4, longest=longest, top=40).collect()
    assert sorted(map(tuple, found)) == sorted(expected(texts, 4, longest, 40))


def test_a_trie_of_bursting_containers_counts_each_phrase_once(monkeypatch):
    monkeypatch.setattr(phrases, "BURST", 5)
    trie, counted, draw = PhraseTrie(), Counter(), np.random.default_rng(5)
    for _ in range(6):
        words = draw.integers(0, 400, (300, 3)) ** 2 // 400
        words[:, 0] += 1
        words[words[:, 1] == 0, 2] = 0
        codes = np.unique([first << 42 | second << 21 | third for first, second, third in words.tolist()])
        trie.add(codes, np.full(len(codes), 2))
        counted.update({code: 2 for code in codes.tolist()})
    for number in range(1, 402):
        assert trie.ids[b"w%d" % number] == number
    assert trie.size == len(counted) and len(trie.boxes) > 100
    spelled = {" ".join(f"w{code >> shift & (1 << 21) - 1}" for shift in (42, 21, 0) if code >> shift & (1 << 21) - 1): n
               for code, n in counted.items()}
    found = [pair for texts, times in trie.run() for pair in zip(texts.to_pylist(), times.to_pylist())]
    assert len(found) == len(spelled) and dict(found) == spelled


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
