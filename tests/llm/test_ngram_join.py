from __future__ import annotations

import random
import sys

import numpy as np
import pytest

from solstice.llm import set_groups
from solstice.llm.near_dedup import near_duplicates
from solstice.llm.ngram_join import ngram_join
from solstice.llm.set_tree import SetTree
from solstice.llm.shingles import shingles

from .test_near_dedup import smallest_reachable


def test_the_tree_finds_what_comparing_all_finds():
    draw = np.random.default_rng(1)
    base = [draw.integers(0, 2**63, draw.integers(1, 300)).astype(np.uint64) for _ in range(12)]
    sets = [np.unique(np.concatenate([found[draw.random(len(found)) > 0.1], draw.integers(0, 2**63, 5).astype(np.uint64)]))
            for found in base for _ in range(25)]
    tree, among = SetTree(sets, 80), draw.random(len(sets)) > 0.2
    for found in sets[::7]:
        similar = {i for i, other in enumerate(sets) if among[i] and
                   100 * len(np.intersect1d(found, other)) >= 80 * len(np.union1d(found, other))}
        assert set(tree.similar(found, among).tolist()) == similar


@pytest.mark.parametrize("chunk", [4_000_000, 3000])
def test_same_groups_as_comparing_all_pairs(spark, monkeypatch, chunk):
    monkeypatch.setattr(set_groups, "CHUNK", chunk)
    draw = random.Random(chunk)
    words = [f"w{i}" for i in range(400)]
    texts: list[str | None] = [None, "", " \n", "one two", "One  two", "one two three four five", "x" * 5000]
    for size in (12, 40, 150):  # copies with a few words changed: some linked to one another only through others
        base = [draw.choice(words) for _ in range(size)]
        for _ in range(30):
            copy = base[:draw.randint(size * 8 // 10, size)]
            for _ in range(draw.randint(0, size // 40)):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            texts.append(" ".join(copy))
    passage = " ".join(draw.choice(words) for _ in range(30))  # shared by texts that are not alike
    texts += [" ".join(draw.choice(words) for _ in range(60)) + " " + passage for _ in range(30)] + [texts[10]] * 3
    sets = [set() if not (text or "").split() else
            {tuple(text.lower().split()[i:i + 5]) for i in range(max(1, len(text.split()) - 4))} for text in texts]
    linked = lambda a, b: bool(sets[a]) and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    rows = spark.createDataFrame([(i, text, 0) for i, text in enumerate(texts)] + [(None, "one two", 0)], "doc_id long, text string, id int")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join(rows.repartition(3)).collect()}
    assert found == {i: (len(sets[i]), c) for i, c in enumerate(smallest_reachable(len(texts), linked))}


@pytest.mark.parametrize("job", [ngram_join, near_duplicates])
def test_chains_of_shared_passages_make_no_large_groups(spark, monkeypatch, job):
    module, compared = sys.modules[job.__module__], []

    def watched(texts, groups, links):
        compared.extend(row["count"] for row in groups.groupBy("component").count().collect())
        return set_groups.links_in_groups(texts, groups, links)

    monkeypatch.setattr(module, "links_in_groups", watched)
    monkeypatch.setattr(set_groups, "LARGE", 10, raising=False)
    draw = random.Random(5)
    new = lambda n: " ".join(f"w{draw.randrange(10**6)}" for _ in range(n))
    passages = [new(40) for _ in range(41)]
    texts = [f"{passages[i]} {new(20)} {passages[i + 1]}" for i in range(40)]  # each like its neighbours, but not enough
    texts += [texts[7] + " more", texts[30] + " more"]
    found = {r.doc_id: r.component_id for r in job(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert found == {i: i for i in range(40)} | {40: 7, 41: 30}
    assert max(compared) <= 10


def test_long_texts_are_read_in_slices(monkeypatch):
    from solstice.llm import shingles as module

    text = "One two\tthree  four\nfive six " * 50 + "x" * 300
    whole = shingles(text)
    monkeypatch.setattr(module, "SLICE", 7)
    assert len(whole) == 7 and shingles(text).tolist() == whole.tolist()
    assert len(shingles(None)) == len(shingles(" \n")) == 0


def test_empty_table(spark):
    assert ngram_join(spark.createDataFrame([], "doc_id long, text string")).count() == 0
