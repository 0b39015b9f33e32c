from __future__ import annotations

import random

from solstice.llm import set_groups
from solstice.llm.components import components
from solstice.llm.near_dedup import least_matches, near_duplicates


def smallest_reachable(n: int, linked) -> list[int]:
    found = list(range(n))
    for a in range(n):
        for b in range(a):
            if linked(a, b) and found[a] != found[b]:
                low, high = sorted((found[a], found[b]))
                found = [low if x == high else x for x in found]
    return found


def test_components_of_chains_stars_and_loops(spark):
    draw = random.Random(2)
    chain = [(i, i + 1) for i in range(0, 40)]
    links = chain + [(100, i) for i in range(101, 130)] + [(200, 200), (310, 305), (305, 320), (320, 310), (310, 305)]
    names = list(range(400))
    draw.shuffle(names)
    links = [(names[a], names[b]) for a, b in links]
    found = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    pairs = {frozenset(link) for link in links}
    expected = smallest_reachable(400, lambda a, b: frozenset((a, b)) in pairs)
    assert all(found.get(i, i) == expected[i] for i in range(400))


def test_same_groups_as_comparing_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(set_groups, "CHUNK", 3000)  # several chunks for the large group
    draw = random.Random(6)
    words = [f"w{i}" for i in range(400)]
    base = [draw.choice(words) for _ in range(150)]
    texts: list[str | None] = [None, "", " \n", "one two", "One  two", "one two three four five", "x" * 5000]
    for _ in range(60):  # copies with none to six words changed: some linked to one another only through others
        copy = list(base)
        for _ in range(draw.randint(0, 6)):
            copy[draw.randrange(150)] = draw.choice(words)
        texts.append(" ".join(copy))
    texts += [" ".join(draw.choice(words) for _ in range(60)) for _ in range(20)] + [texts[10]] * 3
    sets = [set() if not (text or "").split() else
            {tuple(text.lower().split()[i:i + 5]) for i in range(max(1, len(text.split()) - 4))} for text in texts]
    linked = lambda a, b: bool(sets[a]) and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
    rows = spark.createDataFrame([(i, text, 0) for i, text in enumerate(texts)], "doc_id long, text string, component_id int")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(rows.repartition(3)).collect()}
    assert found == {i: (len(sets[i]), c) for i, c in enumerate(smallest_reachable(len(texts), linked))}


def test_lower_similarity_asks_for_fewer_matches():
    assert [least_matches(percent) for percent in (1, 80, 85, 100)] == [1, 13, 16, 32]


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
