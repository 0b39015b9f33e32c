from __future__ import annotations

from itertools import permutations

import numpy as np
from pyspark.sql import functions as F

from solstice.llm.filter_audit import filter_interactions, removal_steps


def test_steps_are_the_least_position_of_a_failed_filter():
    fails = np.array([[False, False, False], [True, False, True], [False, True, False]])
    assert removal_steps(fails, np.array([[1, 2, 3], [3, 1, 2]])).tolist() == [[np.inf, 1, 2], [np.inf, 2, 1]]


def test_same_counts_as_removing_documents_one_order_after_another(spark):
    # (id, part, digest, fails A, fails B, good, toxic), made up for the test
    rows = [(i, "xy"[i % 2] if i % 7 else None, i % 9 if i % 3 else i, i % 4 == 0, i % 5 == 0 or None, i % 6 == 1, i % 10 == 3 or None)
            for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, part string, digest long, a boolean, b boolean, good boolean, toxic boolean")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in filter_interactions(docs, {"A": F.col("a"), "B": F.col("b")}, copies="C").collect()}
    firsts = {}
    for i, _, digest, *_ in rows:
        firsts.setdefault(digest, i)
    expected = {}
    for part in ("", "x", "y"):
        own = [(("A" if a else "") + ("B" if b else "") + ("C" if firsts[digest] < i else ""), good, toxic)
               for i, at, digest, a, b, good, toxic in rows if (at or "") == part]
        sums = dict.fromkeys("ABC", 0)
        for order in permutations("ABC"):
            left = own
            for step, name in enumerate(order, 1):
                gone, stay = [r for r in left if name in r[0]], [r for r in left if name not in r[0]]
                sums[name] += len(gone)
                expected[part, "".join(order), step] = (
                    len(stay), len(gone), sum(name in r[0] for r in own) - len(gone), sum(r[0] == name for r in own),
                    sum(bool(r[1]) for r in gone), sum(bool(r[2]) for r in gone))
                left = stay
        for order in permutations("ABC"):
            for step, name in enumerate(order, 1):
                expected[part, "".join(order), step] += (sums[name],)
    assert got == expected
    assert filter_interactions(docs.limit(0), {"A": F.col("a")}).count() == 0
