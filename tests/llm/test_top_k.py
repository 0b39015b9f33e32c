from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from solstice.llm import top_k


def test_same_as_brute_force(spark, monkeypatch):
    monkeypatch.setattr(top_k, "CANDIDATES", 90)
    monkeypatch.setattr(top_k, "QUERIES", 7)
    draw = np.random.default_rng(8)
    vectors = (draw.normal(size=(400, 40)) * np.linspace(2, 0.1, 40)).round(2)
    vectors[50:90] = vectors[49]  # ties
    rows = [(i, v) for i, v in enumerate(vectors.tolist())]
    odd = [(400, None), (401, [None] * 40), (402, [float("nan")] * 40), (403, [float("inf")] * 40), (None, [9.0] * 40)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    scaled = table.select("vec_id", top_k.scaled("embedding").alias("embedding"), F.lit(1).alias("score"))
    found = {}
    for row in top_k.top_products(scaled, F.col("vec_id") % 10 == 0).collect():
        found.setdefault(row.query_id, []).append((row.rank, row.vec_id, row.score))
    whole = np.floor(256 * vectors).astype(int)
    assert sorted(found) == list(range(0, 400, 10))
    for query, got in found.items():
        scores = whole @ whole[query]
        best = sorted((i for i in range(400) if i != query), key=lambda i: (-scores[i], i))[:5]
        assert sorted(got) == [(rank, i, scores[i]) for rank, i in enumerate(best, 1)]


def test_few_rows_and_large_numbers(spark):
    schema = "vec_id long, embedding array<long>"
    two = spark.createDataFrame([(0, [1, 2]), (1, [3]), (1, [4, 1])], schema)
    assert sorted(map(tuple, top_k.top_products(two, F.col("vec_id") == 0).collect())) == [(0, 1, 1, 6), (0, 2, 1, 3)]
    assert top_k.top_products(two.limit(0), F.lit(True)).count() == 0
    with pytest.raises(Exception, match="2\\^53"):
        top_k.top_products(spark.createDataFrame([(0, [1 << 40]), (1, [1 << 40])], schema), F.lit(True)).collect()
