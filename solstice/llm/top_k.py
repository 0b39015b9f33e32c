"""Exact search for the largest inner products, dimension block by dimension block.

Vectors lie in columns: one row of memory for each dimension.  After each block of
dimensions, a candidate's product so far and the lengths of what is left of both vectors
bound its final product from both sides.  Candidates whose upper bound is below the k-th
best lower bound are dropped, so later dimensions are read for few of them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DIMENSIONS = 16
CANDIDATES, QUERIES = 8192, 2048


def scaled(vector: Column | str, factor: float = 256.0) -> Column:
    """Each component as floor(factor * x); null for vectors that are null or hold a null, NaN or infinity."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    sound = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))  # NaN is above infinity
    return F.when(sound, F.transform(vector, lambda x: F.floor(F.lit(factor) * x.cast("double"))))


def columns(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as columns of a matrix, short ones filled with zeros."""
    out = np.zeros((width, len(vectors)))
    for at, vector in enumerate(vectors):
        out[:len(vector), at] = vector
    return out


def tails(matrix: np.ndarray) -> np.ndarray:
    """Each vector's length without its first 0, 1, 2 ... blocks of dimensions."""
    squares = np.add.reduceat(matrix ** 2, np.arange(0, len(matrix), DIMENSIONS), axis=0)
    return np.sqrt(np.concatenate([np.cumsum(squares[::-1], axis=0)[::-1], np.zeros((1, matrix.shape[1]))]))


def search(query: np.ndarray, tail: np.ndarray, vectors: np.ndarray, vector_tails: np.ndarray, alive: np.ndarray,
           k: int) -> tuple[np.ndarray, np.ndarray]:
    """The candidates that may be among the k best, ties included, and their products."""
    scores = np.zeros(len(alive))
    for block, at in enumerate(range(0, len(query), DIMENSIONS)):
        part = vectors[at:at + DIMENSIONS]
        scores = scores + query[at:at + DIMENSIONS] @ (part if len(alive) == part.shape[1] else part[:, alive])
        if len(alive) > k:
            rest = tail[block + 1] * vector_tails[block + 1][alive] * (1 + 1e-9)
            least = np.partition(scores - rest, -k)[-k]
            keep = scores + rest >= least
            alive, scores = alive[keep], scores[keep]
    return alive, scores


def top_products(vectors: DataFrame, is_query: Column, k: int = 5, id_column: str = "vec_id",
                 vector_column: str = "embedding") -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's k largest inner products.

    ``vector_column`` holds arrays of whole numbers; products must stay below 2^53, else an
    error is raised.  Ties go to the smaller id.  Rows with a null id or vector take no part,
    nor do rows with the query's own id.  A short vector counts as filled with zeros; of a
    repeated query id, the smallest vector is searched.  Queries and candidates meet block by
    block: each pair of blocks is one small group.
    """
    usable = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"),
                            is_query.alias("is_query")).where("id is not null and vector is not null")
    queries = usable.where("is_query").groupBy("id").agg(F.min("vector").alias("vector"))
    blocks = [max(1, -(-rows.count() // size)) for rows, size in ((queries, QUERIES), (usable, CANDIDATES))]

    def dealt(rows: DataFrame, own: str, others: str, n: int, of: int) -> DataFrame:
        return rows.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(n)).alias(own),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.lit(of - 1).cast("long"))).alias(others))

    def best(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        width = max([1, *map(len, left["vector"]), *map(len, right["vector"])])
        asked, held = columns(left["vector"], width), columns(right["vector"], width)
        if asked.size and held.size and np.abs(asked).max() * np.abs(held).max() * width >= 2 ** 53:
            raise OverflowError("inner products could exceed 2^53")
        asked_tails, held_tails = tails(asked), tails(held)
        ids, found = right["id"].to_numpy(), []
        for at, own in enumerate(left["id"]):
            alive, scores = search(asked[:, at], asked_tails[:, at], held, held_tails, np.flatnonzero(ids != own), k)
            order = np.lexsort((ids[alive], -scores))[:k]
            found.append(pd.DataFrame({"query_id": own, "vec_id": ids[alive][order], "score": scores[order].astype(np.int64)}))
        return pd.concat(found) if found else pd.DataFrame(columns=["query_id", "vec_id", "score"])

    sides = [dealt(queries, "q", "c", *blocks).groupBy("q", "c"), dealt(usable, "c", "q", *blocks[::-1]).groupBy("q", "c")]
    partial = sides[0].cogroup(sides[1]).applyInPandas(best, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (partial.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
