"""How filters interact: what each removes first, what it would remove in any other order.

Documents that fail the same filters are alike in every order, so they are counted by the set of
filters they fail, a mask.  An order gives each filter a position.  A mask's removal step is the
least position of its filters: the product of the mask matrix and the position matrix with minimum
and sum in place of sum and product, where a filter that is passed adds infinity.  These steps say
where to add a mask's counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NOT_CAPITALS = bytes(set(range(256)) - set(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
SYMBOLS = b"#$%&*|"
MEASURES = ("documents", "good", "toxic")
STEPS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def positions(orders: Sequence[Sequence[int]]) -> np.ndarray:
    """Each filter's position from 1 in each order: the orders' inverse permutations."""
    return np.argsort(np.array(orders), axis=1) + 1


def removal_steps(fails: np.ndarray, places: np.ndarray) -> np.ndarray:
    """For each order and mask, the step that removes the mask's documents; infinity if none does."""
    passed = np.where(fails, 0.0, np.inf)
    return (places[:, None, :] + passed[None, :, :]).min(2)


def audit(masks: np.ndarray, amounts: np.ndarray, filters: str) -> pd.DataFrame:
    """One row for each order and step, from how many documents (all, good, toxic) have which mask."""
    count = len(filters)
    orders = np.array(list(permutations(range(count))))
    places = positions(orders)
    fails = (masks[:, None] >> np.arange(count) & 1).astype(bool)
    steps = removal_steps(fails, places)
    lost = np.zeros((len(orders), count + 1, len(MEASURES)), np.int64)
    order, mask = np.nonzero(np.isfinite(steps))
    np.add.at(lost, (order, steps[order, mask].astype(int)), amounts[mask])
    lost, total = lost[:, 1:], amounts[:, 0].sum()
    removed = lost[:, :, 0]
    failing = amounts[:, 0] @ fails
    alone = amounts[:, 0] @ (fails & (fails.sum(1) == 1)[:, None])
    # Summed over all orders, by filter and not by position.
    shares = np.take_along_axis(removed, places - 1, 1).sum(0)
    return pd.DataFrame({
        "filter_order": np.repeat(["".join(filters[i] for i in order) for order in orders], count),
        "step": np.tile(np.arange(1, count + 1), len(orders)), "kept": (total - removed.cumsum(1)).ravel(),
        "removed": removed.ravel(), "redundant": (failing[orders] - removed).ravel(), "unique_fails": alone[orders].ravel(),
        "good_lost": lost[:, :, 1].ravel(), "toxic_lost": lost[:, :, 2].ravel(), "shapley": shares[orders].ravel()})


def text_facts(texts: pd.Series) -> pd.DataFrame:
    """What the usual text filters test; words end at ASCII white space, and a null text is empty."""
    rows = []
    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass")
        words = data.split()
        rows.append((len(words), len(set(words)), len(text or ""), len(data.translate(None, NOT_CAPITALS)),
                     len(data) - len(data.translate(None, SYMBOLS)), hashlib.blake2b(data, digest_size=16).digest()))
    return pd.DataFrame(rows, columns=["words", "distinct_words", "chars", "capitals", "symbols", "digest"])


def filter_interactions(documents: DataFrame, filters: dict[str, Column], copies: str | None = None,
                        part: str = "part", good: str = "good", toxic: str = "toxic",
                        id_column: str = "doc_id", digest_column: str = "digest") -> DataFrame:
    """Per part, order of the filters and step: what stays, goes, or is gone already.

    ``filters`` names each filter by one letter and gives its failure condition; a null condition is
    passed.  The filter named ``copies``, if any, comes last and fails documents whose ``digest_column``
    a smaller id has too; of rows with equal ids and digests, one counts as first.  All orders are
    tried, so keep to a few filters.  ``good`` and ``toxic`` mark documents whose losses are counted
    apart.  Columns: ``part`` (null as empty), ``filter_order``, ``step`` and those in ``STEPS``; ``shapley`` is
    what the step's filter removes in all orders together.  An empty table gives no rows.
    """
    bits = sum((F.when(fails, 1 << at).otherwise(0) for at, fails in enumerate(filters.values())), F.lit(0))
    # All copies of a text in one part and with equal labels are one row from here on.
    alike = documents.select(
        F.coalesce(F.col(part), F.lit("")).alias("part"), bits.alias("mask"), F.col(digest_column).alias("digest"),
        *(F.coalesce(F.col(flag), F.lit(False)).alias(name) for flag, name in ((good, "is_good"), (toxic, "is_toxic"))),
        F.col(id_column).alias("id")).groupBy("digest", "part", "mask", "is_good", "is_toxic").agg(
            F.count("*").alias("documents"), F.min("id").alias("id"))
    if copies:
        first = F.row_number().over(Window.partitionBy("digest").orderBy(F.asc_nulls_last("id"))) == 1
        copied, own = F.col("copied"), F.col("first").cast("long")
        alike = alike.withColumn("first", first).withColumn("copied", F.explode(F.array(F.lit(False), F.lit(True)))).withColumns({
            "documents": F.when(copied, F.col("documents") - own).otherwise(own),
            "mask": F.when(copied, F.col("mask") + (1 << len(filters))).otherwise(F.col("mask"))}).where("documents > 0")
    masks = alike.groupBy("part", "mask").agg(F.sum("documents").alias("documents"), *(
        F.sum(F.when(F.col(f"is_{name}"), F.col("documents")).otherwise(0)).alias(name) for name in ("good", "toxic")))
    letters = "".join(filters) + (copies or "")

    def of_part(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        found = audit(group["mask"].to_numpy(np.int64), group[list(MEASURES)].to_numpy(np.int64), letters)
        found.insert(0, "part", key[0])
        return found

    return masks.groupBy("part").applyInPandas(
        of_part, "part string, filter_order string, step int, " + ", ".join(f"{name} long" for name in STEPS))
