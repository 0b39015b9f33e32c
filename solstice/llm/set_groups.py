"""Documents as sets: equal sets counted once, and full sets compared only within connected groups."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solstice.llm.components import components, saved
from solstice.llm.shingles import shingles
from solstice.operators.stations import bounded_broadcast

#: Fingerprints of one chunk of documents that are compared together; 8 bytes each.
CHUNK = 4_000_000
#: Groups with more members than this are connected anew by all runs of their members.
LARGE = 500


def pack_shingles(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: shingles(text).tobytes())


def distinct_sets(rows: DataFrame, carried: str) -> DataFrame:
    """``digest``, ``id``, ``carried`` and ``n_shingles`` of each distinct set in ``rows``, under its smallest id."""
    first = F.min(F.struct("id", carried, "n_shingles")).alias("first")
    return saved(rows.where("n_shingles > 0").groupBy("digest").agg(first).select("digest", "first.*"), "sets")


def connected(sets: DataFrame) -> DataFrame:
    """``id`` and ``component`` of the sets (``id``, ``posts``, ``left_out``) that may have a similar one.

    ``left_out`` is one less than the number of posted runs that a set shares with any similar one.
    """
    rows = sets.select("id", "left_out", F.explode("posts").alias("post"))
    lists = rows.groupBy("post").agg(F.count("*").alias("n")).where("n > 1")
    shared = rows.join(lists, "post").groupBy("id").agg(
        F.array_sort(F.collect_list(F.struct("n", "post"))).alias("posts"), F.first("left_out").alias("left_out"))
    rare = F.slice("posts", F.lit(1), F.size("posts") - F.col("left_out").cast("int"))
    kept = saved(shared.where(F.size("posts") > F.col("left_out")).select("id", F.explode(rare).alias("p")).select("id", "p.post"), "posts")
    # The smallest id of each list stands for it.
    heads = kept.groupBy("post").agg(F.min("id").alias("b"))
    return components(kept.join(heads, "post").select(F.col("id").alias("a"), "b"))


def connected_anew(texts: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """``groups`` (``id``, ``component``, ``n_shingles``) with large ones split by all runs of their members.

    Members that can't have a similar set are left out.
    """
    large = groups.groupBy("component").count().where(F.col("count") > LARGE).select("component")
    members = saved(groups.join(large, "component", "left_semi").select("id", "n_shingles"), "members")
    if members.isEmpty():
        return groups
    runs = F.pandas_udf(lambda found: found.map(lambda text: shingles(text).view(np.int64)), "array<long>")
    # Similar sets share this part of each one's runs at least.
    least_overlap = F.ceil(F.col("n_shingles") * percent / 100)
    sets = saved(texts.join(bounded_broadcast(members), "id").select(
        "id", runs("text").alias("posts"), (least_overlap - 1).alias("left_out")), "runs")
    return groups.join(large, "component", "left_anti").unionByName(connected(sets).join(members, "id"))


def links_in_groups(texts: DataFrame, groups: DataFrame,
                    links: Callable[[np.ndarray, list[np.ndarray]], Iterable[tuple[int, int]]]) -> DataFrame:
    """What ``links`` finds among the sets of each group, as ``a`` and ``b``.

    ``texts`` has ``id`` and ``text``, ``groups`` has ``id``, ``component`` and ``n_shingles``.  Large
    groups are cut into chunks, and every two chunks meet in one task.
    """
    sized = groups.withColumnRenamed("component", "grp")
    chunks = sized.groupBy("grp").agg(F.ceil(F.sum("n_shingles") / CHUNK).alias("chunks"))
    chunk = F.pmod(F.xxhash64("id"), F.col("chunks"))
    pairs = F.explode(F.transform(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1),
                                  lambda other: F.struct(F.least(other, chunk).alias("i"), F.greatest(other, chunk).alias("j"))))
    members = saved(sized.join(chunks, "grp").select("id", "grp", "chunks"), "members")
    held = texts.join(bounded_broadcast(members), "id").select("id", "grp", "chunks", F.pandas_udf(pack_shingles, "binary")("text").alias("found"))
    dealt = held.select("id", "found", "grp", pairs.alias("pair"))

    def compared(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("id")
        sets = [np.frombuffer(found, np.uint64) for found in group["found"]]
        return pd.DataFrame(links(group["id"].to_numpy(), sets), columns=["a", "b"], dtype="int64")

    return dealt.groupBy("grp", "pair").applyInPandas(compared, "a long, b long")


def with_components(rows: DataFrame, sets: DataFrame, reached: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of all ``rows``, from the components of their distinct sets."""
    named = sets.join(reached, "id", "left").select("digest", F.coalesce("component", "id").alias("component"))
    return rows.join(named, "digest", "left").select(
        F.col("id").alias("doc_id"), "n_shingles", F.coalesce("component", "id").alias("component_id"))
