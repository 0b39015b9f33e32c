"""Near-duplicate documents by MinHash signatures in an inverted index.

A document's set holds its distinct runs of five words.  Equal sets are one set from the
start.  Each of a signature's 32 coordinate values is posted; two sets over the similarity
agree in a least number of them (16 at 85 %) but for a chance under one in a million.  So if
each document leaves out its most common values, one fewer than that number, they still share
a posted one (prefix), and documents with fewer values that occur elsewhere are out at once
(skip).  Documents that the posting lists connect are compared: matches are counted first,
and pairs with enough of them are confirmed on their full sets.  Where the lists connect very
many documents, their rarest runs of words first tell apart those that merely share passages.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solstice.llm.components import components, saved
from solstice.llm.set_groups import connected_anew, distinct_sets, links_in_groups, with_components
from solstice.llm.shingles import shingles
from solstice.llm.span_hashes import mix

COORDINATES = 32
FACTORS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)


def least_matches(percent: int) -> int:
    """In how many coordinates sets that share ``percent`` agree, but for a chance under one in a million."""
    share, chance = percent / 100, 0.0
    for n in range(COORDINATES):
        chance += comb(COORDINATES, n) * share ** n * (1 - share) ** (COORDINATES - n)
        if chance >= 1e-6:
            return max(1, n)
    return COORDINATES


def signature(found: np.ndarray) -> np.ndarray:
    """The least value of each coordinate's own order of all fingerprints."""
    least = np.full(COORDINATES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(found), 4096):
        np.minimum(least, (found[None, at:at + 4096] * FACTORS[:, None]).min(1), out=least)
    return least


def describe(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        found = shingles(text)
        rows.append((len(found), hashlib.blake2b(found.tobytes(), digest_size=16).digest(),
                     signature(found).view(np.int64) if len(found) else None))
    return pd.DataFrame(rows, columns=["n_shingles", "digest", "signature"])


def candidate_groups(sets: DataFrame, matches: int) -> DataFrame:
    """``id`` and ``component`` of the sets (``id``, ``signature``) that posting lists connect."""
    posted = sets.select("id", F.posexplode("signature").alias("at", "value")).select(
        "id", F.xxhash64("at", "value").alias("post"))
    lists = posted.groupBy("post").agg(F.count("*").alias("n"), F.min("id").alias("first")).where("n > 1")
    shared = posted.join(lists, "post").groupBy("id").agg(
        F.array_sort(F.collect_list(F.struct("n", "post", "first"))).alias("posts"))
    rare = F.slice("posts", 1, F.size("posts") - (matches - 1))
    kept = shared.where(F.size("posts") >= matches).select("id", F.explode(rare).alias("post"))
    kept = saved(kept.select("id", F.col("post.post").alias("post")), "posts")
    # The smallest id that posts a value under this rule stands for its list.
    heads = kept.groupBy("post").agg(F.min("id").alias("b"))
    return components(kept.join(heads, "post").select(F.col("id").alias("a"), "b"))


def links_within(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links that connect whatever the similarity connects among some documents.

    Each document is compared with those not reached yet, so a group of copies costs about
    one comparison each.
    """
    signatures, matches = np.stack([signature(found) for found in sets]), least_matches(percent)
    sizes = np.array([len(found) for found in sets])
    numbers = np.split(np.unique(np.concatenate(sets), return_inverse=True)[1].astype(np.int32), np.cumsum(sizes)[:-1])
    own = np.zeros(1 + max(int(own.max()) for own in numbers), bool)
    waiting, reached = np.arange(len(ids)), []
    while len(waiting):
        if reached:
            now = reached.pop()
        else:
            now, waiting = waiting[0], waiting[1:]
        close = waiting[(signatures[waiting] == signatures[now]).sum(1) >= matches]
        if not len(close):
            continue
        own[numbers[now]] = True
        common = np.add.reduceat(own[np.concatenate([numbers[i] for i in close])],
                                 np.concatenate([[0], np.cumsum(sizes[close])[:-1]]), dtype=np.int64)
        own[numbers[now]] = False
        near = close[100 * common >= percent * (sizes[now] + sizes[close] - common)]
        yield from ((int(ids[now]), int(ids[i])) for i in near)
        reached += near.tolist()
        waiting = np.setdiff1d(waiting, near, assume_unique=True)


def near_duplicates(documents: DataFrame, percent: int = 85, id_column: str = "doc_id",
                    text_column: str | Column = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of each document.

    Documents are linked if their sets share at least ``percent`` of their union; the
    component is the smallest id reachable over links.  Texts without words, null ones
    too, are linked with nothing.  Ids must be unique and not null.  ``documents`` is read
    for all signatures, and again for the sets of those that may have a partner.
    """
    described = F.pandas_udf(describe, "n_shingles long, digest binary, signature array<long>")
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    rows = saved(texts.select("id", described("text").alias("d")).select("id", "d.*"), "signatures")
    sets = distinct_sets(rows, "signature")
    groups = saved(candidate_groups(sets, least_matches(percent)).join(sets.select("id", "n_shingles"), "id"), "groups")
    links = links_in_groups(texts, connected_anew(texts, groups, percent),
                            lambda ids, found: links_within(ids, found, percent))
    return with_components(rows, sets, components(links))
