"""Documents linked by the five-word runs that they share, found with count-vector trees.

A tree over all documents can't be dealt to many tasks, so rare runs decide which documents share
one.  If two sets are similar enough, then of each one's runs in the order of their hashes, a
certain first part must share several runs with the other's.  These first parts are posted.  Each
set then leaves out its most common posted runs, one fewer than must be shared; a run that both keep
still connects them.  So passages found everywhere connect nothing by themselves, and no link is lost.

In a large table, chains of shared passages still join many unlike sets into one.  Large connected
sets are therefore connected anew by all runs of their members: each then leaves out almost as many as
similar ones must share, and only its rarest runs connect it.

Connected sets become one tree in a task: it passes over branches whose counts rule out enough
overlap, and compares full sets where they don't.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solstice.llm.components import components, saved
from solstice.llm.set_groups import connected, connected_anew, distinct_sets, links_in_groups, with_components
from solstice.llm.set_tree import SetTree
from solstice.llm.shingles import shingles
from solstice.llm.span_hashes import mix


def must_share(size: int) -> int:
    """How many posted runs a set of this size shares with any similar one that is not smaller."""
    return 1 + size // 20


def posted(found: np.ndarray, percent: int) -> np.ndarray:
    """The first runs of a set in the order of their hashes, enough to share ``must_share`` with a similar set."""
    least_overlap = -(-percent * len(found) // 100)
    order = np.sort(mix(found))
    return order[:len(found) - least_overlap + must_share(len(found))]


def tree_links(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links that connect whatever the similarity connects among some sets.

    Each set looks for those not reached yet, so a group of copies costs about one search each.
    """
    tree, waiting, reached = SetTree(sets, percent), np.ones(len(ids), bool), []
    for start in range(len(ids)):
        if waiting[start]:
            waiting[start] = False
            reached.append(start)
        while reached and waiting.any():
            now = reached.pop()
            near = tree.similar(sets[now], waiting)
            waiting[near] = False
            reached += near.tolist()
            yield from ((int(ids[now]), int(ids[i])) for i in near)
        reached.clear()


def ngram_join(documents: DataFrame, percent: int = 80, id_column: str = "doc_id",
               text_column: str | Column = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of each document.

    Documents are linked if their sets of five-word runs share at least ``percent`` of their
    union; the component is the smallest id reachable over links.  Texts without words, null ones
    too, are linked with nothing.  Rows with a null id are left out; ids must be unique.
    """
    @F.pandas_udf("n_shingles long, digest binary, posts array<long>")
    def described(texts: pd.Series) -> pd.DataFrame:
        sets = list(map(shingles, texts))
        return pd.DataFrame({"n_shingles": list(map(len, sets)),
                             "digest": [hashlib.blake2b(found.tobytes(), digest_size=16).digest() for found in sets],
                             "posts": [posted(found, percent).view(np.int64) for found in sets]})

    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id is not null")
    rows = saved(texts.select("id", described("text").alias("d")).select("id", "d.*"), "posted")
    sets = distinct_sets(rows, "posts")
    # A similar set may be smaller, and share as many runs as its own size asks for.
    smaller = F.ceil(F.col("n_shingles") * percent / 100)
    groups = saved(connected(sets.withColumn("left_out", F.floor(smaller / 20))).join(sets.select("id", "n_shingles"), "id"), "groups")
    links = links_in_groups(texts, connected_anew(texts, groups, percent),
                            lambda ids, found: tree_links(ids, found, percent))
    return with_components(rows, sets, components(links))
