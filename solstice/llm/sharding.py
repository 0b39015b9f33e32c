"""Jump consistent hashing: documents to shards, without a table of shards.

A key's shard depends on the key and the number of shards alone.  Going from n to n + 1
shards moves one key in n + 1, always into the new shard.  The key seeds a linear
congruential generator; each draw gives the next number of shards at which the key would
move, and the last such number within the limit names its shard.  Everything here is a
column expression, so no Python runs on executors.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solstice.llm.numbering import number_rows

#: Multiplier of the 64-bit generator that the published hash uses.
MULTIPLIER = 2862933555777941757
WORD = Decimal(1 << 64)


def _unsigned(value: Column) -> Column:
    """A long's bits as a number from 0 to 2^64 - 1; decimals hold products that longs can't."""
    wide = value.cast("decimal(20,0)")
    return F.when(value < 0, wide + F.lit(WORD)).otherwise(wide).cast("decimal(20,0)")


def jump_shard(key: Column, shards: int) -> Column:
    """The shard, from 0 to ``shards`` - 1, of a 64-bit key.  A null key counts as 0."""
    if shards < 1:
        raise ValueError("at least one shard is needed")

    def draw(state: Column) -> Column:
        seed = ((state["seed"] * F.lit(Decimal(MULTIPLIER)) + 1)
                % F.lit(WORD)).cast("decimal(20,0)")
        high = F.floor(seed.cast("decimal(38,0)") / F.lit(Decimal(1 << 33))).cast("double") + 1
        after = F.floor((state["next"] + 1).cast("double") * (F.lit(float(1 << 31)) / high)).cast("long")
        return F.struct(seed.alias("seed"), state["next"].alias("shard"), after.alias("next"))

    # Each draw moves on by one shard at least.  Two nested loops of sqrt(shards) steps
    # allow for all of them, yet cost about sqrt(shards) once the key is settled.
    side = math.isqrt(shards - 1) + 1
    steps = F.sequence(F.lit(1), F.lit(side))

    def unless_settled(more):
        return lambda state, _: F.when(state["next"] < shards, more(state)).otherwise(state)

    start = F.struct(_unsigned(F.coalesce(key, F.lit(0))).alias("seed"), F.lit(-1).cast("long").alias("shard"),
                     F.lit(0).cast("long").alias("next"))
    one_side = unless_settled(lambda state: F.aggregate(steps, state, unless_settled(draw)))
    return F.aggregate(steps, start, one_side)["shard"].cast("int")


def assign_shards(documents: DataFrame, shards: int, id_column: str = "doc_id") -> DataFrame:
    """``documents`` with ``shard``, a gapless ``slot`` in it, and ``grown_shard``.

    ``grown_shard`` is where the document goes once one shard is added.  The id's stable
    64-bit hash is the key, so equal ids share a shard; a null id is hashed like any value.
    Columns of these three names are replaced.
    """
    key = F.xxhash64(F.col(id_column))
    placed = (documents.withColumn("shard", jump_shard(key, shards))
              .withColumn("grown_shard", jump_shard(key, shards + 1)))
    return number_rows(placed, "shard", id_column, "slot")
