"""Station eligibility and the joins between readings and station metadata.

The station table is bounded by the metadata file (one copy, independent of how
many readings are stored), so its joins are broadcast after a cheap row-count
check; anything larger falls back to a shuffle join that AQE may still convert.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The 48 contiguous US states, as two-letter codes (case-sensitive).
LOWER_48 = (
    "AL", "AR", "AZ", "CA", "CO", "CT", "DE", "FL",
    "GA", "IA", "ID", "IL", "IN", "KS", "KY", "LA", "MA", "MD", "ME", "MI", "MN",
    "MO", "MS", "MT", "NC", "ND", "NE", "NH", "NJ", "NM", "NV", "NY", "OH", "OK",
    "OR", "PA", "RI", "SC", "SD", "TN", "TX", "UT", "VA", "VT", "WA", "WI", "WV", "WY",
)

DEFAULT_MAX_CLASS = 2

# Largest estimated size of a table broadcast to every task.
MAX_BROADCAST_BYTES = 256 << 20

# Bytes per value used to estimate a row's size (variable-width types at a typical width).
_WIDTH = {"bigint": 8, "int": 4, "smallint": 2, "tinyint": 1, "double": 8, "float": 4, "boolean": 1,
          "date": 4, "timestamp": 8, "timestamp_ntz": 8, "string": 24, "binary": 64}


def estimated_row_bytes(df: DataFrame) -> int:
    """A row's size estimated from the schema (plus a fixed per-row overhead)."""
    return 16 + sum(_WIDTH.get(f.dataType.simpleString(), 64) for f in df.schema.fields)


def bounded_broadcast(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """``broadcast(df)`` when its estimated size is at most ``max_bytes``, else ``df`` unchanged.

    The row count is checked with a limit one past the bound, so the check stays
    cheap even when the answer is "too big"; above the bound the join is left
    to the planner (a shuffle join, or a broadcast if adaptive execution finds
    the side small after all).  A key-only table (8 bytes per id) can hold tens
    of millions of stations before it stops being broadcast.
    """
    max_rows = max(1, max_bytes // estimated_row_bytes(df))
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def is_eligible(max_class: int = DEFAULT_MAX_CLASS, states: Iterable[str] = LOWER_48) -> F.Column:
    """Class at most ``max_class`` and a state in ``states``; the solar flag plays no part."""
    return (F.col("classification") <= max_class) & F.col("state").isin(*list(states))


def eligible_stations(stations: DataFrame, max_class: int = DEFAULT_MAX_CLASS,
                      states: Iterable[str] = LOWER_48) -> DataFrame:
    return stations.filter(is_eligible(max_class, states))


def keep_stations(lines: DataFrame, stations: DataFrame) -> DataFrame:
    """Semi join: keep rows whose station_id is in ``stations``.

    A semi join is pushed below the parsing steps, so lines of other stations
    are dropped before any field is split.
    """
    keys = bounded_broadcast(stations.select("station_id").distinct())
    return lines.join(keys, "station_id", "left_semi")


def drop_stations(lines: DataFrame, stations: DataFrame) -> DataFrame:
    """Anti join: keep rows whose station_id is not in ``stations``."""
    keys = bounded_broadcast(stations.select("station_id").distinct())
    return lines.join(keys, "station_id", "left_anti")


def attach_station(df: DataFrame, stations: DataFrame, how: str = "left") -> DataFrame:
    """Add the station's metadata columns to each row by station_id."""
    return df.join(bounded_broadcast(stations), "station_id", how)
