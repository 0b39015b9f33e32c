"""Text rendering of stations and results, matching the result files' format.

Spark's string cast prints doubles and floats the way Java's ``toString`` does
(``144.0``, ``1.0E7``, ``32.433``), so rendering stays JVM-side.  Floats must be
cast to string directly: widening ``32.433f`` to double first would print
``32.43299865722656``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from solstice.schemas import STATION_FIELDS

# Text written for a year without a valid winner.
NO_WINNER = "?"


def station_text(prefix: str = "") -> Column:
    """The 12 station fields joined by commas in file order.

    ``solar`` prints as ``true``/``false``; name and state are verbatim.  Pass
    ``prefix`` when the station columns carry one (e.g. after a join).
    """
    parts = []
    for name in STATION_FIELDS:
        c = F.col(prefix + name)
        parts.append(F.coalesce(c.cast("string"), F.lit("null")))
    return F.concat_ws(",", *parts)


def result_text(station_id: Column, has_station: Column, total: Column) -> Column:
    """``<station text>,<total>`` for a valid winner, otherwise ``?``.

    A winner is invalid when its id is not positive, when it has no metadata, or
    when no total exceeds the smallest positive double.
    """
    valid = (station_id > 0) & has_station & (total > F.lit(4.9e-324))
    return F.when(valid, F.concat_ws(",", station_text(), total.cast("string"))).otherwise(
        F.lit(NO_WINNER)
    )
