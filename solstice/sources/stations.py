"""Reading the station metadata file.

The file is comma-separated without quoting, one station per line, in the field
order of ``schemas.STATION``.  Empty lines and header lines (starting ``USAF``)
are skipped.  A line counts as a station only if it has at least 12 fields, a
non-blank id, integer fields 0, 1, 7, 8, 11 and decimal fields 5, 6, 9, 10
(surrounding blanks allowed).  When an id appears on several counting lines the
last one in the file wins, so later lines act as revisions.

The file is small and does not grow with the readings, so everything here is a
cheap aggregate over one modest table; downstream joins broadcast the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from solstice.functions.parsing import java_float, java_integer
from solstice.schemas import STATION_FIELDS

HEADER_PREFIX = "USAF"

# Positions of the typed fields in a metadata line.
_INTEGER_FIELDS = {0: ("station_id", "bigint"), 1: ("classification", "smallint"),
                   7: ("elevation", "int"), 8: ("timezone", "int"), 11: ("ish_elevation", "int")}
_DECIMAL_FIELDS = {5: "latitude", 6: "longitude", 9: "ish_latitude", 10: "ish_longitude"}


def read_station_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a metadata CSV file as (line_no, line) rows, numbered from 1 in file order.

    The file is read in splits like any text file.  Line numbers are exact: each
    split's rows are counted (one small row per split), the counts give each
    split's first line number, and a row's position within its split comes
    from its monotonically increasing id.  A missing file fails the read, as a
    job without station metadata cannot run.
    """
    raw = spark.read.text(path).select(
        F.spark_partition_id().alias("_split"), F.monotonically_increasing_id().alias("_id"), F.col("value")
    )
    splits = raw.groupBy("_split").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    before = F.sum("_n").over(Window.orderBy("_split").rowsBetween(Window.unboundedPreceding, -1))
    offsets = splits.select("_split", "_first", F.coalesce(before, F.lit(0)).alias("_before"))
    numbered = raw.join(F.broadcast(offsets), "_split")
    return numbered.select(
        (F.col("_before") + F.col("_id") - F.col("_first") + 1).cast("bigint").alias("line_no"),
        F.col("value").alias("line"),
    )


def candidate_lines(lines: DataFrame) -> DataFrame:
    """Lines that should describe a station: non-empty and not a header."""
    return lines.filter((F.length("line") > 0) & ~F.col("line").startswith(HEADER_PREFIX))


def parse_station_lines(lines: DataFrame) -> DataFrame:
    """Type every candidate line; ``valid`` tells whether it counts as a station.

    Output: line_no, line, valid and the 12 typed station columns (null where
    a field does not parse).
    """
    parts = F.split(F.col("line"), ",", -1)
    typed = {}
    for idx, (name, spark_type) in _INTEGER_FIELDS.items():
        typed[name] = java_integer(F.get(parts, idx), spark_type)
    for idx, name in _DECIMAL_FIELDS.items():
        typed[name] = java_float(F.get(parts, idx))
    typed["solar"] = F.get(parts, 2) == F.lit("1")
    typed["name"] = F.get(parts, 3)
    typed["state"] = F.get(parts, 4)
    numeric = list(_INTEGER_FIELDS.values())
    checked = [name for name, _ in numeric] + list(_DECIMAL_FIELDS.values())
    parsed = candidate_lines(lines).select(
        "line_no", "line", F.size(parts).alias("_n"), *[typed[n].alias(n) for n in STATION_FIELDS]
    )
    valid = F.col("_n") >= 12
    for name in checked:
        valid = valid & F.col(name).isNotNull()
    return parsed.select("line_no", "line", valid.alias("valid"), *STATION_FIELDS)


def read_stations(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """One typed row per station id; the last counting line of an id wins.

    ``on_error="drop"`` skips lines that do not parse; ``"fail"`` makes the job
    fail on the first such line, as the original batch job did.
    """
    parsed = parse_station_lines(lines)
    if on_error == "fail":
        parsed = parsed.withColumn(
            "valid",
            F.when(F.col("valid"), F.lit(True)).otherwise(
                F.raise_error(F.concat(F.lit("invalid station metadata at line "), F.col("line_no").cast("string")))
            ),
        )
    elif on_error != "drop":
        raise ValueError("on_error must be 'drop' or 'fail'")
    good = parsed.filter("valid")
    latest = good.groupBy("station_id").agg(
        F.max_by(F.struct(*STATION_FIELDS[1:]), "line_no").alias("s")
    )
    return latest.select("station_id", *[F.col("s." + n).alias(n) for n in STATION_FIELDS[1:]])


def station_rejects(lines: DataFrame, fail_fast: bool = False) -> DataFrame:
    """Candidate lines that cannot be read as a station: (line_no, line).

    With ``fail_fast`` the returned frame raises as soon as a reject is found,
    so a validation run stops the load.
    """
    rejects = parse_station_lines(lines).filter(~F.col("valid")).select("line_no", "line")
    if fail_fast:
        rejects = rejects.select(
            "line_no",
            F.raise_error(F.concat(F.lit("station metadata line "), F.col("line_no").cast("string"),
                                   F.lit(" cannot be parsed"))).cast("string").alias("line"),
        )
    return rejects


_REVISABLE = STATION_FIELDS[1:]


def station_revisions(lines: DataFrame) -> DataFrame:
    """Ids with two or more counting lines, the winning line and the fields that changed.

    A field has changed when its parsed values differ among the id's lines;
    ``changed`` lists such fields in file order.
    """
    good = parse_station_lines(lines).filter("valid")
    aggs = [F.count(F.lit(1)).alias("n_lines"), F.max("line_no").alias("winning_line_no")]
    # Values differ exactly when their minimum and maximum differ (floats compare as exact 32-bit
    # values); unlike distinct counts this needs no expansion of the rows per field.
    aggs += [(F.min(n) != F.max(n)).alias("_d_" + n) for n in _REVISABLE]
    grouped = good.groupBy("station_id").agg(*aggs).filter(F.col("n_lines") >= 2)
    changed = F.filter(
        F.array(*[F.when(F.col("_d_" + n), F.lit(n)) for n in _REVISABLE]), lambda x: x.isNotNull()
    )
    return grouped.select("station_id", "n_lines", F.col("winning_line_no").cast("bigint"),
                          changed.alias("changed"))
