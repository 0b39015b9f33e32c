"""Operators over the line store that turn raw CSV text into typed readings.

All steps are narrow (no shuffle) and JVM-side.  They add columns rather than
replace the frame, so callers keep the store's keys (station_id, year, source,
line_no) and project what they need; column pruning reaches the Parquet scan.

Parsing is evaluated once per line.  Left alone, the optimizer pushes a filter
such as ``value > 0`` below the projection that defines ``value`` and rewrites
it in terms of the parsing expression, so every predicate would split and parse
the line again.  ``with_columns_once`` computes the parsed columns in one
projection and hands them on through a one-row generator, above which such
predicates stay.  Everything remains in one whole-stage-codegen stage.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solstice.functions import parsing as P

# Default measure: modeled global horizontal radiation (W/m^2), field 6.
GLOBAL_MODELED = 6
DIRECT_MODELED = 9
DIFFUSE_MODELED = 12
MEASURED_GLOBAL = 15
EXTRATERRESTRIAL = 4
HOUR_FIELD = 1
CLOUD_COVER = 21

WINTER = (12, 1, 2)
SUMMER = (6, 7, 8)

# Sentinel the measured-radiation fields carry when nothing was measured.
NOT_MEASURED = -9900.0


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add ``columns``, each evaluated once per row even when later filters use it."""
    base = list(df.columns)
    staged = df.select(*base, *[c.alias("_once_" + n) for n, c in columns.items()])
    once = F.inline(F.array(F.struct(*[F.col("_once_" + n).alias(n) for n in columns])))
    return staged.select(*base, once)


def data_lines(lines: DataFrame) -> DataFrame:
    """Drop empty lines and header lines, wherever they sit in a file."""
    return lines.filter(P.is_data_line(F.col("line")))


def with_raw_fields(lines: DataFrame, indexes: Iterable[int]) -> DataFrame:
    """Add ``f<i>``: the raw text of field ``i`` (null past the end), from one split per line."""
    idx = sorted(set(indexes))
    fields = P.csv_fields(F.col("line"), max(idx))
    return with_columns_once(lines, {f"f{i}": P.field(fields, i) for i in idx})


def measure_columns(raw: Column) -> dict[str, Column]:
    """``value`` and ``data_error`` for one raw field.

    An absent field (short line) is null without an error; a present field that
    is not a Java double is null with ``data_error`` set.  ``NaN`` is a value.
    """
    trimmed = P.java_trim(raw)
    ok = P.is_float_literal(trimmed)
    return {"value": F.when(ok, trimmed.try_cast("double")), "data_error": raw.isNotNull() & ~ok}


def with_measure(lines: DataFrame, column: int = GLOBAL_MODELED, keep: Iterable[int] = (0,)) -> DataFrame:
    """Add ``value`` and ``data_error`` for field ``column``, plus raw fields ``keep`` as ``f<i>``."""
    keep = sorted(set(keep))
    fields = P.csv_fields(F.col("line"), max([column, *keep]))
    raw = P.field(fields, column)
    cols = measure_columns(raw)
    cols.update({f"f{i}": P.field(fields, i) for i in keep})
    return with_columns_once(lines, cols)


def with_date(readings: DataFrame, text: str = "f0") -> DataFrame:
    """Add ``date`` (lenient reading of ``text``), ``month`` and ``date_error``."""
    dated = with_columns_once(readings, {"date": P.lenient_date(F.col(text))})
    return dated.withColumn("month", F.month("date")).withColumn("date_error", F.col("date").isNull())


def positive(value: Column) -> Column:
    """``value > 0`` with Java semantics: NaN is not positive (Spark sorts NaN highest)."""
    return (value > 0) & ~F.isnan(value)


def filter_positive(readings: DataFrame) -> DataFrame:
    return readings.filter(positive(F.col("value")))


def filter_months(readings: DataFrame, months: Iterable[int] = WINTER) -> DataFrame:
    """Keep readings whose date falls in ``months``; unreadable dates are out."""
    return readings.filter(F.col("month").isin(*list(months)))


def kept_readings(lines: DataFrame, column: int = GLOBAL_MODELED, months: Iterable[int] | None = WINTER,
                  keep: Iterable[int] = (0,)) -> DataFrame:
    """Data lines with a positive measure in ``months`` (any readable month when None).

    The measure test runs before the date is read, so dates are parsed only for
    lines that can count.  Raw fields ``keep`` stay available as ``f<i>``.
    """
    readings = filter_positive(with_measure(data_lines(lines), column, keep=[0, *keep]))
    readings = with_date(readings)
    if months is None:
        return readings.filter(F.col("month").isNotNull())
    return filter_months(readings, months)


def tag_by_year(lines: DataFrame) -> DataFrame:
    """(year, record) with record = ``station_id,line``; the line passes through untouched."""
    return lines.select(
        "year", F.concat(F.col("station_id").cast("string"), F.lit(","), F.col("line")).alias("record")
    )
