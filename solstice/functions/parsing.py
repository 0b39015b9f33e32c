"""Column expressions that read the raw CSV text of readings and station lines.

Every function here returns a JVM-side Spark ``Column``: no Python runs per row,
so the expressions stay inside whole-stage code generation.  They never raise on
bad input (``try_cast`` instead of ``cast``), which keeps them safe under ANSI mode
and lets the optimizer reorder predicates freely.

The rules follow Java's text parsing, because the hourly files were produced and
first consumed by Java tools:

* fields are split at every comma with no quoting, and trailing empty fields
  vanish (``String.split``);
* numbers follow ``Double.parseDouble``: surrounding control characters and
  spaces are ignored, exponents, ``NaN``, ``Infinity``, a ``d``/``f`` suffix and
  hexadecimal floats are accepted, while ``nan``, ``inf``, ``1_0`` and the empty
  string are errors;
* dates follow a lenient ``yyyy-MM-dd`` reading: out-of-range days and months
  roll forward (``2005-02-30`` is 2 March) and trailing text is ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Java's String.trim() removes: every code point up to U+0020.
JAVA_BLANKS = "".join(chr(c) for c in range(0x21))

# Literals accepted by Double.parseDouble / Float.parseFloat after trimming:
# NaN, Infinity, decimal with optional exponent and type suffix, hex float.
JAVA_FLOAT_LITERAL = (
    r"^[+-]?(?:NaN|Infinity"
    r"|(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?[fFdD]?"
    r"|0[xX](?:[0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?\d+[fFdD]?)$"
)

# Literals accepted by Long.parseLong / Integer.parseInt / Short.parseShort.
JAVA_INTEGER_LITERAL = r"^[+-]?\d+$"

# Lenient year-month-day: parts of any number of digits, optional blanks before
# each part, signed month and day, anything after the day ignored.
LENIENT_YMD = r"^[ \t]*(\d+)-[ \t]*(-?\d+)-[ \t]*(-?\d+)"

# Larger years, months and days cannot be held by the engine's dates.
MAX_YEAR, MAX_MONTHS, MAX_DAYS = 999_999, 9_999_999, 99_999_999

# Marker that starts a header line of an hourly file.
HEADER_PREFIX = "YYYY-MM-DD"


def _all_digits(text: Column) -> Column:
    return (F.length(text) > 0) & (F.translate(text, "0123456789", "") == "")


def java_trim(col: Column) -> Column:
    """Strip leading and trailing characters up to U+0020, like ``String.trim``."""
    return F.trim(col, F.lit(JAVA_BLANKS))


def csv_fields(line: Column, upto: int | None = None) -> Column:
    """Comma-split a line the way ``String.split(",")`` does.

    Trailing empty fields are removed first, so a measure that is empty at the
    end of a line reads as absent rather than as an empty, invalid field.  With
    ``upto`` the split stops after field ``upto`` (the rest stays in one last
    element), which gives the same fields 0..upto for less work.
    """
    limit = -1 if upto is None else upto + 2
    return F.split(F.rtrim(line, F.lit(",")), ",", limit)


def field(fields: Column, index: int) -> Column:
    """Field ``index`` (0-based) of a split line, or null past the end."""
    return F.get(fields, index)


def is_float_literal(trimmed: Column) -> Column:
    """True when already-trimmed text is a Java float literal; plain digit strings skip the regex."""
    return _all_digits(trimmed) | trimmed.rlike(JAVA_FLOAT_LITERAL)


def is_java_double(text: Column) -> Column:
    """True when ``text`` (after Java trimming) is a valid Java double literal."""
    return is_float_literal(java_trim(text))


def java_double(text: Column) -> Column:
    """Parse like ``Double.parseDouble``; null when the text is absent or invalid.

    ``NaN`` stays ``NaN``; ``1e400`` overflows to ``Infinity`` as in Java.
    """
    trimmed = java_trim(text)
    return F.when(is_float_literal(trimmed), trimmed.try_cast("double"))


def java_float(text: Column) -> Column:
    """Parse like ``Float.parseFloat`` straight to a 32-bit float (no double rounding)."""
    trimmed = java_trim(text)
    return F.when(trimmed.rlike(JAVA_FLOAT_LITERAL), trimmed.try_cast("float"))


def java_integer(text: Column, spark_type: str) -> Column:
    """Parse a decimal integer allowing surrounding blanks; null if invalid or out of range."""
    trimmed = java_trim(text)
    return F.when(trimmed.rlike(JAVA_INTEGER_LITERAL), trimmed.try_cast(spark_type))


def _roll(y: Column, m: Column, d: Column) -> Column:
    """Calendar arithmetic of a lenient date: January 1 of ``y``, plus m-1 months, plus d-1 days."""
    start = F.make_date(y, F.lit(1), F.lit(1))
    return F.date_add(F.add_months(start, m - 1), d - 1)


def lenient_date(text: Column) -> Column:
    """Read ``text`` as a lenient ``yyyy-MM-dd`` date; null when it cannot be read.

    Day and month overflow carry into the next month and year, month 0 is the
    previous December and day 0 the previous month's last day, and anything
    after the day is ignored (``2005-01-05T00`` is 5 January).  Dates too far off for
    the engine to hold are null.

    Text starting with a plain ``dddd-dd-dd`` not followed by another digit is
    read from fixed positions; only other text goes through the regular
    expression, which gives the same date for plain text.
    """
    eleventh = F.substring(text, 11, 1)
    plain = (
        (F.length(text) >= 10)
        & (F.substring(text, 5, 1) == "-")
        & (F.substring(text, 8, 1) == "-")
        & _all_digits(F.substring(text, 1, 4))
        & _all_digits(F.substring(text, 6, 2))
        & _all_digits(F.substring(text, 9, 2))
        & (F.translate(eleventh, "0123456789", "") == eleventh)
    )
    fast = _roll(F.substring(text, 1, 4).cast("int"), F.substring(text, 6, 2).cast("int"),
                 F.substring(text, 9, 2).cast("int"))
    y = F.regexp_extract(text, LENIENT_YMD, 1)
    m = F.regexp_extract(text, LENIENT_YMD, 2)
    d = F.regexp_extract(text, LENIENT_YMD, 3)
    y, m, d = (part.try_cast("int") for part in (y, m, d))
    held = (y <= MAX_YEAR) & (F.abs(m) <= MAX_MONTHS) & (F.abs(d) <= MAX_DAYS)
    general = F.when(held, _roll(y, m, d))
    return F.when(text.isNull(), F.lit(None).cast("date")).when(plain, fast).otherwise(general)


def leading_int(text: Column, separator: str = ":") -> Column:
    """The integer before the first ``separator`` (e.g. the hour of ``"8:00"``), or null."""
    head = F.regexp_extract(text, r"^[\x00-\x20]*([+-]?\d+)[\x00-\x20]*" + separator, 1)
    return F.when(head != "", head.try_cast("int"))


def is_data_line(line: Column) -> Column:
    """True for a non-empty line that is not a header line."""
    return (F.length(line) > 0) & ~line.startswith(HEADER_PREFIX)
