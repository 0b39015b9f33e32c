"""Java-compatible number, date and field parsing."""

from __future__ import annotations

import datetime
import math

import pytest
from pyspark.sql import functions as F

from solstice.functions import parsing as P
from solstice.operators import readings as R


def _one(spark, text, expr):
    return spark.createDataFrame([(text,)], "t string").select(expr(F.col("t")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text, expected",
    [(" 5 ", 5.0), ("+5", 5.0), ("1e2", 100.0), ("1d", 1.0), ("0x1p3", 8.0), ("5.", 5.0), (".5", 0.5),
     ("\t7\t", 7.0), ("0", 0.0), ("-9900", -9900.0), ("1e400", math.inf), ("-Infinity", -math.inf)],
)
def test_java_double_accepts(spark, text, expected):
    assert _one(spark, text, P.java_double) == expected


def test_java_double_nan_is_a_value(spark):
    assert math.isnan(_one(spark, "NaN", P.java_double))


@pytest.mark.parametrize("text", ["nan", "inf", "INF", "infinity", "1_0", "", " ", "BAD_VALUE", "N/A", "1.5e", "0x1"])
def test_java_double_rejects(spark, text):
    assert _one(spark, text, P.java_double) is None
    assert _one(spark, text, P.is_java_double) is False


@pytest.mark.parametrize(
    "text, month",
    [("2005-1-1", 1), ("2005-13-01", 1), ("2005-01-01junk", 1), ("05-01-01", 1), ("2005-01-05T00", 1),
     ("2004-02-29", 2), ("2005-03-00", 2), ("2005-00-10", 12), ("2005-11-31", 12), ("2005-02-29", 3),
     ("2005-02-30", 3), (" 2005- 01- 02", 1), ("2005--1-01", 11)],
)
def test_lenient_date_month(spark, text, month):
    assert _one(spark, text, lambda c: F.month(P.lenient_date(c))) == month


def test_lenient_date_rolls_forward(spark):
    assert _one(spark, "2005-02-30", P.lenient_date) == datetime.date(2005, 3, 2)
    assert _one(spark, "2005-00-10", P.lenient_date) == datetime.date(2004, 12, 10)


@pytest.mark.parametrize("text", ["2005-", "2005", "2005-01", "01/02/2005", "", "2005/01/05", "x2005-01-01"])
def test_lenient_date_errors(spark, text):
    assert _one(spark, text, P.lenient_date) is None


def test_split_drops_trailing_empty_fields(spark):
    df = spark.createDataFrame(
        [("a,b,,,",), ("a,,b",), ("2005-01-01,8:00,1,1,1,1,,",), (",,,",)], "line string"
    ).select(P.csv_fields(F.col("line")).alias("f"))
    assert [r["f"] for r in df.collect()] == [["a", "b"], ["a", "", "b"], ["2005-01-01", "8:00", "1", "1", "1", "1"],
                                               [""]]


def test_bounded_split_keeps_the_same_leading_fields(spark):
    line = "2005-01-01,8:00,88.6,118.3,10,413,1,8,2,0,15"
    df = spark.createDataFrame([(line,)], "line string")
    full = df.select(P.csv_fields(F.col("line")).alias("f")).first()["f"]
    short = df.select(P.csv_fields(F.col("line"), 6).alias("f")).first()["f"]
    assert short[:7] == full[:7]


def test_measure_short_row_and_mid_line_empty(spark):
    df = spark.createDataFrame(
        [("2005-01-01,8:00,1,1,1,1,,",), ("2005-01-01,8:00,1,1,1,1,,5",), ("2005-01-01,8:00,1,1,1,1, 7 ,x",)],
        "line string",
    )
    rows = R.with_measure(df).select("value", "data_error").collect()
    assert [(r["value"], r["data_error"]) for r in rows] == [(None, False), (None, True), (7.0, False)]


def test_nan_and_non_positive_values_are_not_kept(spark):
    df = spark.createDataFrame([(v,) for v in ["NaN", "0", "-9900", "3"]], "v string")
    kept = df.select(P.java_double(F.col("v")).alias("value")).filter(R.positive(F.col("value")))
    assert [r["value"] for r in kept.collect()] == [3.0]


def test_integer_fields_allow_blanks_but_not_fractions(spark):
    assert _one(spark, " 810025", lambda c: P.java_integer(c, "bigint")) == 810025
    assert _one(spark, "12.5", lambda c: P.java_integer(c, "int")) is None
    assert _one(spark, "40000", lambda c: P.java_integer(c, "smallint")) is None


def test_float_is_parsed_as_32_bit(spark):
    df = spark.createDataFrame([("32.433",)], "t string").select(P.java_float(F.col("t")).cast("string").alias("s"))
    assert df.first()["s"] == "32.433"


def test_date_parts_of_any_length(spark):
    months = {"2005-01-00031": 1, "20050-01-05": 1, "002005-0002-1": 2, "2005-01-99999999999999": None, "9" * 40 + "-1-1": None}
    for text, month in months.items():
        assert _one(spark, text, lambda c: F.month(P.lenient_date(c))) == month, text
