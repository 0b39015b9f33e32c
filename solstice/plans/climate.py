"""Climate summaries of the hourly readings, over every stored station.

Each report is one pass over the data lines with a partial aggregate per task:
monthly and daily radiation sums, sky clearness, cloud cover and the agreement
between measured and modeled global radiation.  Months and dates come from the
row's date field (read leniently); years come from the file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solstice.functions import parsing as P
from solstice.operators import readings as R

# Solar zenith angle (degrees) and the source flag of the modeled global value.
ZENITH = 2
GLO_SOURCE = 8


def _finite(c: F.Column) -> F.Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def monthly_station_totals(lines: DataFrame) -> DataFrame:
    """Sum and count of positive modeled global readings per (station, file year, month)."""
    kept = R.kept_readings(lines, R.GLOBAL_MODELED, months=None)
    return kept.groupBy("station_id", "year", F.col("month").cast("int").alias("month")).agg(
        F.sum("value").alias("total"), F.count("value").alias("n")
    )


def daily_totals(lines: DataFrame) -> DataFrame:
    """Daily energy (Wh/m2) per station and calendar date: the sum of positive hourly values."""
    kept = R.kept_readings(lines, R.GLOBAL_MODELED, months=None)
    return kept.groupBy("station_id", "date").agg(F.sum("value").alias("wh_m2"), F.count("value").alias("hours"))


def clearness_by_month(lines: DataFrame) -> DataFrame:
    """Modeled global over extraterrestrial radiation per (station, year, month), daylight only."""
    raw = R.with_raw_fields(R.data_lines(lines), [0, R.EXTRATERRESTRIAL, R.GLOBAL_MODELED])
    numbers = R.with_columns_once(raw, {
        "etr": P.java_double(F.col(f"f{R.EXTRATERRESTRIAL}")),
        "glo": P.java_double(F.col(f"f{R.GLOBAL_MODELED}")),
    })
    usable = numbers.filter(_finite(F.col("etr")) & _finite(F.col("glo")) & (F.col("etr") > 0) & (F.col("glo") >= 0))
    dated = R.with_date(usable).filter(F.col("month").isNotNull())
    return dated.groupBy("station_id", "year", F.col("month").cast("int").alias("month")).agg(
        (F.sum("glo") / F.sum("etr")).alias("clearness"), F.count(F.lit(1)).alias("hours")
    )


def cloud_cover_by_month(lines: DataFrame) -> DataFrame:
    """Mean total cloud cover (tenths, 0-10) per (station, year, month)."""
    raw = R.with_raw_fields(R.data_lines(lines), [0, R.CLOUD_COVER])
    tenths = R.with_columns_once(raw, {"tenths": P.java_integer(F.col(f"f{R.CLOUD_COVER}"), "int")})
    usable = tenths.filter(F.col("tenths").between(0, 10))
    dated = R.with_date(usable).filter(F.col("month").isNotNull())
    return dated.groupBy("station_id", "year", F.col("month").cast("int").alias("month")).agg(
        F.avg("tenths").alias("mean_tenths"), F.count(F.lit(1)).alias("hours")
    )


def measured_vs_modeled(lines: DataFrame) -> DataFrame:
    """Per (station, year): pairs of measured and modeled global radiation and their mean gaps."""
    raw = R.with_raw_fields(R.data_lines(lines), [R.GLOBAL_MODELED, R.MEASURED_GLOBAL])
    pairs = R.with_columns_once(raw, {
        "m": P.java_double(F.col(f"f{R.GLOBAL_MODELED}")),
        "s": P.java_double(F.col(f"f{R.MEASURED_GLOBAL}")),
    }).filter(_finite(F.col("m")) & _finite(F.col("s")) & (F.col("s") != F.lit(R.NOT_MEASURED)))
    diff = F.col("s") - F.col("m")
    return pairs.groupBy("station_id", "year").agg(
        F.count(F.lit(1)).alias("n"), F.avg(diff).alias("mean_diff"), F.avg(F.abs(diff)).alias("mean_abs_diff")
    )


def station_daylight_hours(lines: DataFrame) -> DataFrame:
    """Per (station, file year, month): distinct hours stored and daylight hours (zenith below 90 degrees).

    A month whose daylight share is far from the sun's is a sign of missing or
    shifted daytime rows.  An hour stored twice counts once, as daylight if either copy
    says so.  Lines without a readable date and hour are out; a zenith that is not a
    number counts as stored but not as daylight.
    """
    raw = R.with_raw_fields(R.data_lines(lines), [0, R.HOUR_FIELD, ZENITH])
    typed = R.with_columns_once(raw, {"zenith": P.java_double(F.col(f"f{ZENITH}")),
                                      "hour": P.leading_int(F.col(f"f{R.HOUR_FIELD}"))})
    dated = R.with_date(typed).filter(F.col("month").isNotNull() & F.col("hour").between(0, 24))
    daylight = _finite(F.col("zenith")) & (F.col("zenith") < 90)
    # One row a day before the shuffle: its hours are the bits of a number.
    bit = F.expr("shiftleft(1, hour)")
    days = dated.groupBy("station_id", "year", F.col("month").cast("int").alias("month"), "date").agg(
        F.bit_or(bit).alias("stored"), F.bit_or(F.when(daylight, bit).otherwise(0)).alias("light"))
    return days.groupBy("station_id", "year", "month").agg(
        F.sum(F.bit_count("stored")).alias("hours"), F.sum(F.bit_count("light")).alias("daylight_hours")
    ).withColumn("daylight_share", F.col("daylight_hours") / F.col("hours"))


def glo_source_mix(lines: DataFrame) -> DataFrame:
    """Per (station, file year, source flag of modeled global radiation): readings and their share.

    The flag (field 8) tells how each hour's modeled value was produced; the
    share shows which station-years rest on which kind of input.
    """
    raw = R.with_raw_fields(R.data_lines(lines), [GLO_SOURCE])
    flags = R.with_columns_once(raw, {"flag": P.java_integer(F.col(f"f{GLO_SOURCE}"), "int")})
    counts = flags.groupBy("station_id", "year", "flag").agg(F.count(F.lit(1)).alias("n"))
    per_year = counts.groupBy("station_id", "year").agg(F.sum("n").alias("_all"))
    return counts.join(per_year, ["station_id", "year"]).select(
        "station_id", "year", "flag", "n", (F.col("n") / F.col("_all")).alias("share")
    )


def solar_noon_offset(lines: DataFrame) -> DataFrame:
    """Per station: the hour (field 1, local standard time) with the largest mean positive
    modeled global radiation, and its offset from 12:00.

    Hours label the end of the hour, so a station whose clocks and time zone are
    right peaks at 12 or 13; a larger offset points at wrong time zone metadata.
    Ties go to the earlier hour.  Lines without a readable hour are out.
    """
    kept = R.kept_readings(lines, R.GLOBAL_MODELED, months=None, keep=[R.HOUR_FIELD])
    hourly = kept.withColumn("hour", P.leading_int(F.col(f"f{R.HOUR_FIELD}"))).filter(F.col("hour").isNotNull())
    means = hourly.groupBy("station_id", "hour").agg(F.avg("value").alias("mean"), F.count("value").alias("n"))
    best = F.max(F.struct(F.col("mean"), (-F.col("hour")).alias("neg_hour"), F.col("n")))
    peaks = means.groupBy("station_id").agg(best.alias("b"))
    return peaks.select(
        "station_id",
        (-F.col("b.neg_hour")).alias("peak_hour"),
        F.col("b.mean").alias("peak_mean"),
        F.col("b.n").alias("n"),
        (-F.col("b.neg_hour") - 12).alias("offset_hours"),
    )
