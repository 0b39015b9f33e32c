"""The clean hourly table, and the reports that start from it.

The text store keeps every loaded line: copies of a station-year from several bundles,
repeated lines, values marked as missing.  ``hourly_values`` turns it into one typed row per
station, date and hour.  Lines are compared and moved as text, and only the line kept for an
hour has its measures read.  The single exchange that this takes spreads rows by columns the
caller names, so that later steps grouped by them need no exchange of their own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solstice.functions import parsing as P
from solstice.operators import readings as R
from solstice.operators import stations as S

# Field of each measure in an hourly line.
MEASURES = {"zenith": 2, "azimuth": 3, "extraterrestrial": 4, "global": 6, "direct": 9, "diffuse": 12,
            "measured_global": 15, "measured_direct": 17, "measured_diffuse": 19, "cloud_tenths": 21}

FIRST_YEAR, LAST_YEAR = 1, 9999


def dated_lines(lines: DataFrame) -> DataFrame:
    """Data lines with ``date`` and ``hour`` (1 to 24), null where field 0 or 1 does not give them."""
    raw = R.with_raw_fields(R.data_lines(lines), [0, R.HOUR_FIELD])
    hour = F.regexp_extract(F.col(f"f{R.HOUR_FIELD}"), r"^(\d+):", 1).try_cast("int")
    read = R.with_columns_once(raw, {"read_date": P.lenient_date(F.col("f0")), "read_hour": hour})
    date = F.when(F.year("read_date").between(FIRST_YEAR, LAST_YEAR), F.col("read_date"))
    return read.select(*lines.columns, date.alias("date"),
                       F.when(F.col("read_hour").between(1, 24), F.col("read_hour")).alias("hour"))


def undated_lines(lines: DataFrame) -> DataFrame:
    """Data lines that the hourly table leaves out, as they give no date or no hour."""
    return dated_lines(lines).where("date is null or hour is null").select(*lines.columns)


def measure(raw: Column) -> Column:
    """A field's number if it is finite and at least 0; the marks for missing values are below 0."""
    value = P.java_double(raw)
    return F.when((value >= 0) & (value < float("inf")), value)


def hourly_values(lines: DataFrame, measures: Sequence[str] = tuple(MEASURES),
                  spread: Sequence[str] = ("station_id", "date")) -> DataFrame:
    """station_id, date, year and month of the date, hour and ``measures``: one row per station and hour.

    Of several lines for an hour the first loaded counts, even if its values are missing:
    smallest ``ingested_at`` (null last), then source, line_no and line.  ``spread`` names
    columns among station_id, date, year, month and hour that rows are distributed by; their
    values must stay bounded in rows, as a station's year does.
    """
    keyed = dated_lines(lines).where("date is not null and hour is not null").select(
        "station_id", "date", F.year("date").alias("year"), F.month("date").alias("month"), "hour",
        "ingested_at", "source", "line_no", "line")
    key = ["station_id", "date", "year", "month", "hour"]
    loaded = Window.partitionBy(*key).orderBy(F.asc_nulls_last("ingested_at"), "source", "line_no", "line")
    first = (keyed.repartition(*spread).withColumn("place", F.row_number().over(loaded))
             .where("place = 1").select(*key, "line"))
    raw = R.with_raw_fields(first, [MEASURES[name] for name in measures])
    typed = R.with_columns_once(raw, {name: measure(F.col(f"f{MEASURES[name]}")) for name in measures})
    return typed.select(*key, *measures)


def hourly_readings(lines: DataFrame, stations: DataFrame) -> DataFrame:
    """The clean hourly table: typed measures with UTC time, one row per station, date and hour.

    ``date`` and ``hour`` are local standard time, where hour 24 ends the day.  ``utc`` is null for
    stations without metadata.
    """
    zones = stations.select("station_id", "timezone")
    seconds = F.unix_date("date").cast("long") * 86400 + (F.col("hour") - F.col("timezone")) * 3600
    return S.attach_station(hourly_values(lines), zones).select(
        "station_id", "date", "hour", F.timestamp_seconds(seconds).alias("utc"), *MEASURES)


def filled_hours(lines: DataFrame) -> DataFrame:
    """Global radiation for every hour of each stored station-year, with ``filled`` where it is interpolated.

    A missing hour gets the value on the line between the nearest earlier and later day that
    have the same hour, within the calendar year; with one such day only, its value; with none, null.
    """
    key = ["station_id", "year", "hour"]
    known = hourly_values(lines, ["global"], spread=key).where("global is not null").select(*key, "date", "global")
    stored = R.data_lines(lines).where(F.col("year").between(FIRST_YEAR, LAST_YEAR)).select("station_id", "year").distinct()
    slots = stored.withColumn("hour", F.explode(F.sequence(F.lit(1), F.lit(24))))
    days = Window.partitionBy(*key).orderBy("date")
    # Each known day stands for itself and the missing days up to the next one; the first of a
    # year also for those before it.  An hour that is never known stands for the whole year.
    spans = slots.join(known, key, "left").select(
        *key, "date", "global", F.lead("date").over(days).alias("next_date"), F.lead("global").over(days).alias("next"),
        F.lag("date").over(days).isNull().alias("is_first"))
    start = F.when(F.col("is_first"), F.make_date("year", F.lit(1), F.lit(1))).otherwise(F.col("date"))
    end = F.coalesce(F.date_sub("next_date", 1), F.make_date("year", F.lit(12), F.lit(31)))
    each = spans.withColumn("day", F.explode(F.sequence(start, end)))
    share = F.datediff("day", "date") / F.datediff("next_date", "date")
    between = F.when((F.col("day") > F.col("date")) & F.col("next").isNotNull(),
                     F.col("global") + (F.col("next") - F.col("global")) * share).otherwise(F.col("global"))
    return each.select("station_id", F.col("day").alias("date"), "hour", between.alias("global"),
                       F.coalesce(F.col("day") != F.col("date"), F.lit(True)).alias("filled"))


def typical_year(lines: DataFrame) -> DataFrame:
    """A typical solar year per station, joined from the real months nearest to its long-run pattern.

    Each calendar month is taken from one year: the one whose day sums are distributed most like
    those of all years (mean distance of the two distribution functions over all days; ties to
    the earliest year).  February 29 is left out.
    """
    hours = hourly_values(lines, ["global"]).where(
        "global is not null and not (month = 2 and day(date) = 29)")
    sums = hours.groupBy("station_id", "month", "year", "date").agg(F.round(F.sum("global"), 3).alias("sum"))
    month = ["station_id", "month"]
    # Every day meets every year of its month: a station's years, not its rows, bound this.
    ranked = sums.withColumn("all_share", F.cume_dist().over(Window.partitionBy(*month).orderBy("sum"))).withColumn(
        "years", F.collect_set("year").over(Window.partitionBy(*month)))
    met = ranked.select(*month, "sum", "all_share", F.col("year").alias("own_year"), F.explode("years").alias("year"))
    year = Window.partitionBy(*month, "year")
    upto = year.orderBy("sum").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    own = F.count_if(F.col("own_year") == F.col("year"))
    scores = met.withColumn("share", own.over(upto) / own.over(year)).groupBy(*month, "year").agg(
        F.round(F.avg(F.abs(F.col("all_share") - F.col("share"))), 9).alias("score"))
    chosen = scores.groupBy(*month).agg(F.min(F.struct("score", "year")).alias("best"))
    best = chosen.select(*month, F.col("best.year").alias("year"), F.col("best.score").alias("score"))
    return hours.join(best, [*month, "year"]).select(
        "station_id", "month", F.day("date").alias("day"), "hour", F.col("year").alias("source_year"), "global", "score")


def clearness_trend(lines: DataFrame) -> DataFrame:
    """Change of sky clearness per decade at each station, with the seasons taken out.

    A month's clearness is its global over its extraterrestrial radiation.  The mean of the
    same calendar month over all years is taken off, and a straight line fitted to what is left.
    """
    hours = hourly_values(lines, ["global", "extraterrestrial"])
    clear = hours.where("global is not null and extraterrestrial > 0").groupBy("station_id", "year", "month").agg(
        (F.sum("global") / F.sum("extraterrestrial")).alias("clearness"))
    usual = F.avg("clearness").over(Window.partitionBy("station_id", "month"))
    series = clear.select("station_id", "year", (F.col("year") + F.col("month") / 12).alias("time"),
                          (F.col("clearness") - usual).alias("anomaly"))
    return series.groupBy("station_id").agg(
        F.count("*").alias("months"), F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        (F.regr_slope("anomaly", "time") * 10).alias("trend")).where("first_year < last_year")


def panel_energy(lines: DataFrame, stations: DataFrame, reflected: float = 0.2) -> DataFrame:
    """Yearly energy on a south-facing panel tilted at the station's latitude, against flat ground.

    Direct radiation counts by the angle at which the sun meets the panel, diffuse by the share
    of sky that the panel sees, and ``reflected`` of the global by the share of ground.
    """
    hours = hourly_values(lines, ["zenith", "azimuth", "global", "direct", "diffuse"])
    lit = S.attach_station(hours.where("zenith < 90").dropna(), stations.select("station_id", "latitude"), "inner")
    z, a, t = (F.radians(F.col(name).cast("double")) for name in ("zenith", "azimuth", "latitude"))
    facing = F.cos(z) * F.cos(t) + F.sin(z) * F.sin(t) * F.cos(a - F.radians(F.lit(180.0)))
    energy = (F.col("direct") * F.greatest(F.lit(0.0), facing) + F.col("diffuse") * (1 + F.cos(t)) / 2
              + reflected * F.col("global") * (1 - F.cos(t)) / 2)
    sums = lit.groupBy("station_id", "year").agg(
        F.sum(energy).alias("tilted_wh_m2"), F.sum("global").alias("flat_wh_m2"), F.count("*").alias("hours"))
    return sums.select("station_id", "year", "tilted_wh_m2", "flat_wh_m2",
                       F.expr("try_divide(tilted_wh_m2, flat_wh_m2)").alias("gain"), "hours")


def radiation_checks(lines: DataFrame) -> DataFrame:
    """Hours whose radiation values contradict each other, for modeled and measured values alike.

    ``closure`` is global over diffuse plus the direct radiation that reaches flat ground, and
    ``diffuse_share`` is diffuse over global.  Each is worked out only where its divisor is
    over 50 W/m2, and limits are wider with the sun near the horizon (zenith from 75 degrees).
    """
    kinds = {"modeled": ("global", "direct", "diffuse"),
             "measured": ("measured_global", "measured_direct", "measured_diffuse")}
    hours = hourly_values(lines, ["zenith", *kinds["modeled"], *kinds["measured"]]).where("zenith < 93")
    each = hours.select("station_id", "date", "hour", "zenith", F.inline(F.array(*(
        F.struct(F.lit(kind).alias("kind"), *(F.col(name).alias(short) for name, short in zip(names, "gbd")))
        for kind, names in kinds.items())))).dropna()
    expected = R.with_columns_once(each, {"expected": F.round(F.col("d") + F.col("b") * F.cos(F.radians("zenith")), 6)})
    high = F.col("zenith") < 75
    ratios = R.with_columns_once(expected, {
        "closure": F.round(F.when(F.col("expected") > 50, F.try_divide("g", "expected")), 6),
        "diffuse_share": F.round(F.when(F.round("g", 6) > 50, F.try_divide("d", "g")), 6)})
    open_ = ~F.col("closure").between(F.when(high, 0.92).otherwise(0.85), F.when(high, 1.08).otherwise(1.15))
    cloudy = F.col("diffuse_share") >= F.when(high, 1.05).otherwise(1.1)
    failed = F.array_compact(F.array(F.when(open_, "closure"), F.when(cloudy, "diffuse_share")))
    return ratios.withColumn("failed", failed).where(F.size("failed") > 0).select(
        "station_id", "date", "hour", "kind", "closure", "diffuse_share", "failed")


def storage_need(lines: DataFrame, surplus: float = 2.0) -> DataFrame:
    """Days of load that an off-grid site must store to get through the darkest stretch of each year.

    The load is the year's mean daily sun over ``surplus``.  The need is the largest shortfall that
    adds up over consecutive days: the rise of the running balance above its lowest point before.
    """
    year = ["station_id", "year"]
    days = filled_hours(lines).groupBy("station_id", F.year("date").alias("year"), "date").agg(
        F.sum("global").alias("sun"), F.count_if(F.col("global").isNull()).alias("unknown"))
    whole = Window.partitionBy(*year)
    order = whole.orderBy("date")
    known = days.withColumn("load", F.avg("sun").over(whole) / surplus).where("load > 0").withColumn(
        "gap", F.max("unknown").over(whole)).where("gap = 0")
    owed = known.withColumn("owed", F.sum(F.col("load") - F.col("sun")).over(order))
    # The lowest balance before a day, and the day after it; before the first day it is 0.
    before = F.min(F.struct("owed", "date")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    low = F.least(before, F.struct(F.lit(0.0).alias("owed"), F.lit(None).cast("date").alias("date")))
    runs = owed.withColumn("low", low).select(*year, "load", "date", (F.col("owed") - F.col("low.owed")).alias("need"), F.coalesce(
        F.date_add("low.date", 1), F.make_date("year", F.lit(1), F.lit(1))).alias("first_day"))
    worst = runs.groupBy(*year).agg(F.first("load").alias("load_wh_m2"), F.max(F.struct("need", "first_day", "date")).alias("w"))
    short = F.col("w.need") > 0
    return worst.select(*year, "load_wh_m2", F.when(short, F.col("w.need") / F.col("load_wh_m2")).otherwise(0.0).alias("need_days"),
                        F.when(short, F.col("w.first_day")).alias("first_day"), F.when(short, F.col("w.date")).alias("last_day"))
