"""Audits across station-years: data under a wrong key, stand-ins for ignored stations, instrument changes."""

from __future__ import annotations

from itertools import pairwise, product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solstice.operators import readings as R
from solstice.operators import stations as S
from solstice.plans.hourly import hourly_values
from solstice.session import shared_dir

EARTH_RADIUS_KM = 6371.0


def misfiled_station_years(lines: DataFrame) -> DataFrame:
    """Per station-year: its days, how many also occur under another station-year, and its closest twin.

    A day is the set of its lines without their dates, so order, repeats and copies don't
    matter, and a day moved to another date is still found.  Only days with sun count.  Days are
    looked up by a digest of their set.  Digests that belong to the same station-years are
    counted together first, so whole copies meet once, not once a day.
    """
    read = R.with_date(R.with_measure(R.data_lines(lines))).where("date is not null")
    after_date = F.when(F.instr("line", ",") > 0, F.expr("substring(line, instr(line, ',') + 1)")).otherwise("")
    days = read.groupBy("station_id", "year", "date").agg(
        F.array_sort(F.collect_set(F.md5(after_date))).alias("texts"),
        F.max(R.positive(F.col("value"))).alias("sunny")).where("sunny")
    own = days.groupBy(F.sha2(F.array_join("texts", ""), 256).alias("day"), "station_id", "year").agg(
        F.count("*").alias("days"))
    owners = own.groupBy("day").agg(F.array_sort(F.collect_list(F.struct("station_id", "year", "days"))).alias("owners"))
    # Sets of owners with their number of days each, in place of single days.
    alike = owners.groupBy("owners").agg(F.count("*").alias("times"))
    members = alike.select("owners", "times", F.size("owners").alias("size"), F.explode("owners").alias("own")).select(
        "owners", "size", F.col("own.station_id").alias("station_id"), F.col("own.year").alias("year"),
        (F.col("own.days") * F.col("times")).alias("days"))
    totals = members.groupBy("station_id", "year").agg(
        F.sum("days").alias("days"), F.sum(F.when(F.col("size") > 1, F.col("days")).otherwise(0)).alias("shared_days"))
    met = members.where("size > 1").select("station_id", "year", "days", F.explode("owners").alias("other")).where(
        "station_id != other.station_id or year != other.year")
    twins = met.groupBy("station_id", "year", F.col("other.station_id").alias("twin_id"), F.col("other.year").alias("twin_year")).agg(
        F.sum("days").alias("twin_days"))
    best = twins.groupBy("station_id", "year").agg(
        F.min(F.struct((-F.col("twin_days")).alias("less"), "twin_id", "twin_year")).alias("twin"))
    return totals.join(best, ["station_id", "year"], "left").select(
        "station_id", "year", "days", "shared_days", F.col("twin.twin_id").alias("twin_station_id"), "twin.twin_year",
        F.coalesce(-F.col("twin.less"), F.lit(0)).alias("twin_days"))


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance over a sphere of the earth's mean radius; precise for near and far points alike."""
    half = F.pow(F.sin(F.radians(lat2 - lat1) / 2), 2) + (
        F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(F.radians(lon2 - lon1) / 2), 2))
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(half)))


def nearest_eligible_station(lines: DataFrame, stations: DataFrame, cell_km: float = 250.0) -> DataFrame:
    """For each station-year that the winter job ignores, the closest eligible station with data that year.

    Stations lie in cubes of space, so neither the poles nor the 180th meridian need care.  A
    station within the length of a cube lies in the same cube or one beside it, so stations
    meet by cube.  What finds none there looks again among cubes four times as long, up to
    the size of the earth; few station-years get that far.
    """
    placed = stations.select("station_id", S.is_eligible().alias("eligible"),
                             F.col("latitude").cast("double").alias("lat"), F.col("longitude").cast("double").alias("lon"))
    stored = R.data_lines(lines).select("station_id", "year").distinct()
    known = S.attach_station(stored, placed, "inner")
    lat, lon = F.radians("lat"), F.radians("lon")
    shared_dir(lines.sparkSession)  # where checkpoints go
    # At most one row per station and year, worked out once from the whole store.
    space = known.withColumn("at", F.array(F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))).checkpoint()
    usable, open_ = space.where("eligible"), space.where("not eligible")
    found = None
    while True:
        last = cell_km >= 2 * EARTH_RADIUS_KM
        cells = F.transform("at", lambda x: F.floor(x * EARTH_RADIUS_KM / cell_km)) if not last else F.array(F.lit(0))
        beside = cells if last else F.explode(F.array(*(
            F.array(*(cells[axis] + step for axis, step in enumerate(steps))) for steps in product((-1, 0, 1), repeat=3))))
        there = usable.select("year", cells.alias("cell"), F.struct("station_id", "lat", "lon").alias("near"))
        km = F.round(great_circle_km(F.col("lat"), F.col("lon"), F.col("near.lat"), F.col("near.lon")), 3)
        met = open_.withColumn("cell", beside).join(there, ["year", "cell"]).withColumn("km", km)
        nearest = (met if last else met.where(F.col("km") <= cell_km)).groupBy("station_id", "year").agg(
            F.min(F.struct(F.col("km").alias("distance_km"), F.col("near.station_id").alias("nearest_id"))).alias("n")).checkpoint()
        found = nearest if found is None else found.union(nearest)
        if last:
            break
        open_ = open_.join(nearest, ["station_id", "year"], "left_anti")
        cell_km *= 4
    return space.where("not eligible").join(found, ["station_id", "year"], "left").select(
        "station_id", "year", "n.nearest_id", "n.distance_km")


def break_points(gaps: np.ndarray, shortest: int, threshold: float) -> list[int]:
    """Where to split a series so that no part shifts any more: the starts of all parts, and the end."""
    points, waiting = {0, len(gaps)}, [(0, len(gaps))]
    while waiting:
        start, end = waiting.pop()
        part = gaps[start:end]
        n, k = len(part), np.arange(shortest, len(part) - shortest + 1)
        if not len(k) or np.ptp(part) < 1e-9:
            continue
        sums = np.cumsum(part - part.mean())
        spread = part.std(ddof=1)
        left, right = sums[k - 1] / k / spread, (sums[-1] - sums[k - 1]) / (n - k) / spread
        shift = np.round(k * left ** 2 + (n - k) * right ** 2, 6)
        if shift.max() > threshold:
            middle = start + int(k[shift.argmax()])
            points.add(middle)
            waiting += [(start, middle), (middle, end)]
    return sorted(points)


def instrument_breaks(lines: DataFrame, shortest: int = 6, threshold: float = 12.0) -> DataFrame:
    """Periods in which a station's gap between measured and modeled global radiation stays level.

    Monthly mean gaps are split where their mean shifts most, if by more than ``threshold`` (the
    statistic of the standard normal homogeneity test), and both parts again; each part keeps at
    least ``shortest`` months.  A station has one row a month, so its series is small.
    """
    hours = hourly_values(lines, ["global", "measured_global"]).where("measured_global is not null and global > 0")
    months = hours.groupBy("station_id", F.trunc("date", "month").alias("month")).agg(
        F.avg(F.col("measured_global") - F.col("global")).alias("gap"))

    def periods(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("month")
        parts = [series.iloc[a:b] for a, b in pairwise(break_points(series["gap"].to_numpy(), shortest, threshold))]
        return pd.DataFrame({"station_id": [part["station_id"].iloc[0] for part in parts],
                             "first_month": [part["month"].iloc[0] for part in parts],
                             "last_month": [part["month"].iloc[-1] for part in parts],
                             "months": [len(part) for part in parts], "mean_gap": [part["gap"].mean() for part in parts]})

    return months.groupBy("station_id").applyInPandas(
        periods, "station_id long, first_month date, last_month date, months long, mean_gap double")
