"""The winter maximum and the reports built on the same seasonal totals.

For each year (taken from the file, not from the row's date) the job sums one
measure over the kept readings of every eligible station and reports the station
with the largest sum.  The physical plan is:

    scan(station_id, year, line) -> broadcast semi join on eligible ids
      -> parse measure, keep positive -> parse date, keep season
      -> partial sum per (year, station) -> exchange -> final sum
      -> max per year -> broadcast join of the winners' metadata

Nothing runs in Python, the only shuffles carry pre-aggregated totals, and the
metadata join happens after the maximum, on one row per year.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solstice.functions.formatting import result_text
from solstice.functions.parsing import java_double, leading_int
from solstice.operators import aggregates as A
from solstice.operators import readings as R
from solstice.operators import stations as S
from solstice.schemas import STATION_FIELDS


def seasonal_totals(
    lines: DataFrame,
    stations: DataFrame,
    column: int = R.GLOBAL_MODELED,
    months: Iterable[int] | None = R.WINTER,
    max_class: int | None = S.DEFAULT_MAX_CLASS,
    states: Iterable[str] | None = S.LOWER_48,
    by_source: bool = False,
) -> DataFrame:
    """Sum and count of kept readings per (year, station_id[, source]).

    ``max_class=None`` and ``states=None`` lift the class and state filters;
    stations without metadata are always out.  Every copy of a repeated line
    counts, as does every archive a station-year was loaded from.
    """
    pool = stations
    if max_class is not None:
        pool = pool.filter(F.col("classification") <= max_class)
    if states is not None:
        pool = pool.filter(F.col("state").isin(*list(states)))
    kept = R.kept_readings(S.keep_stations(lines, pool), column, months)
    keys = ["year", "station_id"] + (["source"] if by_source else [])
    return A.sum_values(kept, keys)


def yearly_winners(totals: DataFrame) -> DataFrame:
    """(year, station_id, total): the largest total per year, ties to the lowest id."""
    return A.best_per_group(totals, "year")


def max_value_by_year(
    lines: DataFrame,
    stations: DataFrame,
    column: int = R.GLOBAL_MODELED,
    months: Iterable[int] = R.WINTER,
    max_class: int | None = S.DEFAULT_MAX_CLASS,
    states: Iterable[str] | None = S.LOWER_48,
) -> DataFrame:
    """One row per year: the winning station, its 12 metadata fields and its total."""
    totals = seasonal_totals(lines, stations, column, months, max_class, states)
    winners = yearly_winners(totals)
    return S.attach_station(winners, stations).select("year", "station_id", *STATION_FIELDS[1:], "total")


def max_value_by_year_text(lines: DataFrame, stations: DataFrame, **kwargs) -> DataFrame:
    """(year, text): the winner's station text and total, or ``?`` without a valid winner."""
    return winners_text(yearly_winners(seasonal_totals(lines, stations, **kwargs)), stations)


def winners_text(winners: DataFrame, stations: DataFrame) -> DataFrame:
    """(year, text) of winners (year, station_id, total) as the result files print them."""
    meta = stations.withColumn("_known", F.lit(True))
    joined = S.attach_station(winners, meta)
    return joined.select(
        "year", result_text(F.col("station_id"), F.col("_known").isNotNull(), F.col("total")).alias("text")
    )


def arrange_by_year(df: DataFrame, num_parts: int = 2) -> DataFrame:
    """Spread years over ``num_parts`` partitions, each sorted by year (no global order)."""
    return df.repartition(num_parts, "year").sortWithinPartitions("year")


def top_stations_per_year(lines: DataFrame, stations: DataFrame, k: int = 10) -> DataFrame:
    """(year, rank, station_id, total) for ranks 1..k of the winter totals."""
    ranked = A.rank_per_group(seasonal_totals(lines, stations), "year", k)
    return ranked.select("year", F.col("rank").cast("int"), "station_id", "total")


def winner_margin(lines: DataFrame, stations: DataFrame) -> DataFrame:
    """Per year: winner, runner-up (null if none), their totals and the margin."""
    ranked = A.rank_per_group(seasonal_totals(lines, stations), "year", 2)
    g = ranked.groupBy("year").agg(
        F.max(F.when(F.col("rank") == 1, F.col("station_id"))).alias("winner"),
        F.max(F.when(F.col("rank") == 1, F.col("total"))).alias("winner_total"),
        F.max(F.when(F.col("rank") == 2, F.col("station_id"))).alias("runner_up"),
        F.max(F.when(F.col("rank") == 2, F.col("total"))).alias("runner_up_total"),
    )
    return g.withColumn("margin", F.col("winner_total") - F.col("runner_up_total"))


def winner_counts(lines: DataFrame, stations: DataFrame) -> DataFrame:
    """How many years each station won, with its first and last winning year."""
    winners = yearly_winners(seasonal_totals(lines, stations))
    return winners.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("years_won"), F.min("year").alias("first_year"), F.max("year").alias("last_year")
    )


def state_year_totals(lines: DataFrame, stations: DataFrame) -> DataFrame:
    """Winter totals summed over each state's eligible stations, per year."""
    totals = seasonal_totals(lines, stations)
    with_state = S.attach_station(totals, stations.select("station_id", "state"), "inner")
    return with_state.groupBy("state", "year").agg(
        F.sum("total").alias("total"), F.count_distinct("station_id").alias("stations")
    )


def winter_value_quantiles(lines: DataFrame, stations: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per eligible station: exact count and approximate median and 90th percentile.

    ``percentile_approx`` merges fixed-size sketches, so a station holding a
    large share of all readings never gathers its values in one place.
    """
    kept = R.kept_readings(S.keep_stations(lines, S.eligible_stations(stations)))
    q = F.percentile_approx("value", [0.5, 0.9], accuracy)
    return kept.groupBy("station_id").agg(F.count("value").alias("n"), q.alias("q")).select(
        "station_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    )


def hourly_winter_profile(lines: DataFrame, stations: DataFrame) -> DataFrame:
    """Average kept winter value by hour of day (field 1, before ':') per eligible station."""
    kept = R.kept_readings(S.keep_stations(lines, S.eligible_stations(stations)), keep=[R.HOUR_FIELD])
    hourly = kept.withColumn("hour", leading_int(F.col(f"f{R.HOUR_FIELD}"))).filter(F.col("hour").isNotNull())
    return hourly.groupBy("station_id", "hour").agg(F.avg("value").alias("mean"), F.count("value").alias("n"))


# Uncertainty (percent) of the modeled global value.
GLOBAL_UNCERTAINTY = 7


def winter_total_bounds(lines: DataFrame, stations: DataFrame) -> DataFrame:
    """Per year: winner and runner-up with totals bounded by each reading's uncertainty percent.

    A kept reading ``v`` with uncertainty ``u`` percent (field 7) lies in
    ``v * (1 - u/100) .. v * (1 + u/100)``; a reading without a readable
    uncertainty is taken as exact and counted in ``unbounded``.  ``clear`` says
    whether the winner's low bound is above the runner-up's high bound (true
    when there is no runner-up).
    """
    kept = R.kept_readings(S.keep_stations(lines, S.eligible_stations(stations)), keep=[GLOBAL_UNCERTAINTY])
    unc = java_double(F.col(f"f{GLOBAL_UNCERTAINTY}"))
    known = unc.isNotNull() & ~F.isnan(unc)
    share = F.when(known, unc / 100).otherwise(F.lit(0.0))
    totals = kept.groupBy("year", "station_id").agg(
        F.sum("value").alias("total"),
        F.sum(F.col("value") * (1 - share)).alias("low"),
        F.sum(F.col("value") * (1 + share)).alias("high"),
        F.count_if(~known).alias("unbounded"),
    )
    ranked = A.rank_per_group(totals, "year", 2)
    first, second = F.col("rank") == 1, F.col("rank") == 2
    g = ranked.groupBy("year").agg(
        F.max(F.when(first, F.col("station_id"))).alias("winner"),
        F.max(F.when(first, F.col("total"))).alias("winner_total"),
        F.max(F.when(first, F.col("low"))).alias("winner_low"),
        F.max(F.when(first, F.col("unbounded"))).alias("winner_unbounded"),
        F.max(F.when(second, F.col("station_id"))).alias("runner_up"),
        F.max(F.when(second, F.col("total"))).alias("runner_up_total"),
        F.max(F.when(second, F.col("high"))).alias("runner_up_high"),
    )
    clear = F.col("runner_up").isNull() | (F.col("winner_low") > F.col("runner_up_high"))
    return g.withColumn("clear", clear)
