"""Highest and lowest readings: per year, per station and year, per station, top-k."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stormcell.operators.readings import counted, counted_in_years, with_calendar


def yearly_extremes(readings: DataFrame, first_year: int | None = 1950,
                    last_year: int | None = 2014) -> DataFrame:
    """year, max_value, min_value: the extremes of each year with a counted reading."""
    return (counted_in_years(readings, first_year, last_year)
            .groupBy("year")
            .agg(F.max("value").alias("max_value"), F.min("value").alias("min_value")))


def station_yearly_extremes(readings: DataFrame, first_year: int | None = 1950,
                            last_year: int | None = 2014) -> DataFrame:
    """year, station, max_value, min_value: extremes per station and year."""
    return (counted_in_years(readings, first_year, last_year)
            .groupBy("year", "station")
            .agg(F.max("value").alias("max_value"), F.min("value").alias("min_value")))


def yearly_extreme_stations(readings: DataFrame, first_year: int | None = 1950,
                            last_year: int | None = 2014) -> DataFrame:
    """year, max_value, max_station, min_value, min_station.

    Ties follow a (value, station) ordering with stations compared as text: a
    tied maximum goes to the greatest station id, a tied minimum to the least.
    The per-station extremes are reduced first (a hash aggregate with map-side
    combine), so the struct comparison only sorts one row per station-year.
    """
    per_station = station_yearly_extremes(readings, first_year, last_year)
    best = (per_station.groupBy("year")
            .agg(F.max(F.struct(F.col("max_value").alias("v"), F.col("station").alias("s"))).alias("hi"),
                 F.min(F.struct(F.col("min_value").alias("v"), F.col("station").alias("s"))).alias("lo")))
    return best.select(
        "year",
        F.col("hi.v").alias("max_value"), F.col("hi.s").alias("max_station"),
        F.col("lo.v").alias("min_value"), F.col("lo.s").alias("min_station"))


def station_max(readings: DataFrame, column: str = "max_value") -> DataFrame:
    """station, max_value: the greatest counted reading ever at each station."""
    return counted(readings).groupBy("station").agg(F.max("value").alias(column))


def extreme_readings(readings: DataFrame, k: int = 10, highest: bool = True) -> DataFrame:
    """rank, year, value, station: the k hottest (or coldest) single readings.

    Repeats are separate candidates. Ties break by year, station (as text), date
    and time, all ascending. ``orderBy().limit()`` plans a per-partition top-k
    followed by a merge of k rows per partition, so no full sort happens.
    """
    value_order = F.col("value").desc() if highest else F.col("value").asc()
    order = [value_order, F.col("year").asc(), F.col("station").asc(),
             F.col("date").asc(), F.col("time").asc_nulls_last()]
    top = with_calendar(counted(readings)).orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "year", "value", "station")
