"""Precipitation totals and regional rainfall.

Hourly amounts carry one decimal, so totals are summed as whole tenths (BIGINT)
and divided once at the end: a daily total is exact, and comparing it with a
band edge such as 100 mm is never decided by binary rounding noise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormcell.functions.calendar import month_of, year_of
from stormcell.functions.rounding import tenths
from stormcell.operators.joins import restrict_to_stations
from stormcell.operators.readings import counted, counted_in_years, filter_years


def _tenths_total(alias: str = "total"):
    return (F.sum(tenths(F.col("value"))) / 10.0).alias(alias)


def daily_total(precipitation: DataFrame) -> DataFrame:
    """station, date, total: the day's readings summed, exact to the tenth."""
    return counted(precipitation).groupBy("station", "date").agg(_tenths_total())


def station_wettest_day(precipitation: DataFrame) -> DataFrame:
    """station, max_total: total of each station's wettest day."""
    return daily_total(precipitation).groupBy("station").agg(F.max("total").alias("max_total"))


def monthly_total(precipitation: DataFrame, first_year: int | None = 1993,
                  last_year: int | None = 2016) -> DataFrame:
    """year, month, station, total: monthly sum per station."""
    return (counted_in_years(precipitation, first_year, last_year)
            .groupBy("year", "month", "station").agg(_tenths_total()))


def regional_monthly_precipitation(precipitation: DataFrame, region: DataFrame,
                                   first_year: int | None = 1993,
                                   last_year: int | None = 2016) -> DataFrame:
    """year, month, mean_total: mean over the region's reporting stations of their
    monthly totals; a station without readings that month is not counted."""
    totals = monthly_total(restrict_to_stations(precipitation, region), first_year, last_year)
    return totals.groupBy("year", "month").agg(F.avg("total").alias("mean_total"))


def regional_pooled_precipitation(precipitation: DataFrame, region: DataFrame,
                                  first_year: int | None = 1993,
                                  last_year: int | None = 2016) -> DataFrame:
    """year, month, mean: plain mean of all the region's hourly readings."""
    rows = counted_in_years(restrict_to_stations(precipitation, region), first_year, last_year)
    return rows.groupBy("year", "month").agg(F.avg("value").alias("mean"))


def regional_mean_of_daily_means(precipitation: DataFrame, region: DataFrame,
                                 first_year: int | None = 1993,
                                 last_year: int | None = 2016) -> DataFrame:
    """year, month, mean: each day's mean over all region readings, then the mean of days."""
    rows = counted(filter_years(restrict_to_stations(precipitation, region), first_year, last_year))
    days = rows.groupBy("date").agg(F.avg("value").alias("day_mean"))
    return (days.groupBy(year_of("date").alias("year"), month_of("date").alias("month"))
            .agg(F.avg("day_mean").alias("mean")))


def regional_station_precipitation_mean(precipitation: DataFrame, region: DataFrame,
                                        first_year: int | None = 1993,
                                        last_year: int | None = 2016) -> DataFrame:
    """year, month, station, mean: each station's daily means, averaged over its observed days."""
    rows = counted(filter_years(restrict_to_stations(precipitation, region), first_year, last_year))
    days = rows.groupBy("station", "date").agg(F.avg("value").alias("day_mean"))
    return (days.groupBy(year_of("date").alias("year"), month_of("date").alias("month"), "station")
            .agg(F.avg("day_mean").alias("mean")))


def daily_precipitation_completeness(precipitation: DataFrame) -> DataFrame:
    """station, date, n_hours, complete, total: how many distinct hours of the day
    have a counted reading, whether all 24 do, and the day's total (exact tenths).

    A day with missing hours has an undercounted total; this tells such days
    apart. The hour is the hour field of ``time``; rows with no time still count
    towards the total.
    """
    hour = F.split(F.col("time"), ":").getItem(0).cast("int")
    per_hour = (counted(precipitation)
                .groupBy("station", "date", hour.alias("hour"))
                .agg(F.sum(tenths(F.col("value"))).alias("t")))
    return (per_hour.groupBy("station", "date")
            .agg(F.count("hour").alias("n_hours"), (F.sum("t") / 10.0).alias("total"))
            .select("station", "date", "n_hours", (F.col("n_hours") == 24).alias("complete"), "total"))
