"""Daily and monthly temperature means per station, and what builds on them.

Means of means are kept level by level: readings make days, days make months,
months make years. Each level weights its members equally, so a day with many
readings counts once in its month. One pooled average would give a different
answer whenever coverage is uneven.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stormcell.functions.calendar import month_of, year_of
from stormcell.functions.rounding import half_tenths_midrange
from stormcell.operators.readings import counted, counted_in_years, filter_years


def daily_stats(readings: DataFrame) -> DataFrame:
    """station, date, min_value, max_value, sum_value, n over counted readings.

    A hash aggregate: rows combine map-side, so a busy station costs one row per
    day and partition before the shuffle.
    """
    return (counted(readings).groupBy("station", "date")
            .agg(F.min("value").alias("min_value"), F.max("value").alias("max_value"),
                 F.sum("value").alias("sum_value"), F.count(F.lit(1)).alias("n")))


def daily_summary(readings: DataFrame, first_year: int | None = 1960,
                  last_year: int | None = 2014) -> DataFrame:
    """station, date, min_value, max_value, midrange, mean."""
    days = daily_stats(filter_years(readings, first_year, last_year))
    return days.select(
        "station", "date", "min_value", "max_value",
        ((F.col("min_value") + F.col("max_value")) / 2).alias("midrange"),
        (F.col("sum_value") / F.col("n")).alias("mean"))


def _daily_with_month(readings: DataFrame, first_year: int | None, last_year: int | None) -> DataFrame:
    return daily_summary(readings, first_year, last_year).withColumns(
        {"year": year_of("date"), "month": month_of("date")})


def monthly_station_mean(readings: DataFrame, first_year: int | None = 1960,
                         last_year: int | None = 2014) -> DataFrame:
    """year, month, station, mean: mean over observed days of the daily midrange."""
    return (_daily_with_month(readings, first_year, last_year)
            .groupBy("year", "month", "station").agg(F.avg("midrange").alias("mean")))


def monthly_mean_of_daily_means(readings: DataFrame, first_year: int | None = 1960,
                                last_year: int | None = 2014) -> DataFrame:
    """year, month, station, mean: mean over observed days of the daily mean."""
    return (_daily_with_month(readings, first_year, last_year)
            .groupBy("year", "month", "station").agg(F.avg("mean").alias("mean")))


def monthly_extremes(readings: DataFrame, first_year: int | None, last_year: int | None) -> DataFrame:
    """year, month, station, max_value, min_value of counted readings."""
    return (counted_in_years(readings, first_year, last_year)
            .groupBy("year", "month", "station")
            .agg(F.max("value").alias("max_value"), F.min("value").alias("min_value")))


def monthly_midrange(readings: DataFrame, first_year: int | None = 1960,
                     last_year: int | None = 2014) -> DataFrame:
    """year, month, station, midrange: (month max + month min) / 2 to one decimal,
    in whole tenths with halves away from zero."""
    ext = monthly_extremes(readings, first_year, last_year)
    return ext.select("year", "month", "station",
                      half_tenths_midrange(F.col("max_value"), F.col("min_value")).alias("midrange"))


def monthly_scaled_range(readings: DataFrame, divisor: float = 62.0, first_year: int | None = 1960,
                         last_year: int | None = 2014) -> DataFrame:
    """year, month, station, scaled_range = (month max - month min) / divisor."""
    ext = monthly_extremes(readings, first_year, last_year)
    return ext.select("year", "month", "station",
                      ((F.col("max_value") - F.col("min_value")) / F.lit(float(divisor))).alias("scaled_range"))


def monthly_reading_mean(readings: DataFrame, first_year: int | None = None,
                         last_year: int | None = None) -> DataFrame:
    """year, month, station, mean: plain mean of all counted readings in the month."""
    return (counted_in_years(readings, first_year, last_year)
            .groupBy("year", "month", "station").agg(F.avg("value").alias("mean")))


def station_climatology(readings: DataFrame, first_year: int = 1961, last_year: int = 1990) -> DataFrame:
    """station, month, normal, n_years: each station's normal per calendar month,
    the mean over years of its midrange-based monthly means."""
    monthly = monthly_station_mean(readings, first_year, last_year)
    return (monthly.groupBy("station", "month")
            .agg(F.avg("mean").alias("normal"), F.count(F.lit(1)).alias("n_years")))


def station_warming_trend(readings: DataFrame, first_year: int = 1960, last_year: int = 2014,
                          min_years: int = 10) -> DataFrame:
    """station, n_years, slope_per_decade, mean_value.

    A station-year's annual mean is the mean of its monthly means; the trend is
    the least-squares slope of annual mean against year, times ten.
    """
    annual = (monthly_station_mean(readings, first_year, last_year)
              .groupBy("station", "year").agg(F.avg("mean").alias("annual_mean")))
    fitted = (annual.groupBy("station")
              .agg(F.count(F.lit(1)).alias("n_years"),
                   F.regr_slope(F.col("annual_mean"), F.col("year").cast("double")).alias("slope"),
                   F.avg("annual_mean").alias("mean_value")))
    return (fitted.where(F.col("n_years") >= min_years)
            .select("station", "n_years", (F.col("slope") * 10).alias("slope_per_decade"), "mean_value"))


def station_monthly_anomaly(readings: DataFrame, first_year: int = 1960, last_year: int = 2014,
                            normal_first: int = 1961, normal_last: int = 1990) -> DataFrame:
    """station, year, month, mean, normal, anomaly: each station-month's
    midrange-based mean against the station's own normal for that calendar month
    (the mean of its monthly means over the normal years, each year equal).

    One scan: the normal is a window over (station, calendar month) on the
    monthly series, whose partitions hold one row per year. Months without a
    normal are left out.
    """
    lo, hi = min(first_year, normal_first), max(last_year, normal_last)
    monthly = monthly_station_mean(readings, lo, hi)
    in_normal = F.col("year").between(normal_first, normal_last)
    normal = F.avg(F.when(in_normal, F.col("mean"))).over(Window.partitionBy("station", "month"))
    return (monthly.withColumn("normal", normal)
            .where(F.col("year").between(first_year, last_year) & F.col("normal").isNotNull())
            .select("station", "year", "month", "mean", "normal",
                    (F.col("mean") - F.col("normal")).alias("anomaly")))


def station_frost_season(readings: DataFrame, first_year: int = 1960, last_year: int = 2014) -> DataFrame:
    """station, year, last_spring_frost, first_autumn_frost, frost_free_days.

    A frost day has a daily minimum below zero. The last spring frost is the
    latest frost day in January-June, the first autumn frost the earliest in
    July-December; frost_free_days counts the days strictly between them (null
    when either is missing). One row per station-year with a counted reading.
    """
    days = daily_stats(filter_years(readings, first_year, last_year)).select(
        "station", "date", year_of("date").alias("year"), month_of("date").alias("month"), "min_value")
    frost = F.col("min_value") < 0
    season = days.groupBy("station", "year").agg(
        F.max(F.when(frost & (F.col("month") <= 6), F.col("date"))).alias("last_spring_frost"),
        F.min(F.when(frost & (F.col("month") >= 7), F.col("date"))).alias("first_autumn_frost"))
    gap = F.datediff("first_autumn_frost", "last_spring_frost") - 1
    return season.withColumn("frost_free_days", gap.cast("int"))


def station_anomaly_extremes(readings: DataFrame, k: int = 3, first_year: int = 1960, last_year: int = 2014,
                             normal_first: int = 1961, normal_last: int = 1990) -> DataFrame:
    """station, direction, rank, year, month, anomaly: per station, the k warmest
    and k coldest months against the station's own normal (ties, to 1e-9, by year
    and month).

    Both rankings are windows over the same monthly series (one scan); a window
    partition holds one station's months, a size set by the calendar.
    """
    anomalies = station_monthly_anomaly(readings, first_year, last_year, normal_first, normal_last)
    # Anomalies that differ only by summation noise (below 1e-9) count as tied.
    key = F.round(F.col("anomaly"), 9)
    warm = Window.partitionBy("station").orderBy(key.desc(), "year", "month")
    cold = Window.partitionBy("station").orderBy(key.asc(), "year", "month")
    ranked = (anomalies.withColumn("warm_rank", F.row_number().over(warm))
              .withColumn("cold_rank", F.row_number().over(cold))
              .where((F.col("warm_rank") <= k) | (F.col("cold_rank") <= k)))
    picks = F.array_compact(F.array(
        F.when(F.col("warm_rank") <= k, F.struct(F.lit("warm").alias("direction"),
                                                 F.col("warm_rank").cast("int").alias("rank"))),
        F.when(F.col("cold_rank") <= k, F.struct(F.lit("cold").alias("direction"),
                                                 F.col("cold_rank").cast("int").alias("rank")))))
    return (ranked.select("station", "year", "month", "anomaly", F.explode(picks).alias("p"))
            .select("station", "p.direction", "p.rank", "year", "month", "anomaly"))
