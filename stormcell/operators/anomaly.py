"""Regional temperature series, their calendar-month baselines and anomalies.

The regional monthly mean is built level by level: daily midrange per station,
monthly mean per station over the days observed, then the mean over stations.
Baselines are windows over calendar month on the monthly series itself, so each
job scans its readings once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stormcell.functions.rounding import tenths
from stormcell.operators.joins import restrict_to_stations
from stormcell.operators.means import monthly_station_mean
from stormcell.operators.precipitation import regional_monthly_precipitation
from stormcell.operators.readings import counted_in_years

PERIOD = (1950, 2014)
BASELINE = (1950, 1980)


def _in_years(first: int, last: int):
    return F.col("year").between(first, last)


def regional_monthly_temperature(temperature: DataFrame, region: DataFrame,
                                 first_year: int = PERIOD[0], last_year: int = PERIOD[1]) -> DataFrame:
    """year, month, mean: mean over the region's stations of each station's
    midrange-based monthly mean, each station weighted equally."""
    station_months = monthly_station_mean(restrict_to_stations(temperature, region), first_year, last_year)
    return station_months.groupBy("year", "month").agg(F.avg("mean").alias("mean"))


def baseline_of(monthly: DataFrame, value: str, first_year: int, last_year: int,
                alias: str = "baseline") -> DataFrame:
    """month, <alias>: mean of ``value`` over the baseline years, each year equal."""
    return (monthly.where(_in_years(first_year, last_year))
            .groupBy("month").agg(F.avg(value).alias(alias)))


def monthly_baseline(temperature: DataFrame, region: DataFrame,
                     first_year: int = BASELINE[0], last_year: int = BASELINE[1]) -> DataFrame:
    """month, baseline: long-term regional mean per calendar month."""
    monthly = regional_monthly_temperature(temperature, region, first_year, last_year)
    return baseline_of(monthly, "mean", first_year, last_year)


def with_month_baseline(monthly: DataFrame, value: str | Column, base_first: int, base_last: int,
                        alias: str = "baseline") -> DataFrame:
    """Add the mean of ``value`` over the baseline years of each row's calendar month.

    A window over calendar month on the (small) monthly series: the baseline is
    taken from the same rows it is compared with, so the readings are scanned
    once. Each window partition holds one calendar month's rows (stations x
    years), a size set by the register and the calendar, not by the readings.
    """
    v = F.col(value) if isinstance(value, str) else value
    return monthly.withColumn(
        alias, F.avg(F.when(_in_years(base_first, base_last), v)).over(Window.partitionBy("month")))


def anomalies_from_monthly(monthly: DataFrame, base_first: int, base_last: int) -> DataFrame:
    """year, month, difference = mean - baseline of its calendar month.

    Months whose calendar month has no baseline drop out.
    """
    based = with_month_baseline(monthly, "mean", base_first, base_last)
    return (based.where(F.col("baseline").isNotNull())
            .select("year", "month", (F.col("mean") - F.col("baseline")).alias("difference")))


def monthly_temperature_anomaly(temperature: DataFrame, region: DataFrame,
                                first_year: int = PERIOD[0], last_year: int = PERIOD[1],
                                base_first: int = BASELINE[0], base_last: int = BASELINE[1]) -> DataFrame:
    """year, month, difference: regional monthly mean minus its calendar month's baseline.

    The readings are scanned once; the baseline is derived from the same small
    monthly series the anomaly is taken of.
    """
    lo, hi = min(first_year, base_first), max(last_year, base_last)
    monthly = regional_monthly_temperature(temperature, region, lo, hi)
    anomalies = anomalies_from_monthly(monthly, base_first, base_last)
    return anomalies.where(_in_years(first_year, last_year))


def anomaly_period_means(anomalies: DataFrame, split_year: int = 1980) -> DataFrame:
    """mean_all, mean_before: mean difference overall and for years before the split."""
    return anomalies.agg(
        F.avg("difference").alias("mean_all"),
        F.avg(F.when(F.col("year") < split_year, F.col("difference"))).alias("mean_before"))


def yearly_regional_anomaly(anomalies: DataFrame) -> DataFrame:
    """year, n_months, difference: mean of a year's monthly anomalies."""
    return anomalies.groupBy("year").agg(
        F.count(F.lit(1)).alias("n_months"), F.avg("difference").alias("difference"))


def _abs_tenths_gap(monthly: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """year, month, |mid_t - base_t| / 10 for rows of the period with a baseline."""
    gap = F.abs(F.col("mid_t") - F.col("base_t")) / 10.0
    return (monthly.where(_in_years(first_year, last_year) & F.col("base_t").isNotNull())
            .select("year", "month", gap.alias("difference")))


def _regional_monthly_extremes(temperature: DataFrame, region: DataFrame, first_year: int,
                               last_year: int) -> DataFrame:
    """year, month, station, mid_t (monthly midrange in whole tenths), mean."""
    rows = counted_in_years(restrict_to_stations(temperature, region), first_year, last_year)
    monthly = rows.groupBy("year", "month", "station").agg(
        F.max("value").alias("hi"), F.min("value").alias("lo"), F.avg("value").alias("mean"))
    mid_t = F.round((tenths(F.col("hi")) + tenths(F.col("lo"))) / 2.0).cast("long")
    return monthly.select("year", "month", "station", mid_t.alias("mid_t"), "mean")


def station_abs_anomaly(temperature: DataFrame, region: DataFrame,
                        first_year: int = PERIOD[0], last_year: int = PERIOD[1],
                        base_first: int = BASELINE[0], base_last: int = BASELINE[1]) -> DataFrame:
    """year, month, difference per region station-month (station not output).

    difference = |monthly midrange - calendar-month baseline|, where the baseline
    is the mean of the region's midranges in baseline years; both are rounded
    to one decimal in whole tenths, halves away from zero.
    """
    lo, hi = min(first_year, base_first), max(last_year, base_last)
    monthly = _regional_monthly_extremes(temperature, region, lo, hi)
    based = with_month_baseline(monthly, "mid_t", base_first, base_last, "base_avg")
    based = based.withColumn("base_t", F.round(F.col("base_avg")).cast("long"))
    return _abs_tenths_gap(based, first_year, last_year)


def station_abs_anomaly_reading_baseline(temperature: DataFrame, region: DataFrame,
                                         first_year: int = PERIOD[0], last_year: int = PERIOD[1],
                                         base_first: int = BASELINE[0],
                                         base_last: int = BASELINE[1]) -> DataFrame:
    """As ``station_abs_anomaly`` with a baseline made of the plain monthly
    reading means of the region's stations in baseline years."""
    lo, hi = min(first_year, base_first), max(last_year, base_last)
    monthly = _regional_monthly_extremes(temperature, region, lo, hi)
    based = with_month_baseline(monthly, "mean", base_first, base_last, "base_avg")
    based = based.withColumn("base_t", F.round(F.col("base_avg") * 10.0).cast("long"))
    return _abs_tenths_gap(based, first_year, last_year)


def regional_rain_anomaly(precipitation: DataFrame, region: DataFrame,
                          first_year: int = 1993, last_year: int = 2016,
                          base_first: int = 1993, base_last: int = 2005) -> DataFrame:
    """year, month, mean_total, baseline, difference, ratio for regional rainfall.

    ratio is null when the baseline is 0.
    """
    lo, hi = min(first_year, base_first), max(last_year, base_last)
    monthly = regional_monthly_precipitation(precipitation, region, lo, hi)
    based = with_month_baseline(monthly, "mean_total", base_first, base_last)
    based = based.where(_in_years(first_year, last_year) & F.col("baseline").isNotNull())
    return based.select(
        "year", "month", "mean_total", "baseline",
        (F.col("mean_total") - F.col("baseline")).alias("difference"),
        F.when(F.col("baseline") != 0, F.col("mean_total") / F.col("baseline")).alias("ratio"))
