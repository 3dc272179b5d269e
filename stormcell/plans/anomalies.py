"""Regional temperature and rainfall anomalies against calendar-month baselines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormcell.operators import anomaly, changes
from stormcell.plans.common import Tables, publish_report


def regional_monthly_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Regional monthly mean temperature 1950-2014: the mean over the region's stations of their
    midrange-based monthly means."""
    t = Tables(spark, folder)
    return anomaly.regional_monthly_temperature(t.temperature_obs, t.regional_stations)


def monthly_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """The region's long-term mean temperature per calendar month over 1950-1980."""
    t = Tables(spark, folder)
    return anomaly.monthly_baseline(t.temperature_obs, t.regional_stations)


def _anomalies(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return anomaly.monthly_temperature_anomaly(t.temperature_obs, t.regional_stations)


def monthly_temperature_anomaly(spark: SparkSession, folder: str) -> DataFrame:
    """Regional monthly anomaly 1950-2014 against 1950-1980, as a report by
    year and month descending."""
    return publish_report(spark, _anomalies(spark, folder), "monthly_temperature_anomaly",
                          [F.col("year").desc(), F.col("month").desc()], folder)


def anomaly_period_means(spark: SparkSession, folder: str) -> DataFrame:
    """Mean regional anomaly over 1950-2014 and over the years before 1980."""
    return anomaly.anomaly_period_means(_anomalies(spark, folder), split_year=1980)


def yearly_regional_anomaly(spark: SparkSession, folder: str) -> DataFrame:
    """Per year, the mean of its monthly regional anomalies and how many months it has."""
    return anomaly.yearly_regional_anomaly(_anomalies(spark, folder))


def station_abs_anomaly(spark: SparkSession, folder: str) -> DataFrame:
    """Per region station-month (1950-2014), the absolute gap between its midrange and the 1950-1980
    regional midrange baseline of its calendar month."""
    t = Tables(spark, folder)
    return anomaly.station_abs_anomaly(t.temperature_obs, t.regional_stations)


def station_abs_anomaly_reading_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """As station_abs_anomaly, with the baseline built from plain monthly reading means."""
    t = Tables(spark, folder)
    return anomaly.station_abs_anomaly_reading_baseline(t.temperature_obs, t.regional_stations)


def regional_rain_anomaly(spark: SparkSession, folder: str) -> DataFrame:
    """Regional monthly precipitation 1993-2016 against its 1993-2005 calendar-month baseline:
    difference and ratio."""
    t = Tables(spark, folder)
    return anomaly.regional_rain_anomaly(t.precipitation_obs, t.regional_stations)


def regional_anomaly_change_years(spark: SparkSession, folder: str) -> DataFrame:
    """The levels of the yearly regional anomaly, cut where the level changes rather than at a chosen year."""
    return changes.change_years(yearly_regional_anomaly(spark, folder))
