"""Precipitation totals, regional rainfall and the temperature/rain screens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormcell.operators import hourly, screens
from stormcell.operators import precipitation as precip
from stormcell.plans.common import Tables, publish_report


def daily_precipitation_total(spark: SparkSession, folder: str) -> DataFrame:
    """Per station-day, the precipitation total summed from hourly readings, exact to the tenth."""
    return precip.daily_total(Tables(spark, folder).precipitation_obs)


def station_wettest_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per station, the total of its wettest day."""
    return precip.station_wettest_day(Tables(spark, folder).precipitation_obs)


def monthly_precipitation_total(spark: SparkSession, folder: str) -> DataFrame:
    """Per station-month (1993-2016), the precipitation total."""
    return precip.monthly_total(Tables(spark, folder).precipitation_obs)


def regional_monthly_precipitation(spark: SparkSession, folder: str) -> DataFrame:
    """Regional average monthly rainfall 1993-2016, as a report by year and month descending."""
    t = Tables(spark, folder)
    result = precip.regional_monthly_precipitation(t.precipitation_obs, t.regional_stations)
    return publish_report(spark, result, "regional_monthly_precipitation",
                          [F.col("year").desc(), F.col("month").desc()], folder)


def regional_pooled_precipitation(spark: SparkSession, folder: str) -> DataFrame:
    """Per month (1993-2016), the mean of all hourly readings of the region's stations."""
    t = Tables(spark, folder)
    return precip.regional_pooled_precipitation(t.precipitation_obs, t.regional_stations)


def regional_mean_of_daily_means(spark: SparkSession, folder: str) -> DataFrame:
    """Per month (1993-2016), the mean over days of each day's pooled mean regional reading."""
    t = Tables(spark, folder)
    return precip.regional_mean_of_daily_means(t.precipitation_obs, t.regional_stations)


def regional_station_precipitation_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Per month (1993-2016) and station of the region, the mean of its daily mean readings."""
    t = Tables(spark, folder)
    return precip.regional_station_precipitation_mean(t.precipitation_obs, t.regional_stations)


def station_heat_rain_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Stations with top temperature in (25, 30) and wettest day in (100, 200) mm,
    as a report by station descending."""
    t = Tables(spark, folder)
    result = screens.station_heat_rain_screen(t.temperature_obs, t.precipitation_obs)
    return publish_report(spark, result, "station_heat_rain_screen", [F.col("station").desc()], folder)


def station_peak_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Stations whose top temperature is in (25, 30) and top single rain reading in (100, 200)."""
    t = Tables(spark, folder)
    return screens.station_peak_screen(t.temperature_obs, t.precipitation_obs)


def same_day_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Station-days whose top temperature is in [25, 30] and top rain reading in [10, 20]."""
    t = Tables(spark, folder)
    return screens.same_day_screen(t.temperature_obs, t.precipitation_obs)


def warm_days_at_wet_stations(spark: SparkSession, folder: str) -> DataFrame:
    """For stations whose top rain reading is in [10, 20], every day whose top temperature is in [20, 30]."""
    t = Tables(spark, folder)
    return screens.warm_days_at_wet_stations(t.temperature_obs, t.precipitation_obs)


def daily_precipitation_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly coverage and total of every station-day of precipitation."""
    return precip.daily_precipitation_completeness(Tables(spark, folder).precipitation_obs)


def station_rainfall_duration_maxima(spark: SparkSession, folder: str) -> DataFrame:
    """Per automatic station and year, the most rain within 1, 3, 6, 12 and 24 consecutive hours."""
    return hourly.rainfall_duration_maxima(Tables(spark, folder).hourly_precipitation)


def station_precipitation_climatology(spark: SparkSession, folder: str) -> DataFrame:
    """Each automatic station's normal monthly precipitation 1993-2016, from complete days only."""
    return hourly.precipitation_climatology(Tables(spark, folder).hourly_precipitation)


def temperature_at_rainfall(spark: SparkSession, folder: str) -> DataFrame:
    """Every current precipitation reading with the temperature last measured at its station."""
    t = Tables(spark, folder)
    return hourly.temperature_at_rainfall(t.precipitation_obs, t.temperature_obs)
