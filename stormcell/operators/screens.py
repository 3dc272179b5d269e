"""Screens that pair a station's temperature extremes with its rainfall.

Each side is aggregated to one row per station (or station-day) before the
join, so the join never multiplies raw readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormcell.operators.extremes import station_max
from stormcell.operators.precipitation import station_wettest_day
from stormcell.operators.readings import counted, in_band


def station_heat_rain_screen(temperature: DataFrame, precipitation: DataFrame,
                             temp_band: tuple[float, float] = (25.0, 30.0),
                             rain_band: tuple[float, float] = (100.0, 200.0),
                             temp_inclusive: bool = False, rain_inclusive: bool = False) -> DataFrame:
    """station, max_temp, max_daily_precip: all-time top temperature and wettest
    day total both inside their bands (open unless the flag closes them)."""
    hot = station_max(temperature, "max_temp").where(in_band(F.col("max_temp"), *temp_band, temp_inclusive))
    wet = (station_wettest_day(precipitation)
           .where(in_band(F.col("max_total"), *rain_band, rain_inclusive))
           .withColumnRenamed("max_total", "max_daily_precip"))
    return hot.join(wet, "station").select("station", "max_temp", "max_daily_precip")


def station_peak_screen(temperature: DataFrame, precipitation: DataFrame,
                        temp_band: tuple[float, float] = (25.0, 30.0),
                        rain_band: tuple[float, float] = (100.0, 200.0),
                        temp_inclusive: bool = False, rain_inclusive: bool = False) -> DataFrame:
    """station, max_temp, max_precip: top temperature and top single rain reading in band."""
    hot = station_max(temperature, "max_temp").where(in_band(F.col("max_temp"), *temp_band, temp_inclusive))
    wet = station_max(precipitation, "max_precip").where(
        in_band(F.col("max_precip"), *rain_band, rain_inclusive))
    return hot.join(wet, "station").select("station", "max_temp", "max_precip")


def _daily_max(readings: DataFrame, alias: str) -> DataFrame:
    return counted(readings).groupBy("station", "date").agg(F.max("value").alias(alias))


def same_day_screen(temperature: DataFrame, precipitation: DataFrame,
                    temp_band: tuple[float, float] = (25.0, 30.0),
                    rain_band: tuple[float, float] = (10.0, 20.0)) -> DataFrame:
    """station, date, max_temp, max_precip: station-days whose daily maxima both
    lie in closed bands. Bands filter each side before the join."""
    hot = _daily_max(temperature, "max_temp").where(in_band(F.col("max_temp"), *temp_band, True))
    wet = _daily_max(precipitation, "max_precip").where(in_band(F.col("max_precip"), *rain_band, True))
    return hot.join(wet, ["station", "date"]).select("station", "date", "max_temp", "max_precip")


def warm_days_at_wet_stations(temperature: DataFrame, precipitation: DataFrame,
                              temp_band: tuple[float, float] = (20.0, 30.0),
                              rain_band: tuple[float, float] = (10.0, 20.0)) -> DataFrame:
    """station, max_precip, max_temp: for each station whose all-time top rain
    reading is in band, one row per day whose top temperature is in band.

    Both sides are aggregated before they meet: a station has one row, and one row
    per day, so no station is large and Spark picks the join.
    """
    wet = station_max(precipitation, "max_precip").where(in_band(F.col("max_precip"), *rain_band, True))
    warm = _daily_max(temperature, "max_temp").where(in_band(F.col("max_temp"), *temp_band, True))
    return warm.join(wet, "station").select("station", "max_precip", "max_temp")
