"""Temperature analyses: extremes, threshold counts, station means, coverage,
sketches and trends, over the ``temperature_obs`` table of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormcell.operators import counts, extremes, hourly, means, neighbours, readings
from stormcell.plans.common import Tables, publish_report


def yearly_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly highest and lowest temperature 1950-2014, published as a report by max_value."""
    result = extremes.yearly_extremes(Tables(spark, folder).temperature_obs)
    return publish_report(spark, result, "yearly_extremes", [F.col("max_value").desc(), "year"], folder)


def yearly_extreme_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly extremes with the station that measured each, as a report by max_value."""
    result = extremes.yearly_extreme_stations(Tables(spark, folder).temperature_obs)
    return publish_report(spark, result, "yearly_extreme_stations", [F.col("max_value").desc(), "year"], folder)


def yearly_minimum_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Each year's lowest temperature 1950-2014 and the station that measured it, as a report by min_value."""
    both = extremes.yearly_extreme_stations(Tables(spark, folder).temperature_obs)
    result = both.select("year", F.col("min_station").alias("station"), "min_value")
    return publish_report(spark, result, "yearly_minimum_stations", [F.col("min_value").desc(), "year"], folder)


def station_yearly_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Highest and lowest temperature per station and year, 1950-2014."""
    return extremes.station_yearly_extremes(Tables(spark, folder).temperature_obs)


def extreme_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten hottest single readings of all years, ranked, with year and station; repeats are
    separate candidates."""
    return extremes.extreme_readings(Tables(spark, folder).temperature_obs, k=10, highest=True)


def station_max_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """The highest temperature ever read at each station."""
    return extremes.station_max(Tables(spark, folder).temperature_obs)


def monthly_reading_counts(spark: SparkSession, folder: str) -> DataFrame:
    """All temperature rows per calendar month over all years (null values and repeats included): a
    volume profile of the deliveries."""
    return counts.monthly_reading_counts(Tables(spark, folder).temperature_obs)


def reporting_station_months(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (year, month, station) combinations with a counted reading, 1950-2014: which stations
    reported when."""
    return counts.reporting_station_months(Tables(spark, folder).temperature_obs)


def monthly_exceedance_count(spark: SparkSession, folder: str) -> DataFrame:
    """Readings above 10 degrees per month 1950-2014, as a report by count."""
    result = counts.monthly_exceedance_count(Tables(spark, folder).temperature_obs)
    return publish_report(spark, result, "monthly_exceedance_count", [F.col("n").desc(), "year", "month"], folder)


def monthly_exceedance_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct stations per month with a reading above 10 degrees, 1950-2014."""
    return counts.monthly_exceedance_stations(Tables(spark, folder).temperature_obs)


def monthly_exceedance_values(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct temperature values above 10 degrees per month, 1950-2014."""
    return counts.monthly_exceedance_values(Tables(spark, folder).temperature_obs)


def monthly_distinct_value_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of the distinct temperature values above 10 degrees per month, 1950-2014."""
    return counts.monthly_distinct_value_mean(Tables(spark, folder).temperature_obs)


def approx_monthly_exceedance_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch estimate of the distinct stations above 10 degrees per month, 1950-2014; mergeable, no
    per-station shuffle."""
    return counts.approx_monthly_exceedance_stations(Tables(spark, folder).temperature_obs)


def approx_station_month_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of each station-month's readings, 1960-2014, with exact
    counts."""
    return counts.approx_station_month_quantiles(Tables(spark, folder).temperature_obs)


def approx_yearly_station_count(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch estimate of the stations reporting each year, with the exact number of counted rows."""
    return counts.approx_yearly_station_count(Tables(spark, folder).temperature_obs)


def busiest_stations(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 stations delivering the most temperature rows and their share of the table."""
    return counts.busiest_stations(Tables(spark, folder).temperature_obs, k=20)


def station_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per station and year, the days with readings and the share of the calendar year they cover."""
    return counts.station_coverage(Tables(spark, folder).temperature_obs)


def daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per station-day (1960-2014): lowest, highest, midrange and mean temperature."""
    return means.daily_summary(Tables(spark, folder).temperature_obs)


def monthly_station_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Midrange-based monthly station means 1960-2014, as a report by mean."""
    result = means.monthly_station_mean(Tables(spark, folder).temperature_obs)
    return publish_report(spark, result, "monthly_station_mean",
                          [F.col("mean").desc(), "year", "month", "station"], folder)


def monthly_mean_of_daily_means(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly means of daily means 1960-2014, as a report by year, month, station descending."""
    result = means.monthly_mean_of_daily_means(Tables(spark, folder).temperature_obs)
    return publish_report(spark, result, "monthly_mean_of_daily_means",
                          [F.col("year").desc(), F.col("month").desc(), F.col("station").desc()], folder)


def monthly_midrange(spark: SparkSession, folder: str) -> DataFrame:
    """Per station-month (1960-2014): half the sum of the month's extremes, to one decimal in whole tenths."""
    return means.monthly_midrange(Tables(spark, folder).temperature_obs)


def monthly_scaled_range(spark: SparkSession, folder: str) -> DataFrame:
    """Per station-month (1960-2014): the month's temperature range divided by 62."""
    return means.monthly_scaled_range(Tables(spark, folder).temperature_obs, divisor=62.0)


def monthly_reading_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Per station-month over all years: the plain mean of all counted readings."""
    return means.monthly_reading_mean(Tables(spark, folder).temperature_obs)


def station_climatology(spark: SparkSession, folder: str) -> DataFrame:
    """Each station's normal per calendar month over 1961-1990: the mean of its monthly means."""
    return means.station_climatology(Tables(spark, folder).temperature_obs)


def station_warming_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per station with at least 10 years of annual means (1960-2014), the least-squares trend in
    degrees per decade."""
    return means.station_warming_trend(Tables(spark, folder).temperature_obs)


def regional_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Every temperature reading of the stations on the region list, unchanged."""
    t = Tables(spark, folder)
    return readings.regional_readings(t.temperature_obs, t.regional_stations)


def sample_readings(spark: SparkSession, folder: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """A repeatable Bernoulli sample of about a tenth of the temperature readings."""
    return readings.sample_readings(Tables(spark, folder).temperature_obs, fraction, seed)


def station_monthly_anomaly(spark: SparkSession, folder: str) -> DataFrame:
    """Station-months of 1960-2014 against each station's 1961-1990 normal."""
    return means.station_monthly_anomaly(Tables(spark, folder).temperature_obs)


def station_frost_season(spark: SparkSession, folder: str) -> DataFrame:
    """Per station and year (1960-2014): last spring frost, first autumn frost and
    the frost-free days between them."""
    return means.station_frost_season(Tables(spark, folder).temperature_obs)


def station_anomaly_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Per station, the three warmest and three coldest months (1960-2014) against
    the station's own 1961-1990 normal."""
    return means.station_anomaly_extremes(Tables(spark, folder).temperature_obs, k=3)


def reading_count_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """All temperature rows counted per station, per year, per calendar month and in total, in one report."""
    return counts.reading_count_rollup(Tables(spark, folder).temperature_obs)


def neighbour_temperature_check(spark: SparkSession, folder: str) -> DataFrame:
    """Station-days against the median of stations at most 100 km away; more than 10 degrees off is suspect."""
    t = Tables(spark, folder)
    return neighbours.neighbour_temperature_check(t.temperature_obs, t.weather_stations)


def station_climate_indices(spark: SparkSession, folder: str) -> DataFrame:
    """Per automatic station and year: frost, ice and summer days, tropical nights, wet days, days of heavy rain."""
    t = Tables(spark, folder)
    return hourly.climate_indices(t.hourly_temperature, t.hourly_precipitation)


def regional_heat_waves(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of at least three days on which the region's mean daily maximum is above 25 degrees."""
    t = Tables(spark, folder)
    return hourly.heat_waves(t.hourly_temperature, t.regional_stations)
