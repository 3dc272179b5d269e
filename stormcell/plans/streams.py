"""Streaming jobs over the reading deliveries of a folder.

Each run consumes the deliveries not yet seen by its checkpoint, merges them
into its persistent table, and returns that table. Running again without new
deliveries leaves the table as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stormcell.plans.common import input_tag
from stormcell.session import output_path
from stormcell.sources.current import current_table, latest_batch_table
from stormcell.streaming import jobs
from stormcell.streaming.deliveries import read_deliveries


def _locations(spark: SparkSession, name: str, folder: str) -> tuple[str, str]:
    base = output_path(spark, "streams", name, input_tag(folder))
    return f"{base}/table", f"{base}/checkpoint"


def _temperature_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    # The bracket makes the exact table name a glob, so the same path streams a
    # single Parquet file and a folder of part files alike.
    return read_deliveries(spark, f"{folder.rstrip('/')}/temperature_obs.parque[t]")


def stream_current_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Stream temperature deliveries into the current-readings table and return it."""
    table, checkpoint = _locations(spark, "current_readings", folder)
    deliveries = _temperature_deliveries(spark, folder)
    jobs.stream_current_readings(deliveries, table, checkpoint)
    return current_table(spark, table)


def stream_monthly_exceedance(spark: SparkSession, folder: str) -> DataFrame:
    """Stream temperature deliveries into monthly counts of readings above 10 degrees (1950-2014) and
    return them."""
    table, checkpoint = _locations(spark, "monthly_exceedance", folder)
    jobs.stream_monthly_exceedance(_temperature_deliveries(spark, folder), table, checkpoint)
    result = latest_batch_table(spark, table, ["year", "month"])
    if result is None:
        return spark.createDataFrame([], "year int, month int, n bigint")
    return result.select("year", "month", "n")


def stream_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Stream temperature deliveries into daily station summaries and return them."""
    table, checkpoint = _locations(spark, "daily_summary", folder)
    jobs.stream_daily_summary(_temperature_deliveries(spark, folder), table, checkpoint)
    result = latest_batch_table(spark, table, ["station", "date"])
    if result is None:
        return spark.createDataFrame(
            [], "station string, date date, min_value double, max_value double, midrange double, mean double")
    return result.select("station", "date", "min_value", "max_value", "midrange", "mean")
