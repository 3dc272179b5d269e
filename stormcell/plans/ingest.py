"""Ingestion jobs: parsing raw reading lines, keeping current readings, and
checking the register and the deliveries for dirt."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormcell.functions.calendar import year_of
from stormcell.operators import quality
from stormcell.operators.joins import bounded_broadcast
from stormcell.operators.means import monthly_station_mean
from stormcell.operators.readings import filter_years
from stormcell.plans.common import Tables, input_tag
from stormcell.session import output_path
from stormcell.sources import lines as raw_lines
from stormcell.sources.current import apply_deliveries
from stormcell.sources.tables import table_path


def parse_reading_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Parse ``obs_lines`` into a readings table partitioned by feed and year,
    quarantine the rejects with their reason, and return the readings table.

    Lines are classified in one pass and written once, partitioned by status,
    feed and year: ``status=ok`` is the readings table, ``status=rejected`` the
    quarantine (original text and reason). The output is replaced on every run,
    so a rerun after a stop ends with the same tables and no line twice.
    """
    lines = Tables(spark, folder).obs_lines
    path = output_path(spark, "ingest", input_tag(folder), "lines")
    classified = raw_lines.classified_lines(lines).withColumn("year", year_of("date"))
    # Rebalance lets adaptive execution gather each partition into few tasks,
    # splitting big ones, so partitions get a few well-sized files each.
    (classified.hint("rebalance", "status", "feed", "year").write.mode("overwrite")
     .partitionBy("status", "feed", "year").parquet(path))
    # The schema is given, since a delivery may hold no good line or none at all.
    table = spark.read.schema(classified.schema).parquet(path).where(F.col("status") == "ok")
    return table.select("source", "line_no", F.col("feed").cast("string").alias("feed"),
                        "station", "date", "time", "value", "quality")


def quarantined_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The rejected lines written by ``parse_reading_lines``, with their reasons."""
    path = output_path(spark, "ingest", input_tag(folder), "lines")
    return spark.read.parquet(f"{path}/status=rejected").select("source", "line_no", "line", "reason")


def reading_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines that cannot be parsed, each with the first rule it breaks."""
    return raw_lines.reading_line_rejects(Tables(spark, folder).obs_lines)


def _current(spark: SparkSession, folder: str, feed: str, cutoff: dt.datetime | None) -> DataFrame:
    as_of = "all" if cutoff is None else f"until-{cutoff:%Y%m%dT%H%M%S%f%z}"
    path = output_path(spark, "current", feed, input_tag(folder), as_of)
    return apply_deliveries(spark, table_path(folder, f"{feed}_obs"), path, cutoff)


def current_readings(spark: SparkSession, folder: str, cutoff: dt.datetime | None = None) -> DataFrame:
    """Merge new temperature deliveries into the persistent current table and return it."""
    return _current(spark, folder, "temperature", cutoff)


def current_precipitation(spark: SparkSession, folder: str, cutoff: dt.datetime | None = None) -> DataFrame:
    """Merge new precipitation deliveries into the persistent current table and return it."""
    return _current(spark, folder, "precipitation", cutoff)


def station_register_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Register rows breaking a rule (missing or out-of-box coordinates, inverted period, untrimmed
    name), once per station and rule."""
    return quality.station_register_issues(Tables(spark, folder).weather_stations)


def reading_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per station: rows, null values, exact repeats, rows outside its operating period, late loads,
    and whether it is registered."""
    t = Tables(spark, folder)
    return quality.reading_quality_summary(t.temperature_obs, t.weather_stations)


def orphan_station_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Stations named in the reading tables but missing from the register, with their row counts per feed."""
    t = Tables(spark, folder)
    return quality.orphan_station_readings(t.temperature_obs, t.precipitation_obs, t.weather_stations)


def conflicting_readings(spark: SparkSession, folder: str) -> DataFrame:
    """(station, date, time) keys delivered more than once, with how many distinct values and the first
    and last load."""
    return quality.conflicting_readings(Tables(spark, folder).temperature_obs)


def late_arrival_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per station and year (2008 on), readings loaded more than 30 days after their date and the
    longest delay."""
    return quality.late_arrival_counts(Tables(spark, folder).temperature_obs)


def clean_readings(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Current readings of registered stations, dated within the station's
    operating period (a null end is open)."""
    current = quality.current_rows(readings)
    register = (stations.select("station", F.to_date("readings_from").alias("valid_from"),
                                F.to_date("readings_to").alias("valid_to"))
                .dropDuplicates(["station"]))
    joined = current.join(bounded_broadcast(register), "station")
    in_period = (F.col("date") >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (F.col("date") <= F.col("valid_to")))
    return joined.where(in_period).select(*quality.READING_COLUMNS)


def clean_monthly_station_mean(spark: SparkSession, folder: str, first_year: int = 1960,
                               last_year: int = 2014) -> DataFrame:
    """Midrange-based monthly station means from current, registered, in-period readings."""
    t = Tables(spark, folder)
    readings = filter_years(t.temperature_obs, first_year, last_year)
    return monthly_station_mean(clean_readings(readings, t.weather_stations), first_year, last_year)


def backfill_current_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Current readings of both feeds, with gaps filled from uploaded files, written as a table by feed and year.

    Parsing the uploads quarantines malformed lines with their reason (``quarantined_lines``). The table is
    replaced on every run, so a rerun leaves the same rows.
    """
    t = Tables(spark, folder)
    columns = ["feed", *quality.READING_KEY, "value", "quality"]
    delivered = [quality.current_rows(rows).withColumn("feed", F.lit(feed)).select(columns)
                 for feed, rows in (("temperature", t.temperature_obs), ("precipitation", t.precipitation_obs))]
    filled = quality.backfilled_readings(delivered[0].union(delivered[1]), parse_reading_lines(spark, folder).select(columns))
    path = output_path(spark, "backfilled", input_tag(folder))
    rows = filled.withColumn("year", year_of("date"))
    rows.hint("rebalance", "feed", "year").write.mode("overwrite").partitionBy("feed", "year").parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select(filled.columns)
