"""Ingestion quality: current rows per reading key, register checks, dirt
summaries, orphans, conflicting deliveries and late arrivals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormcell.functions.calendar import utc_date, year_of
from stormcell.operators.joins import bounded_broadcast, station_ids

READING_KEY = ["station", "date", "time"]
READING_COLUMNS = ["station", "date", "time", "value", "quality", "loaded_at"]


def latest_per_key(readings: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per (station, date, time): the latest ``loaded_at`` wins, then the
    greatest value (a null value ranks lowest), then quality.

    A struct max compares fields left to right, so the winner is independent of
    row order and batching, and exact repeats collapse into one row.
    """
    extra = extra or []
    winner = F.max(F.struct(F.col("loaded_at"), F.col("value"), F.col("quality"))).alias("w")
    return (readings.groupBy(*READING_KEY, *extra).agg(winner)
            .select(*READING_KEY, F.col("w.value").alias("value"), F.col("w.quality").alias("quality"),
                    F.col("w.loaded_at").alias("loaded_at"), *extra))


def current_rows(readings: DataFrame, cutoff: dt.datetime | None = None) -> DataFrame:
    """Current readings as of ``cutoff``: rows loaded at or before it, with a time,
    reduced to one per (station, date, time)."""
    rows = readings.where(F.col("time").isNotNull())
    if cutoff is not None:
        rows = rows.where(F.col("loaded_at") <= F.lit(cutoff))
    return latest_per_key(rows).select(*READING_COLUMNS)


def station_register_issues(stations: DataFrame, lat_range: tuple[float, float] = (55.0, 70.0),
                            lon_range: tuple[float, float] = (10.0, 25.0)) -> DataFrame:
    """station, issue for each rule a register row breaks, once per station and rule."""
    lat, lon = F.col("latitude"), F.col("longitude")
    missing = lat.isNull() | lon.isNull()
    outside = ~missing & ~(lat.between(*lat_range) & lon.between(*lon_range))
    inverted = F.col("readings_to").isNotNull() & (F.col("readings_to") < F.col("readings_from"))
    untrimmed = F.col("name") != F.regexp_replace(F.col("name"), r"^\s+|\s+$", "")
    issues = F.array_compact(F.array(
        F.when(missing, F.lit("missing_coordinates")),
        F.when(outside, F.lit("outside_box")),
        F.when(inverted, F.lit("inverted_period")),
        F.when(untrimmed, F.lit("untrimmed_name"))))
    return stations.select("station", F.explode(issues).alias("issue")).distinct()


def _outside_period(date: Column) -> Column:
    before = date < F.to_date(F.col("readings_from"))
    after = F.col("readings_to").isNotNull() & (date > F.to_date(F.col("readings_to")))
    return before | after


def _late(date: Column, loaded_at: Column, lag_days: int) -> Column:
    # More than lag_days after the start of the reading's date, in UTC.
    return F.unix_micros(loaded_at) - F.unix_date(date).cast("long") * 86_400_000_000 > lag_days * 86_400_000_000


def reading_quality_summary(temperature: DataFrame, stations: DataFrame, lag_days: int = 30) -> DataFrame:
    """station, n_rows, n_null_value, n_repeats, registered, n_outside_period, n_late.

    Rows are first reduced to distinct rows with their multiplicity (one shuffle
    of the readings); everything else is computed on that reduced set.
    """
    distinct_rows = temperature.groupBy(*READING_COLUMNS).agg(F.count(F.lit(1)).alias("c"))
    register = (stations.select("station", "readings_from", "readings_to")
                .dropDuplicates(["station"]).withColumn("registered", F.lit(True)))
    rows = distinct_rows.join(bounded_broadcast(register), "station", "left")
    registered = F.coalesce(F.col("registered"), F.lit(False))
    c = F.col("c")
    return rows.groupBy("station").agg(
        F.sum(c).alias("n_rows"),
        F.sum(F.when(F.col("value").isNull(), c).otherwise(0)).alias("n_null_value"),
        (F.sum(c) - F.count(F.lit(1))).alias("n_repeats"),
        F.max(registered).alias("registered"),
        F.sum(F.when(registered, F.when(_outside_period(F.col("date")), c).otherwise(0))).alias("n_outside_period"),
        F.sum(F.when(_late(F.col("date"), F.col("loaded_at"), lag_days), c).otherwise(0)).alias("n_late"))


def orphan_station_readings(temperature: DataFrame, precipitation: DataFrame,
                            stations: DataFrame) -> DataFrame:
    """feed, station, n: reading stations missing from the register, with row counts.

    Counts are taken per station first, so only one row per station meets the
    anti-join against the (broadcast) register.
    """
    register = bounded_broadcast(station_ids(stations))
    parts = []
    for feed, readings in (("temperature", temperature), ("precipitation", precipitation)):
        counts = readings.groupBy("station").agg(F.count(F.lit(1)).alias("n"))
        parts.append(counts.join(register, "station", "left_anti")
                     .select(F.lit(feed).alias("feed"), "station", "n"))
    return parts[0].unionByName(parts[1])


def conflicting_readings(temperature: DataFrame) -> DataFrame:
    """station, date, time, n, n_values, first_loaded, last_loaded for keys
    delivered more than once."""
    per_value = (temperature.where(F.col("time").isNotNull())
                 .groupBy(*READING_KEY, "value")
                 .agg(F.count(F.lit(1)).alias("c"), F.min("loaded_at").alias("lo"),
                      F.max("loaded_at").alias("hi")))
    per_key = per_value.groupBy(*READING_KEY).agg(
        F.sum("c").alias("n"), F.count("value").alias("n_values"),
        F.min("lo").alias("first_loaded"), F.max("hi").alias("last_loaded"))
    return per_key.where(F.col("n") > 1)


def late_arrival_counts(temperature: DataFrame, lag_days: int = 30, since_year: int = 2008) -> DataFrame:
    """station, year, n_late, max_lag_days for rows loaded more than ``lag_days``
    after their date (from ``since_year`` on; earlier history was bulk-loaded)."""
    lag = F.datediff(utc_date("loaded_at"), F.col("date"))
    rows = (temperature.where(F.col("date") >= F.lit(dt.date(since_year, 1, 1)))
            .withColumn("lag_days", lag).where(F.col("lag_days") > lag_days))
    return (rows.groupBy("station", year_of("date").alias("year"))
            .agg(F.count(F.lit(1)).alias("n_late"), F.max("lag_days").cast("int").alias("max_lag_days")))


def backfilled_readings(delivered: DataFrame, uploaded: DataFrame) -> DataFrame:
    """feed, station, date, time, value, quality, origin: delivered readings, with gaps filled from uploaded ones.

    Both inputs have feed, station, date, time, value and quality. Of a key's rows a delivered value
    comes first, then the greatest uploaded value, then a delivered null. One aggregate over both decides
    that, so neither order nor repeats matter and repeated rows collapse before the shuffle.
    """
    rank = F.when(F.col("value").isNotNull(), 2).otherwise(0)
    rows = (delivered.withColumns({"rank": rank, "origin": F.lit("delivered")})
            .unionByName(uploaded.withColumns({"rank": F.lit(1), "origin": F.lit("uploaded")})))
    best = rows.groupBy("feed", *READING_KEY).agg(F.max(F.struct("rank", "value", "quality", "origin")).alias("w"))
    return best.select("feed", *READING_KEY, "w.value", "w.quality", "w.origin")
