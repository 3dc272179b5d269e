"""Results that need series without gaps: consecutive hours, complete days and runs of days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stormcell.functions.calendar import month_of, year_of
from stormcell.functions.rounding import tenths
from stormcell.operators.joins import restrict_to_stations
from stormcell.operators.quality import current_rows
from stormcell.operators.readings import counted, filter_years

HOUR = 3600


def current_values(readings: DataFrame) -> DataFrame:
    """Current readings with a value: re-sent readings count once, with their latest value."""
    return current_rows(readings).where(F.col("value").isNotNull())


def rainfall_duration_maxima(precipitation: DataFrame, hours: Sequence[int] = (1, 3, 6, 12, 24)) -> DataFrame:
    """station, year, hours, max_total: the most rain within so many consecutive hours, by the year they end in.

    Only spans with a reading for every hour count. Frames reach back in time, not in rows, and a
    frame with fewer readings than hours has a gap. Readings at other minutes of the hour are
    series of their own. A station has one current reading per hour, so its series is bounded by
    the calendar, whatever the number of deliveries.
    """
    moment = (F.unix_date("date").cast("long") * 24 * HOUR + F.substring("time", 1, 2).cast("int") * HOUR
              + F.substring("time", 4, 2).cast("int") * 60 + F.substring("time", 7, 2).cast("int"))
    rows = current_values(precipitation).select("station", year_of("date").alias("year"), moment.alias("moment"), tenths(F.col("value")).alias("t"))
    series = Window.partitionBy("station", F.col("moment") % HOUR).orderBy("moment")
    spans = {h: series.rangeBetween(-(h - 1) * HOUR, 0) for h in hours}
    totals = rows.select("station", "year", *(F.when(F.count("t").over(w) == h, F.sum("t").over(w)).alias(f"h{h}") for h, w in spans.items()))
    most = totals.groupBy("station", "year").agg(*(F.max(f"h{h}").alias(f"h{h}") for h in hours))
    each = F.explode(F.array(*(F.struct(F.lit(h).alias("hours"), F.col(f"h{h}").alias("t")) for h in hours)))
    return (most.select("station", "year", each.alias("m")).where("m.t IS NOT NULL")
            .select("station", "year", "m.hours", (F.col("m.t") / 10.0).alias("max_total")))


def heat_waves(temperature: DataFrame, region: DataFrame, threshold: float = 25.0, least_days: int = 3) -> DataFrame:
    """start_date, n_days, peak: unbroken runs of days on which the region's mean daily maximum exceeds ``threshold``.

    Each listed station with readings that day counts equally. A date without readings ends a run.
    The mean is compared as a sum of tenths, so a day exactly at the threshold is never hot.
    """
    tops = counted(restrict_to_stations(temperature, region)).groupBy("station", "date").agg(tenths(F.max("value")).alias("top"))
    days = tops.groupBy("date").agg(F.sum("top").alias("total"), F.count("*").alias("n"))
    hot = days.where(F.col("total") > F.lit(10 * threshold) * F.col("n")).withColumn("mean", F.col("total") / F.col("n") / 10)
    # Within a run, date and rank rise together. There is one row per hot day: at most the days of the calendar.
    rank = F.row_number().over(Window.partitionBy(F.lit(1)).orderBy("date"))
    runs = hot.withColumn("run", F.unix_date("date") - rank).groupBy("run")
    return (runs.agg(F.min("date").alias("start_date"), F.count("*").alias("n_days"), F.max("mean").alias("peak"))
            .where(F.col("n_days") >= least_days).drop("run"))


def climate_indices(temperature: DataFrame, precipitation: DataFrame) -> DataFrame:
    """Per station and year: frost, ice and summer days, tropical nights, wet days and days of heavy rain.

    A station-year without any reading of one feed has null for all that feed's counts, not 0.
    """
    def number(condition) -> F.Column:
        return F.count(F.when(condition, 1))

    key = ["station", year_of("date").alias("year")]
    warmth = current_values(temperature).groupBy("station", "date").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    rain = current_values(precipitation).groupBy("station", "date").agg(F.sum(tenths(F.col("value"))).alias("t"))
    lo, hi, t = F.col("lo"), F.col("hi"), F.col("t")
    warm_years = warmth.groupBy(*key).agg(F.count("*").alias("n_temp_days"), number(lo < 0).alias("frost_days"), number(hi < 0).alias("ice_days"),
                                          number(hi > 25).alias("summer_days"), number(lo > 20).alias("tropical_nights"))
    rain_years = rain.groupBy(*key).agg(F.count("*").alias("n_rain_days"), number(t >= 10).alias("wet_days"), number(t >= 100).alias("heavy_rain_days"))
    return warm_years.join(rain_years, ["station", "year"], "full")


def precipitation_climatology(precipitation: DataFrame, first_year: int = 1993, last_year: int = 2016) -> DataFrame:
    """station, month, normal, n_years, n_days: the mean, over years, of a calendar month's total on complete days.

    A day is complete if each of its 24 hours has a reading. Years without a complete day in that month do not count.
    """
    rows = current_values(filter_years(precipitation, first_year, last_year))
    days = (rows.groupBy("station", "date").agg(F.count_distinct(F.substring("time", 1, 2)).alias("n_hours"), F.sum(tenths(F.col("value"))).alias("t"))
            .where("n_hours = 24"))
    months = days.groupBy("station", year_of("date").alias("year"), month_of("date").alias("month")).agg(F.sum("t").alias("t"), F.count("*").alias("n"))
    return (months.groupBy("station", "month")
            .agg((F.avg("t") / 10.0).alias("normal"), F.count("*").alias("n_years"), F.sum("n").alias("n_days")))


def temperature_at_rainfall(precipitation: DataFrame, temperature: DataFrame) -> DataFrame:
    """Every current precipitation reading with its station's latest temperature at or before it.

    Returns station, date, time, precipitation, temperature, temperature_date, temperature_time; the
    last three are null if there is no earlier temperature. Both feeds are sorted together per station
    and year, so one busy station is spread over its years. The same order puts the current delivery
    of each reading last, as in ``latest_per_key``, so deliveries are shuffled once. What a year starts
    with comes from the last temperature of each earlier year, a table of one row per station and year.
    """
    reading = ["date", "time", "kind"]
    feeds = [feed.where(F.col("time").isNotNull()).select("station", "date", "time", F.lit(kind).alias("kind"), "loaded_at", "value")
             for kind, feed in enumerate((temperature, precipitation))]
    in_order = Window.partitionBy("station", "year").orderBy(*reading, "loaded_at", "value")
    following = F.lead(F.struct(*reading)).over(in_order)
    rows = (feeds[0].union(feeds[1]).withColumn("year", year_of("date")).withColumn("following", following)
            .where(~F.col("following").eqNullSafe(F.struct(*reading)) & F.col("value").isNotNull())
            .withColumn("taken", F.when(F.col("kind") == 0, F.struct("date", "time", "value"))))
    so_far = Window.partitionBy("station", "year").orderBy(*reading)
    found = rows.withColumn("found", F.last("taken", ignorenulls=True).over(so_far)).where("kind = 1")
    before = Window.partitionBy("station").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    years = rows.groupBy("station", "year").agg(F.max("taken").alias("newest"))
    carried = years.select("station", "year", F.last("newest", ignorenulls=True).over(before).alias("carried"))
    latest = F.coalesce("found", "carried")
    return (found.join(carried, ["station", "year"], "left")
            .select("station", "date", "time", F.col("value").alias("precipitation"), latest["value"].alias("temperature"),
                    latest["date"].alias("temperature_date"), latest["time"].alias("temperature_time")))
