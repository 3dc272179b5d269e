"""Counts over temperature readings: threshold exceedances, reading counts,
coverage and approximate sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stormcell.functions.calendar import days_in_year, month_of, year_of
from stormcell.operators.readings import counted, counted_in_years

# log2 of the number of HLL buckets of the distinct-count sketches. At 2^14
# buckets the relative standard error is about 0.8%, so a 5% band is six
# standard errors wide; below a few thousand items the sketch keeps a list of
# 26-bit hash coupons and its estimate is exact but for rare coupon collisions.
HLL_LG_K = 14
# Accuracy of percentile_approx: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def _passing(readings: DataFrame, threshold: float, inclusive: bool,
             first_year: int | None, last_year: int | None) -> DataFrame:
    rows = counted_in_years(readings, first_year, last_year)
    value = F.col("value")
    return rows.where(value >= threshold if inclusive else value > threshold)


def monthly_exceedance_count(readings: DataFrame, threshold: float = 10.0, inclusive: bool = False,
                             first_year: int | None = 1950, last_year: int | None = 2014) -> DataFrame:
    """year, month, n: readings above the threshold; months with none are absent."""
    return (_passing(readings, threshold, inclusive, first_year, last_year)
            .groupBy("year", "month").agg(F.count(F.lit(1)).alias("n")))


def monthly_exceedance_stations(readings: DataFrame, threshold: float = 10.0, inclusive: bool = False,
                                first_year: int | None = 1950, last_year: int | None = 2014) -> DataFrame:
    """year, month, n: distinct stations with a passing reading.

    Written as two hash aggregates (distinct keys, then count) so both combine
    map-side; a busy station collapses to one row per month before the shuffle.
    """
    keys = (_passing(readings, threshold, inclusive, first_year, last_year)
            .select("year", "month", "station").distinct())
    return keys.groupBy("year", "month").agg(F.count(F.lit(1)).alias("n"))


def monthly_exceedance_values(readings: DataFrame, threshold: float = 10.0, inclusive: bool = False,
                              first_year: int | None = 1950, last_year: int | None = 2014) -> DataFrame:
    """year, month, n: distinct passing values over all stations."""
    keys = (_passing(readings, threshold, inclusive, first_year, last_year)
            .select("year", "month", "value").distinct())
    return keys.groupBy("year", "month").agg(F.count(F.lit(1)).alias("n"))


def monthly_distinct_value_mean(readings: DataFrame, threshold: float = 10.0, inclusive: bool = False,
                                first_year: int | None = 1950, last_year: int | None = 2014) -> DataFrame:
    """year, month, mean: mean of the distinct passing values, each counted once."""
    keys = (_passing(readings, threshold, inclusive, first_year, last_year)
            .select("year", "month", "value").distinct())
    return keys.groupBy("year", "month").agg(F.avg("value").alias("mean"))


def approx_distinct(column: str, lg_k: int = HLL_LG_K):
    """Estimated distinct count of ``column`` from a mergeable HLL sketch."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_k))


def approx_monthly_exceedance_stations(readings: DataFrame, threshold: float = 10.0,
                                       inclusive: bool = False, first_year: int | None = 1950,
                                       last_year: int | None = 2014, lg_k: int = HLL_LG_K) -> DataFrame:
    """year, month, n: HLL-sketch estimate of distinct passing stations.

    Repeated stations of a month are dropped before the shuffle where a task sees them, so
    sketches take in station-months rather than readings.
    """
    keys = (_passing(readings, threshold, inclusive, first_year, last_year)
            .select("year", "month", "station").distinct())
    return keys.groupBy("year", "month").agg(approx_distinct("station", lg_k).alias("n"))


def monthly_reading_counts(readings: DataFrame) -> DataFrame:
    """month, n: all rows per calendar month over all years, null values included."""
    return readings.groupBy(month_of("date").alias("month")).agg(F.count(F.lit(1)).alias("n"))


def reporting_station_months(readings: DataFrame, first_year: int | None = 1950,
                             last_year: int | None = 2014) -> DataFrame:
    """year, month, station: distinct combinations with a counted reading."""
    return counted_in_years(readings, first_year, last_year).select("year", "month", "station").distinct()


def approx_station_month_quantiles(readings: DataFrame, first_year: int | None = 1960,
                                   last_year: int | None = 2014,
                                   accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """year, month, station, n, p50, p90 with Greenwald-Khanna quantile sketches.

    Each quantile is a value of the group; its rank error is at most n/accuracy.
    """
    return (counted_in_years(readings, first_year, last_year)
            .groupBy("year", "month", "station")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx("value", [0.5, 0.9], accuracy).alias("q"))
            .select("year", "month", "station", "n",
                    F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def approx_yearly_station_count(readings: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """year, n_stations (estimate), n_rows (exact) over counted readings."""
    return (counted(readings).groupBy(year_of("date").alias("year"))
            .agg(approx_distinct("station", lg_k).alias("n_stations"),
                 F.count(F.lit(1)).alias("n_rows")))


def busiest_stations(readings: DataFrame, k: int = 20) -> DataFrame:
    """rank, station, n_rows, share: the k stations with most rows.

    The table total is a scalar subquery (one partial count per partition);
    ranking happens on the per-station counts, one row per station.
    """
    per_station = readings.groupBy("station").agg(F.count(F.lit(1)).alias("n_rows"))
    total = readings.select(F.count(F.lit(1))).scalar()
    order = [F.col("n_rows").desc(), F.col("station").asc()]
    top = per_station.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "station", "n_rows", (F.col("n_rows") / total).alias("share"))


def station_coverage(readings: DataFrame) -> DataFrame:
    """station, year, n_days, n_readings, coverage (days with readings / days in year)."""
    days = (counted(readings)
            .groupBy("station", year_of("date").alias("year"), "date")
            .agg(F.count(F.lit(1)).alias("n")))
    return (days.groupBy("station", "year")
            .agg(F.count(F.lit(1)).alias("n_days"), F.sum("n").alias("n_readings"))
            .withColumn("coverage", F.col("n_days") / days_in_year(F.col("year"))))



def reading_count_rollup(readings: DataFrame) -> DataFrame:
    """level, station, year, month, n: all rows counted per station, per year, per calendar month and in total.

    The readings are counted once, by all three together; the levels are sums of those few counts. An
    empty table still has its total, 0.
    """
    counts = readings.groupBy("station", year_of("date").alias("year"), month_of("date").alias("month")).agg(F.count(F.lit(1)).alias("n"))
    nothing = readings.sparkSession.range(1).select(*(F.lit(None).cast(t).alias(c) for c, t in (("station", "string"), ("year", "int"), ("month", "int"))), F.lit(0).cast("long").alias("n"))
    station, year, month = F.col("station"), F.col("year"), F.col("month")
    level = F.when(F.grouping(station) == 0, "station").when(F.grouping(year) == 0, "year").when(F.grouping(month) == 0, "month").otherwise("total")
    levels = counts.union(nothing).groupingSets([[station], [year], [month], []], station, year, month).agg(level.alias("level"), F.sum("n").alias("n"))
    return levels.where((F.col("level") == "total") | F.coalesce(station, year.cast("string"), month.cast("string")).isNotNull()).select("level", "station", "year", "month", "n")
