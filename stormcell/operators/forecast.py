"""Gaussian-kernel (Nadaraya-Watson) temperature forecasts.

A forecast for a place, day and time of day is ``sum(w * value) / sum(w)`` over
all readings before the target day, where ``w`` combines three Gaussian weights:
distance from the station to the place, days between the reading and the
target day, and hours between the reading's time of day and the target time.

Only the hour weight depends on the target time. So readings are first reduced
per time of day (a hash aggregate with map-side combine, at most 86,400 groups),
keeping ``n``, ``sum(v)``, ``sum(u)`` and ``sum(u*v)`` where ``u`` is the part of
the weight that does not depend on the target time. Those few rows are then
paired with the target times and summed per target: one scan of the readings
answers all target times.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormcell.functions.geo import haversine_km
from stormcell.functions.kernels import gaussian, hour_gap, hour_gap_between, seconds_of_day, underflow_limit
from stormcell.operators.joins import bounded_broadcast
from stormcell.operators.readings import history_before
from stormcell.session import materialize

# Default target: a point, a day and eleven times of day (04:00 to 22:00 every
# two hours, then midnight of the same date).
TARGET_LATITUDE = 58.4274
TARGET_LONGITUDE = 14.826
TARGET_DATE = "2013-07-04"
TARGET_TIMES = ("04:00:00", "06:00:00", "08:00:00", "10:00:00", "12:00:00", "14:00:00",
                "16:00:00", "18:00:00", "20:00:00", "22:00:00", "00:00:00")


@dataclass(frozen=True)
class KernelWidths:
    """Kernel widths: km for distance, days for elapsed time, hours for time of day."""
    distance_km: float = 100.0
    days: float = 3.0
    hours: float = 2.0


def _as_date(day: dt.date | str) -> dt.date:
    return dt.date.fromisoformat(day) if isinstance(day, str) else day


def station_distances(stations: DataFrame, latitude: float = TARGET_LATITUDE,
                      longitude: float = TARGET_LONGITUDE, swap_axes: bool = False) -> DataFrame:
    """station, distance_km from each station with coordinates to a point.

    With ``swap_axes`` every latitude is read as a longitude and vice versa, for
    the stations and the point alike.
    """
    located = stations.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    lat, lon = F.col("latitude"), F.col("longitude")
    p_lat, p_lon = F.lit(float(latitude)), F.lit(float(longitude))
    if swap_axes:
        lat, lon, p_lat, p_lon = lon, lat, p_lon, p_lat
    return located.select("station", haversine_km(lat, lon, p_lat, p_lon).alias("distance_km")).distinct()


def _history(temperature: DataFrame, stations: DataFrame, latitude: float, longitude: float,
             day: dt.date, widths: KernelWidths, swap_axes: bool) -> DataFrame:
    """Readings before ``day`` with value and time, plus k_distance and k_day."""
    dist = station_distances(stations, latitude, longitude, swap_axes).select(
        "station", gaussian(F.col("distance_km"), widths.distance_km).alias("k_distance"))
    rows = history_before(temperature, day).where(F.col("value").isNotNull() & F.col("time").isNotNull())
    rows = rows.join(bounded_broadcast(dist), "station")
    return rows.withColumn("k_day", gaussian(F.datediff(F.lit(day), F.col("date")).cast("double"),
                                             widths.days))


def kernel_weights(temperature: DataFrame, stations: DataFrame, latitude: float = TARGET_LATITUDE,
                   longitude: float = TARGET_LONGITUDE, day: dt.date | str = TARGET_DATE,
                   time: str = "04:00:00", widths: KernelWidths = KernelWidths(),
                   hour_mode: str = "circular", swap_axes: bool = False) -> DataFrame:
    """station, date, time, value, k_distance, k_day, k_hour for every reading
    before the target day at a registered station with coordinates."""
    rows = _history(temperature, stations, latitude, longitude, _as_date(day), widths, swap_axes)
    k_hour = gaussian(hour_gap(F.col("time"), time, hour_mode), widths.hours)
    return rows.select("station", "date", "time", "value", "k_distance", "k_day", k_hour.alias("k_hour"))


def _combine(u_parts: list[Column], combine: str) -> Column:
    if combine == "sum":
        return u_parts[0] + u_parts[1]
    if combine == "product":
        return u_parts[0] * u_parts[1]
    raise ValueError("combine must be 'sum' or 'product'")


def time_of_day_sums(history: DataFrame, combine: str) -> DataFrame:
    """time, n, sv, su, suv: per time of day, the sums every target time needs."""
    u = _combine([F.col("k_distance"), F.col("k_day")], combine)
    return (history.withColumn("u", u)
            .groupBy("time")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("sv"),
                 F.sum("u").alias("su"), F.sum(F.col("u") * F.col("value")).alias("suv")))


def _prediction(num: Column, den: Column) -> Column:
    return F.when(den != 0, num / den)


def forecast(temperature: DataFrame, stations: DataFrame, latitude: float = TARGET_LATITUDE,
             longitude: float = TARGET_LONGITUDE, day: dt.date | str = TARGET_DATE,
             times: tuple[str, ...] = TARGET_TIMES, widths: KernelWidths = KernelWidths(),
             hour_mode: str = "circular", swap_axes: bool = False, combine: str = "sum") -> DataFrame:
    """time, prediction for each target time.

    ``combine='sum'`` weights by k_distance + k_day + k_hour, ``'product'`` by
    their product. A time with no reading or zero total weight gets null.
    """
    history = _history(temperature, stations, latitude, longitude, _as_date(day), widths, swap_axes)
    sums = time_of_day_sums(history, combine)
    # Every time-of-day row meets every target time: at most 86,400 x len(times)
    # rows, however many readings there are.
    per_target = sums.select("*", F.explode(F.lit(list(times))).alias("target"))
    k_hour = gaussian(hour_gap_between(F.col("time"), seconds_of_day(F.col("target")), hour_mode), widths.hours)
    if combine == "sum":
        num = F.col("suv") + k_hour * F.col("sv")
        den = F.col("su") + k_hour * F.col("n")
    else:
        num = k_hour * F.col("suv")
        den = k_hour * F.col("su")
    totals = per_target.groupBy("target").agg(F.sum(num).alias("num"), F.sum(den).alias("den"))
    # Each target time gets a row, with a null prediction when nothing was read.
    targets = temperature.sparkSession.range(1).select(F.explode(F.lit(list(times))).alias("target"))
    return (targets.join(totals, "target", "left")
            .select(F.col("target").alias("time"), _prediction(F.col("num"), F.col("den")).alias("prediction")))


def forecast_sum_kernel(temperature: DataFrame, stations: DataFrame, **kwargs) -> DataFrame:
    """Forecast weighting history by the sum of the three kernels."""
    return forecast(temperature, stations, combine="sum", **kwargs)


def forecast_product_kernel(temperature: DataFrame, stations: DataFrame, **kwargs) -> DataFrame:
    """Forecast weighting history by the product of the three kernels."""
    return forecast(temperature, stations, combine="product", **kwargs)


def regional_forecast_grid(temperature: DataFrame, stations: DataFrame, region: DataFrame,
                           day: dt.date | str = TARGET_DATE, time: str = "12:00:00",
                           widths: KernelWidths = KernelWidths(), hour_mode: str = "circular") -> DataFrame:
    """station, latitude, longitude, prediction: sum-kernel forecasts at every
    region station's position for one day and time.

    With ``w = k_distance(s, target) + u`` and ``u = k_day + k_hour`` independent
    of the target, the sums split into the table-wide totals of ``u`` and
    ``u * value`` (scalar subqueries) plus, per target, the distance-weighted
    per-station totals. The list of targets goes to every station's row, so each
    task sums its own stations' share for all targets.
    """
    day = _as_date(day)
    targets = (region.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
               .select("station", "latitude", "longitude").distinct())
    located = (stations.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
               .select("station", "latitude", "longitude").distinct())
    rows = (history_before(temperature, day)
            .where(F.col("value").isNotNull() & F.col("time").isNotNull())
            .join(bounded_broadcast(located.select("station")), "station", "left_semi"))
    u = (gaussian(F.datediff(F.lit(day), F.col("date")).cast("double"), widths.days)
         + gaussian(hour_gap(F.col("time"), time, hour_mode), widths.hours))
    # One row per station, computed once for both the totals and the pairs.
    per_station = materialize(
        rows.withColumn("u", u).groupBy("station")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("sv"),
             F.sum("u").alias("su"), F.sum(F.col("u") * F.col("value")).alias("suv")))
    totals = per_station.select(F.struct(F.sum("su").alias("u"), F.sum("suv").alias("uv"))).scalar()
    total_u, total_uv = totals.getField("u"), totals.getField("uv")
    sources = per_station.join(bounded_broadcast(located), "station")
    places = targets.select(F.collect_list(F.struct("station", "latitude", "longitude"))).scalar()
    meet = (sources.withColumn("target", F.explode(places))
            .withColumn("k", gaussian(haversine_km(F.col("target.latitude"), F.col("target.longitude"),
                                                   F.col("latitude"), F.col("longitude")), widths.distance_km)))
    weighted = (meet.groupBy(F.col("target.station").alias("station"))
                .agg(F.sum(F.col("k") * F.col("sv")).alias("num"), F.sum(F.col("k") * F.col("n")).alias("den")))
    num = total_uv + F.coalesce(F.col("num"), F.lit(0.0))
    den = total_u + F.coalesce(F.col("den"), F.lit(0.0))
    return (targets.join(weighted, "station", "left")
            .select("station", "latitude", "longitude", _prediction(num, den).alias("prediction")))


def with_station_distance(readings: DataFrame, stations: DataFrame, latitude: float = TARGET_LATITUDE,
                          longitude: float = TARGET_LONGITUDE, swap_axes: bool = False) -> DataFrame:
    """Readings plus ``distance_km`` from their station to a point.

    Distances are computed once per station on the (broadcast) register side;
    readings of stations that are unregistered or have no coordinates drop out.
    """
    dist = station_distances(stations, latitude, longitude, swap_axes)
    return readings.join(bounded_broadcast(dist), "station")
