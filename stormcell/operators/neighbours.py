"""Daily temperatures held against those of nearby stations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormcell.functions.geo import EARTH_RADIUS_KM, haversine_km
from stormcell.functions.rounding import tenths
from stormcell.operators.joins import bounded_broadcast
from stormcell.operators.readings import counted


def located(stations: DataFrame) -> DataFrame:
    """station, latitude, longitude of the stations with both coordinates, each once."""
    return (stations.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
            .select("station", "latitude", "longitude").dropDuplicates(["station"]))


def _cell(size_km: float) -> list[Column]:
    """The cube of edge ``size_km`` that holds a place, as a point on the globe in three dimensions.

    Cubes have the same size at every latitude and no edge at the date line. Two places within
    ``size_km`` of each other lie in the same cube or in cubes that touch.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return [F.floor(EARTH_RADIUS_KM * axis / size_km) for axis in axes]


def station_pairs(stations: DataFrame, radius_km: float = 100.0) -> DataFrame:
    """station, neighbour, distance_km for every two located stations at most ``radius_km`` apart.

    Only stations in touching grid cells meet, so pairs of far stations are never made.
    """
    x, y, z = _cell(radius_km)
    places = located(stations).withColumns({"x": x, "y": y, "z": z})
    around = F.sequence(F.lit(-1), F.lit(1))
    reached = places.select(F.col("station").alias("neighbour"), F.col("latitude").alias("lat2"), F.col("longitude").alias("lon2"), "x", "y", "z")
    for axis in ("x", "y", "z"):
        reached = reached.withColumn("step", F.explode(around)).withColumn(axis, F.col(axis) + F.col("step")).drop("step")
    distance = haversine_km(F.col("latitude"), F.col("longitude"), F.col("lat2"), F.col("lon2"))
    return (places.join(reached, ["x", "y", "z"]).where(F.col("station") != F.col("neighbour"))
            .select("station", "neighbour", distance.alias("distance_km")).where(F.col("distance_km") <= radius_km))


def neighbour_temperature_check(temperature: DataFrame, stations: DataFrame, radius_km: float = 100.0,
                                least_neighbours: int = 3, limit: float = 10.0) -> DataFrame:
    """station, date, midrange, n_neighbours, neighbour_median, difference, suspect.

    A station-day's midrange is compared with the median midrange of the stations at most
    ``radius_km`` away that have readings on that date. Days with fewer than ``least_neighbours``
    such stations are left out. A day is suspect if the two differ by more than ``limit`` degrees.

    Readings are reduced to station-days first. Each station-day is then sent to its neighbours'
    groups and its own, so one shuffle brings together what is compared. A group holds one value
    per neighbour. Sums of tenths are whole numbers, so no limit is decided by rounding.
    """
    days = (counted(temperature).groupBy("station", "date")
            .agg((tenths(F.max("value")) + tenths(F.min("value"))).alias("own")))
    pairs = station_pairs(stations, radius_km).select(F.col("station").alias("to"), F.col("neighbour").alias("station"), F.lit(False).alias("itself"))
    itself = located(stations).select(F.col("station").alias("to"), "station", F.lit(True).alias("itself"))
    met = days.join(bounded_broadcast(pairs.union(itself)), "station")
    groups = met.groupBy(F.col("to").alias("station"), "date").agg(
        F.max(F.when(F.col("itself"), F.col("own"))).alias("own"),
        F.count(F.when(~F.col("itself"), F.col("own"))).alias("n_neighbours"),
        F.median(F.when(~F.col("itself"), F.col("own"))).alias("median"))
    gap = F.col("own") - F.col("median")  # in twentieths of a degree; the median is a whole or half number
    return (groups.where(F.col("own").isNotNull() & (F.col("n_neighbours") >= least_neighbours))
            .select("station", "date", (F.col("own") / 20.0).alias("midrange"), "n_neighbours",
                    (F.col("median") / 20.0).alias("neighbour_median"), (gap / 20.0).alias("difference"),
                    (F.abs(gap) > 20 * limit).alias("suspect")))
