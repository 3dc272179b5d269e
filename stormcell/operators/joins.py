"""Join helpers with a checked broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a dimension side may have before it is shipped to every
# executor. Station registers, region lists and month lookups are far below it.
BROADCAST_ROW_LIMIT = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only if it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows of the side. Sides passed here
    are station lists, lookup keys or per-station results: small relations whose
    second evaluation by the join costs little. Above the limit the side is
    returned unmarked, and Spark plans a shuffle join, where adaptive execution
    may still broadcast it or split skewed partitions.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def station_ids(stations: DataFrame) -> DataFrame:
    """Distinct station ids of a station list; a station listed twice counts once."""
    return stations.select("station").where(F.col("station").isNotNull()).distinct()


def restrict_to_stations(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Readings whose station is on the list, as a broadcast semi-join.

    A semi-join never duplicates readings, even when the list repeats a station.
    """
    return readings.join(bounded_broadcast(station_ids(stations)), "station", "left_semi")
