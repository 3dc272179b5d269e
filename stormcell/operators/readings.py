"""Row-level steps over readings: counted rows, year ranges, calendar columns,
value bands, history cut-offs and sampling."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormcell.functions.calendar import month_of, year_of, year_range
from stormcell.operators.joins import restrict_to_stations


def counted(readings: DataFrame) -> DataFrame:
    """Readings with a value; a null value never takes part in an aggregate."""
    return readings.where(F.col("value").isNotNull())


def filter_years(readings: DataFrame, first_year: int | None, last_year: int | None) -> DataFrame:
    """Readings whose date falls in ``first_year..last_year`` (inclusive).

    The bounds on ``date`` reach the Parquet reader; when the table is stored
    partitioned by ``year`` the same range on that column prunes partitions.
    """
    if first_year is None and last_year is None:
        return readings
    cond = year_range("date", first_year, last_year)
    if "year" in readings.columns:
        if first_year is not None:
            cond = cond & (F.col("year") >= first_year)
        if last_year is not None:
            cond = cond & (F.col("year") <= last_year)
    return readings.where(cond)


def with_calendar(readings: DataFrame) -> DataFrame:
    """Add integer ``year``, ``month`` and ``day`` columns derived from ``date``."""
    return readings.withColumns({
        "year": year_of("date"),
        "month": month_of("date"),
        "day": F.dayofmonth("date").cast("int"),
    })


def counted_in_years(readings: DataFrame, first_year: int | None, last_year: int | None) -> DataFrame:
    """Counted readings of a year range, with ``year`` and ``month``."""
    return filter_years(counted(readings), first_year, last_year).withColumns(
        {"year": year_of("date"), "month": month_of("date")})


def in_band(col: Column, low: float | None, high: float | None, inclusive: bool) -> Column:
    """``low < col < high`` (or ``<=`` when inclusive); a ``None`` bound is open."""
    cond = F.lit(True)
    if low is not None:
        cond = cond & ((col >= low) if inclusive else (col > low))
    if high is not None:
        cond = cond & ((col <= high) if inclusive else (col < high))
    return cond


def filter_values(df: DataFrame, column: str, low: float | None, high: float | None,
                  inclusive: bool = False) -> DataFrame:
    """Rows whose ``column`` lies in the band; also serves as HAVING after an aggregate."""
    return df.where(in_band(F.col(column), low, high, inclusive))


def history_before(readings: DataFrame, day: dt.date | str) -> DataFrame:
    """Readings strictly before ``day``; the whole target day is excluded."""
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    return readings.where(F.col("date") < F.lit(day))


def regional_readings(readings: DataFrame, region: DataFrame) -> DataFrame:
    """Readings of the stations on a region list, all columns unchanged."""
    return restrict_to_stations(readings, region)


def sample_readings(readings: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Bernoulli sample without replacement: each row is kept with ``fraction`` probability.

    ``readings`` must be read from files. Chance comes from the seed and a row's place in
    its file, so the same files give the same rows however the scan is split, and repeated
    rows are kept or left independently.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index"), F.lit(1 << 52))
    return readings.where(draw < F.lit(int(fraction * (1 << 52))))


def restrict_to_region(readings: DataFrame, region: DataFrame) -> DataFrame:
    """Readings of the region's stations (a broadcast semi-join; listing a station
    twice does not double its readings)."""
    return restrict_to_stations(readings, region)
