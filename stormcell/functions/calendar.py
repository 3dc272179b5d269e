"""Calendar expressions over a DATE column."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def year_range(date_col: str | Column, first_year: int | None, last_year: int | None) -> Column:
    """Predicate for ``first_year <= year(date) <= last_year`` written as date bounds.

    Bounds on the raw date column reach the Parquet scan as pushed filters, which
    ``year(date) BETWEEN ...`` would not. ``None`` leaves that side open.
    """
    col = F.col(date_col) if isinstance(date_col, str) else date_col
    cond = F.lit(True)
    if first_year is not None:
        cond = cond & (col >= F.lit(dt.date(first_year, 1, 1)))
    if last_year is not None:
        cond = cond & (col <= F.lit(dt.date(last_year, 12, 31)))
    return cond


def year_of(date_col: str = "date") -> Column:
    return F.year(F.col(date_col)).cast("int")


def month_of(date_col: str = "date") -> Column:
    return F.month(F.col(date_col)).cast("int")


def days_in_year(year_col: Column) -> Column:
    """365 or 366 for an integer year column."""
    return F.datediff(F.make_date(year_col + 1, F.lit(1), F.lit(1)),
                      F.make_date(year_col, F.lit(1), F.lit(1)))


def utc_date(ts_col: str | Column) -> Column:
    """Calendar date of a TIMESTAMP in UTC, whatever the session time zone."""
    col = F.col(ts_col) if isinstance(ts_col, str) else ts_col
    return F.date_from_unix_date(F.floor(F.unix_seconds(col) / 86400).cast("int"))
