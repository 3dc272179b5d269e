"""Generic reporting steps: ordering, first-n, distinct rows and row counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormcell.functions.calendar import month_of, year_of

# Calendar keys derived from the date column.
CALENDAR = {"year": lambda: year_of("date"), "month": lambda: month_of("date"),
            "day": lambda: F.dayofmonth("date").cast("int")}


def ordered_report(df: DataFrame, keys: list[str | Column], limit: int | None = None) -> DataFrame:
    """Rows sorted by ``keys`` (a value, a key or a composite key), optionally the first ``limit``.

    Apply it as the last step: a sort in the middle of a plan is thrown away by
    the next shuffle. With a limit Spark keeps only a top-k per partition.
    """
    ordered = df.orderBy(*keys)
    return ordered.limit(limit) if limit is not None else ordered


def distinct_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """The distinct combinations of ``columns`` (a hash aggregate, combined map-side)."""
    return df.select(*columns).distinct()


def reading_counts(readings: DataFrame, by: tuple[str, ...] = ("month",)) -> DataFrame:
    """<by>, n: rows per calendar key (any of year, month, day) or the table total
    when ``by`` is empty."""
    keys = [CALENDAR[k]().alias(k) if k in CALENDAR and k not in readings.columns else F.col(k) for k in by]
    if not keys:
        return readings.agg(F.count(F.lit(1)).alias("n"))
    return readings.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
