"""Rounding to one decimal in whole tenths, halves away from zero.

Readings carry one decimal, so sums and differences of them are whole numbers of
tenths. Working in integer tenths avoids binary noise deciding a tie: 0.25
becomes 0.3 and -0.25 becomes -0.3, as a person rounding by hand would expect.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tenths(value: Column) -> Column:
    """The value as a whole number of tenths (a BIGINT)."""
    return F.round(value * 10).cast("long")


def half_tenths_midrange(hi: Column, lo: Column) -> Column:
    """``(hi + lo) / 2`` rounded to one decimal, computed in tenths."""
    total = tenths(hi) + tenths(lo)
    return F.round(total / 2.0) / 10.0


def round_tenth(value: Column) -> Column:
    """Round a value to one decimal, halves away from zero, via whole tenths."""
    return F.round(value * 10.0) / 10.0
