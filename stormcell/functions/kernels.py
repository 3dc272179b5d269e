"""Gaussian kernel weights over distance, elapsed days and time of day."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MODES = ("circular", "forward")


def gaussian(distance: Column, width: float | Column) -> Column:
    """``exp(-(distance / width)^2)``; underflows to exactly 0 for far distances."""
    w = width if isinstance(width, Column) else F.lit(float(width))
    return F.exp(-F.pow(distance / w, 2))


def seconds_of_day(time_col: Column) -> Column:
    """Seconds since midnight of an ``HH:mm:ss`` string."""
    parts = F.split(time_col, ":")
    return (parts.getItem(0).cast("int") * 3600 + parts.getItem(1).cast("int") * 60
            + parts.getItem(2).cast("int"))


def hour_gap(reading_time: Column, target_time: str, mode: str = "circular") -> Column:
    """Hours between a reading's time of day and a target time.

    ``forward``: hours from the reading forward to the target, modulo 24, so a
    reading one hour after the target is 23 hours away. ``circular``: the shorter
    way round the clock, ``min(f, 24 - f)``.
    """
    h, m, s = (int(x) for x in target_time.split(":"))
    return hour_gap_between(reading_time, F.lit(h * 3600 + m * 60 + s), mode)


def hour_gap_between(reading_time: Column, target_seconds: Column, mode: str = "circular") -> Column:
    """``hour_gap`` with the target given as a column of seconds since midnight."""
    if mode not in HOUR_MODES:
        raise ValueError(f"hour mode must be one of {HOUR_MODES}")
    forward = F.pmod(target_seconds - seconds_of_day(reading_time), F.lit(86400)) / 3600.0
    if mode == "forward":
        return forward
    return F.least(forward, F.lit(24.0) - forward)


def hour_gap_matrix(mode: str = "circular") -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function giving ``hour_gap`` between every two rows (seconds of day) of a target and a reading array."""
    if mode not in HOUR_MODES:
        raise ValueError(f"hour mode must be one of {HOUR_MODES}")

    def gaps(targets: np.ndarray, readings: np.ndarray) -> np.ndarray:
        forward = np.mod(targets - readings.T, 86400) / 3600.0
        return forward if mode == "forward" else np.minimum(forward, 24.0 - forward)

    return gaps


def underflow_limit(width: float) -> int:
    """A whole number of widths' distance beyond which ``gaussian`` is exactly 0.

    ``exp(-x)`` is 0 in double precision once ``x`` exceeds about 745.2, i.e. once
    the distance exceeds ``width * 27.3``; 28 widths leaves a margin.
    """
    return int(math.ceil(28 * width))
