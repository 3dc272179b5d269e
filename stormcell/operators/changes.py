"""Years in which the level of a yearly series changes."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Totals that differ by less count as equal.
TOLERANCE = 1e-9


def best_segments(values: np.ndarray, least: int, penalty: float) -> list[int]:
    """Where the segments of ``values`` start, such that the squared gaps to the segments' means plus
    ``penalty`` times ln(n) times the series' noise for every cut are least.

    Noise is half the mean squared step from one value to the next, which a few changes of level hardly
    raise. Of equally good divisions the one with the fewest, then the earliest cuts is taken.
    """
    n = len(values)
    if n < 2 * least:
        return [0]
    price = penalty * np.log(n) * np.square(np.diff(values)).sum() / (2 * (n - 1))
    centred = values - values.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (centred, centred ** 2))

    def spread(first: int, ends: np.ndarray) -> np.ndarray:
        return squares[ends] - squares[first] - (sums[ends] - sums[first]) ** 2 / (ends - first)

    # rest[i]: the least spread of values i.. with the present number of cuts; after[k][i]: where its second segment starts.
    rest = np.array([spread(i, np.array([n]))[0] if n - i >= least else np.inf for i in range(n)])
    after: list[np.ndarray] = []
    best, cuts = rest[0], 0
    for number in range(1, n // least):
        new, starts = np.full(n, np.inf), np.zeros(n, int)
        for i in range(n - (number + 1) * least + 1):
            ends = np.arange(i + least, n - number * least + 1)
            totals = spread(i, ends) + rest[ends]
            new[i] = totals.min()
            starts[i] = ends[np.argmax(totals < new[i] + TOLERANCE)]
        rest = new
        after.append(starts)
        if rest[0] + number * price < best - TOLERANCE:
            best, cuts = rest[0] + number * price, number
    found = [0]
    for number in range(cuts, 0, -1):
        found.append(int(after[number - 1][found[-1]]))
    return found


def change_years(series: DataFrame, by: list[str] | None = None, least_years: int = 5, penalty: float = 3.0) -> DataFrame:
    """first_year, last_year, n_years, mean for each level of a series (year, difference), after the columns ``by``.

    With ``by`` every group, say every station, is a series of its own. A series has a row per year, so a
    group is small whatever the data it was made from. Null differences are left out, as are missing years.
    """
    by = by or []
    rows = series.where("difference IS NOT NULL").select(*by, "year", "difference")
    schema = ", ".join([*(f"{c} {rows.schema[c].dataType.simpleString()}" for c in by), "first_year int, last_year int, n_years long, mean double"])

    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("year")
        starts = best_segments(group["difference"].to_numpy(), least_years, penalty)
        parts = [group.iloc[a:b] for a, b in zip(starts, [*starts[1:], len(group)])]
        return pd.DataFrame([(*(p[c].iloc[0] for c in by), p["year"].iloc[0], p["year"].iloc[-1], len(p), p["difference"].mean()) for p in parts],
                            columns=[*by, "first_year", "last_year", "n_years", "mean"])

    return rows.groupBy(*by).applyInPandas(run, schema)
