"""Backtesting the sum-kernel forecast and choosing kernel widths.

Every held-out reading (a counted reading at a located, registered station) is
forecast at its station's position, day and time from all history strictly
before its day, then compared with what was observed.

Forecasting each held-out reading directly would pair it with every earlier
reading. Because the sum kernel is additive, the weighted sums split into
three parts that are far cheaper to compute:

* distance: each station's running totals before the day, weighted by the
  distance between the stations;
* time of day: the running totals of each reading time before the day, weighted
  by the gap between the times;
* day: the pooled totals of the earlier days, weighted by their age. The day
  kernel is exactly zero beyond ``underflow_limit(width)`` days, so only that
  many earlier days contribute: an exact, not an approximate, cut.

The first two are matrix products (see ``weighted_history``): no row is made for
a pair of stations or times. Width candidates enter each part separately, so a
whole grid of widths is scored in the same pass.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stormcell.functions.geo import haversine_matrix_km
from stormcell.functions.kernels import gaussian, hour_gap_matrix, seconds_of_day, underflow_limit
from stormcell.operators.joins import bounded_broadcast
from stormcell.session import materialize, share_library

DISTANCE_WIDTHS = (50.0, 100.0, 200.0)
DAY_WIDTHS = (1.0, 3.0, 7.0)
HOUR_WIDTHS = (1.0, 2.0, 4.0)

# Targets whose sums one task computes for a month, and kernel weights it holds at a time.
TARGETS_PER_BLOCK = 2_000
WEIGHTS_AT_ONCE = 4_000_000

Gaps = Callable[[np.ndarray, np.ndarray], np.ndarray]


def _as_date(day: dt.date | str | None) -> dt.date | None:
    return dt.date.fromisoformat(day) if isinstance(day, str) else day


def _month_index(date: str):
    return F.year(date) * 12 + F.month(date)


def _months_with_totals(daily: DataFrame) -> DataFrame:
    """key, at, m, sv, n, days: every key's totals before month ``m`` and the daily totals in it.

    A key has a row for each month from its first reading to the last month of
    the table, also for months in which it has none.
    """
    monthly = (daily.groupBy("key", _month_index("date").alias("m"))
               .agg(F.first("at").alias("at"), F.sum("sv").alias("m_sv"), F.sum("n").alias("m_n"),
                    F.collect_list(F.struct(F.dayofmonth("date").alias("d"), "sv", "n")).alias("days")))
    last = daily.select(F.max(_month_index("date"))).scalar()
    by_month = Window.partitionBy("key").orderBy("m")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, 0)
    spans = monthly.select(
        "key", "at", F.col("m").alias("own"), "m_sv", "m_n", "days",
        F.sum("m_sv").over(so_far).alias("sv"), F.sum("m_n").over(so_far).alias("n"),
        F.coalesce(F.lead("m").over(by_month) - 1, last).alias("until"))
    own = F.col("m") == F.col("own")
    return (spans.withColumn("m", F.explode(F.sequence("own", "until")))
            .select("key", "at", "m",
                    F.when(own, F.col("sv") - F.col("m_sv")).otherwise(F.col("sv")).alias("sv"),
                    F.when(own, F.col("n") - F.col("m_n")).otherwise(F.col("n")).alias("n"),
                    F.when(own, F.col("days")).otherwise(F.array().cast(monthly.schema["days"].dataType)).alias("days")))


def _totals_before_days(carried: np.ndarray, row: np.ndarray, day: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A row per key and a column per day of the month: the total before that day."""
    before = np.zeros((len(carried), 33))
    before[:, 1] = carried
    before[row, day + 1] = values
    return np.cumsum(before, axis=1)


def weighted_history(daily: DataFrame, targets: DataFrame, gaps: Gaps, widths: tuple[float, ...],
                     blocks: int = 1) -> DataFrame:
    """key, day, num, den: kernel-weighted sums over all keys' history before each target's day.

    ``daily`` has the totals ``sv`` and counts ``n`` per ``key`` and ``date``;
    ``targets`` has distinct ``key, day``. Both have the key's position ``at``, and
    ``gaps`` gives the distances between two lists of positions. ``num`` and ``den``
    hold a sum for each width.

    A task takes one month and one block of targets, and multiplies the matrix of
    kernel weights with that of running totals. What it holds grows with the number
    of keys, not with the readings.
    """
    result = pa.schema({"key": pa.string(), "day": pa.date32(), "num": pa.list_(pa.float64()), "den": pa.list_(pa.float64())})

    def weigh(history: pa.Table, wanted: pa.Table) -> pa.Table:
        if not len(wanted):  # a month in which nothing is to be forecast
            return result.empty_table()
        days = history["days"].combine_chunks()
        row = np.repeat(np.arange(len(days)), days.value_lengths().to_numpy(zero_copy_only=False))
        day, sv, n = (f.to_numpy(zero_copy_only=False) for f in days.flatten().flatten())
        totals = np.hstack([_totals_before_days(history["sv"].to_numpy(), row, day, sv),
                            _totals_before_days(history["n"].to_numpy(), row, day, n)])
        width = totals.shape[1] // 2
        sources = np.array(history["at"].to_pylist(), float).reshape(len(history), -1)
        keys = wanted["target"].combine_chunks().dictionary_encode()
        code = keys.indices.to_numpy()
        first = np.unique(code, return_index=True)[1]
        places = np.array(wanted["place"].take(pa.array(first)).to_pylist(), float).reshape(len(first), -1)
        column = wanted["d"].to_numpy()
        num, den = np.zeros((len(wanted), len(widths))), np.zeros((len(wanted), len(widths)))
        step = max(1, WEIGHTS_AT_ONCE // max(1, len(sources)))
        for start in range(0, len(places), step):
            gap = gaps(places[start:start + step], sources)
            here = np.flatnonzero((code >= start) & (code < start + step))
            for i, w in enumerate(widths):
                sums = np.exp(-(gap / w) ** 2) @ totals
                num[here, i] = sums[code[here] - start, column[here]]
                den[here, i] = sums[code[here] - start, width + column[here]]
        return pa.table([wanted["target"], wanted["day"], list(num), list(den)], schema=result)

    share_library(daily.sparkSession)
    # Both sides come from one table; new names keep their columns apart.
    wanted = targets.select(F.col("key").alias("target"), F.col("at").alias("place"), "day", F.dayofmonth("day").alias("d"), _month_index("day").alias("m"),
                            F.pmod(F.hash("key"), F.lit(blocks)).alias("block"))
    history = (_months_with_totals(daily).where(F.col("m") >= wanted.select(F.min("m")).scalar())
               .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    return (history.groupBy("m", "block").cogroup(wanted.groupBy("m", "block"))
            .applyInArrow(weigh, "key string, day date, num array<double>, den array<double>"))


def _blocks(keys: DataFrame) -> int:
    return 1 + keys.count() // TARGETS_PER_BLOCK


def _held_out_sums(temperature: DataFrame, stations: DataFrame,
                   first_day: dt.date | str | None, last_day: dt.date | str | None,
                   distance_widths: tuple[float, ...], day_widths: tuple[float, ...],
                   hour_widths: tuple[float, ...], hour_mode: str) -> DataFrame:
    """station, date, time, observed, and each kernel's weighted sums: one row per held-out reading.

    ``num_d``, ``num_t`` and ``num_h`` hold the weighted values by distance, day and time of day, with
    an entry for each width; ``den_d``, ``den_t`` and ``den_h`` hold the weights.
    """
    first_day, last_day = _as_date(first_day), _as_date(last_day)
    located = (stations.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
               .dropDuplicates(["station"]).select("station", F.array("latitude", "longitude").alias("at")))
    rows = (temperature.where(F.col("value").isNotNull() & F.col("time").isNotNull() & F.col("date").isNotNull())
            .select("station", "date", "time", "value")
            .join(bounded_broadcast(located.select("station")), "station", "left_semi"))
    if last_day:
        rows = rows.where(F.col("date") <= F.lit(last_day))
    held_out = rows.where(F.col("date") >= F.lit(first_day)) if first_day else rows

    # Both aggregates are written once: each feeds several later steps, which
    # then do not scan the readings again. They also name the target days and times.
    totals = [F.sum("value").alias("sv"), F.count(F.lit(1)).alias("n")]
    per_station = materialize(rows.groupBy(F.col("station").alias("key"), "date").agg(*totals)
                              .join(bounded_broadcast(located.withColumnRenamed("station", "key")), "key"))
    per_time = materialize(rows.groupBy(F.col("time").alias("key"), "date").agg(*totals)
                           .withColumn("at", F.array(seconds_of_day(F.col("key")).cast("double"))))

    def targets(daily: DataFrame) -> DataFrame:
        days = daily.select("key", "at", F.col("date").alias("day"))
        return days.where(F.col("day") >= F.lit(first_day)) if first_day else days

    by_distance = weighted_history(per_station, targets(per_station), haversine_matrix_km, distance_widths,
                                   _blocks(located))
    by_hour = weighted_history(per_time, targets(per_time), hour_gap_matrix(hour_mode), hour_widths,
                               _blocks(per_time.select("key").distinct()))

    # Each day's pooled totals go to the later days on which they carry weight.
    pooled = per_station.groupBy("date").agg(F.sum("sv").alias("sv"), F.sum("n").alias("n"))
    limit = max(underflow_limit(w) for w in day_widths)
    aged = (pooled.withColumn("age", F.explode(F.sequence(F.lit(1), F.lit(limit))))
            .withColumn("day", F.date_add("date", F.col("age"))))
    weights = [gaussian(F.col("age").cast("double"), w) for w in day_widths]
    sums = [F.sum(k * F.col(c)).alias(f"{c}{i}") for c in ("sv", "n") for i, k in enumerate(weights)]
    by_day = aged.groupBy("day").agg(*sums).select(
        "day", *[F.array(*[f"{c}{i}" for i in range(len(weights))]).alias(name)
                 for c, name in (("sv", "num_t"), ("n", "den_t"))])

    # The days join the few rows of the times first, so the readings are shuffled for two joins only.
    none = F.lit([0.0] * len(day_widths))
    by_clock = (by_hour.join(by_day, "day", "left")
                .select(F.col("key").alias("time"), F.col("day").alias("date"), F.col("num").alias("num_h"), F.col("den").alias("den_h"),
                        F.coalesce("num_t", none).alias("num_t"), F.coalesce("den_t", none).alias("den_t")))
    return (held_out.withColumnRenamed("value", "observed")
            .join(by_distance.select(F.col("key").alias("station"), F.col("day").alias("date"),
                                     F.col("num").alias("num_d"), F.col("den").alias("den_d")), ["station", "date"])
            .join(by_clock, ["time", "date"]))


def backtest_predictions(temperature: DataFrame, stations: DataFrame,
                         first_day: dt.date | str | None = None, last_day: dt.date | str | None = None,
                         distance_widths: tuple[float, ...] = (100.0,),
                         day_widths: tuple[float, ...] = (3.0,),
                         hour_widths: tuple[float, ...] = (2.0,),
                         hour_mode: str = "circular") -> DataFrame:
    """station, date, time, observed, w_distance, w_day, w_hour, prediction: one
    row per held-out reading and width combination.

    Readings from ``first_day`` to ``last_day`` are held out; without these, all
    are. A reading with no earlier history has a null prediction.
    """
    sums = _held_out_sums(temperature, stations, first_day, last_day, distance_widths, day_widths, hour_widths, hour_mode)
    # The choices are rows of indexes into the sums. Written out for every choice, the arithmetic
    # would become one method too long for the JVM to compile.
    choices = F.explode(F.array(*[
        F.struct(F.lit(float(wd)).alias("w_distance"), F.lit(float(wt)).alias("w_day"), F.lit(float(wh)).alias("w_hour"),
                 F.lit(d).alias("d"), F.lit(t).alias("t"), F.lit(h).alias("h"))
        for (d, wd), (t, wt), (h, wh) in product(enumerate(distance_widths), enumerate(day_widths), enumerate(hour_widths))]))

    def total(kind: str):
        return (F.col(f"{kind}_d")[F.col("c.d")] + F.col(f"{kind}_t")[F.col("c.t")] + F.col(f"{kind}_h")[F.col("c.h")])

    return (sums.select("*", choices.alias("c"))
            .select("station", "date", "time", "observed", "c.w_distance", "c.w_day", "c.w_hour",
                    F.when(total("den") != 0, total("num") / total("den")).alias("prediction")))


def _errors(predictions: DataFrame, *keys: str) -> DataFrame:
    err = F.col("prediction") - F.col("observed")
    return (predictions.where(F.col("prediction").isNotNull())
            .groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n_forecasts"),
                 F.avg(F.abs(err)).alias("mae"),
                 F.sqrt(F.avg(err * err)).alias("rmse"),
                 F.avg(err).alias("bias")))


def forecast_backtest(temperature: DataFrame, stations: DataFrame,
                      first_day: dt.date | str | None = None, last_day: dt.date | str | None = None,
                      **kwargs) -> DataFrame:
    """station, n_forecasts, mae, rmse, bias of the sum-kernel forecast of every
    held-out reading that has earlier history (error = prediction - observed)."""
    predictions = backtest_predictions(temperature, stations, first_day, last_day, **kwargs)
    return _errors(predictions, "station")


def kernel_width_search(temperature: DataFrame, stations: DataFrame,
                        first_day: dt.date | str | None = None, last_day: dt.date | str | None = None,
                        distance_widths: tuple[float, ...] = DISTANCE_WIDTHS,
                        day_widths: tuple[float, ...] = DAY_WIDTHS,
                        hour_widths: tuple[float, ...] = HOUR_WIDTHS,
                        hour_mode: str = "circular") -> DataFrame:
    """rank, w_distance, w_day, w_hour, n_forecasts, mae, rmse, bias for every
    width combination, ranked by root mean squared error on held-out readings
    (rank 1 is the chosen widths).

    Each batch of readings is scored for all combinations at once and leaves one row of sums for
    each, so no row is made for a reading and a combination.
    """
    choices = np.array(list(product(distance_widths, day_widths, hour_widths)), float)
    result = pa.schema({**dict.fromkeys(("w_distance", "w_day", "w_hour"), pa.float64()), "n": pa.int64(),
                        **dict.fromkeys(("total", "absolute", "squared"), pa.float64())})

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            # An axis for each kind of width, and the readings last.
            parts = {c: batch[c].flatten().to_numpy().reshape(batch.num_rows, -1).T for c in batch.schema.names if c != "observed"}
            num, den = ((parts[f"{kind}_d"][:, None, None] + parts[f"{kind}_t"][:, None] + parts[f"{kind}_h"]).reshape(len(choices), -1)
                        for kind in ("num", "den"))
            known = den != 0
            err = np.where(known, num / np.where(known, den, 1.0) - batch["observed"].to_numpy(), 0.0)
            yield pa.record_batch([*choices.T, known.sum(axis=1), err.sum(axis=1), np.abs(err).sum(axis=1), (err * err).sum(axis=1)], schema=result)

    sums = _held_out_sums(temperature, stations, first_day, last_day, distance_widths, day_widths, hour_widths, hour_mode)
    n = F.sum("n")
    scores = (sums.select("observed", *[f"{kind}_{part}" for kind in ("num", "den") for part in "dth"])
              .mapInArrow(score, "w_distance double, w_day double, w_hour double, n long, total double, absolute double, squared double")
              .where("n > 0").groupBy("w_distance", "w_day", "w_hour")
              .agg(n.alias("n_forecasts"), (F.sum("absolute") / n).alias("mae"), F.sqrt(F.sum("squared") / n).alias("rmse"), (F.sum("total") / n).alias("bias")))
    order = Window.orderBy(F.col("rmse").asc(), "w_distance", "w_day", "w_hour")
    return scores.select(F.row_number().over(order).cast("int").alias("rank"), "*")
