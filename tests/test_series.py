"""Hand-computed cases for series of hours, days and years. All readings are made up for the tests."""

import datetime as dt
import itertools
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import make_readings, make_stations
from stormcell.operators import changes, counts, hourly, neighbours, temperature_model
from stormcell.operators.quality import backfilled_readings


def hours(station, first, values, minute="00"):
    start = dt.datetime.fromisoformat(first)
    moments = [start + dt.timedelta(hours=i) for i in range(len(values))]
    return [(station, str(m.date()), f"{m:%H}:{minute}:00", v) for m, v in zip(moments, values) if v != "gap"]


def test_rain_spans_cross_midnight_and_new_year_but_no_gap(spark):
    rows = hours("1", "2001-12-31T22:00", [1.0, 2.0, 4.0, 0.5, "gap", 8.0, None, 9.0]) + hours("1", "2001-12-31T23:00", [50.0], "30")
    got = {tuple(r) for r in hourly.rainfall_duration_maxima(make_readings(spark, rows), (1, 3, 4, 6)).collect()}
    assert got == {("1", 2001, 1, 50.0), ("1", 2002, 1, 9.0), ("1", 2002, 3, 7.0), ("1", 2002, 4, 7.5)}


def test_rain_spans_use_the_latest_delivery(spark):
    later = dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc)
    rows = [("1", "2001-01-01", "01:00:00", 999.9), ("1", "2001-01-01", "01:00:00", 0.1, "G", later), ("1", "2001-01-01", "02:00:00", 0.2)]
    got = {r.hours: r.max_total for r in hourly.rainfall_duration_maxima(make_readings(spark, rows), (1, 2)).collect()}
    assert got == {1: 0.2, 2: 0.3}


def test_heat_waves_cross_new_year_and_end_at_missing_or_cooler_days(spark):
    def day(date, *tops):
        return [(str(s), date, "12:00:00", v) for s, v in enumerate(tops, 1)]

    rows = [*day("2000-12-30", 26.0, 25.0), *day("2000-12-31", 30.0, 24.0), *day("2001-01-01", 25.1), *day("2001-01-02", 25.1, 24.9),  # the last is 25 exactly
            *day("2001-01-03", 40.0), *day("2001-01-04", 40.0), *day("2001-01-06", 40.0), ("3", "2001-01-02", "12:00:00", 99.0), ("1", "2001-01-05", "12:00:00", None)]
    region = make_stations(spark, [("1", 58.0, 15.0), ("1", 58.0, 15.0), ("2", 58.1, 15.1)])
    assert [tuple(r) for r in hourly.heat_waves(make_readings(spark, rows), region).collect()] == [(dt.date(2000, 12, 30), 3, 27.0)]


def test_climate_indices_keep_no_data_apart_from_zero(spark):
    t = make_readings(spark, [("1", "2000-01-01", "01:00:00", -5.0), ("1", "2000-01-01", "02:00:00", -0.1), ("1", "2000-07-01", "02:00:00", 20.1),
                              ("1", "2000-07-01", "12:00:00", 25.1), ("1", "2000-07-02", "12:00:00", 25.0), ("2", "2000-07-02", "12:00:00", None)])
    p = make_readings(spark, [*hours("2", "2000-05-01T00:00", [0.1] * 10), *hours("2", "2000-05-02T00:00", [0.1] * 9), ("2", "2000-05-03", "01:00:00", 10.0)])
    got = {tuple(r) for r in hourly.climate_indices(t, p).collect()}
    assert got == {("1", 2000, 3, 1, 1, 1, 2, None, None, None), ("2", 2000, None, None, None, None, None, 3, 2, 1)}


def test_climatology_counts_complete_days_only(spark):
    rows = hours("1", "2000-01-31T00:00", [1.0] * 24 + [9.0] * 23) + hours("1", "2001-01-05T00:00", [0.5] * 48)
    got = [tuple(r) for r in hourly.precipitation_climatology(make_readings(spark, rows)).collect()]
    assert got == [("1", 1, 24.0, 2, 3)]


def test_temperature_at_rainfall_is_the_latest_one_before(spark):
    t = make_readings(spark, [("1", "1999-03-01", "12:00:00", 3.0), ("1", "2001-05-01", "12:00:00", 7.0), ("1", "2001-05-01", "13:00:00", None), ("2", "2001-01-02", "00:00:00", 1.0)])
    p = make_readings(spark, [("1", "1999-03-01", "11:59:00", 0.0), ("1", "2001-01-01", "00:00:00", 0.1), ("1", "2001-05-01", "12:00:00", 0.2),
                              ("1", "2001-05-01", "14:00:00", 0.3), ("2", "2001-01-01", "00:00:00", 0.4), ("3", "2001-01-01", "00:00:00", 0.5)])
    got = {r.precipitation: (r.temperature, str(r.temperature_date), r.temperature_time) for r in hourly.temperature_at_rainfall(p, t).collect()}
    nothing = (None, "None", None)
    assert got == {0.0: nothing, 0.1: (3.0, "1999-03-01", "12:00:00"), 0.2: (7.0, "2001-05-01", "12:00:00"),
                   0.3: (7.0, "2001-05-01", "12:00:00"), 0.4: nothing, 0.5: nothing}


def test_temperature_at_rainfall_sorts_deliveries_once_and_keeps_the_latest(spark):
    early, late = (dt.datetime(2020, 1, d, tzinfo=dt.timezone.utc) for d in (1, 2))
    t = make_readings(spark, [("1", "2000-12-31", "10:00:00", 1.0, "G", early), ("1", "2000-12-31", "11:00:00", 2.0, "G", late), ("1", "2000-12-31", "11:00:00", 9.0, "G", early),
                              ("1", "2000-12-31", "12:00:00", 3.0, "G", early), ("1", "2000-12-31", "12:00:00", None, "G", late),  # taken back
                              ("1", "2001-01-01", "12:00:00", 4.0, "G", late), ("1", "2001-01-01", "12:00:00", 5.0, "Y", late), ("1", "2001-01-01", "12:00:00", None, "Y", late), ("1", "2001-01-01", None, 8.0)])
    p = make_readings(spark, [("1", "2001-01-01", "11:00:00", 0.1), ("1", "2001-01-01", "11:00:00", 0.1), ("1", "2001-01-01", "12:00:00", 7.0, "G", early), ("1", "2001-01-01", "12:00:00", 0.2, "G", late),
                              ("1", "2001-01-01", "13:00:00", 0.3, "G", early), ("1", "2001-01-01", "13:00:00", None, "G", late), ("1", "2001-01-01", None, 0.4)])
    found = hourly.temperature_at_rainfall(p, t)
    assert sorted((r.time, r.precipitation, r.temperature, r.temperature_time) for r in found.collect()) == [("11:00:00", 0.1, 2.0, "11:00:00"), ("12:00:00", 0.2, 5.0, "12:00:00")]
    # Deliveries meet by station and year, and not once more for each reading.
    assert not re.search(r"hashpartitioning\([^)]*time#", found._jdf.queryExecution().executedPlan().toString())


def test_backfill_never_overrides_a_delivered_value(spark):
    columns = "feed string, station string, date string, time string, value double, quality string"
    delivered = spark.createDataFrame([("t", "1", "d", "1", 1.0, "G"), ("t", "1", "d", "2", None, "Y"), ("t", "1", "d", "3", None, "Y")], columns)
    uploaded = spark.createDataFrame([("t", "1", "d", k, v, None) for k, v in (("1", 9.0), ("2", 2.0), ("2", 3.0), ("2", 3.0), ("4", -1.0))] + [("p", "1", "d", "1", 5.0, "G")], columns)
    got = {(r.feed, r.time): (r.value, r.quality, r.origin) for r in backfilled_readings(delivered, uploaded).collect()}
    assert got == {("t", "1"): (1.0, "G", "delivered"), ("t", "2"): (3.0, None, "uploaded"), ("t", "3"): (None, "Y", "delivered"),
                   ("t", "4"): (-1.0, None, "uploaded"), ("p", "1"): (5.0, "G", "uploaded")}


def test_rollup_of_no_readings_is_a_total_of_zero(spark):
    assert [tuple(r) for r in counts.reading_count_rollup(make_readings(spark, [])).collect()] == [("total", None, None, None, 0)]


def test_neighbours_are_found_near_the_date_line_and_the_pole(spark):
    places = [(str(i), lat, lon) for i, (lat, lon) in enumerate([(0.0, 179.9), (0.0, -179.9), (0.5, 179.9), (89.9, 0.0), (89.9, 180.0), (60.0, 15.0), (60.0, 16.7), (60.0, 16.9)])]
    got = {(r.station, r.neighbour) for r in neighbours.station_pairs(make_stations(spark, places)).collect()}

    def distance(a, b):
        (p, x), (q, y) = (map(math.radians, c[1:]) for c in (a, b))
        return 6367 * math.acos(min(1, math.sin(p) * math.sin(q) + math.cos(p) * math.cos(q) * math.cos(x - y)))

    assert got == {(a[0], b[0]) for a, b in itertools.permutations(places, 2) if distance(a, b) <= 100}
    assert ("0", "1") in got and ("3", "4") in got and ("5", "7") not in got


def test_suspect_days_differ_by_more_than_the_limit(spark):
    places = make_stations(spark, [(s, 60.0, 15.0) for s in "12345"])
    rows = [("1", "2000-01-01", "01:00:00", 15.0), ("1", "2000-01-01", "12:00:00", 16.0), *((s, "2000-01-01", "12:00:00", v) for s, v in zip("2345", (5.0, 5.4, 5.6, 9.0)))]
    got = {r.station: tuple(r)[2:] for r in neighbours.neighbour_temperature_check(make_readings(spark, rows), places).collect()}
    assert got["1"] == (15.5, 4, 5.5, 10.0, False)  # exactly at the limit
    assert got["5"] == (9.0, 4, 5.5, 3.5, False)
    rows[1] = ("1", "2000-01-01", "12:00:00", 16.1)
    assert {r.station for r in neighbours.neighbour_temperature_check(make_readings(spark, rows), places).where("suspect").collect()} == {"1"}


def test_change_years_match_trying_every_division():
    draw = random.Random(4)
    for trial in range(60):
        n, least = draw.randint(1, 13), draw.choice([2, 3])
        values = np.array([draw.choice([0.0, 0.0, 1.0, 3.0]) + draw.choice([0, 0.2]) for _ in range(n)])
        noise = np.square(np.diff(values)).sum() / (2 * max(n - 1, 1))
        options = []
        for k in range(n // least):
            for cuts in itertools.combinations(range(1, n), k):
                edges = [0, *cuts, n]
                if all(b - a >= least for a, b in zip(edges, edges[1:])):
                    spread = sum(np.square(values[a:b] - values[a:b].mean()).sum() for a, b in zip(edges, edges[1:]))
                    options.append((round(spread + 3 * math.log(n) * noise * k, 8), k, cuts))
        want = min(options)[2] if n >= 2 * least else ()
        assert changes.best_segments(values, least, 3.0) == [0, *want], (trial, values)


def test_change_years_of_several_series(spark):
    rows = [(s, y, (1.0 if s == "warming" and y > 1987 else 0.0) + 0.05 * (y % 3)) for s in ("flat", "warming") for y in range(1960, 2010) if y != 1970]
    series = spark.createDataFrame([*rows, ("flat", 2011, None)], "station string, year int, difference double")
    got = [tuple(r)[:4] for r in changes.change_years(series, ["station"]).orderBy("station", "first_year").collect()]
    assert got == [("flat", 1960, 2009, 49), ("warming", 1960, 1987, 27), ("warming", 1988, 2009, 22)]


def test_model_beats_the_monthly_mean_and_loads_again(spark, data_root, tmp_path):
    from pyspark.ml import PipelineModel

    from stormcell.sources.tables import read_table
    folder = f"{data_root}/sf0.01"
    rows = temperature_model.placed_readings(read_table(spark, folder, "temperature_obs"), read_table(spark, folder, "weather_stations"))
    training, later = rows.where("date < '2013-07-04'"), rows.where("date >= '2013-07-04'")
    model = temperature_model.fit_temperature_model(training)
    model.save(str(tmp_path / "model"))
    predictions = temperature_model.predict(PipelineModel.load(str(tmp_path / "model")), later)
    error = {r.predictor: r.rmse for r in temperature_model.prediction_errors(predictions, training).collect()}
    assert error["model"] < 0.8 * error["monthly mean"]
    changed = temperature_model.predict(model, later.withColumn("value", F.lit(0.0)))
    assert predictions.drop("value").exceptAll(changed.drop("value")).count() == predictions.where("prediction IS NULL").count() == 0
    assert temperature_model.predict(None, later).where("prediction IS NULL").count() == later.count()
