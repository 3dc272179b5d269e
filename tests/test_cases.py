"""Small hand-computed cases that separate behaviours easy to confuse."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import make_readings, make_stations
from stormcell.operators import anomaly, counts, extremes, forecast, means, precipitation, screens


def one(df):
    rows = df.collect()
    assert len(rows) == 1, rows
    return rows[0]


def test_means_definitions(spark):
    r = make_readings(spark, [("1", "2000-01-01", "00:00:00", 0.0), ("1", "2000-01-01", "06:00:00", 0.0),
                              ("1", "2000-01-01", "12:00:00", 9.0), ("1", "2000-01-02", "00:00:00", 10.0),
                              ("1", "2000-01-02", "06:00:00", 20.0), ("1", "2000-01-03", "06:00:00", None)])
    assert one(means.monthly_station_mean(r))["mean"] == pytest.approx(9.75)
    assert one(means.monthly_mean_of_daily_means(r))["mean"] == pytest.approx(9.0)
    assert one(means.monthly_midrange(r))["midrange"] == pytest.approx(10.0)
    assert one(means.monthly_scaled_range(r))["scaled_range"] == pytest.approx(20 / 62)
    assert one(means.monthly_reading_mean(r))["mean"] == pytest.approx(7.8)


def test_midrange_rounds_halves_away_from_zero(spark):
    r = make_readings(spark, [("1", "2000-01-01", "00:00:00", 0.1), ("1", "2000-01-02", "00:00:00", 0.4),
                              ("2", "2000-01-01", "00:00:00", -0.1), ("2", "2000-01-02", "00:00:00", -0.4)])
    got = {row["station"]: row["midrange"] for row in means.monthly_midrange(r).collect()}
    assert got == {"1": 0.3, "2": -0.3}


@pytest.mark.parametrize("inclusive,expected", [(False, (5, 2, 3, 15.0)), (True, (7, 3, 4, 13.75))])
def test_threshold_counts(spark, inclusive, expected):
    vals = [("1", 10.0), ("1", 12.0), ("1", 12.0), ("1", 15.0), ("2", 12.0), ("2", 18.0), ("3", 10.0),
            ("3", None)]
    r = make_readings(spark, [(s, "2000-01-05", "12:00:00", v) for s, v in vals])
    kw = dict(threshold=10.0, inclusive=inclusive)
    got = (one(counts.monthly_exceedance_count(r, **kw))["n"],
           one(counts.monthly_exceedance_stations(r, **kw))["n"],
           one(counts.monthly_exceedance_values(r, **kw))["n"],
           one(counts.monthly_distinct_value_mean(r, **kw))["mean"])
    assert got == expected


def test_extreme_ties_compare_stations_as_text(spark):
    r = make_readings(spark, [("99999", "2000-01-01", "00:00:00", 30.0), ("99999", "2000-01-02", "00:00:00", -5.0),
                              ("100000", "2000-01-01", "00:00:00", 30.0), ("100000", "2000-01-02", "00:00:00", -5.0)])
    row = one(extremes.yearly_extreme_stations(r))
    assert (row["max_station"], row["min_station"]) == ("99999", "100000")


def test_extreme_readings_keep_repeats_and_rank(spark):
    r = make_readings(spark, [("1", "2001-07-01", "12:00:00", 30.0), ("1", "2001-07-01", "12:00:00", 30.0),
                              ("2", "2000-07-01", "12:00:00", 30.0), ("3", "2000-07-01", "12:00:00", None),
                              ("4", "2002-07-01", "12:00:00", 25.0)])
    rows = [tuple(x) for x in extremes.extreme_readings(r, k=3).collect()]
    assert rows == [(1, 2000, 30.0, "2"), (2, 2001, 30.0, "1"), (3, 2001, 30.0, "1")]


def test_screens(spark):
    t = make_readings(spark, [("1", "2000-06-01", "12:00:00", 27.0), ("2", "2000-06-01", "12:00:00", 25.0)])
    p = make_readings(spark, [("1", "2000-06-01", "01:00:00", 60.0), ("1", "2000-06-01", "02:00:00", 60.0),
                              ("2", "2000-06-01", "01:00:00", 150.0)])
    assert [tuple(x) for x in screens.station_heat_rain_screen(t, p).collect()] == [("1", 27.0, 120.0)]
    closed = screens.station_heat_rain_screen(t, p, temp_inclusive=True).orderBy("station")
    assert [tuple(x) for x in closed.collect()] == [("1", 27.0, 120.0), ("2", 25.0, 150.0)]
    assert screens.station_peak_screen(t, p).count() == 0


def test_daily_totals_are_exact_tenths(spark):
    p = make_readings(spark, [("1", "2000-06-01", f"{h:02d}:00:00", 0.1) for h in range(3)])
    assert one(precipitation.daily_total(p))["total"] == 0.3


def test_regional_rain_variants(spark):
    p = make_readings(spark, [("1", "2000-01-01", "01:00:00", 1.0), ("1", "2000-01-01", "02:00:00", 2.0),
                              ("1", "2000-01-02", "01:00:00", 3.0), ("2", "2000-01-01", "01:00:00", 10.0),
                              ("3", "2000-01-01", "01:00:00", 99.0)])
    region = make_stations(spark, [("1", 58.0, 15.0), ("1", 58.0, 15.0), ("2", 58.1, 15.1)])
    assert one(precipitation.regional_monthly_precipitation(p, region))["mean_total"] == pytest.approx(8.0)
    assert one(precipitation.regional_pooled_precipitation(p, region))["mean"] == pytest.approx(4.0)
    assert one(precipitation.regional_mean_of_daily_means(p, region))["mean"] == pytest.approx(11 / 3)


def test_anomaly_and_period_means(spark):
    t = make_readings(spark, [("1", "1979-01-10", "12:00:00", 0.0), ("1", "1980-01-10", "12:00:00", 2.0),
                              ("1", "1981-01-10", "12:00:00", 5.0), ("1", "1981-02-10", "12:00:00", 7.0)])
    region = make_stations(spark, [("1", 58.0, 15.0)])
    an = anomaly.monthly_temperature_anomaly(t, region, 1979, 1981, 1979, 1980)
    got = {(r["year"], r["month"]): r["difference"] for r in an.collect()}
    assert got == {(1979, 1): -1.0, (1980, 1): 1.0, (1981, 1): 4.0}
    row = one(anomaly.anomaly_period_means(an, split_year=1980))
    assert row["mean_all"] == pytest.approx(4 / 3) and row["mean_before"] == pytest.approx(-1.0)


def test_baseline_years_average_to_zero(spark, data_root):
    from stormcell.sources.tables import read_table
    t = read_table(spark, f"{data_root}/sf0.01", "temperature_obs")
    region = read_table(spark, f"{data_root}/sf0.01", "regional_stations")
    an = anomaly.monthly_temperature_anomaly(t, region)
    sums = an.where(F.col("year").between(1950, 1980)).groupBy("month").agg(F.avg("difference").alias("a"))
    assert all(abs(r["a"]) < 1e-9 for r in sums.collect())


@pytest.mark.parametrize("swap,expected", [(False, 41.242585), (True, 78.585485)])
def test_distance(spark, swap, expected):
    st = make_stations(spark, [("1", 58.4004, 15.5327)])
    row = one(forecast.station_distances(st, 58.4274, 14.826, swap_axes=swap))
    assert row["distance_km"] == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize("mode,k2,k3", [("circular", 14.453397, 12.913392), ("forward", 13.384567, 10.0)])
def test_forecast_hour_modes(spark, mode, k2, k3):
    st = make_stations(spark, [("1", 58.4274, 14.826)])
    t = make_readings(spark, [("1", "2013-07-03", "03:00:00", 10.0), ("1", "2013-07-01", "05:00:00", 20.0),
                              ("1", "2013-07-04", "04:00:00", 99.0)])
    kw = dict(day="2013-07-04", times=("04:00:00",), hour_mode=mode)
    assert one(forecast.forecast_sum_kernel(t, st, **kw))["prediction"] == pytest.approx(k2, abs=1e-6)
    assert one(forecast.forecast_product_kernel(t, st, **kw))["prediction"] == pytest.approx(k3, abs=1e-6)


def test_forecast_underflow_and_empty_history(spark):
    st = make_stations(spark, [("1", 58.4274, 14.826)])
    day = dt.date(2013, 7, 4) - dt.timedelta(days=100)
    t = make_readings(spark, [("1", day.isoformat(), "04:00:00", 10.0)])
    kw = dict(day="2013-07-04", times=("04:00:00",))
    assert one(forecast.forecast_sum_kernel(t, st, **kw))["prediction"] == pytest.approx(10.0)
    assert one(forecast.forecast_product_kernel(t, st, **kw))["prediction"] is None
    empty = t.where(F.lit(False))
    assert one(forecast.forecast_sum_kernel(empty, st, **kw))["prediction"] is None


def test_forecast_matches_direct_weighting(spark, data_root):
    """The one-pass plan equals summing w * value over kernel_weights directly."""
    from stormcell.sources.tables import read_table
    folder = f"{data_root}/sf0.01"
    t, st = read_table(spark, folder, "temperature_obs"), read_table(spark, folder, "weather_stations")
    fast = {r["time"]: r["prediction"] for r in forecast.forecast_sum_kernel(t, st).collect()}
    for time in ("04:00:00", "00:00:00"):
        w = forecast.kernel_weights(t, st, time=time)
        w = w.withColumn("w", F.col("k_distance") + F.col("k_day") + F.col("k_hour"))
        row = w.agg((F.sum(F.col("w") * F.col("value")) / F.sum("w")).alias("p")).first()
        assert fast[time] == pytest.approx(row["p"], rel=1e-9)
    lo_hi = t.where(F.col("date") < F.lit(dt.date(2013, 7, 4))).agg(F.min("value"), F.max("value")).first()
    assert all(lo_hi[0] <= p <= lo_hi[1] for p in fast.values())


def test_frost_season(spark):
    # Made-up daily readings for one station-year; station 2 has no frost at all.
    r = make_readings(spark, [
        ("1", "2000-03-01", "06:00:00", -2.0), ("1", "2000-05-20", "06:00:00", -0.1),
        ("1", "2000-05-20", "12:00:00", 8.0), ("1", "2000-06-30", "06:00:00", 0.0),
        ("1", "2000-07-02", "06:00:00", 10.0), ("1", "2000-10-03", "06:00:00", -1.5),
        ("1", "2000-11-01", "06:00:00", -5.0), ("1", "2000-12-01", "06:00:00", None),
        ("2", "2000-06-01", "06:00:00", 12.0)])
    got = {row["station"]: tuple(row)[2:] for row in means.station_frost_season(r).collect()}
    assert got["1"] == (dt.date(2000, 5, 20), dt.date(2000, 10, 3), 135)
    assert got["2"] == (None, None, None)
