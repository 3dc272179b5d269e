"""The backtest's decomposed forecasts equal direct kernel forecasts."""

import re

import pytest
from pyspark.sql import functions as F

from conftest import make_readings, make_stations
from stormcell.operators import backtest, forecast
from stormcell.sources.tables import read_table


def test_backtest_matches_direct_forecasts(spark, data_root):
    folder = f"{data_root}/sf0.01"
    t, st = read_table(spark, folder, "temperature_obs"), read_table(spark, folder, "weather_stations")
    preds = backtest.backtest_predictions(t, st, "2014-07-01", "2014-07-03").orderBy("station", "date", "time")
    rows = preds.collect()
    assert rows
    coords = {r["station"]: (r["latitude"], r["longitude"]) for r in st.collect()}
    for r in rows[:: max(1, len(rows) // 4)]:
        lat, lon = coords[r["station"]]
        direct = forecast.forecast_sum_kernel(t, st, latitude=lat, longitude=lon, day=r["date"],
                                              times=(r["time"],)).first()["prediction"]
        assert r["prediction"] == pytest.approx(direct, rel=1e-9)


def test_backtest_on_small_made_up_history(spark):
    # Made-up readings at two stations 40 km apart, one held-out day.
    st = make_stations(spark, [("1", 58.0, 15.0), ("2", 58.36, 15.0), ("3", None, None)])
    t = make_readings(spark, [
        ("1", "2014-06-28", "12:00:00", 20.0), ("1", "2014-06-30", "06:00:00", 14.0),
        ("2", "2014-06-29", "18:00:00", 17.0), ("2", "2014-06-30", "12:00:00", None),
        ("3", "2014-06-30", "12:00:00", 99.0),
        ("1", "2014-07-01", "12:00:00", 18.0), ("2", "2014-07-01", "06:00:00", 15.0),
        ("1", "2014-07-02", "12:00:00", 30.0)])
    preds = backtest.backtest_predictions(t, st, "2014-07-01", "2014-07-01").collect()
    assert len(preds) == 2
    for r in preds:
        lat, lon = {"1": (58.0, 15.0), "2": (58.36, 15.0)}[r["station"]]
        direct = forecast.forecast_sum_kernel(t, st, latitude=lat, longitude=lon, day="2014-07-01",
                                              times=(r["time"],)).first()["prediction"]
        assert r["prediction"] == pytest.approx(direct, rel=1e-12)


def test_width_search_ranks_every_combination(spark, data_root):
    folder = f"{data_root}/sf0.01"
    t, st = read_table(spark, folder, "temperature_obs"), read_table(spark, folder, "weather_stations")
    ranked = backtest.kernel_width_search(t, st, "2014-06-01", "2014-06-10").collect()
    assert [r["rank"] for r in ranked] == list(range(1, 28))
    assert ranked[0]["rmse"] == min(r["rmse"] for r in ranked)
    one = backtest.forecast_backtest(t, st, "2014-06-01", "2014-06-10",
                                     distance_widths=(100.0,), day_widths=(3.0,), hour_widths=(2.0,))
    total = one.agg(F.sum("n_forecasts")).first()[0]
    default = [r for r in ranked if (r["w_distance"], r["w_day"], r["w_hour"]) == (100.0, 3.0, 2.0)][0]
    assert default["n_forecasts"] == total


def test_all_readings_with_earlier_history_are_scored(spark):
    # Made-up readings with a gap of years and a later year's end; the first day has no history.
    st = make_stations(spark, [("1", 58.0, 15.0), ("2", 58.36, 15.0)])
    t = make_readings(spark, [("1", "2013-12-31", "12:00:00", 1.0), ("1", "2014-01-01", "12:00:00", 2.0),
                              ("2", "2016-12-31", "06:00:00", 3.0), ("2", "2016-12-31", "06:00:00", 3.0)])
    scored = {r["station"]: r["n_forecasts"] for r in backtest.forecast_backtest(t, st).collect()}
    assert scored == {"1": 1, "2": 2}
    last = backtest.backtest_predictions(t, st).where("station = '2'").first()
    direct = forecast.forecast_sum_kernel(t, st, latitude=58.36, longitude=15.0, day="2016-12-31", times=("06:00:00",))
    assert last["prediction"] == pytest.approx(direct.first()["prediction"], rel=1e-12)


def test_targets_in_several_blocks_get_the_same_sums(spark, monkeypatch):
    # Made-up readings at seven stations.
    st = make_stations(spark, [(str(i), 57.0 + i / 5, 15.0) for i in range(7)])
    t = make_readings(spark, [(str(i), f"2014-0{1 + i % 3}-0{1 + i}", f"{i:02}:00:00", float(i)) for i in range(7)])
    order = ["station", "date", "time"]
    whole = backtest.backtest_predictions(t, st).orderBy(order).collect()
    monkeypatch.setattr(backtest, "TARGETS_PER_BLOCK", 2)
    monkeypatch.setattr(backtest, "WEIGHTS_AT_ONCE", 5)
    parts = backtest.backtest_predictions(t, st).orderBy(order).collect()
    assert len(parts) == 7
    for a, b in zip(whole, parts):
        assert a["prediction"] == (b["prediction"] and pytest.approx(b["prediction"], rel=1e-12))


def test_no_row_is_made_for_a_pair_of_stations(spark, data_root):
    folder = f"{data_root}/sf0.001"
    t, st = read_table(spark, folder, "temperature_obs"), read_table(spark, folder, "weather_stations")
    text = backtest.forecast_backtest(t, st)._jdf.queryExecution().executedPlan().toString()
    assert "FlatMapCoGroupsInArrow" in text
    assert "ASIN" not in text and "NestedLoop" not in text and "Cartesian" not in text


def test_width_search_scores_each_reading_without_a_row_per_choice(spark):
    # Made-up readings; the first day has no history, and a year later no day kernel reaches back.
    st = make_stations(spark, [("1", 58.0, 15.0), ("2", 58.36, 15.0)])
    t = make_readings(spark, [(s, day, f"{h:02}:00:00", h * v) for s, v in (("1", 1.0), ("2", -0.5)) for h in (0, 7, 19)
                              for day in ("2014-01-01", "2014-01-02", "2014-01-09", "2015-06-01")])
    widths = (50.0, 100.0), (1.0, 3.0, 7.0), (1.0, 2.0)
    search = backtest.kernel_width_search(t, st, None, None, *widths)
    by_choice = backtest._errors(backtest.backtest_predictions(t, st, None, None, *widths), "w_distance", "w_day", "w_hour")
    expected = {tuple(r)[:3]: tuple(r)[3:] for r in by_choice.collect()}
    got = {tuple(r)[1:4]: tuple(r)[4:] for r in search.collect()}
    assert len(got) == 12 and got.keys() == expected.keys()
    for choice, scores in got.items():
        assert scores[0] == 18 and scores == pytest.approx(expected[choice], rel=1e-12)
    assert "w_distance" not in "".join(re.findall("Generate .*", search._jdf.queryExecution().executedPlan().toString()))


def test_code_for_many_width_choices_can_be_compiled(spark, capsys):
    # Made-up readings. The JVM never compiles methods of more than 8000 bytes.
    st = make_stations(spark, [("1", 58.0, 15.0)])
    t = make_readings(spark, [("1", f"2014-01-0{d}", "12:00:00", float(d)) for d in range(1, 5)])
    errors = backtest._errors(backtest.backtest_predictions(t, st, None, None, backtest.DISTANCE_WIDTHS, backtest.DAY_WIDTHS, backtest.HOUR_WIDTHS), "w_day")
    assert len(errors.collect()) == 3
    capsys.readouterr()
    errors.explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000
