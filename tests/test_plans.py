"""Physical plan checks: no Python in the hot path, broadcasts where intended,
pushed-down filters, and one scan of the readings for the flagship jobs."""

from stormcell.operators import anomaly, forecast, precipitation
from stormcell.sources.tables import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def tables(spark, data_root):
    folder = f"{data_root}/sf0.01"
    return {n: read_table(spark, folder, n) for n in
            ("temperature_obs", "precipitation_obs", "weather_stations", "regional_stations")}


def scans_of(text: str, table: str) -> int:
    return text.count(f"{table}.parquet")


def test_anomaly_scans_once_with_broadcast_and_pushdown(spark, data_root):
    t = tables(spark, data_root)
    for df in (anomaly.monthly_temperature_anomaly(t["temperature_obs"], t["regional_stations"]),
               anomaly.station_abs_anomaly(t["temperature_obs"], t["regional_stations"]),
               anomaly.station_abs_anomaly_reading_baseline(t["temperature_obs"], t["regional_stations"])):
        text = plan(df)
        assert scans_of(text, "temperature_obs") == 1
        assert "BroadcastHashJoin" in text and "LeftSemi" in text
        assert "Python" not in text
        assert "GreaterThanOrEqual(date,1950-01-01)" in text.split("PushedFilters")[1]


def test_forecast_single_scan_no_python(spark, data_root):
    t = tables(spark, data_root)
    df = forecast.forecast_sum_kernel(t["temperature_obs"], t["weather_stations"])
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    assert optimized.count("Relation [station") == 2  # readings and station register, once each
    text = plan(df)
    assert "Python" not in text
    assert "Broadcast" in text


def test_region_restriction_is_a_broadcast_semi_join(spark, data_root):
    t = tables(spark, data_root)
    df = precipitation.regional_monthly_precipitation(t["precipitation_obs"], t["regional_stations"])
    text = plan(df)
    assert "BroadcastHashJoin" in text and "LeftSemi" in text
