"""Approximate and sampling jobs checked against exact computations."""

import math

from pyspark.sql import functions as F

from stormcell.operators import counts, readings
from stormcell.sources.tables import read_table


def temperature(spark, data_root, scale="sf0.01"):
    return read_table(spark, f"{data_root}/{scale}", "temperature_obs")


def test_approx_exceedance_stations_within_5_percent(spark, data_root):
    t = temperature(spark, data_root)
    approx = {(r["year"], r["month"]): r["n"] for r in counts.approx_monthly_exceedance_stations(t).collect()}
    exact = {(r["year"], r["month"]): r["n"] for r in counts.monthly_exceedance_stations(t).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_approx_yearly_station_count(spark, data_root):
    t = temperature(spark, data_root, "odd")
    got = {r["year"]: (r["n_stations"], r["n_rows"]) for r in counts.approx_yearly_station_count(t).collect()}
    exact = (t.where(F.col("value").isNotNull()).groupBy(F.year("date").alias("year"))
             .agg(F.countDistinct("station").alias("s"), F.count(F.lit(1)).alias("n")).collect())
    assert len(got) == len(exact)
    for r in exact:
        n_stations, n_rows = got[r["year"]]
        assert n_rows == r["n"]
        assert abs(n_stations - r["s"]) <= 0.05 * r["s"]


def test_quantiles_are_group_values_near_exact_rank(spark, data_root):
    t = temperature(spark, data_root)
    q = counts.approx_station_month_quantiles(t)
    groups = (t.where(F.col("value").isNotNull() & F.col("date").between("1960-01-01", "2014-12-31"))
              .groupBy(F.year("date").cast("int").alias("year"), F.month("date").cast("int").alias("month"),
                       "station")
              .agg(F.sort_array(F.collect_list("value")).alias("vals")))
    joined = q.join(groups, ["year", "month", "station"]).collect()
    assert len(joined) == q.count() == groups.count()
    for r in joined:
        vals = r["vals"]
        n = len(vals)
        assert r["n"] == n
        for p, qv in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(p * n)
            slack = max(1, math.floor(0.01 * n))
            ranks = [i + 1 for i, v in enumerate(vals) if v == qv]
            assert ranks, (r, p)
            assert any(abs(k - target) <= slack for k in ranks), (r, p)


def test_sample_is_repeatable_subset_of_plausible_size(spark, data_root):
    t = temperature(spark, data_root)
    a = readings.sample_readings(t, 0.1, seed=7)
    b = readings.sample_readings(t, 0.1, seed=7)
    n, total = a.count(), t.count()
    assert abs(n - 0.1 * total) <= 0.1 * 0.1 * total
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.exceptAll(t).count() == 0
    assert readings.sample_readings(t, 0.1, seed=8).exceptAll(a).count() > 0
