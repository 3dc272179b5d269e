"""Streaming jobs: batches in load order, restarts and replays end in the batch result."""

import tempfile

from pyspark.sql import functions as F

from stormcell.operators.counts import monthly_exceedance_count
from stormcell.operators.means import daily_summary
from stormcell.operators.quality import current_rows
from stormcell.sources.current import current_table, latest_batch_table
from stormcell.sources.tables import read_table
from stormcell.streaming import jobs
from stormcell.streaming.deliveries import read_deliveries


def _deliver(t, landing, lo, hi):
    """Write the rows loaded in [lo, hi) as one delivery file set."""
    (t.where((F.col("loaded_at") >= F.lit(lo)) & (F.col("loaded_at") < F.lit(hi)))
     .coalesce(1).write.mode("append").parquet(landing))


def _same(a, b):
    return a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_streams_survive_restarts(spark, data_root):
    t = read_table(spark, f"{data_root}/odd", "temperature_obs")
    base = tempfile.mkdtemp(prefix="stream-")
    landing = f"{base}/landing"
    cuts = ["1900-01-01", "2009-06-01", "2012-01-01", "2100-01-01"]
    for lo, hi in zip(cuts, cuts[1:]):
        _deliver(t, landing, lo, hi)
        # Each run is a fresh start from the checkpoint, as after a stop.
        jobs.stream_current_readings(read_deliveries(spark, landing, max_files_per_trigger=1),
                                     f"{base}/current", f"{base}/cp_current")
        jobs.stream_monthly_exceedance(read_deliveries(spark, landing), f"{base}/exceed", f"{base}/cp_exceed")
        jobs.stream_daily_summary(read_deliveries(spark, landing), f"{base}/daily", f"{base}/cp_daily")
    current = current_table(spark, f"{base}/current")
    assert _same(current, current_rows(t))
    exceed = latest_batch_table(spark, f"{base}/exceed", ["year", "month"])
    assert _same(exceed, monthly_exceedance_count(t))
    daily = latest_batch_table(spark, f"{base}/daily", ["station", "date"])
    expected = daily_summary(t, None, None)
    assert daily.count() == expected.count()
    joined = daily.alias("a").join(expected.alias("b"), ["station", "date"])
    assert joined.where(F.abs(F.col("a.mean") - F.col("b.mean")) > 1e-9).count() == 0
    assert joined.where(F.col("a.max_value") != F.col("b.max_value")).count() == 0


def test_rerun_without_new_deliveries_changes_nothing(spark, data_root):
    t = read_table(spark, f"{data_root}/sf0.001", "temperature_obs")
    base = tempfile.mkdtemp(prefix="stream-")
    _deliver(t, f"{base}/landing", "1900-01-01", "2100-01-01")
    for _ in range(2):
        jobs.stream_monthly_exceedance(read_deliveries(spark, f"{base}/landing"), f"{base}/t", f"{base}/cp")
    assert _same(latest_batch_table(spark, f"{base}/t", ["year", "month"]), monthly_exceedance_count(t))
