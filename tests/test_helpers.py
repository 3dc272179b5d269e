"""Generic helpers: SQL over named frames, reports, counts, joins written two ways."""

import tempfile

from pyspark.sql import functions as F

from conftest import make_readings
from stormcell.operators import reports, retail
from stormcell.sources.files import read_report, write_results
from stormcell.sources.sql import run_sql
from stormcell.sources.tables import read_table


def test_run_sql_names_tables(spark):
    r = make_readings(spark, [("1", "2000-01-01", "00:00:00", 1.0), ("2", "2000-01-01", "00:00:00", 3.0)])
    out = run_sql(spark, "WITH m AS (SELECT max(value) AS v FROM r) SELECT v FROM m", r=r)
    assert out.first()["v"] == 3.0


def test_reading_counts_and_distinct_rows(spark):
    r = make_readings(spark, [("1", "2000-01-01", "00:00:00", 1.0), ("1", "2000-01-01", "00:00:00", 1.0),
                              ("1", "2001-02-01", "00:00:00", None)])
    by_month = {x["month"]: x["n"] for x in reports.reading_counts(r).collect()}
    assert by_month == {1: 2, 2: 1}
    assert reports.reading_counts(r, ()).first()["n"] == 3
    assert reports.distinct_rows(r, ["station", "date"]).count() == 2
    top = reports.ordered_report(r, [F.col("date").desc()], limit=1).first()
    assert top["date"].year == 2001


def test_write_results_round_trip(spark):
    df = spark.createDataFrame([(1, "x", None), (2, None, 2.5)], "k int, s string, v double")
    path = tempfile.mkdtemp(prefix="results-") + "/out"
    write_results(df, path)
    back = read_report(spark, path, df.schema).orderBy("k")
    assert [tuple(x) for x in back.collect()] == [(1, "x", None), (2, None, 2.5)]


def test_heavier_than_join_equals_subquery(spark, data_root):
    parts = read_table(spark, f"{data_root}/odd", "parts")
    a, b = retail.parts_heavier_than(parts), retail.parts_heavier_than_join(parts)
    assert a.count() == b.count() and a.exceptAll(b).count() == 0
    assert retail.parts_heavier_than_join(parts, part_id=-1).count() == 0


def test_scale_conf_sizes_partitions():
    from stormcell.session import scale_conf

    conf = scale_conf(100 * 1024 ** 4, executor_cores=4000)
    assert int(conf["spark.sql.shuffle.partitions"]) == 100 * 1024 ** 4 // (256 * 1024 ** 2)
    assert int(scale_conf(1024, executor_cores=8)["spark.sql.shuffle.partitions"]) == 16


def test_distance_on_readings_drops_unknown_and_unlocated_stations(spark):
    from conftest import make_stations
    from stormcell.operators.forecast import with_station_distance

    st = make_stations(spark, [("1", 58.4274, 14.826), ("2", None, None)])
    r = make_readings(spark, [("1", "2000-01-01", "00:00:00", 1.0), ("2", "2000-01-01", "00:00:00", 2.0),
                              ("3", "2000-01-01", "00:00:00", 3.0)])
    rows = with_station_distance(r, st).collect()
    assert [(x["station"], x["distance_km"]) for x in rows] == [("1", 0.0)]


def test_region_restriction_never_doubles_readings(spark):
    from conftest import make_stations
    from stormcell.operators.readings import restrict_to_region

    region = make_stations(spark, [("1", 58.0, 15.0), ("1", 58.0, 15.0), ("9", 58.0, 15.0)])
    r = make_readings(spark, [("1", "2000-01-01", "00:00:00", 1.0), ("1", "2000-01-01", "00:00:00", 1.0),
                              ("2", "2000-01-01", "00:00:00", 2.0)])
    assert restrict_to_region(r, region).count() == 2


def test_command_line_runner_writes_a_job(spark, data_root):
    import os
    import subprocess
    import sys

    out = tempfile.mkdtemp(prefix="cli-") + "/yearly"
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=repo)
    subprocess.run([sys.executable, "-m", "stormcell", "yearly_extremes", f"{data_root}/sf0.001",
                    "--out", out, "--master", "local[2]"], check=True, env=env, timeout=600,
                   capture_output=True)
    written = spark.read.parquet(out)
    assert written.columns == ["year", "max_value", "min_value"] and written.count() > 0
