"""Raw line parsing, the current-readings table and its incremental upsert."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from conftest import make_readings
from stormcell.operators.quality import current_rows
from stormcell.plans import ingest
from stormcell.sources import lines
from stormcell.sources.current import upsert_current
from stormcell.sources.tables import OBS_LINES_SCHEMA, read_table

# Made-up upload lines covering each reject rule and the cleaning steps.
RAW = [
    ("temperature-readings-a.csv", 1, "﻿70001;2001-07-15;06:00:00;14.2;G\r"),
    ("temperature-readings-a.csv", 2, "  70002;2001-07-15;06:00:00;-3.0;  "),
    ("temperature-readings-a.csv", 3, ""),
    ("temperature-readings-a.csv", 4, "   \r"),
    ("temperature-readings-a.csv", 5, "70001;2001-07-15;06:00:00;14.2"),
    ("temperature-readings-a.csv", 6, "70001;2001-07-15;06:00:00;14.2;G;extra"),
    ("temperature-readings-a.csv", 7, "7001;2001-07-15;06:00:00;14.2;G"),
    ("temperature-readings-a.csv", 8, "70001;2013-02-30;06:00:00;14.2;G"),
    ("temperature-readings-a.csv", 9, "70001;2001-07-15;24:00:00;14.2;G"),
    ("temperature-readings-a.csv", 10, "70001;2001-07-15;06:00:00;12,5;G"),
    ("temperature-readings-a.csv", 11, "70001;2001-07-15;06:00:00;x;G"),
    ("temperature-readings-a.csv", 12, "70001;2001-07-15;06:00:00;;G"),
    ("precipitation-readings-b.csv", 1, "123456;2012-02-29;23:59:59;0.0;"),
    ("precipitation-readings-b.csv", 1, "123456;2012-02-29;23:59:59;0.0;"),
]
EXPECTED_REASONS = {3: "blank", 4: "blank", 5: "field_count", 6: "field_count", 7: "bad_station",
                    8: "bad_date", 9: "bad_time", 10: "bad_value", 11: "bad_value", 12: "bad_value"}


def test_lines_split_into_readings_and_rejects(spark):
    df = spark.createDataFrame(RAW, OBS_LINES_SCHEMA)
    parsed = lines.parse_reading_lines(df).collect()
    rejects = {r["line_no"]: r["reason"] for r in lines.reading_line_rejects(df).collect()}
    assert rejects == EXPECTED_REASONS
    assert len(parsed) + len(rejects) == len(RAW)
    by_key = {(r["source"][0], r["line_no"]): r for r in parsed}
    first = by_key[("t", 1)]
    assert (first["station"], first["date"], first["time"], first["value"], first["quality"], first["feed"]) == (
        "70001", dt.date(2001, 7, 15), "06:00:00", 14.2, "G", "temperature")
    assert by_key[("t", 2)]["value"] == -3.0
    precip = [r for r in parsed if r["feed"] == "precipitation"]
    assert len(precip) == 2 and all(r["quality"] is None for r in precip)


def test_rejects_keep_original_text(spark):
    df = spark.createDataFrame(RAW, OBS_LINES_SCHEMA)
    got = {r["line_no"]: r["line"] for r in lines.reading_line_rejects(df).collect()}
    assert got[4] == "   \r"


def ts(day, hour=0):
    return dt.datetime(2020, 1, day, hour, tzinfo=dt.timezone.utc)


def test_current_rows_latest_load_then_value(spark):
    r = make_readings(spark, [
        ("1", "2019-12-01", "06:00:00", 1.0, "G", ts(1)),
        ("1", "2019-12-01", "06:00:00", 2.0, "G", ts(2)),
        ("1", "2019-12-01", "06:00:00", 2.0, "G", ts(2)),
        ("2", "2019-12-01", "06:00:00", None, "G", ts(3)),
        ("2", "2019-12-01", "06:00:00", 5.0, "Y", ts(3)),
        ("3", "2019-12-01", None, 9.0, "G", ts(3)),
    ])
    got = {r["station"]: (r["value"], r["quality"]) for r in current_rows(r).collect()}
    assert got == {"1": (2.0, "G"), "2": (5.0, "Y")}
    early = {r["station"]: r["value"] for r in current_rows(r, cutoff=ts(1, 12)).collect()}
    assert early == {"1": 1.0}


def test_upsert_in_steps_equals_one_pass(spark, data_root):
    t = read_table(spark, f"{data_root}/odd", "temperature_obs")
    path = tempfile.mkdtemp(prefix="current-") + "/table"
    cut = dt.datetime(2009, 6, 1, tzinfo=dt.timezone.utc)
    upsert_current(spark, t, path, cutoff=cut)
    partial = upsert_current(spark, t, path, cutoff=cut)
    assert partial.exceptAll(current_rows(t, cut)).count() == 0
    final = upsert_current(spark, t, path)
    again = upsert_current(spark, t, path)
    expected = current_rows(t)
    assert final.count() == expected.count()
    assert final.exceptAll(expected).count() == 0 and again.exceptAll(expected).count() == 0
    assert expected.groupBy("station", "date", "time").count().where(F.col("count") > 1).count() == 0


def test_every_raw_line_lands_once(spark, data_root):
    raw = read_table(spark, f"{data_root}/odd", "obs_lines")
    parsed = lines.parse_reading_lines(raw).select("source", "line_no")
    rejected = lines.reading_line_rejects(raw).select("source", "line_no")
    both = parsed.unionByName(rejected)
    assert both.count() == raw.count()
    assert both.exceptAll(raw.select("source", "line_no")).count() == 0
    assert parsed.join(rejected, ["source", "line_no"]).count() == 0


def test_parse_job_writes_readings_and_quarantine_in_one_pass(spark, data_root):
    from stormcell.plans import ingest

    folder = f"{data_root}/odd"
    raw = read_table(spark, folder, "obs_lines")
    readings = ingest.parse_reading_lines(spark, folder)
    quarantine = ingest.quarantined_lines(spark, folder)
    expected = lines.reading_line_rejects(raw)
    assert quarantine.exceptAll(expected).count() == 0 and expected.exceptAll(quarantine).count() == 0
    assert readings.count() + quarantine.count() == raw.count()
    assert readings.exceptAll(lines.parse_reading_lines(raw)).count() == 0


def test_register_issues_once_per_rule(spark):
    from stormcell.operators.quality import station_register_issues
    from stormcell.sources.tables import STATIONS_SCHEMA

    # Made-up register rows: one clean, one per rule, one breaking two rules, one listed twice.
    start, end = dt.datetime(1990, 1, 1), dt.datetime(1980, 1, 1)
    rows = [("1", "Clean", 2.0, 58.0, 15.0, start, None, 10.0),
            ("2", "NoCoords", 2.0, None, 15.0, start, None, 10.0),
            ("3", "Far", 2.0, 40.0, 15.0, start, None, 10.0),
            ("4", "Backwards", 2.0, 58.0, 15.0, start, end, 10.0),
            ("5", "\tTabbed", 2.0, 58.0, 30.0, start, None, 10.0),
            ("6", "Twice ", 2.0, 58.0, 15.0, start, None, 10.0),
            ("6", "Twice ", 2.0, 58.0, 15.0, start, None, 10.0)]
    got = sorted(tuple(r) for r in station_register_issues(spark.createDataFrame(rows, STATIONS_SCHEMA)).collect())
    assert got == [("2", "missing_coordinates"), ("3", "outside_box"), ("4", "inverted_period"),
                   ("5", "outside_box"), ("5", "untrimmed_name"), ("6", "untrimmed_name")]


def test_lateness_does_not_depend_on_session_time_zone(spark, data_root):
    from stormcell.operators.quality import late_arrival_counts, reading_quality_summary

    folder = f"{data_root}/odd"
    t, st = read_table(spark, folder, "temperature_obs"), read_table(spark, folder, "weather_stations")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            late = sorted(tuple(r) for r in late_arrival_counts(t).collect())
            summary = sorted(tuple(r) for r in reading_quality_summary(t, st)
                             .select("station", "n_late", "n_outside_period").collect())
            results.append((late, summary))
        assert results[0] == results[1] == results[2]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_late_deliveries_with_old_load_times_are_applied(spark, tmp_path):
    path = str(tmp_path / "table")
    first = [("1", "2019-12-01", "06:00:00", 1.0, "G", ts(2))]
    later = [("2", "2019-12-01", "06:00:00", 2.0, "G", ts(1)), ("3", "2019-12-01", "06:00:00", 3.0, "G", ts(2))]
    upsert_current(spark, make_readings(spark, first), path)
    assert upsert_current(spark, make_readings(spark, later), path).count() == 3
    # A batch that was stopped while it was written has no _SUCCESS and does not count.
    (tmp_path / "table" / "batch=9").mkdir()
    (tmp_path / "table" / "batch=9" / "part-0.parquet").write_bytes(b"half")
    assert upsert_current(spark, make_readings(spark, first), path).count() == 3


def test_sample_does_not_depend_on_splits(spark, data_root):
    from stormcell.operators.readings import sample_readings

    taken, before = [], spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ("64k", "128m"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            t = read_table(spark, f"{data_root}/sf0.001", "temperature_obs")
            taken.append((sample_readings(t).count(), sample_readings(t).distinct().count(), t.count()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert taken[0] == taken[1] and abs(taken[0][0] / taken[0][2] - 0.1) < 0.01


def test_lines_without_a_good_one_give_an_empty_table(spark, data_root, tmp_path):
    good = read_table(spark, f"{data_root}/odd", "obs_lines")
    # Made-up damage: no line keeps its separators.
    good.withColumn("line", F.lit("unreadable")).write.parquet(str(tmp_path / "obs_lines.parquet"))
    assert ingest.parse_reading_lines(spark, str(tmp_path)).count() == 0
