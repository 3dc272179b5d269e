"""Round trips through delimited files."""

import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from stormcell.operators.extremes import station_max
from stormcell.sources.files import read_report, read_reading_files, read_station_files, write_report


def test_bom_and_crlf_files_read_cleanly(spark):
    folder = tempfile.mkdtemp(prefix="files-")
    with open(f"{folder}/good.csv", "wb") as f:
        f.write("﻿70001;2001-07-15;06:00:00;9.9;G\r\n70001;2001-07-16;06:00:00;36.1;G\r\n".encode())
    df = read_reading_files(spark, f"{folder}/good.csv")
    row = station_max(df).first()
    assert (row["station"], row["max_value"]) == ("70001", 36.1)


def test_bad_value_fails_the_read(spark):
    folder = tempfile.mkdtemp(prefix="files-")
    with open(f"{folder}/bad.csv", "w") as f:
        f.write("70001;2001-07-15;06:00:00;x;G\n")
    with pytest.raises(Exception):
        read_reading_files(spark, f"{folder}/bad.csv").collect()


def test_station_file_keeps_non_ascii_names(spark):
    folder = tempfile.mkdtemp(prefix="files-")
    with open(f"{folder}/stations.csv", "w", encoding="utf-8") as f:
        f.write("70001;Exempelö;2.0;58.5;15.25;1990-01-01 00:00:00;2010-12-31 23:59:59;42.0\n")
    row = read_station_files(spark, f"{folder}/stations.csv").first()
    assert row["name"] == "Exempelö" and row["latitude"] == 58.5 and row["readings_to"].year == 2010


def test_report_round_trip_keeps_types_and_order(spark):
    df = spark.createDataFrame([(2000, 1.5, "a;b"), (2001, None, "Å"), (1999, -0.25, "")],
                               "year int, v double, s string")
    path = tempfile.mkdtemp(prefix="report-") + "/r"
    write_report(df, path, [F.col("year").desc()])
    back = read_report(spark, path, df.schema).orderBy(F.col("year").desc())
    assert [tuple(r) for r in back.collect()] == [(2001, None, "Å"), (2000, 1.5, "a;b"), (1999, -0.25, "")]


def test_report_files_read_in_name_order_are_sorted(spark):
    path = tempfile.mkdtemp(prefix="report-") + "/r"
    df = spark.range(0, 5_000, 1, 6).select((F.col("id") * 7919 % 5_000).alias("n"), F.lit("x").alias("s"))
    write_report(df, path, [F.col("n").desc()])
    lines = [line for part in sorted(Path(path).glob("part-*")) for line in part.read_text().splitlines()]
    assert lines == [f"{n};x" for n in range(4_999, -1, -1)]
