"""Headerless ';'-separated reading and station files, and report writers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stormcell.sources.tables import STATIONS_SCHEMA

# Column layout of a reading file: station;date;time;value;quality
READING_FILE_SCHEMA = T.StructType([
    T.StructField("station", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("time", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("quality", T.StringType()),
])


def read_reading_files(spark: SparkSession, path: str) -> DataFrame:
    """Typed readings from headerless ';' files; a malformed field fails the read."""
    return spark.read.csv(path, schema=READING_FILE_SCHEMA, sep=";", header=False,
                          mode="FAILFAST", dateFormat="yyyy-MM-dd", encoding="UTF-8")


def read_station_files(spark: SparkSession, path: str) -> DataFrame:
    """Typed stations from headerless ';' files (national register or a region list)."""
    return (spark.read.option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
            .csv(path, schema=STATIONS_SCHEMA, sep=";", header=False, mode="FAILFAST", encoding="UTF-8"))


# Reports mark a missing value as \N so that it stays apart from an empty string.
NULL_MARKER = "\\N"
# Spark trims written text unless told not to; names may carry spaces.
KEEP_SPACES = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_report(df: DataFrame, path: str, order_by: list, fmt: str = "csv") -> None:
    """Write a result as part files, globally ordered by ``order_by``.

    ``orderBy`` range-partitions the rows, so the part files read in name order
    give the whole report in order. Fields are plain ';'-separated text (or
    Parquet) that can be read back with the result's schema.
    """
    ordered = df.orderBy(*order_by)
    writer = ordered.write.mode("overwrite")
    if fmt == "csv":
        writer.options(**KEEP_SPACES).option("nullValue", NULL_MARKER).csv(path, sep=";", header=False)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError("format must be 'csv' or 'parquet'")


def read_report(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "csv") -> DataFrame:
    """Read back a report written by ``write_report``."""
    if fmt == "csv":
        return (spark.read.option("nullValue", NULL_MARKER)
                .csv(path, schema=schema, sep=";", header=False, mode="FAILFAST"))
    return spark.read.schema(schema).parquet(path)


def write_results(df: DataFrame, path: str, fmt: str = "csv") -> None:
    """Save a result as part files (';'-separated text or Parquet) that read back
    with the result's schema; the folder is replaced."""
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer.options(**KEEP_SPACES).option("nullValue", NULL_MARKER).csv(path, sep=";", header=False)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError("format must be 'csv' or 'parquet'")
