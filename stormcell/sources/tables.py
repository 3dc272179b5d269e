"""Explicit schemas for every input table and readers that apply them.

Readers never infer a schema: each table is read with its declared StructType,
so a file whose columns drift fails early instead of silently changing types.
Parquet readers push filters and column pruning down to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# One delivered reading: temperature in degrees Celsius or precipitation in mm.
READINGS_SCHEMA = T.StructType([
    T.StructField("station", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("time", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("quality", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

# Station register (national or regional list).
STATIONS_SCHEMA = T.StructType([
    T.StructField("station", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("measurement_height", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("readings_from", T.TimestampNTZType()),
    T.StructField("readings_to", T.TimestampNTZType()),
    T.StructField("elevation", T.DoubleType()),
])

OBS_LINES_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

EMPLOYEE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("salary", T.IntegerType()),
    T.StructField("manager", T.LongType()),
    T.StructField("birthyear", T.IntegerType()),
    T.StructField("startyear", T.IntegerType()),
])

DEPT_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("store", T.LongType()),
    T.StructField("floor", T.IntegerType()),
    T.StructField("manager", T.LongType()),
])

PARTS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("color", T.StringType()),
    T.StructField("weight", T.IntegerType()),
    T.StructField("qoh", T.IntegerType()),
])

STOCK_ITEM_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("dept", T.LongType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("qoh", T.IntegerType()),
    T.StructField("supplier", T.LongType()),
])

PROVIDER_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("city", T.LongType()),
])

CITY_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("state", T.StringType()),
])

SUPPLY_SCHEMA = T.StructType([
    T.StructField("supplier", T.LongType()),
    T.StructField("part", T.LongType()),
    T.StructField("shipdate", T.DateType()),
    T.StructField("quan", T.LongType()),
])

SCHEMAS = {
    "temperature_obs": READINGS_SCHEMA,
    "precipitation_obs": READINGS_SCHEMA,
    "hourly_temperature": READINGS_SCHEMA,
    "hourly_precipitation": READINGS_SCHEMA,
    "obs_lines": OBS_LINES_SCHEMA,
    "weather_stations": STATIONS_SCHEMA,
    "regional_stations": STATIONS_SCHEMA,
    "employee": EMPLOYEE_SCHEMA,
    "dept": DEPT_SCHEMA,
    "parts": PARTS_SCHEMA,
    "stock_item": STOCK_ITEM_SCHEMA,
    "provider": PROVIDER_SCHEMA,
    "city": CITY_SCHEMA,
    "supply": SUPPLY_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` (a Parquet file or folder) inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the known tables from ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_readings(spark: SparkSession, folder: str, feed: str = "temperature") -> DataFrame:
    """Read the temperature or precipitation readings table."""
    return read_table(spark, folder, f"{feed}_obs")


def read_stations(spark: SparkSession, folder: str, which: str = "weather") -> DataFrame:
    """Read the national register (``weather``) or a region's list (``regional``)."""
    return read_table(spark, folder, f"{which}_stations")
