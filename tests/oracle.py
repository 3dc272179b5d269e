"""Compare Spark jobs with the SQL statements stored beside them, using DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

from stormcell.plans import anomalies, climate, forecasts, ingest, rainfall, retail, streams
from stormcell.plans.sql import load_all_sql

JOB_MODULES = (anomalies, climate, forecasts, ingest, rainfall, retail, streams)
TABLES = ("temperature_obs", "precipitation_obs", "hourly_temperature", "hourly_precipitation", "obs_lines", "weather_stations", "regional_stations",
          "employee", "dept", "parts", "stock_item", "provider", "city", "supply")


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd; must be given by TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


def job(name: str):
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return value + 0.0
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        # DuckDB returns zone-aware instants; Spark returns naive UTC times here.
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), (round(v, 5) if isinstance(v, float) else v) if v is not None else 0)
                 for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def compare(spark_rows, sql_rows) -> str | None:
    """None when both row multisets agree (floats within tolerance), else a message."""
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in sql_rows), key=_key)
    if len(left) != len(right):
        return f"row count {len(left)} != {len(right)}"
    for a, b in zip(left, right):
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            return f"first difference: spark {a} vs sql {b}"
    return None


def check(spark, name: str, folder: str, sql: str | None = None) -> str | None:
    sql = sql or load_all_sql()[name]
    df = job(name)(spark, folder)
    spark_rows = [tuple(r) for r in df.collect()]
    con = duck(folder)
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    sql_rows = res.fetchall()
    if cols != df.columns:
        return f"columns {df.columns} != {cols}"
    return compare(spark_rows, sql_rows)
