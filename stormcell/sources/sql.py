"""Running SQL text over named DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def run_sql(spark: SparkSession, text: str, **tables: DataFrame) -> DataFrame:
    """Register each keyword argument as a temporary view under its name and run
    ``text``. CTEs and views over earlier results work as in any Spark SQL."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text)
