"""Intermediate tables in the folder that all executors share.

A stage that several later steps read is written once as Parquet below
``spark.checkpoint.dir``. That also cuts its lineage: a lost executor costs the
tasks it was running, not the steps before the table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from stormcell.session import work_dir

_made: list[str] = []


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for files of this run below the shared folder, used by nobody else."""
    path = f"{work_dir(spark)}/stormcell-llm/{name}-{uuid.uuid4().hex}"
    _made.append(path)
    return path


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and return a DataFrame that reads it."""
    path = new_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def release(spark: SparkSession) -> int:
    """Delete the intermediate tables this process has written; returns how many.

    Call it when the results that were derived from them have been written.
    """
    jvm, count = spark._jvm, 0
    while _made:
        path = jvm.org.apache.hadoop.fs.Path(_made.pop())
        count += path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    return count


def partitions(spark: SparkSession) -> int:
    """How many groups a hand-made hash grouping has: as many as a shuffle has partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
