"""Shared plumbing for the jobs: table access and report publishing."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from stormcell.session import output_path
from stormcell.sources.files import read_report, write_report
from stormcell.sources.tables import read_table


class Tables:
    """Lazy access to the tables of one input folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)


def input_tag(folder: str) -> str:
    """Short stable tag of an input folder, so persistent tables built from
    different inputs never share a location."""
    return hashlib.sha1(folder.rstrip("/").encode("utf-8")).hexdigest()[:12]


def publish_report(spark: SparkSession, df: DataFrame, name: str, order_by: list, folder: str) -> DataFrame:
    """Write ``df`` as ordered ';'-separated part files and return the report read back.

    The report of each input folder has its own location. The returned DataFrame
    reads the written files, so a caller that collects it does not recompute the job.
    """
    path = output_path(spark, "reports", name, input_tag(folder))
    write_report(df, path, order_by)
    return read_report(spark, path, df.schema).orderBy(*order_by)
