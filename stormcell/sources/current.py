"""Persistent result tables that grow batch by batch and lose nothing.

Every batch is written to a folder of its own below the table's path and counts once
Spark has marked it finished with ``_SUCCESS``. Nothing that an earlier batch wrote is
ever replaced, so a stop at any point leaves the table as it was, and a replayed batch
overwrites only its own folder. Readers take the winning row of each key over all
finished batches, which does not depend on the order or size of the batches.

Now and then all batches are merged into one table, ``merged=N``, which readers use in
place of the batches up to ``N``. Those are left alone: readers that are still at work may
need them, and whoever runs the table can delete them later. A log below ``applied`` names
the delivery files that the table holds, so that a run reads only new ones.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormcell.operators.quality import READING_COLUMNS, READING_KEY, latest_per_key
from stormcell.sources.tables import READINGS_SCHEMA

MERGE_AFTER = 20


def finished_batches(spark: SparkSession, path: str, kind: str = "batch") -> dict[int, str]:
    """The folders of the table's finished batches by number; ``kind`` is ``merged`` for merged ones."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{kind}=*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    folders = [status.getPath().getParent() for status in found]
    return {int(f.getName().removeprefix(f"{kind}=")): f.toString() for f in folders}


def write_batch(rows: DataFrame, path: str, number: int, order: list[str]) -> None:
    """Write one batch, sorted so that a reader can skip files by the first columns of ``order``."""
    (rows.repartitionByRange(*order).sortWithinPartitions(*order)
     .write.mode("overwrite").parquet(f"{path}/batch={number}"))


def read_batches(spark: SparkSession, path: str) -> DataFrame | None:
    """All rows of finished batches with their ``batch`` number, or None before the first one.

    A damaged batch raises an error when it is read.
    """
    folders = finished_batches(spark, path)
    return spark.read.option("basePath", path).parquet(*folders.values()) if folders else None


def add_readings(rows: DataFrame, path: str, number: int) -> None:
    """Write the current rows of a batch of readings."""
    write_batch(latest_per_key(rows).select(*READING_COLUMNS), path, number, ["date", "station", "time"])


def batches_in_use(spark: SparkSession, path: str) -> tuple[int, list[str]]:
    """The highest batch number so far (-1 before the first) and the folders that hold the table's rows:
    the last merged one and the batches after it."""
    batches, merged = finished_batches(spark, path), finished_batches(spark, path, "merged")
    last = max(merged, default=-1)
    later = [folder for number, folder in sorted(batches.items()) if number > last]
    return max(last, max(batches, default=-1)), ([merged[last]] if merged else []) + later


def stored_readings(spark: SparkSession, path: str) -> DataFrame:
    """All stored rows of a table of readings, also those that later ones replace."""
    _, folders = batches_in_use(spark, path)
    if not folders:
        return spark.createDataFrame([], READINGS_SCHEMA)
    # The folders' own numbers are no columns of the table.
    return spark.read.schema(READINGS_SCHEMA).option("recursiveFileLookup", True).parquet(*folders)


def current_table(spark: SparkSession, path: str) -> DataFrame:
    """Per (station, date, time) the latest ``loaded_at``, then the greatest value, of all batches."""
    return latest_per_key(stored_readings(spark, path)).select(*READING_COLUMNS)


def merge_batches(spark: SparkSession, path: str, merge_after: int = MERGE_AFTER) -> bool:
    """Merge a table of readings once it is spread over more than ``merge_after`` folders; tells if it did.

    A merge that is stopped leaves the table as it was, and the next one starts again.
    """
    number, folders = batches_in_use(spark, path)
    if len(folders) <= merge_after:
        return False
    order = ["date", "station", "time"]
    (current_table(spark, path).repartitionByRange(*order).sortWithinPartitions(*order)
     .write.mode("overwrite").parquet(f"{path}/merged={number}"))
    return True


def latest_batch_table(spark: SparkSession, path: str, keys: list[str]) -> DataFrame | None:
    """For rows that carry complete new values of their keys: each key's row of its last batch."""
    table = read_batches(spark, path)
    if table is None:
        return None
    values = [c for c in table.columns if c not in (*keys, "batch")]
    last = table.groupBy(*keys).agg(F.max(F.struct("batch", *values)).alias("last"))
    return last.select(*keys, *(F.col(f"last.{c}").alias(c) for c in values))


def upsert_current(spark: SparkSession, readings: DataFrame, path: str,
                   cutoff: dt.datetime | None = None, merge_after: int = MERGE_AFTER) -> DataFrame:
    """Apply delivered readings to the current table at ``path`` and return it.

    Rows are compared with the table itself, not with the time of an earlier run, so rows
    that arrive late with an old or equal ``loaded_at`` count too. Only rows that win against
    the table are written, and only the table's rows of the delivered dates are read for that.
    A cutoff limits what this run applies; it does not take back what an earlier run applied,
    so each cutoff needs a path of its own.
    """
    rows = readings.where(F.col("time").isNotNull())
    if cutoff is not None:
        rows = rows.where(F.col("loaded_at") <= F.lit(cutoff))
    first, last = rows.agg(F.min("date"), F.max("date")).first()
    before = stored_readings(spark, path).where(F.col("date").isNull() | F.col("date").between(F.lit(first), F.lit(last)))
    both = (rows.select(*READING_COLUMNS, F.lit(False).alias("stored"))
            .union(before.select(*READING_COLUMNS, F.lit(True))))
    # Of equal rows the stored one wins, so nothing is written twice.
    winner = F.max(F.struct("loaded_at", "value", "quality", "stored")).alias("w")
    fresh = both.groupBy(*READING_KEY).agg(winner).where("NOT w.stored").select(*READING_KEY, "w.*").select(*READING_COLUMNS)
    if not fresh.isEmpty():
        write_batch(fresh, path, batches_in_use(spark, path)[0] + 1, ["date", "station", "time"])
        merge_batches(spark, path, merge_after)
    return current_table(spark, path)


APPLIED_SCHEMA = "path string, modified timestamp, length long, run int, highest_loaded_at timestamp"


def applied_files(spark: SparkSession, path: str) -> DataFrame:
    """The log of delivery files that the table holds: each with its size, its time of change, the run that
    applied it and the highest ``loaded_at`` applied in that run."""
    runs = finished_batches(spark, f"{path}/applied", "run")
    if not runs:
        return spark.createDataFrame([], APPLIED_SCHEMA)
    return spark.read.schema(APPLIED_SCHEMA).option("basePath", f"{path}/applied").parquet(*runs.values())


def apply_deliveries(spark: SparkSession, deliveries: str, path: str, cutoff: dt.datetime | None = None,
                     merge_after: int = MERGE_AFTER) -> DataFrame:
    """Apply the Parquet files of ``deliveries`` (a file or folder) that the table at ``path`` does not hold yet.

    A file that was changed since it was applied counts as new. Files are logged after their
    rows are stored: a run that is stopped in between is repeated, and finds nothing to add.
    Returns the current table.
    """
    listed = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(deliveries)
              .select("path", F.col("modificationTime").alias("modified"), "length"))
    done = applied_files(spark, path)
    new = listed.join(done, ["path", "modified", "length"], "left_anti").collect()  # names of new files only
    if not new:
        return current_table(spark, path)
    source = [re.sub(r"([\\{}\[\]*?])", r"\\\1", row["path"]) for row in new] if not done.isEmpty() else [deliveries]
    readings = spark.read.schema(READINGS_SCHEMA).option("recursiveFileLookup", True).parquet(*source)
    table = upsert_current(spark, readings, path, cutoff, merge_after)
    counted = readings if cutoff is None else readings.where(F.col("loaded_at") <= F.lit(cutoff))
    highest = counted.where(F.col("time").isNotNull()).agg(F.max("loaded_at")).first()[0]
    run = max(finished_batches(spark, f"{path}/applied", "run"), default=-1) + 1
    log = spark.createDataFrame(new, "path string, modified timestamp, length long")
    log.withColumn("highest_loaded_at", F.lit(highest).cast("timestamp")).write.mode("overwrite").parquet(f"{path}/applied/run={run}")
    return table
