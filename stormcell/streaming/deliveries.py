"""Streaming sources and the runner shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stormcell.sources.tables import READINGS_SCHEMA

DEFAULT_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep aggregation state in RocksDB (on local disk, snapshotted to the
    checkpoint) instead of executor memory, unless another store was chosen."""
    current = spark.conf.get("spark.sql.streaming.stateStore.providerClass", DEFAULT_STATE_STORE)
    if current == DEFAULT_STATE_STORE:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)


def read_deliveries(spark: SparkSession, folder: str, pattern: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Reading rows from Parquet delivery files in ``folder`` as a stream.

    ``folder`` may also be a glob. Files are picked up in modification order,
    ``max_files_per_trigger`` at a time; ``pattern`` restricts which file names
    count as deliveries.
    """
    reader = spark.readStream.schema(READINGS_SCHEMA)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def run_available(stream: DataFrame, apply_batch: Callable[[DataFrame, int], None], checkpoint: str,
                  output_mode: str = "append") -> StreamingQuery:
    """Process every delivery available now through ``apply_batch`` and stop.

    The checkpoint records which files were consumed and the aggregation state,
    so the next run continues with new deliveries only.
    """
    query = (stream.writeStream.outputMode(output_mode).foreachBatch(apply_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return query
