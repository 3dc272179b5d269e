"""Session helpers: building a session for local runs and finding the shared work folder."""

from __future__ import annotations

import tempfile
from pathlib import Path

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings every job here relies on: adaptive execution re-plans joins and
# shuffle sizes at run time and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Remove checkpoint files of datasets that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def scale_conf(input_bytes: int, partition_bytes: int = 256 * 1024 ** 2,
               executor_cores: int = 1000 * 4) -> dict:
    """Settings that size shuffle and scan partitions for an input of ``input_bytes``.

    Scans are cut into ``partition_bytes`` splits. Shuffles start with enough
    partitions for the whole input at that size (at least two waves of the
    cluster's cores), and adaptive execution coalesces them down to the advisory
    size once the real, usually much smaller, aggregated sizes are known.
    """
    partitions = max(2 * executor_cores, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes // 2),
    }


def build_session(master: str = "local[*]", app_name: str = "stormcell",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder for written tables, reports and stream checkpoints.

    The folder is the one the cluster names in ``spark.checkpoint.dir``. When the
    setting is missing and Spark runs in local mode, a fresh local folder is made
    and registered as the checkpoint folder; on a cluster a missing setting is an
    error, because a machine-local folder would not be visible to executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="stormcell-")
    spark.sparkContext.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def share_library(spark: SparkSession) -> None:
    """Tell Python workers where this library lies, unless the session says so already."""
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).resolve().parents[1]))


# Version of the on-disk layout of written tables. Tables written under another
# layout version are never read or merged into; a layout change starts afresh.
LAYOUT_VERSION = "4"


def output_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared work folder, e.g. ``output_path(spark, 'reports', 'x')``."""
    return "/".join([work_dir(spark), "stormcell", f"v{LAYOUT_VERSION}", *parts])


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep the result in the shared checkpoint folder.

    An eager checkpoint alone would run the plan twice (once to count, once to
    write the files); caching first lets the write read the computed rows. The
    cache is released afterwards, so no stale copy outlives the call, and the
    returned DataFrame no longer depends on its inputs.
    """
    work_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    kept = cached.checkpoint(eager=True)
    cached.unpersist()
    return kept
