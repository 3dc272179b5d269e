"""Exact duplicates by a tree merge of digest runs.

Every input partition reduces its texts to a run: one entry for each digest, with
the row to keep and the number of copies. Runs are then merged in rounds. In each
round ``fan_in`` neighbouring runs are exchanged, sorted by digest and merged into
one, and each digest's entries collapse to the best row so far. The entries of a run
stay spread over all tasks by digest, so no task ever holds a whole run. A text with
very many copies brings one entry per run to a merge, never one per copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormcell.llm.lookup import split_by_key
from stormcell.llm.scratch import keep

FAN_IN = 16


def digested(docs: DataFrame, text: Column | str = "text") -> DataFrame:
    """``doc_id``, the text's SHA-256 and its length in bytes; a null text counts as empty."""
    body = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return docs.select("doc_id", F.unhex(F.sha2(body.cast("binary"), 256)).alias("digest"),
                       F.octet_length(body).cast("long").alias("n_bytes"))


def merge_runs(rows: DataFrame, fan_in: int = FAN_IN, largest: bool = True) -> DataFrame:
    """Merge the digest runs of all partitions of ``rows`` (doc_id, row, digest, n_bytes).

    Returns one row per distinct text: ``digest, n_bytes, best`` (the doc_id and row
    that stay) and ``size``. Length is compared beside the digest.
    """
    best = F.max if largest else F.min
    source = rows.rdd.getNumPartitions()
    level = (rows.withColumn("run", F.spark_partition_id())
             .groupBy("run", "digest", "n_bytes")
             .agg(best(F.struct("doc_id", "row")).alias("best"), F.count("*").alias("size")))
    while source > 1:
        level = (level.withColumn("run", F.floor(F.col("run") / fan_in).cast("int"))
                 .repartition("run", "digest", "n_bytes").sortWithinPartitions("run", "digest", "n_bytes")
                 .groupBy("run", "digest", "n_bytes")
                 .agg(best("best").alias("best"), F.sum("size").alias("size")))
        source = -(-source // fan_in)
    return level.drop("run")


def exact_duplicates(docs: DataFrame, fan_in: int = FAN_IN, largest: bool = True) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text), telling whether it stays.

    Texts are equal when they are identical; null counts as empty. Of equal texts the
    row with the largest ``doc_id`` stays (the smallest if ``largest`` is false). If
    that id is repeated, one of its rows stays. A null id is smaller than any other.
    Other columns of ``docs`` are ignored. An empty table gives an empty result.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``.
    """
    rows = keep(digested(docs).withColumn("row", F.monotonically_increasing_id()), "digests")
    groups = merge_runs(rows, fan_in, largest).where("size > 1")
    # Only repeated texts are looked up. A text with many copies is a large key on one
    # side of a plain join, which adaptive execution splits.
    joined = rows.join(groups, ["digest", "n_bytes"], "left")
    return joined.select(
        "doc_id",
        F.when(F.col("size").isNull(), F.col("doc_id")).otherwise(F.col("best.doc_id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("size").isNull() | (F.col("row") == F.col("best.row"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame, fan_in: int = FAN_IN, largest: bool = True) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns. One row of each text remains."""
    rows = keep(digested(docs).withColumn("row", F.monotonically_increasing_id()), "digests")
    copied = keep(merge_runs(rows, fan_in, largest).where("size > 1")
                  .select(F.lower(F.hex("digest")).alias("digest"), F.col("best.doc_id").alias("stays"), F.lit(True).alias("copied")), "copied-texts")
    # The whole row travels as one column, so none of its names can clash with those used here.
    packed = (docs.select(F.struct("*").alias("doc"), F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("digest"))
              .withColumn("hash", F.xxhash64("digest")))
    suspects, rest = split_by_key(packed, "hash", copied.select(F.xxhash64("digest").alias("hash")))
    checked = suspects.join(copied, "digest", "left").where(F.isnull("copied") | F.col("doc.doc_id").eqNullSafe(F.col("stays")))
    # Copies are gone now. Only rows that repeat id and text are left to drop, and a shuffle
    # of its own for them lets Spark split a text with very many copies in the join above.
    single = checked.select("doc", "digest").repartition("digest").dropDuplicates(["digest"])
    return single.select("doc").union(rest.select("doc")).select("doc.*")
