"""Lines that many documents share, found with an index that grows batch by batch.

The index holds runs: tables of line digests, bucketed and sorted by digest. A new batch's
digests are merged against all runs. Those that no run has become a run of their own, so
every digest lies in exactly one run, that of the first batch with the line. The others go
to a small table of repeats. When a level holds ``fan_in`` runs, they are compacted into one
run of the next level, so a batch never meets more than a few. Runs and batches have the
same buckets, so merging them moves no data between tasks.
"""

from __future__ import annotations

import uuid
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormcell.llm.lookup import split_by_key
from stormcell.llm.scratch import keep, new_folder, partitions

LEAST_LENGTH = 40
LEAST_DOCUMENTS = 5
BATCHES = 4
FAN_IN = 3
SPACE = " \t\n\x0b\f\r"


def line_key(line: Column) -> Column:
    """A line without white space around it, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(SPACE)), ascii_uppercase, ascii_lowercase)


def lines_of(text: Column | str = "text") -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_sightings(docs: DataFrame, least_length: int = LEAST_LENGTH, *by: str) -> DataFrame:
    """Per distinct long line (and values of ``by``): ``key``, the MD5 of its key, ``n_docs`` with it and their largest id, ``last_doc``."""
    keys = F.filter(F.array_distinct(F.transform(lines_of(), line_key)), lambda k: F.length(k) >= least_length)
    return (docs.select("doc_id", *by, F.explode(keys).alias("line"))
            .groupBy(*by, F.unhex(F.md5("line")).alias("key")).agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_doc")))


def sorted_table(rows: DataFrame, buckets: int, *by: str) -> DataFrame:
    """Write ``rows`` in sorted buckets of ``key`` to the shared folder (split by the columns ``by``) and read them back."""
    spark, name = rows.sparkSession, f"line_run_{uuid.uuid4().hex}"
    writer = rows.repartition(buckets, "key").write.bucketBy(buckets, "key").sortBy("key").option("path", new_folder(spark, "line-run"))
    (writer.partitionBy(*by) if by else writer).saveAsTable(name)
    return spark.table(name)


class LineIndex:
    """Counts in how many documents each line occurs, over batches of ``line_sightings``."""

    def __init__(self, buckets: int, fan_in: int = FAN_IN):
        self.buckets, self.fan_in = buckets, fan_in
        self.levels: list[list[DataFrame]] = [[]]
        self.repeats: list[DataFrame] = []

    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def add(self, batch: DataFrame) -> None:
        """Take in a batch with one row per line."""
        new = reduce(lambda rows, run: rows.join(run, "key", "left_anti"), self.runs(), batch)
        first = sorted_table(new, self.buckets)
        if self.runs():
            self.repeats.append(batch.join(first, "key", "left_anti"))
        self.levels[0].append(first)
        for level, runs in enumerate(self.levels):
            if len(runs) >= self.fan_in:
                if level + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[level + 1].append(sorted_table(reduce(DataFrame.union, runs), self.buckets))
                self.levels[level] = []

    def frequent(self, least_documents: int) -> DataFrame:
        """``key, last_doc`` of the lines in at least so many documents."""
        found = self.runs()
        if self.repeats:
            again = keep(reduce(DataFrame.union, self.repeats).groupBy("key").agg(F.sum("n_docs").alias("more"), F.max("last_doc").alias("later")), "line-repeats")
            found = [run.join(again, "key", "left").select("key", (F.col("n_docs") + F.coalesce("more", F.lit(0))).alias("n_docs"),
                                                           F.greatest("last_doc", "later").alias("last_doc")) for run in found]
        return reduce(DataFrame.union, found).where(F.col("n_docs") >= least_documents).select("key", "last_doc")


def frequent_lines(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, least_length: int = LEAST_LENGTH,
                   batches: int = BATCHES, fan_in: int = FAN_IN) -> DataFrame:
    """``key, last_doc`` of the lines of ``docs``, which enter the index in ``batches`` parts."""
    buckets = partitions(docs.sparkSession)
    parts = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id"), F.lit(batches)).cast("int").alias("batch"))
    arriving = sorted_table(line_sightings(parts, least_length, "batch"), buckets, "batch")
    index = LineIndex(buckets, fan_in)
    for number in range(batches):
        index.add(arriving.where(F.col("batch") == number).drop("batch"))
    return index.frequent(least_documents)


def drop_repeated_lines(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, least_length: int = LEAST_LENGTH,
                        batches: int = BATCHES, fan_in: int = FAN_IN) -> DataFrame:
    """Remove lines that many documents of ``docs`` (doc_id, text) share.

    Lines end at each line feed. Two lines are the same if they differ only in the case of A-Z
    and in white space around them. A line of at least ``least_length`` characters that is in at
    least ``least_documents`` rows stays only in the one with the largest ``doc_id`` (as often as
    it is there), and in all rows that repeat that id. A null id is smaller than any other. Null
    text is empty, and an empty text is one empty line. Other columns are ignored. An empty table
    gives an empty result.

    Returns a row per row of ``docs``: ``doc_id, text`` (what is left), ``n_lines`` (before), ``n_dropped``.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    frequent = keep(frequent_lines(docs, least_documents, least_length, batches, fan_in).withColumn("key_hash", F.xxhash64("key")), "frequent-lines")
    long_keys = F.transform(F.transform(lines_of(), line_key), lambda k: F.when(F.length(k) >= least_length, F.unhex(F.md5(k))))
    placed = docs.select("doc_id", "text_hash", F.posexplode(long_keys).alias("place", "key")).where("key IS NOT NULL")
    possible, _ = split_by_key(placed.withColumn("key_hash", F.xxhash64("key")), "key_hash", frequent)
    cuts = keep(possible.join(frequent.drop("key_hash"), "key").where(~F.col("doc_id").eqNullSafe(F.col("last_doc")))
                .groupBy(F.col("doc_id").alias("cut_id"), "text_hash").agg(F.sort_array(F.collect_set("place")).alias("cuts")), "line-cuts")
    touched, whole = split_by_key(docs, "text_hash", cuts)
    same = (touched["text_hash"] == cuts["text_hash"]) & touched["doc_id"].eqNullSafe(cuts["cut_id"])
    # The cuts grow with the corpus, so they are never sent to every task, however few they seem.
    lines = touched.join(cuts.hint("merge"), same, "left").select("doc_id", lines_of().alias("lines"), F.coalesce("cuts", F.array().cast("array<int>")).alias("cuts"))
    # What is left are the stretches between the dropped lines.
    stretches = F.arrays_zip(F.concat(F.array(F.lit(0)), F.transform("cuts", lambda c: c + 1)).alias("a"), F.concat("cuts", F.array(F.size("lines"))).alias("b"))
    left = F.flatten(F.transform(stretches, lambda s: F.slice("lines", s["a"] + 1, s["b"] - s["a"])))
    columns = ["doc_id", "text", "n_lines", "n_dropped"]
    return (lines.select("doc_id", F.array_join(left, "\n").alias("text"), F.size("lines").cast("long").alias("n_lines"), F.size("cuts").cast("long").alias("n_dropped"))
            .union(whole.withColumns({"n_lines": F.size(lines_of()).cast("long"), "n_dropped": F.lit(0).cast("long")}).select(columns)))
