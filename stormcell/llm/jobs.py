"""Jobs of ``(spark, folder)``: each applies one operator to a whole table of the folder."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormcell.llm import (decontaminate, exact_dedup, near_duplicates, packing, personal_data, repeated_lines, repeats,
                           token_alignment, token_counts, token_files, toxicity, warc)


BATCH_ROWS = 1_000


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the folder. Python workers are told where this library lies, unless the session says so,
    and get fewer rows at a time than Spark's default, since texts can be long."""
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).resolve().parents[2]))
    rows = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(rows, str(min(BATCH_ROWS, int(spark.conf.get(rows)))))
    return spark.read.parquet(f"{folder}/{name}.parquet")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the copy of its text that stays: the one with the largest id."""
    return exact_dedup.exact_duplicates(table(spark, folder, "documents"))


def severity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Expected toxicity severity of every document, from a model fitted on the labelled ones."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.fit_severity(docs, table(spark, folder, "labels"))
    return toxicity.score_severity(docs, model).drop("text")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to WARC archives and describe the records read back through the index."""
    return warc.read_records(warc.write_archives(table(spark, folder, "pages")))


def token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to binary shards and describe the documents read back."""
    return token_files.read_token_files(token_files.write_token_files(table(spark, folder, "documents")))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the tokens of every document into training sequences of at most 1024."""
    return packing.pack_documents(table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 13 words or more that a document with a smaller id has too."""
    return repeats.remove_repeats(table(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds emails, addresses, card and phone numbers, URLs and account numbers."""
    return personal_data.find_personal_data(table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that occur in documents, also with a few words edited."""
    return decontaminate.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def unigram_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many unigram tokens every document has."""
    return token_counts.count_tokens(table(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share three quarters of their 5-word shingles."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers meet in every document, with a digest of the groups they form."""
    aligned = token_alignment.align_tokens(table(spark, folder, "documents"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256)).alias("groups_sha256")
    found = token_alignment.score_links(aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", digest, "pairs"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def repeated_lines_dropped(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that at least five documents share, but for the last document with each."""
    left = repeated_lines.drop_repeated_lines(table(spark, folder, "documents"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
