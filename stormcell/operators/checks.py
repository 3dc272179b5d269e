"""Key checks that stand in for database constraints Spark tables do not enforce."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormcell.operators.joins import bounded_broadcast


def primary_key_violations(df: DataFrame, keys: list[str]) -> DataFrame:
    """keys..., n for key values that repeat or contain a null (nulls group together)."""
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return counts.where((F.col("n") > 1) | any_null)


def foreign_key_orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """<column>, n: non-null child values matching no parent value, with row counts.

    Child rows are counted per value first; only distinct values meet the parent
    keys in the anti-join. The parent column need not be unique.
    """
    counts = (child.where(F.col(column).isNotNull())
              .groupBy(column).agg(F.count(F.lit(1)).alias("n")))
    parent_keys = parent.select(F.col(parent_column).alias(column)).where(F.col(column).isNotNull()).distinct()
    return counts.join(parent_keys, column, "left_anti")


def reference_check(name: str, child: DataFrame, column: str, parent: DataFrame,
                    parent_column: str) -> DataFrame:
    """reference, n_rows, n_null, n_orphan, n_orphan_values for one reference."""
    counts = child.groupBy(F.col(column).alias("k")).agg(F.count(F.lit(1)).alias("c"))
    parent_keys = (parent.select(F.col(parent_column).alias("k")).where(F.col("k").isNotNull())
                   .distinct().withColumn("found", F.lit(True)))
    joined = counts.join(bounded_broadcast(parent_keys), "k", "left")
    orphan = F.col("k").isNotNull() & F.col("found").isNull()
    return joined.agg(
        F.lit(name).alias("reference"),
        F.coalesce(F.sum("c"), F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col("c"))), F.lit(0)).cast("long").alias("n_null"),
        F.coalesce(F.sum(F.when(orphan, F.col("c"))), F.lit(0)).cast("long").alias("n_orphan"),
        F.count(F.when(orphan, F.lit(1))).alias("n_orphan_values"))


def reference_report(references: list[tuple[str, DataFrame, str, DataFrame, str]]) -> DataFrame:
    """One row per reference (name, child, column, parent, parent_column)."""
    return reduce(DataFrame.unionByName, [reference_check(*r) for r in references])
