"""Streaming versions of the current-readings table, the monthly exceedance
counts and the daily station summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormcell.functions.calendar import month_of, year_of, year_range
from stormcell.sources.current import add_readings, merge_batches, write_batch
from stormcell.streaming.deliveries import run_available, use_rocksdb_state


def stream_current_readings(deliveries: DataFrame, table: str, checkpoint: str) -> None:
    """Add each micro-batch to the current table keyed by (station, date,
    time); the latest load wins, then the greatest value. The merge needs no
    streaming state, so any batching gives the same table."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("time").isNotNull())
        add_readings(rows, table, batch_id)

    run_available(deliveries, apply, checkpoint)
    merge_batches(deliveries.sparkSession, table)


def stream_monthly_exceedance(deliveries: DataFrame, table: str, checkpoint: str,
                              threshold: float = 10.0, inclusive: bool = False,
                              first_year: int = 1950, last_year: int = 2014) -> None:
    """Keep (year, month, n) counts of readings above a threshold.

    Counts live in the checkpointed aggregation state; each batch emits the full
    new count of every month it touched, which counts from then on.
    """
    use_rocksdb_state(deliveries.sparkSession)
    value = F.col("value")
    passing = deliveries.where(year_range("date", first_year, last_year)
                               & (value >= threshold if inclusive else value > threshold))
    counts = passing.groupBy(year_of("date").alias("year"), month_of("date").alias("month")).agg(
        F.count(F.lit(1)).alias("n"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, table, batch_id, ["year", "month"])

    run_available(counts, apply, checkpoint, output_mode="update")


def stream_daily_summary(deliveries: DataFrame, table: str, checkpoint: str) -> None:
    """Keep (station, date, min, max, midrange, mean) per station-day.

    Min, max, sum and count per day live in the aggregation state; each batch
    emits the complete new summary of the days it touched, which counts
    from then on.
    """
    use_rocksdb_state(deliveries.sparkSession)
    days = (deliveries.where(F.col("value").isNotNull())
            .groupBy("station", "date")
            .agg(F.min("value").alias("min_value"), F.max("value").alias("max_value"),
                 F.sum("value").alias("sum_value"), F.count(F.lit(1)).alias("n")))

    def apply(batch: DataFrame, batch_id: int) -> None:
        summary = batch.select(
            "station", "date", "min_value", "max_value",
            ((F.col("min_value") + F.col("max_value")) / 2).alias("midrange"),
            (F.col("sum_value") / F.col("n")).alias("mean"))
        write_batch(summary, table, batch_id, ["date", "station"])

    run_available(days, apply, checkpoint, output_mode="update")
