"""Daily most-viewed rankings written from the counting stream.

Each micro-batch emits the days that it closes, complete. They are ranked with
the batch top-k, and their ``rec_date`` partitions replaced in the history
folder: a micro-batch that is repeated after a failure writes the same partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adrank.plans.rankings import DEFAULT_K, rank_views
from adrank.streaming.daily_counts import DayCounts, read_log_stream
from adrank.schemas import VIEW_RANKING


def _day_counts(spark: SparkSession, advertisers: DataFrame, checkpoint: str) -> DayCounts:
    return DayCounts(spark, advertisers, f"{checkpoint}/counts", f"{checkpoint}/late", checkpoint)


def _write_ranked(closed: DataFrame, history: str, k: int) -> None:
    ranked = rank_views(closed, k).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    ranked.partitionBy("rec_date").parquet(history)


def start_stream_rankings(
    spark: SparkSession,
    source: str,
    advertisers: DataFrame,
    history: str,
    checkpoint: str,
    k: int = DEFAULT_K,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
):
    """Start the ranking stream; returns the query handle."""
    counts = _day_counts(spark, advertisers, checkpoint)
    return (
        read_log_stream(spark, source, False, max_files_per_trigger)
        .writeStream.foreachBatch(lambda rows, batch_id: _write_ranked(counts.take(rows, batch_id), history, k))
        .option("checkpointLocation", f"{checkpoint}/stream")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def end_input(spark: SparkSession, advertisers: DataFrame, history: str, checkpoint: str, k: int = DEFAULT_K) -> None:
    """Say that the log is complete: ranks the days that are still open."""
    _write_ranked(_day_counts(spark, advertisers, checkpoint).end(), history, k)


def read_stream_rankings(spark: SparkSession, history: str) -> DataFrame:
    """The rankings written so far, in the documented column order."""
    return spark.read.schema(VIEW_RANKING).parquet(history).select(*VIEW_RANKING.fieldNames())
