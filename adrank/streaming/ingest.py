"""Continuous landing of the raw view log.

Each micro-batch is split into valid rows (typed, partitioned by ``day``) and
quarantined rows (raw columns plus a reason). Both are written under a
``batch`` partition with dynamic partition overwrite, so a micro-batch that is
replayed after a restart replaces exactly its own files: every input row lands
exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adrank.operators.cleaning import split_valid
from adrank.streaming.daily_counts import read_log_stream


def start_stream_ingest(
    spark: SparkSession,
    source: str,
    valid_path: str,
    quarantine_path: str,
    checkpoint: str,
    has_type: bool = False,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
):
    """Start the landing stream; returns the query handle."""
    stream = read_log_stream(spark, source, has_type, max_files_per_trigger)

    def land(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        valid, bad = split_valid(batch, has_type)
        (
            valid.withColumn("batch", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("day", "batch")
            .parquet(valid_path)
        )
        (
            bad.withColumn("batch", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch")
            .parquet(quarantine_path)
        )
        batch.unpersist()

    return (
        stream.writeStream.foreachBatch(land)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_stream_landed(spark: SparkSession, valid_path: str, has_type: bool = False) -> DataFrame:
    """Landed valid rows in the documented column order."""
    cols = ["advertiser_id", "product_id"] + (["type"] if has_type else []) + ["day", "logged_at"]
    return spark.read.parquet(valid_path).select(*cols)
