"""Landing the raw logs as typed, day-partitioned tables.

Valid rows (a real day, non-null ids, and for ad events a non-null type) are
written partitioned by ``day`` and by the drop they came in, with dynamic
partition overwrite: landing a drop again replaces its own rows, and late rows
of a later drop join those of their day. Invalid rows are written to a
quarantine table with the reason they failed. Every input row lands on exactly
one side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrank.functions.dates import as_date, cutoff_instant, drop_day
from adrank.operators.cleaning import split_valid


def ingest_log(
    log: DataFrame, valid_path: str, quarantine_path: str, has_type: bool = False, drop: str = "all"
) -> DataFrame:
    """Write the valid rows partitioned by day and the invalid ones to quarantine; ``drop`` names this part of the log.

    Returns the landed valid rows, read back from ``valid_path``.
    """
    valid, bad = split_valid(log, has_type)
    (
        # Rebalance on day so each day is written by a few evenly sized tasks
        # instead of every task writing a small file into every day.
        valid.withColumn("drop", F.lit(drop))
        .hint("rebalance", "day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day", "drop")
        .parquet(valid_path)
    )
    (
        bad.withColumn("drop", F.lit(drop))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("drop")
        .parquet(quarantine_path)
    )
    return read_landed(log.sparkSession, valid_path, has_type)


def land_runs(
    log: DataFrame,
    valid_path: str,
    quarantine_path: str,
    last: str | dt.date,
    since: str | dt.date | None = None,
    has_type: bool = False,
) -> DataFrame:
    """Land the rows that the runs for the days ``since`` to ``last`` see first, one drop per run.

    Without ``since`` everything that landed before the run for ``last`` is taken. A drop that is
    delivered again replaces itself. Returns all rows landed so far.
    """
    rows = log.where(F.col("logged_at") < F.lit(cutoff_instant(last)))
    if since is not None:
        rows = rows.where(F.col("logged_at") >= F.lit(cutoff_instant(as_date(since) - dt.timedelta(days=1))))
    for part, path in zip(split_valid(rows, has_type), (valid_path, quarantine_path)):
        (
            part.withColumn("drop", drop_day())
            .hint("rebalance", "drop")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("drop")
            .parquet(path)
        )
    return read_landed(log.sparkSession, valid_path, has_type)


def read_landed(spark, valid_path: str, has_type: bool = False) -> DataFrame:
    """A landed log with its columns in the documented order."""
    cols = ["advertiser_id", "product_id"] + (["type"] if has_type else []) + ["day", "logged_at"]
    types = {"day": "date", "logged_at": "timestamp"}  # declared, so that an empty log can be read too
    schema = ", ".join(f"{c} {types.get(c, 'string')}" for c in [*cols, "drop"])
    return spark.read.schema(schema).parquet(valid_path).select(*cols)
