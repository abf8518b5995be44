"""Per-product daily counts from a stream, emitted once per closed day.

A day D closes when arrival time (``logged_at``) passes its run cutoff, D + 1
at 01:00 UTC, by ``ARRIVAL_SLACK``. Each micro-batch takes a limited number of
files and does the same three things:

* Rows of open days that landed before their day's cutoff are counted, and the
  batch's counts stored by day. They wait on disk, not in executor memory.
* All other counted rows are late: those that landed after the cutoff, and those
  that landed in time but were delivered after their day had closed. They go to
  the late output, so each counted row ends on exactly one side.
* The days that closed with this batch are summed up and emitted.

A ledger holds how far arrival time had come after each batch, which says what
was closed before it. A batch that is repeated after a failure finds the same
ledger, and replaces its own output with the same rows.

The last days stay open as long as rows may still come. When a log is complete,
``end_input`` emits what is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adrank.functions.dates import MICROS_PER_HOUR, before_cutoff, cutoff_timestamp
from adrank.operators.cleaning import active_ids, ad_type_rows, counted_rows
from adrank.operators.counting import count_ad_events, count_views
from adrank.schemas import AD_EVENTS, PRODUCT_VIEWS

# How far a day stays open after its cutoff, for rows that are delivered out of order.
ARRIVAL_SLACK = MICROS_PER_HOUR
# Files that one micro-batch takes at most.
FILES_PER_BATCH = 256
# Arrival times before and after those of all rows.
_START, _END = -(2**62), 2**62

KEYS = ["day", "advertiser_id", "product_id"]
VIEW_COUNT_SCHEMA = "day date, advertiser_id string, product_id string, views long"
AD_COUNT_SCHEMA = "day date, advertiser_id string, product_id string, impressions long, clicks long"


def read_log_stream(
    spark: SparkSession,
    source: str,
    has_type: bool = False,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A log read as a stream with the declared schema, oldest files first.

    ``source`` is a folder that files land in, or a single file. A stream takes
    only folders by name, but either as a pattern, so the last letter is written as one.
    """
    reader = spark.readStream.schema(AD_EVENTS if has_type else PRODUCT_VIEWS)
    reader = reader.option("maxFilesPerTrigger", max_files_per_trigger or FILES_PER_BATCH)
    source = source.rstrip("/")
    return reader.parquet(f"{source[:-1]}[{source[-1]}]")


class DayCounts:
    """Counts of open days, the counts and late rows emitted so far, and the ledger between them."""

    def __init__(
        self, spark: SparkSession, advertisers: DataFrame, sink: str, late_sink: str, checkpoint: str, has_type: bool = False
    ):
        self.spark, self.active, self.has_type = spark, active_ids(advertisers), has_type
        self.sink, self.late_sink = sink, late_sink
        self.open, self.ledger = f"{checkpoint}/open", f"{checkpoint}/ledger"
        self.schema = AD_COUNT_SCHEMA if has_type else VIEW_COUNT_SCHEMA
        self.values = ["impressions", "clicks"] if has_type else ["views"]
        spark.createDataFrame([(-1, _START)], "batch long, clock long").write.mode("ignore").parquet(self.ledger)

    def take(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Take one batch of the log; returns the counts of the days that it closes."""
        before = self._clock(F.col("batch") < batch_id)
        arrived = rows.agg(F.max(F.unix_micros("logged_at"))).first()[0]
        clock = max(before, _START if arrived is None else arrived)
        counted = counted_rows(ad_type_rows(rows) if self.has_type else rows, self.active)
        in_time = before_cutoff("day", "logged_at") & (_close("day") > before)
        counts = (count_ad_events if self.has_type else count_views)(counted.where(in_time), KEYS)
        counts.write.mode("overwrite").partitionBy("day").parquet(f"{self.open}/batch={batch_id}")
        counted.where(~in_time).write.mode("overwrite").parquet(f"{self.late_sink}/batch={batch_id}")
        return self._close_days(before, clock, batch_id, str(batch_id))

    def end(self) -> DataFrame:
        """Close every day; whatever is delivered from now on is late. Returns the counts of the days closed."""
        last = self.spark.read.parquet(self.ledger).agg(F.max("batch")).first()[0]
        return self._close_days(self._clock(F.col("batch") <= last), _END, last, f"{last}-end")

    def _clock(self, batches: Column) -> int:
        return self.spark.read.parquet(self.ledger).where(batches).agg(F.max("clock")).first()[0]

    def _close_days(self, before: int, clock: int, last: int, name: str) -> DataFrame:
        """Emit the days that close between two arrival times, from the stored counts of batches up to ``last``."""
        path = f"{self.sink}/batch={name}"
        if before < _END:
            counts = self.spark.createDataFrame([], self.schema)
            if last >= 0:
                stored = self.spark.read.schema(f"{self.schema}, batch long").parquet(self.open)
                closed = (_close("day") > before) & (_close("day") <= clock)
                sums = [F.sum(c).alias(c) for c in self.values]
                counts = stored.where(closed & (F.col("batch") <= last)).groupBy(*KEYS).agg(*sums)
            counts.write.mode("overwrite").parquet(path)
            self.spark.createDataFrame([(last, clock)], "batch long, clock long").write.mode("append").parquet(self.ledger)
        elif name.isdecimal():
            self.spark.createDataFrame([], self.schema).write.mode("overwrite").parquet(path)
        return self.spark.read.schema(self.schema).parquet(path)


def _close(day: str) -> Column:
    """The arrival time, in microseconds, at which a day closes."""
    return F.unix_micros(cutoff_timestamp(day)) + ARRIVAL_SLACK


def start_daily_counts(
    spark: SparkSession,
    source: str,
    advertisers: DataFrame,
    sink: str,
    late_sink: str,
    checkpoint: str,
    has_type: bool = False,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
):
    """Start counting a log; returns the query handle.

    The query can be stopped and restarted at any point without losing or
    repeating a row: its progress is kept under ``checkpoint``.
    """
    counts = DayCounts(spark, advertisers, sink, late_sink, checkpoint, has_type)
    return (
        read_log_stream(spark, source, has_type, max_files_per_trigger)
        .writeStream.foreachBatch(lambda rows, batch_id: counts.take(rows, batch_id) and None)
        .option("checkpointLocation", f"{checkpoint}/stream")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def run_daily_counts(*args, **kwargs) -> None:
    """Count everything available now, then stop."""
    start_daily_counts(*args, **kwargs).awaitTermination()


def end_input(
    spark: SparkSession, advertisers: DataFrame, sink: str, late_sink: str, checkpoint: str, has_type: bool = False
) -> None:
    """Say that the log is complete: emits the days that are still open."""
    DayCounts(spark, advertisers, sink, late_sink, checkpoint, has_type).end()


def read_counts(spark: SparkSession, sink: str, has_type: bool = False) -> DataFrame:
    """What the counting stream has emitted so far."""
    schema = AD_COUNT_SCHEMA if has_type else VIEW_COUNT_SCHEMA
    return spark.read.schema(schema).parquet(sink).drop("batch")


def read_late(spark: SparkSession, late_sink: str, has_type: bool = False) -> DataFrame:
    """The counted rows that came too late for their day's counts."""
    kind = ", type string" if has_type else ""
    return spark.read.schema(f"advertiser_id string, product_id string{kind}, date string, logged_at timestamp, day date").parquet(late_sink).drop("batch")
