"""Distributed global ranking.

A rank over a whole table (not per group) would normally be a window without
a partition, which moves every row to one task. Here the table is range
partitioned on the order, each partition numbers its own rows, and a small
table of per-partition counts (one row per partition) supplies the offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adrank.session import checkpoint_root

# monotonically_increasing_id keeps the partition index above bit 33.
_PARTITION_SHIFT = 33


def global_rank(
    df: DataFrame, order_by: Sequence[Column], rank_col: str = "rank", num_partitions: int | None = None
) -> DataFrame:
    """Add ``rank_col`` = 1..n in ``order_by`` order over the whole DataFrame.

    ``order_by`` must be a total order (end in a unique key). The numbered
    rows are checkpointed so the sampled range boundaries are fixed once and
    the per-partition counts always agree with the rows they offset.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = (
        df.repartitionByRange(n, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_part", F.spark_partition_id())
        .withColumn(
            "_local", F.monotonically_increasing_id() - F.shiftleft(F.col("_part").cast("long"), _PARTITION_SHIFT)
        )
        .checkpoint(eager=True)
    )
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    # One row per partition: a proven bound, so broadcasting it is safe.
    return (
        numbered.join(F.broadcast(offsets), "_part")
        .withColumn(rank_col, (F.col("_offset") + F.col("_local") + 1).cast("int"))
        .drop("_part", "_local", "_offset")
    )
