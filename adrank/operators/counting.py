"""Event counts per key: views, and impressions and clicks side by side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adrank.schemas import CLICK, IMPRESSION


def count_views(rows: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """``views`` = number of rows per key; identical rows each count."""
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("views"))


def count_ad_events(rows: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """``impressions`` and ``clicks`` per key, a missing type counted as zero.

    One conditional count per type is a single partial/final aggregation,
    where a pivot would first have to find the distinct types.
    """
    return rows.groupBy(*keys).agg(
        F.count_if(F.col("type") == IMPRESSION).alias("impressions"),
        F.count_if(F.col("type") == CLICK).alias("clicks"),
    )
