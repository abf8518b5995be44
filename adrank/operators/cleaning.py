"""Validation and filtering of the raw logs.

Ids are compared exactly as stored: case and white space count, so a
lower-cased or space-padded id is a different (unlisted) advertiser. Identical
rows are separate events and are never merged.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adrank.functions.dates import as_date, day_text_range_prefilter, parse_log_day
from adrank.schemas import CLICK, IMPRESSION

AD_TYPES = (IMPRESSION, CLICK)


def active_ids(advertisers: DataFrame) -> DataFrame:
    """The allow-list as a set: distinct non-null ids, exactly as stored."""
    return advertisers.select("advertiser_id").where(F.col("advertiser_id").isNotNull()).distinct()


def keep_active(log: DataFrame, active: DataFrame) -> DataFrame:
    """Rows whose advertiser is on the allow-list.

    A left semi join: a listed id repeated in the allow-list never repeats
    log rows. The allow-list grows with advertisers, not with traffic, so the
    planner broadcasts it from its measured size; adaptive execution falls
    back to a shuffled join if it is ever large.
    """
    return log.join(active, "advertiser_id", "left_semi")


def is_landed(log: DataFrame) -> bool:
    """True for a landed log: a typed ``day`` column instead of the raw ``date`` text."""
    return "date" not in log.columns and "day" in log.columns


def with_day(log: DataFrame, first: str | dt.date | None = None, last: str | dt.date | None = None) -> DataFrame:
    """Add the parsed ``day`` and keep rows with a valid day in ``[first, last]``.

    On a raw log a text-range prefilter is added first so the Parquet scan
    can skip row groups outside the range. A landed log (see
    ``plans.ingest``) already carries a typed ``day`` partition column, so the
    range prunes whole partitions.
    """
    if is_landed(log):
        df = log.where(F.col("day").isNotNull())
    else:
        df = log
        if first is not None or last is not None:
            df = df.where(day_text_range_prefilter(first, last))
        df = df.withColumn("day", parse_log_day("date")).where(F.col("day").isNotNull())
    if first is not None:
        df = df.where(F.col("day") >= F.lit(as_date(first)))
    if last is not None:
        df = df.where(F.col("day") <= F.lit(as_date(last)))
    return df


def counted_rows(
    log: DataFrame,
    active: DataFrame,
    first: str | dt.date | None = None,
    last: str | dt.date | None = None,
    extra: Column | None = None,
) -> DataFrame:
    """Rows that count for rankings: valid day in range, active advertiser, product present."""
    df = with_day(log, first, last).where(F.col("product_id").isNotNull())
    if extra is not None:
        df = df.where(extra)
    return keep_active(df, active)


def ad_type_rows(ads: DataFrame) -> DataFrame:
    """Ad events of the two types that matter, matched exactly (``Click`` is not a click)."""
    return ads.where(F.col("type").isin(*AD_TYPES))


def quarantine_reason(has_type: bool = False) -> Column:
    """Why a raw row fails validation, or null when it is valid."""
    reason = (
        F.when(parse_log_day("date").isNull(), F.lit("invalid_day"))
        .when(F.col("advertiser_id").isNull(), F.lit("null_advertiser"))
        .when(F.col("product_id").isNull(), F.lit("null_product"))
    )
    if has_type:
        reason = reason.when(F.col("type").isNull(), F.lit("null_type"))
    return reason


def split_valid(log: DataFrame, has_type: bool = False) -> tuple[DataFrame, DataFrame]:
    """Split a raw log into typed valid rows and quarantined rows with a reason.

    Valid rows carry the parsed ``day`` instead of the raw text; quarantined
    rows keep every raw column plus ``reason``. Every input row lands on
    exactly one side.
    """
    tagged = log.withColumn("reason", quarantine_reason(has_type))
    cols = ["advertiser_id", "product_id"] + (["type"] if has_type else [])
    valid = tagged.where(F.col("reason").isNull()).select(*cols, parse_log_day("date").alias("day"), "logged_at")
    bad = tagged.where(F.col("reason").isNotNull())
    return valid, bad
