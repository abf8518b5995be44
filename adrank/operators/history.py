"""The stored ranking history as one typed table.

The serving tables were written without key or constraint, so they hold what
past runs appended: missing dates, dates appended twice, lists appended again
after late data, and two date formats. Reports read the rows as stored
(duplicates count); the date of a row is the first ten characters of
``fecha_recom``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrank.functions.dates import as_date, day_text_range_prefilter, stored_rec_date
from adrank.schemas import MODEL_CTR, MODEL_VIEWS, MODELS


def _stored(df: DataFrame, first, last) -> DataFrame:
    """A stored table's columns under the names of the typed history, bounded as far as the scan can prune.

    A table of the history store has them already, and its date is a partition.
    """
    if "rec_date" in df.columns:
        return df
    if first is not None or last is not None:
        df = df.where(day_text_range_prefilter(first, last, "fecha_recom"))
    names = {
        "adv_id": "advertiser_id",
        "cantidad": "views",
        "click": "clicks",
        "impression": "impressions",
        "clickthroughrate": "ctr",
    }
    return df.withColumnsRenamed(names).withColumn("rec_date", stored_rec_date("fecha_recom"))


def typed_history(
    top_20: DataFrame,
    top_20_ctr: DataFrame,
    first: str | dt.date | None = None,
    last: str | dt.date | None = None,
) -> DataFrame:
    """Both stored tables as ``model, advertiser_id, product_id, views, clicks, impressions, ctr, rec_date``.

    Takes the serving tables or those of a ``HistoryStore``. ``ctr`` of a serving table is its
    4-byte rate widened to double (+Infinity kept). ``first``/``last`` keep rows whose date lies in
    that range; the bound is applied to the raw text first so it can prune the scan.
    """
    v = _stored(top_20, first, last).select(
        F.lit(MODEL_VIEWS).alias("model"),
        "advertiser_id",
        "product_id",
        F.col("views").cast("long").alias("views"),
        F.lit(None).cast("long").alias("clicks"),
        F.lit(None).cast("long").alias("impressions"),
        F.lit(None).cast("double").alias("ctr"),
        "rec_date",
    )
    c = _stored(top_20_ctr, first, last).select(
        F.lit(MODEL_CTR).alias("model"),
        "advertiser_id",
        "product_id",
        F.lit(None).cast("long").alias("views"),
        F.col("clicks").cast("long").alias("clicks"),
        F.col("impressions").cast("long").alias("impressions"),
        F.col("ctr").cast("double").alias("ctr"),
        "rec_date",
    )
    out = v.unionByName(c)
    if first is not None:
        out = out.where(F.col("rec_date") >= F.lit(as_date(first)))
    if last is not None:
        out = out.where(F.col("rec_date") <= F.lit(as_date(last)))
    return out


def trailing_window(as_of: str | dt.date, days: int = 7) -> tuple[dt.date, dt.date]:
    """``(as_of - (days - 1), as_of)``: the report window, both ends included."""
    end = as_date(as_of)
    if days < 1:
        raise ValueError("days must be at least 1")
    return end - dt.timedelta(days=days - 1), end


def score():
    """The score a stored list was ordered by: views, or the stored CTR."""
    return F.coalesce(F.col("views").cast("double"), F.col("ctr"))


def list_order():
    """Sort key for a stored list: score descending (+Infinity first), then product id."""
    return [-score(), F.col("product_id")]


def check_model(model: str | None) -> None:
    """Reject a model name other than the two stored tables."""
    if model is not None and model not in MODELS:
        raise ValueError(f"unknown model {model!r}; valid names are {', '.join(MODELS)}")
