"""Maintenance of the ranking history tables.

Imports the stored serving tables into typed, date-partitioned tables,
rewrites the stored date column in one form, removes rerun duplicates, and
empties a table while keeping its definition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrank.functions.dates import stored_rec_date
from adrank.operators.history import typed_history
from adrank.schemas import MODEL_CTR, MODEL_VIEWS, MODELS
from adrank.sources.history_store import HistoryStore

TYPED_COLUMNS = ["model", "advertiser_id", "product_id", "views", "clicks", "impressions", "ctr", "rec_date"]


def load_history(store: HistoryStore, history: DataFrame) -> None:
    """Load typed history rows (as ``typed_history`` gives them) into the store's tables.

    Every stored row is kept, duplicates included; the stored lists carry no
    rank, so ``rank`` stays null. Each date present is replaced as a whole.
    """
    rows = history.withColumn("rank", F.lit(None).cast("int"))
    for model in MODELS:
        store.insert_dates(model, rows)


def partition_rows(store: HistoryStore) -> DataFrame:
    """Rows per (model, rec_date) partition of the store."""
    parts = [
        store.read(m)
        .groupBy("rec_date")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(m).alias("model"), "rec_date", "rows")
        for m in MODELS
    ]
    return parts[0].unionByName(parts[1])


def typed_store_rows(store: HistoryStore) -> DataFrame:
    """Both store tables in the typed history layout (no rank)."""
    v = store.read(MODEL_VIEWS).select(
        "model",
        "advertiser_id",
        "product_id",
        "views",
        F.lit(None).cast("long").alias("clicks"),
        F.lit(None).cast("long").alias("impressions"),
        F.lit(None).cast("double").alias("ctr"),
        "rec_date",
    )
    c = store.read(MODEL_CTR).select(
        "model",
        "advertiser_id",
        "product_id",
        F.lit(None).cast("long").alias("views"),
        "clicks",
        "impressions",
        "ctr",
        "rec_date",
    )
    return v.unionByName(c)


def retyped_dates(top_20: DataFrame, top_20_ctr: DataFrame) -> DataFrame:
    """Stored rows with ``fecha_recom`` rewritten as ``YYYY-MM-DD`` text; other columns as stored."""

    def one(df: DataFrame, model: str) -> DataFrame:
        keep = [c for c in df.columns if c != "fecha_recom"]
        return df.select(
            F.lit(model).alias("model"),
            *keep,
            F.date_format(stored_rec_date("fecha_recom"), "yyyy-MM-dd").alias("fecha_recom"),
        )

    return one(top_20, MODEL_VIEWS), one(top_20_ctr, MODEL_CTR)


def clean_history(top_20: DataFrame, top_20_ctr: DataFrame) -> DataFrame:
    """One row per (model, advertiser, product, date), rerun duplicates removed.

    Where copies differ, the copy backed by the most events is kept: the
    highest view count, or for CTR the most clicks plus impressions (then
    the highest rate). Reruns after late data store equal or higher counts,
    so this keeps the most complete list.
    """
    h = typed_history(top_20, top_20_ctr)
    key = ["model", "advertiser_id", "product_id", "rec_date"]
    best = F.max(
        F.struct(
            F.coalesce(F.col("views"), F.col("clicks") + F.col("impressions")).alias("weight"),
            F.coalesce(F.col("ctr"), F.lit(0.0)).alias("rate"),
            "views",
            "clicks",
            "impressions",
            "ctr",
        )
    ).alias("best")
    return h.groupBy(*key).agg(best).select(
        *key[:3], "best.views", "best.clicks", "best.impressions", "best.ctr", "rec_date"
    )
