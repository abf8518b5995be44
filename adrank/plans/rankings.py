"""The two ranking models and their variants.

* Most viewed: products of an active advertiser ordered by views.
* Best CTR: products with at least one click ordered by click-through rate.

Ties are broken by ``product_id`` ascending (binary order). The daily run for
day D ranks D's events and stamps the result with D + 1, the date the list is
served; cumulative variants stamp D itself.

``day`` stays in the grouping and window keys everywhere, so one day and a
multi-day backfill share the same plan: one scan, one partial/final
aggregation, one top-k window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adrank.functions.dates import as_date, before_cutoff, cutoff_instant
from adrank.functions.rates import ctr as ctr_formula
from adrank.operators.cleaning import active_ids, ad_type_rows, counted_rows
from adrank.operators.counting import count_ad_events, count_views
from adrank.operators.day_lists import cumulative_lists
from adrank.operators.topk import top_k
from adrank.schemas import MODEL_CTR, MODEL_VIEWS
from adrank.session import fresh_work_dir, stage

DEFAULT_K = 20


def view_order():
    """Views descending, then product id ascending."""
    return [F.col("views").desc(), F.col("product_id").asc()]


def ctr_order():
    """CTR descending, then product id ascending."""
    return [F.col("ctr").desc(), F.col("product_id").asc()]


# --------------------------------------------------------------------------- counts


def daily_view_counts(
    views: DataFrame,
    advertisers: DataFrame,
    first: str | dt.date | None = None,
    last: str | dt.date | None = None,
    cutoff: str = "none",
) -> DataFrame:
    """Views per (day, advertiser_id, product_id) over counted rows.

    ``cutoff`` selects which rows count: ``'none'`` every row, ``'run'`` only
    rows that landed before their own day's run (D + 1 at 01:00 UTC).
    ``'split'`` counts every row, those of the run (``in_time``) apart from later ones.
    """
    rows = counted_rows(views, active_ids(advertisers), first, last, extra=_cutoff_filter(cutoff))
    return count_views(rows, _count_keys(cutoff))


def daily_ad_counts(
    ads: DataFrame,
    advertisers: DataFrame,
    first: str | dt.date | None = None,
    last: str | dt.date | None = None,
    cutoff: str = "none",
) -> DataFrame:
    """Impressions and clicks per (day, advertiser_id, product_id), zero-filled."""
    rows = counted_rows(ad_type_rows(ads), active_ids(advertisers), first, last, extra=_cutoff_filter(cutoff))
    return count_ad_events(rows, _count_keys(cutoff))


def _cutoff_filter(cutoff: str):
    if cutoff in ("none", "split"):
        return None
    if cutoff == "run":
        return before_cutoff("day", "logged_at")
    raise ValueError(f"unknown cutoff {cutoff!r}; use 'none', 'run' or 'split'")


def _count_keys(cutoff: str) -> list[str | Column]:
    keys = ["day", "advertiser_id", "product_id"]
    return [*keys, before_cutoff("day", "logged_at").alias("in_time")] if cutoff == "split" else keys


# --------------------------------------------------------------------------- ranking steps


def rank_views(counts: DataFrame, k: int = DEFAULT_K, group: str = "day", stamp_days: int = 1) -> DataFrame:
    """Top k products per (group, advertiser) by views; ``rec_date = group + stamp_days``."""
    ranked = top_k(counts, [group, "advertiser_id"], view_order(), k)
    return ranked.select(
        "advertiser_id",
        "product_id",
        F.col("views").cast("long").alias("views"),
        "rank",
        F.date_add(F.col(group), stamp_days).alias("rec_date"),
    )


def rank_ctr(
    counts: DataFrame, k: int = DEFAULT_K, formula: str = "share", group: str = "day", stamp_days: int = 1
) -> DataFrame:
    """Top k clicked products per (group, advertiser) by CTR; ``rec_date = group + stamp_days``."""
    scored = counts.where(F.col("clicks") > 0).withColumn("ctr", ctr_formula("clicks", "impressions", formula))
    ranked = top_k(scored, [group, "advertiser_id"], ctr_order(), k)
    return ranked.select(
        "advertiser_id",
        "product_id",
        F.col("clicks").cast("long").alias("clicks"),
        F.col("impressions").cast("long").alias("impressions"),
        "ctr",
        "rank",
        F.date_add(F.col(group), stamp_days).alias("rec_date"),
    )


# --------------------------------------------------------------------------- public rankings


def top_products(
    views: DataFrame, advertisers: DataFrame, day: str | dt.date, k: int = DEFAULT_K, cutoff: str = "none"
) -> DataFrame:
    """Each active advertiser's k most viewed products on ``day``, stamped ``day + 1``."""
    d = as_date(day)
    return rank_views(daily_view_counts(views, advertisers, d, d, cutoff), k)


def top_ctr(
    ads: DataFrame,
    advertisers: DataFrame,
    day: str | dt.date,
    k: int = DEFAULT_K,
    formula: str = "share",
    cutoff: str = "none",
) -> DataFrame:
    """Each active advertiser's k best-CTR products on ``day``, stamped ``day + 1``.

    A day without any click gives no rows (and no error).
    """
    d = as_date(day)
    return rank_ctr(daily_ad_counts(ads, advertisers, d, d, cutoff), k, formula)


def top_products_through(
    views: DataFrame,
    advertisers: DataFrame,
    first: str | dt.date | None,
    last: str | dt.date,
    k: int = DEFAULT_K,
    stamp_days: int = 0,
) -> DataFrame:
    """Most viewed over all counted rows with day in ``[first, last]`` as one period.

    ``first=None`` gives the cumulative ranking through ``last``.
    """
    end = as_date(last)
    rows = counted_rows(views, active_ids(advertisers), first, end)
    counts = count_views(rows.withColumn("period_end", F.lit(end)), ["period_end", "advertiser_id", "product_id"])
    return rank_views(counts, k, group="period_end", stamp_days=stamp_days)


def top_products_cumulative(
    views: DataFrame, advertisers: DataFrame, day: str | dt.date, k: int = DEFAULT_K
) -> DataFrame:
    """Most viewed over all history up to and including ``day``, stamped ``day``."""
    return top_products_through(views, advertisers, None, day, k, stamp_days=0)


def top_products_trailing_week(
    views: DataFrame, advertisers: DataFrame, day: str | dt.date, k: int = DEFAULT_K, days: int = 7
) -> DataFrame:
    """Most viewed over the ``days`` days ending on ``day``, stamped ``day + 1``."""
    end = as_date(day)
    return top_products_through(views, advertisers, end - dt.timedelta(days=days - 1), end, k, stamp_days=1)


def top_ctr_cumulative(
    ads: DataFrame, advertisers: DataFrame, day: str | dt.date, k: int = DEFAULT_K, formula: str = "ratio"
) -> DataFrame:
    """Best clicks per impression over all history through ``day``, stamped ``day``.

    Products with clicks and no impression score +Infinity and come first.
    """
    end = as_date(day)
    rows = counted_rows(ad_type_rows(ads), active_ids(advertisers), None, end)
    counts = count_ad_events(rows.withColumn("period_end", F.lit(end)), ["period_end", "advertiser_id", "product_id"])
    return rank_ctr(counts, k, formula, group="period_end", stamp_days=0)


def cumulative_rankings_each_day(
    views: DataFrame, advertisers: DataFrame, first: str | dt.date, last: str | dt.date, k: int = DEFAULT_K
) -> DataFrame:
    """The cumulative most-viewed ranking for every day in ``[first, last]`` in one job.

    Daily counts are added up over the days once for each product, and every day's list is read off
    these running totals, so only listed products are shuffled by day.
    """
    start, end = as_date(first), as_date(last)
    counts = daily_view_counts(views, advertisers, None, end)
    listed = cumulative_lists(stage(counts, f"{fresh_work_dir(views.sparkSession, 'cumulative')}/daily"), start, end, k)
    return listed.select("advertiser_id", "product_id", "views", "rank", F.col("as_of").alias("rec_date"))


# --------------------------------------------------------------------------- both models


def model_rows(view_ranking: DataFrame | None, ctr_ranking: DataFrame | None) -> DataFrame:
    """Stack both rankings with a ``model`` column; the other model's scores are null."""
    parts = []
    if view_ranking is not None:
        parts.append(
            view_ranking.select(
                F.lit(MODEL_VIEWS).alias("model"),
                "advertiser_id",
                "product_id",
                F.col("rank").cast("int").alias("rank"),
                F.col("views").cast("long").alias("views"),
                F.lit(None).cast("long").alias("clicks"),
                F.lit(None).cast("long").alias("impressions"),
                F.lit(None).cast("double").alias("ctr"),
                "rec_date",
            )
        )
    if ctr_ranking is not None:
        parts.append(
            ctr_ranking.select(
                F.lit(MODEL_CTR).alias("model"),
                "advertiser_id",
                "product_id",
                F.col("rank").cast("int").alias("rank"),
                F.lit(None).cast("long").alias("views"),
                F.col("clicks").cast("long").alias("clicks"),
                F.col("impressions").cast("long").alias("impressions"),
                F.col("ctr").cast("double").alias("ctr"),
                "rec_date",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rankings_for_days(
    views: DataFrame,
    ads: DataFrame,
    advertisers: DataFrame,
    first: str | dt.date,
    last: str | dt.date,
    k: int = DEFAULT_K,
    cutoff: str = "none",
) -> DataFrame:
    """Both models for every day in ``[first, last]``: what daily runs would write."""
    v = rank_views(daily_view_counts(views, advertisers, first, last, cutoff), k)
    c = rank_ctr(daily_ad_counts(ads, advertisers, first, last, cutoff), k)
    return model_rows(v, c)


def rankings_at_cutoff(
    views: DataFrame, ads: DataFrame, advertisers: DataFrame, day: str | dt.date, k: int = DEFAULT_K
) -> DataFrame:
    """Both models for ``day`` from the rows that had landed when its run started.

    The cutoff is a literal instant, so it reaches the Parquet scan as a
    pushed filter on ``logged_at``.
    """
    landed = F.col("logged_at") < F.lit(cutoff_instant(day))
    return rankings_for_days(views.where(landed), ads.where(landed), advertisers, day, day, k)
