"""Audits of the raw logs and of the stored history.

Log audits show what validation catches and how traffic is spread; history
audits show the traces of reruns, gaps and list churn.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adrank.functions.dates import as_date, before_cutoff, calendar_days, parse_log_day, stored_rec_date, utc_date_of
from adrank.functions.rates import ctr_ratio, ctr_share
from adrank.operators.cleaning import active_ids, ad_type_rows, counted_rows, with_day
from adrank.operators.counting import count_ad_events, count_views
from adrank.operators.history import typed_history
from adrank.operators.ranking import global_rank
from adrank.operators.topk import top_k
from adrank.session import checkpoint_root
from adrank.plans.rankings import (
    DEFAULT_K,
    daily_ad_counts,
    daily_view_counts,
    model_rows,
    rank_ctr,
    rank_views,
    rankings_for_days,
    view_order,
)
from adrank.schemas import AD_EVENTS, CLICK, IMPRESSION, MODEL_CTR, MODEL_VIEWS, PRODUCT_VIEWS

# --------------------------------------------------------------------------- log audits


def log_quality_report(views: DataFrame, ads: DataFrame, advertisers: DataFrame) -> DataFrame:
    """Per log, counts of the defects validation must catch.

    One pass per log: rows are first grouped on all columns (``n`` copies of
    each distinct row), which gives ``repeated`` = rows minus distinct rows;
    every other count is a sum of ``n`` over the distinct rows with that
    defect. ``inactive`` counts rows whose id is not exactly on the allow-list.
    """
    listed = active_ids(advertisers).withColumn("listed", F.lit(True))

    def one(log: DataFrame, name: str, cols: list[str], has_type: bool) -> DataFrame:
        distinct_rows = log.groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).join(listed, "advertiser_id", "left")

        def rows_where(cond):
            return F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0)).cast("long")

        unknown = F.col("type").isNull() | ~F.col("type").isin(IMPRESSION, CLICK) if has_type else F.lit(False)
        return distinct_rows.agg(
            F.lit(name).alias("log"),
            rows_where(F.lit(True)).alias("rows"),
            rows_where(parse_log_day("date").isNull()).alias("no_day"),
            rows_where(F.col("advertiser_id").isNull()).alias("null_advertiser"),
            rows_where(F.col("product_id").isNull()).alias("null_product"),
            rows_where(unknown).alias("unknown_type"),
            F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("repeated"),
            rows_where(F.col("advertiser_id").isNotNull() & F.col("listed").isNull()).alias("inactive"),
        )

    return one(views, "product_views", PRODUCT_VIEWS.fieldNames(), False).unionByName(
        one(ads, "ad_events", AD_EVENTS.fieldNames(), True)
    )


def advertiser_daily_activity(views: DataFrame, ads: DataFrame, advertisers: DataFrame) -> DataFrame:
    """Views, impressions, clicks and products viewed per advertiser and day, active or not."""
    v = with_day(views).where(F.col("advertiser_id").isNotNull())
    a = with_day(ads).where(F.col("advertiser_id").isNotNull())
    v_counts = v.groupBy("day", "advertiser_id").agg(
        F.count(F.lit(1)).alias("views"), F.count_distinct("product_id").alias("products_viewed")
    )
    a_counts = count_ad_events(a, ["day", "advertiser_id"])
    flag = active_ids(advertisers).withColumn("active", F.lit(True))
    return (
        v_counts.join(a_counts, ["day", "advertiser_id"], "full")
        .join(flag, "advertiser_id", "left")
        .select(
            "day",
            "advertiser_id",
            F.coalesce("views", F.lit(0)).cast("long").alias("views"),
            F.coalesce("impressions", F.lit(0)).cast("long").alias("impressions"),
            F.coalesce("clicks", F.lit(0)).cast("long").alias("clicks"),
            F.coalesce("products_viewed", F.lit(0)).cast("long").alias("products_viewed"),
            F.coalesce("active", F.lit(False)).alias("active"),
        )
    )


def inactive_advertiser_traffic(views: DataFrame, ads: DataFrame, advertisers: DataFrame) -> DataFrame:
    """Traffic of advertisers not on the allow-list (compared exactly), which rankings leave out."""
    active = active_ids(advertisers)
    v = views.where(F.col("advertiser_id").isNotNull()).join(active, "advertiser_id", "left_anti")
    a = ads.where(F.col("advertiser_id").isNotNull()).join(active, "advertiser_id", "left_anti")
    vc = v.groupBy("advertiser_id").agg(F.count(F.lit(1)).alias("views"))
    ac = a.groupBy("advertiser_id").agg(F.count(F.lit(1)).alias("ad_events"))
    return vc.join(ac, "advertiser_id", "full").select(
        "advertiser_id",
        F.coalesce("views", F.lit(0)).cast("long").alias("views"),
        F.coalesce("ad_events", F.lit(0)).cast("long").alias("ad_events"),
    )


def idle_active_advertisers(views: DataFrame, ads: DataFrame, advertisers: DataFrame) -> DataFrame:
    """Allow-listed ids with no row in either log.

    Each log is first reduced to its distinct advertiser ids (a partial
    aggregation), so the anti join never sees raw traffic.
    """
    seen = views.select("advertiser_id").unionByName(ads.select("advertiser_id")).distinct()
    return active_ids(advertisers).join(seen, "advertiser_id", "left_anti")


def advertiser_traffic_share(views: DataFrame) -> DataFrame:
    """Each advertiser's share of all product views and its rank by views.

    The total comes from a scalar subquery and the rank from a distributed
    global rank, so no step moves all advertisers into one task.
    """
    counted = with_day(views).where(F.col("advertiser_id").isNotNull())
    per_adv = counted.groupBy("advertiser_id").agg(F.count(F.lit(1)).alias("views"))
    total = per_adv.select(F.sum("views")).scalar()
    shared = per_adv.withColumn("share", F.col("views") / total.cast("double"))
    ranked = global_rank(shared, [F.col("views").desc(), F.col("advertiser_id").asc()])
    return ranked.select("advertiser_id", F.col("views").cast("long").alias("views"), "share", "rank")


def late_arrival_summary(views: DataFrame, ads: DataFrame) -> DataFrame:
    """Per log and day: rows, rows that landed after the daily run's cutoff, and their share."""

    def one(log: DataFrame, name: str) -> DataFrame:
        return (
            with_day(log)
            .groupBy("day")
            .agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_if(~before_cutoff("day", "logged_at")).alias("late_rows"),
            )
            .select(
                F.lit(name).alias("log"),
                "day",
                "rows",
                "late_rows",
                (F.col("late_rows") / F.col("rows")).alias("late_share"),
            )
        )

    return one(views, "product_views").unionByName(one(ads, "ad_events"))


def new_products_by_day(views: DataFrame, advertisers: DataFrame) -> DataFrame:
    """Per active advertiser and day, how many products were viewed for the first time."""
    rows = counted_rows(views, active_ids(advertisers))
    first_seen = rows.groupBy("advertiser_id", "product_id").agg(F.min("day").alias("day"))
    return first_seen.groupBy("advertiser_id", "day").agg(F.count(F.lit(1)).alias("new_products"))


def top_list_view_share(
    views: DataFrame, advertisers: DataFrame, day: str | dt.date, k: int = DEFAULT_K
) -> DataFrame:
    """How much of each active advertiser's views on ``day`` its top-k list captures."""
    d = as_date(day)
    counts = count_views(counted_rows(views, active_ids(advertisers), d, d), ["advertiser_id", "product_id"])
    top = top_k(counts, ["advertiser_id"], view_order(), k)
    totals = counts.groupBy("advertiser_id").agg(F.sum("views").alias("total_views"))
    tops = top.groupBy("advertiser_id").agg(F.sum("views").alias("top_views"))
    return totals.join(tops, "advertiser_id").select(
        "advertiser_id",
        F.col("total_views").cast("long").alias("total_views"),
        F.col("top_views").cast("long").alias("top_views"),
        (F.col("top_views") / F.col("total_views")).alias("share"),
    )


def product_ctr_both_formulas(ads: DataFrame, advertisers: DataFrame) -> DataFrame:
    """CTR per active advertiser and product over all days, under both formulas."""
    rows = counted_rows(ad_type_rows(ads), active_ids(advertisers))
    counts = count_ad_events(rows, ["advertiser_id", "product_id"]).where(F.col("clicks") > 0)
    return counts.select(
        "advertiser_id",
        "product_id",
        "clicks",
        "impressions",
        ctr_share().alias("ctr_share"),
        ctr_ratio().alias("ctr_ratio"),
    )


# --------------------------------------------------------------------------- history audits


def history_duplicate_audit(top_20: DataFrame, top_20_ctr: DataFrame) -> DataFrame:
    """Stored lists holding a product more than once, and how many such products disagree on scores."""
    h = typed_history(top_20, top_20_ctr)
    per_product = h.groupBy("model", "advertiser_id", "rec_date", "product_id").agg(
        F.count(F.lit(1)).alias("n"),
        (
            (F.count_distinct(F.coalesce(F.col("views"), F.lit(-1))) > 1)
            | (F.count_distinct(F.coalesce(F.col("clicks"), F.lit(-1))) > 1)
            | (F.count_distinct(F.coalesce(F.col("impressions"), F.lit(-1))) > 1)
            | (F.count_distinct(F.coalesce(F.col("ctr"), F.lit(-1.0))) > 1)
        ).alias("differs"),
    )
    return (
        per_product.groupBy("model", "advertiser_id", "rec_date")
        .agg(
            F.sum("n").cast("long").alias("rows"),
            F.count(F.lit(1)).alias("products"),
            F.count_if(F.col("differs")).alias("conflicting"),
            F.max("n").alias("max_n"),
        )
        .where(F.col("max_n") > 1)
        .drop("max_n")
    )


def missing_run_dates(top_20: DataFrame, top_20_ctr: DataFrame) -> DataFrame:
    """Per model, dates strictly between its first and last stored date with no stored row."""
    dates = typed_history(top_20, top_20_ctr).select("model", "rec_date").distinct()
    bounds = dates.groupBy("model").agg(F.min("rec_date").alias("lo"), F.max("rec_date").alias("hi"))
    calendar = bounds.select(
        "model", F.explode(calendar_days(F.date_add("lo", 1), F.date_sub("hi", 1))).alias("rec_date")
    )
    return calendar.join(dates, ["model", "rec_date"], "left_anti")


def _stored_sets(top_20: DataFrame, top_20_ctr: DataFrame) -> DataFrame:
    return typed_history(top_20, top_20_ctr).select("model", "advertiser_id", "rec_date", "product_id").distinct()


def daily_list_churn(top_20: DataFrame, top_20_ctr: DataFrame) -> DataFrame:
    """Products entering and leaving each stored list against the previous stored list.

    Lists are sets of at most a few dozen products, gathered per (model,
    advertiser, date); the previous list comes from a window over that
    advertiser's dates, which is bounded by the number of run dates.
    """
    lists = _stored_sets(top_20, top_20_ctr).groupBy("model", "advertiser_id", "rec_date").agg(
        F.collect_set("product_id").alias("cur")
    )
    w = Window.partitionBy("model", "advertiser_id").orderBy("rec_date")
    with_prev = lists.select(
        "model",
        "advertiser_id",
        "rec_date",
        "cur",
        F.lag("rec_date").over(w).alias("prev_date"),
        F.lag("cur").over(w).alias("prev"),
    ).where(F.col("prev_date").isNotNull())
    return with_prev.select(
        "model",
        "advertiser_id",
        "rec_date",
        "prev_date",
        F.size(F.array_except("cur", "prev")).cast("long").alias("entered"),
        F.size(F.array_except("prev", "cur")).cast("long").alias("exited"),
    )


def recommendation_streaks(top_20: DataFrame) -> DataFrame:
    """Runs of consecutive dates on which a product stayed in its advertiser's most-viewed list.

    Classic gaps and islands: date minus its position among the product's
    dates is constant along a run.
    """
    dates = (
        top_20.select(
            F.col("adv_id").alias("advertiser_id"),
            "product_id",
            stored_rec_date("fecha_recom").alias("rec_date"),
        )
        .distinct()
    )
    w = Window.partitionBy("advertiser_id", "product_id").orderBy("rec_date")
    islands = dates.withColumn("island", F.date_sub("rec_date", F.row_number().over(w)))
    return islands.groupBy("advertiser_id", "product_id", "island").agg(
        F.min("rec_date").alias("start_date"), F.max("rec_date").alias("end_date")
    ).select(
        "advertiser_id",
        "product_id",
        "start_date",
        "end_date",
        (F.datediff("end_date", "start_date") + 1).cast("int").alias("days"),
    )


def model_list_jaccard(top_20: DataFrame, top_20_ctr: DataFrame) -> DataFrame:
    """Jaccard similarity of the two models' product sets per advertiser and date."""
    per_product = _stored_sets(top_20, top_20_ctr).groupBy("advertiser_id", "rec_date", "product_id").agg(
        F.count_if(F.col("model") == MODEL_VIEWS).alias("in_a"),
        F.count_if(F.col("model") == MODEL_CTR).alias("in_b"),
    )
    per_list = per_product.groupBy("advertiser_id", "rec_date").agg(
        F.count_if((F.col("in_a") > 0) & (F.col("in_b") > 0)).alias("shared"),
        F.count(F.lit(1)).alias("combined"),
        F.max("in_a").alias("has_a"),
        F.max("in_b").alias("has_b"),
    )
    return per_list.where((F.col("has_a") > 0) & (F.col("has_b") > 0)).select(
        "advertiser_id",
        "rec_date",
        "shared",
        "combined",
        (F.col("shared") / F.col("combined")).alias("jaccard"),
    )


def rolling_variety_by_day(top_20: DataFrame, top_20_ctr: DataFrame, days: int = 7) -> DataFrame:
    """Seven-day product variety of every advertiser for every date of the history at once.

    Each distinct (advertiser, product, date) is spread over the ``days``
    report dates whose window contains it (clipped to the last stored date),
    then counted distinct per (report date, advertiser): a fixed fan-out of
    ``days``, with no per-date loop.
    """
    triples = _stored_sets(top_20, top_20_ctr).select("advertiser_id", "product_id", "rec_date").distinct()
    last = triples.select(F.max("rec_date")).scalar()
    spread = triples.select(
        "advertiser_id",
        "product_id",
        F.explode(calendar_days(F.col("rec_date"), F.least(F.date_add("rec_date", days - 1), last))).alias("as_of"),
    )
    return spread.groupBy("as_of", "advertiser_id").agg(F.count_distinct("product_id").alias("products"))


def published_vs_recomputed(
    top_20: DataFrame,
    top_20_ctr: DataFrame,
    views: DataFrame,
    ads: DataFrame,
    advertisers: DataFrame,
    first_rec_date: str | dt.date,
    last_rec_date: str | dt.date,
    k: int = DEFAULT_K,
) -> DataFrame:
    """Stored lists against a recomputation from the logs, per model, advertiser and date."""
    lo, hi = as_date(first_rec_date), as_date(last_rec_date)
    stored = (
        typed_history(top_20, top_20_ctr, lo, hi)
        .groupBy("model", "advertiser_id", "rec_date")
        .agg(F.array_sort(F.collect_set("product_id")).alias("stored_products"))
    )
    recomputed = (
        rankings_for_days(views, ads, advertisers, lo - dt.timedelta(days=1), hi - dt.timedelta(days=1), k)
        .groupBy("model", "advertiser_id", "rec_date")
        .agg(F.array_sort(F.collect_set("product_id")).alias("recomputed_products"))
    )
    empty = F.array().cast("array<string>")
    return stored.join(recomputed, ["model", "advertiser_id", "rec_date"], "full").select(
        "model",
        "advertiser_id",
        "rec_date",
        F.coalesce("stored_products", empty).alias("stored_products"),
        F.coalesce("recomputed_products", empty).alias("recomputed_products"),
        (F.coalesce("stored_products", empty) == F.coalesce("recomputed_products", empty)).alias("same"),
    )


def late_data_restatement(
    views: DataFrame,
    ads: DataFrame,
    advertisers: DataFrame,
    first: str | dt.date,
    last: str | dt.date,
    k: int = DEFAULT_K,
) -> DataFrame:
    """Published lists that late rows would change: the ranking as the run saw it against the full one.

    Each log is scanned and aggregated once: every count is kept twice, over
    all rows and over the rows that landed before their day's cutoff, and
    both rankings are taken from the same aggregate. The aggregate is
    checkpointed (it is far smaller than the logs): otherwise column pruning
    would give each ranking its own narrower aggregate and scan the logs twice.
    """
    checkpoint_root(views.sparkSession)
    active = active_ids(advertisers)
    key = ["model", "advertiser_id", "rec_date"]
    on_time = before_cutoff("day", "logged_at")
    day_keys = ["day", "advertiser_id", "product_id"]

    v = (
        counted_rows(views, active, first, last)
        .groupBy(*day_keys)
        .agg(F.count(F.lit(1)).alias("views_all"), F.count_if(on_time).alias("views_seen"))
        .checkpoint()
    )
    a = (
        counted_rows(ad_type_rows(ads), active, first, last)
        .groupBy(*day_keys)
        .agg(
            F.count_if(F.col("type") == IMPRESSION).alias("impressions_all"),
            F.count_if(F.col("type") == CLICK).alias("clicks_all"),
            F.count_if(on_time & (F.col("type") == IMPRESSION)).alias("impressions_seen"),
            F.count_if(on_time & (F.col("type") == CLICK)).alias("clicks_seen"),
        )
        .checkpoint()
    )

    def ranked(which: str) -> DataFrame:
        vr = rank_views(
            v.where(F.col(f"views_{which}") > 0).select(*day_keys, F.col(f"views_{which}").alias("views")), k
        )
        cr = rank_ctr(
            a.select(
                *day_keys,
                F.col(f"impressions_{which}").alias("impressions"),
                F.col(f"clicks_{which}").alias("clicks"),
            ),
            k,
        )
        return model_rows(vr, cr).groupBy(*key).agg(
            F.array_sort(F.collect_list(F.struct("rank", "product_id"))).getField("product_id").alias(which)
        )

    empty = F.array().cast("array<string>")
    both = ranked("seen").join(ranked("all"), key, "full")
    return both.select(
        *key,
        F.coalesce("seen", empty).alias("cutoff_products"),
        F.coalesce("all", empty).alias("full_products"),
    ).where(F.col("cutoff_products") != F.col("full_products"))


def ranking_backtest(
    views: DataFrame,
    ads: DataFrame,
    advertisers: DataFrame,
    first: str | dt.date,
    last: str | dt.date,
    k: int = DEFAULT_K,
) -> DataFrame:
    """How well each model's list for day D predicts what happens on D + 1, the day it is served.

    For every list the daily runs of ``[first, last]`` produce: how many of
    its products were viewed, and how many were clicked, on the serving date.
    Each log is aggregated once per (day, advertiser, product) over
    ``[first, last + 1]`` and checkpointed; the rankings read the days up to
    ``last`` and the outcomes the days from ``first + 1``, so neither log is
    scanned twice and outcomes join as one row per product and day.
    """
    checkpoint_root(views.sparkSession)
    lo, hi = as_date(first), as_date(last)
    v = daily_view_counts(views, advertisers, lo, hi + dt.timedelta(days=1)).checkpoint()
    a = daily_ad_counts(ads, advertisers, lo, hi + dt.timedelta(days=1)).checkpoint()
    served = model_rows(
        rank_views(v.where(F.col("day") <= F.lit(hi)), k), rank_ctr(a.where(F.col("day") <= F.lit(hi)), k)
    ).select("model", "advertiser_id", "product_id", "rec_date")
    viewed = v.where(F.col("day") > F.lit(lo)).select(
        F.col("day").alias("rec_date"), "advertiser_id", "product_id", F.lit(True).alias("was_viewed")
    )
    clicked = a.where((F.col("day") > F.lit(lo)) & (F.col("clicks") > 0)).select(
        F.col("day").alias("rec_date"), "advertiser_id", "product_id", F.lit(True).alias("was_clicked")
    )
    keys = ["rec_date", "advertiser_id", "product_id"]
    return (
        served.join(viewed, keys, "left")
        .join(clicked, keys, "left")
        .groupBy("model", "advertiser_id", "rec_date")
        .agg(
            F.count(F.lit(1)).alias("listed"),
            F.count_if(F.col("was_viewed").isNotNull()).alias("viewed"),
            F.count_if(F.col("was_clicked").isNotNull()).alias("clicked"),
        )
        .select(
            "model",
            "advertiser_id",
            "rec_date",
            "listed",
            "viewed",
            "clicked",
            (F.col("viewed") / F.col("listed")).alias("view_hit_rate"),
            (F.col("clicked") / F.col("listed")).alias("click_hit_rate"),
        )
    )


def advertiser_activity_gaps(views: DataFrame, ads: DataFrame, advertisers: DataFrame) -> DataFrame:
    """Days inside the logs' span on which an allow-listed advertiser had no counted event.

    A counted event is a view, impression or click with a valid day. Both
    logs are reduced once to their distinct (day, advertiser) pairs, which are
    checkpointed (they are tiny next to the logs) and give both the span (two
    scalar subqueries) and the active days. Each listed advertiser's calendar
    is generated from the span and the active days are removed with an anti
    join, so the work is bounded by advertisers times days. A day before any
    row landed, or one that only rows dated after their arrival have, does not
    stretch the span.
    """
    checkpoint_root(views.sparkSession)
    active = active_ids(advertisers)
    arrival = utc_date_of("logged_at").alias("arrival")
    events = (
        with_day(views)
        .select("day", "advertiser_id", arrival)
        .unionByName(with_day(ad_type_rows(ads)).select("day", "advertiser_id", arrival))
        .groupBy("day", "advertiser_id")
        .agg(F.min("arrival").alias("earliest"), F.max("arrival").alias("latest"))
        .checkpoint()
    )
    seen = events.join(active, "advertiser_id", "left_semi")
    first = events.select(F.greatest(F.min("day"), F.min("earliest"))).scalar()
    last = events.where("day <= latest").select(F.max("day")).scalar()
    calendar = active.select("advertiser_id", F.explode(calendar_days(first, last)).alias("day"))
    return calendar.join(seen, ["advertiser_id", "day"], "left_anti")


__all__ = [
    "advertiser_activity_gaps",
    "advertiser_daily_activity",
    "advertiser_traffic_share",
    "daily_list_churn",
    "history_duplicate_audit",
    "idle_active_advertisers",
    "inactive_advertiser_traffic",
    "late_arrival_summary",
    "late_data_restatement",
    "log_quality_report",
    "missing_run_dates",
    "model_list_jaccard",
    "new_products_by_day",
    "product_ctr_both_formulas",
    "published_vs_recomputed",
    "recommendation_streaks",
    "rolling_variety_by_day",
    "ranking_backtest",
    "top_list_view_share",
]
