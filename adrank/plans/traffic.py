"""What the logs say about the lists: days that distort them, and how many past days they should use."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adrank.functions.dates import as_date, calendar_days
from adrank.operators.cleaning import active_ids, ad_type_rows, keep_active, with_day
from adrank.operators.day_lists import drawn_by_window
from adrank.plans.rankings import DEFAULT_K, daily_ad_counts, daily_view_counts
from adrank.schemas import MODEL_CTR, MODEL_VIEWS
from adrank.session import fresh_work_dir, stage


def _median(values: Column) -> Column:
    """Median of a non-empty array; the mean of the middle two if their number is even."""
    ordered, size = F.array_sort(values), F.size(values)
    return (F.get(ordered, ((size - 1) / 2).cast("int")) + F.get(ordered, (size / 2).cast("int"))) / 2


def traffic_anomalies(
    views: DataFrame,
    ads: DataFrame,
    advertisers: DataFrame,
    first: str | dt.date,
    last: str | dt.date,
    history_days: int = 14,
    factor: float = 6.0,
) -> DataFrame:
    """Days in ``[first, last]`` on which an active advertiser's traffic leaves its usual level.

    The level is the median of the ``history_days`` days before, a day without rows counting 0. A
    day is reported if it differs by more than ``factor`` times the median deviation of those days,
    or ``factor`` events where they hardly vary. The logs are reduced to daily counts first, so what
    follows grows with advertisers and days only.
    """
    start, end, active = as_date(first) - dt.timedelta(days=history_days), as_date(last), active_ids(advertisers)
    measure = F.concat("type", F.lit("s")).alias("measure")
    events = with_day(views, start, end).select("advertiser_id", "day", F.lit("views").alias("measure"))
    events = events.unionByName(with_day(ad_type_rows(ads), start, end).select("advertiser_id", "day", measure))
    counts = keep_active(events, active).groupBy("advertiser_id", "day", "measure").agg(F.count(F.lit(1)).alias("observed"))
    every_day = active.select("advertiser_id", F.explode(calendar_days(F.lit(start), F.lit(end))).alias("day")).select(
        "*", F.explode(F.array(F.lit("views"), F.lit("impressions"), F.lit("clicks"))).alias("measure")
    )
    before = Window.partitionBy("advertiser_id", "measure").orderBy("day").rowsBetween(-history_days, -1)
    return (
        every_day.join(counts, ["advertiser_id", "day", "measure"], "left")
        .withColumn("observed", F.coalesce("observed", F.lit(0)).cast("long"))
        .withColumn("before", F.collect_list("observed").over(before))
        .where(F.col("day") >= F.lit(as_date(first)))
        .withColumn("baseline", _median(F.col("before")))
        .withColumn("spread", _median(F.transform("before", lambda n: F.abs(n - F.col("baseline")))))
        .where(F.abs(F.col("observed") - F.col("baseline")) > factor * F.greatest("spread", F.lit(1.0)))
        .select("advertiser_id", "day", "measure", "observed", "baseline", "spread")
    )


def compare_ranking_windows(
    views: DataFrame,
    ads: DataFrame,
    advertisers: DataFrame,
    first: str | dt.date,
    last: str | dt.date,
    windows: tuple[int, ...] = (1, 7, 28, 0),
    k: int = DEFAULT_K,
) -> DataFrame:
    """Views and clicks that each model's lists draw on their day, by the number of past days they use.

    Lists are built for every day in ``[first, last]`` from the ``windows`` days before it; 0 stands
    for all. Each log is read once, into daily counts.
    """
    lo, hi = as_date(first), as_date(last)
    none = F.lit(0).cast("long")
    viewed = daily_view_counts(views, advertisers, None, hi).withColumns({"impressions": none, "clicks": none})
    shown = daily_ad_counts(ads, advertisers, None, hi).withColumn("views", none)
    daily = stage(viewed.unionByName(shown), f"{fresh_work_dir(views.sparkSession, 'windows')}/daily")
    return compare_windows_of_counts(daily, lo, hi, windows, k)


def compare_windows_of_counts(daily: DataFrame, lo: dt.date, hi: dt.date, windows: tuple[int, ...], k: int) -> DataFrame:
    """``compare_ranking_windows`` from counts ``(day, advertiser_id, product_id, views, impressions, clicks)``.

    A product may have several rows a day.
    """
    drawn = drawn_by_window(daily, lo, hi, windows, k)
    that_day = daily.where(F.col("day") >= F.lit(lo))
    total = {c: that_day.select(F.sum(c)).scalar() for c in ("views", "clicks")}
    models = F.explode(F.array(F.lit(MODEL_VIEWS), F.lit(MODEL_CTR))).alias("model")
    rows = daily.sparkSession.range(1).select(models).select("model", F.explode(F.array(*map(F.lit, windows))).alias("window_days"))
    found = rows.join(drawn, ["model", "window_days"], "left").fillna(0, ["lists", "views", "clicks"])
    return found.select(
        "model",
        "window_days",
        "lists",
        "views",
        F.try_divide("views", total["views"]).alias("view_share"),
        "clicks",
        F.try_divide("clicks", total["clicks"]).alias("click_share"),
    )
