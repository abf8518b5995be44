"""The daily service over time: what each run landed, ranked and stored, and the reports that followed it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrank.functions.dates import as_date, calendar_days
from adrank.plans.ingest import land_runs
from adrank.plans.pipeline import stage, store_all
from adrank.plans.rankings import DEFAULT_K, rankings_for_days
from adrank.schemas import MODELS
from adrank.sources.history_store import HistoryStore


def run_days(
    views: DataFrame,
    ads: DataFrame,
    advertisers: DataFrame,
    first: str | dt.date,
    last: str | dt.date,
    store: HistoryStore,
    landing: str,
    staging: str,
    since: str | dt.date | None = None,
    k: int = DEFAULT_K,
) -> None:
    """Run the daily job for every day in ``[first, last]`` into one landing folder and one history.

    A run sees only rows that landed before it, so any number of days is landed and ranked in one
    pass, with the same result as a call for each day in turn. Repeating a call replaces its drops
    and its dates. ``since`` is the first drop that has not landed yet; by default all are taken.
    """
    logs = [
        land_runs(log, f"{landing}/{name}", f"{landing}/quarantine/{name}", last, since, has_type)
        for name, log, has_type in (("product_views", views, False), ("ad_events", ads, True))
    ]
    ranked = stage(rankings_for_days(*logs, advertisers, first, last, k, cutoff="run"), staging)
    store_all(store, ranked, first, last)


def weekly_reports(store: HistoryStore, first: str | dt.date, last: str | dt.date, days: int = 7, n: int = 3) -> DataFrame:
    """Per date in ``[first, last]`` and advertiser, statistics of its lists of the ``days`` days up to that date.

    A history row is spread over the dates whose window holds it, after the shuffle by advertiser; what
    is gathered per advertiser is bounded by the length of its lists.
    """
    lo, hi = as_date(first), as_date(last)
    stored = [
        store.read(model)
        .where(F.col("rec_date").between(F.lit(lo - dt.timedelta(days=days - 1)), F.lit(hi)))
        .select("advertiser_id", "product_id", "rec_date")
        for model in MODELS
    ]
    # A given number of partitions is kept: merged by their size now, they would be large once spread.
    tasks = int(store.spark.conf.get("spark.sql.shuffle.partitions"))
    rows = stored[0].unionByName(stored[1]).repartition(tasks, "advertiser_id")
    listed = rows.groupBy("advertiser_id", "product_id", "rec_date").agg(F.count("*").alias("models"))
    dates = calendar_days(F.greatest("rec_date", F.lit(lo)), F.least(F.date_add("rec_date", days - 1), F.lit(hi)))
    products = (
        listed.withColumn("as_of", F.explode(dates))
        .groupBy("as_of", "advertiser_id", "product_id")
        .agg(F.sum("models").alias("times"), F.count_if(F.col("models") == 2).alias("matches"))
    )
    ordered = F.array_sort(F.collect_list(F.struct((-F.col("times")).alias("order"), "product_id", "times")))
    return products.groupBy("as_of", "advertiser_id").agg(
        F.count("*").alias("products"),
        F.sum("matches").alias("matches"),
        F.transform(F.slice(ordered, 1, n), lambda p: F.struct(p["product_id"].alias("product_id"), p["times"].alias("times"))).alias(
            "most_recommended"
        ),
    )
