"""Lists that stay full: where the last day brings too few products, earlier days fill them up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adrank.functions.dates import as_date, calendar_days
from adrank.functions.rates import ctr as ctr_formula
from adrank.operators.topk import top_k
from adrank.plans.rankings import DEFAULT_K, daily_ad_counts, daily_view_counts
from adrank.schemas import MODEL_CTR, MODEL_VIEWS


def _filled(scores: DataFrame, first: dt.date, last: dt.date, k: int) -> DataFrame:
    """From ``scores (day, advertiser_id, product_id, score)``, the lists of every date in ``[first, last]``.

    A list takes products by their latest day, so it only reaches back to a day if fewer than k
    products have a later one. Of that day, fewer than k are taken by then, and k are wanted at
    most: its best 2k - 1 products are all that any list can need. These few are shuffled by
    advertiser before they are spread over the dates that they may be listed on.
    """
    best = top_k(scores, ["day", "advertiser_id"], [F.desc("score"), F.asc("product_id")], 2 * k - 1)
    # A given number of partitions is kept: merged by their size now, they would be large once spread.
    best = best.repartition(int(scores.sparkSession.conf.get("spark.sql.shuffle.partitions")), "advertiser_id")
    later = F.lead("day").over(Window.partitionBy("advertiser_id", "product_id").orderBy("day"))
    dates = calendar_days(F.greatest(F.date_add("day", 1), F.lit(first)), F.least(F.coalesce("until", F.lit(last)), F.lit(last)))
    held = best.withColumn("until", later).withColumn("rec_date", F.explode(dates)).withColumnRenamed("day", "source_day")
    order: list[Column] = [F.desc("source_day"), F.desc("score"), F.asc("product_id")]
    return top_k(held.drop("rank"), ["rec_date", "advertiser_id"], order, k)


def complete_lists(
    views: DataFrame, ads: DataFrame, advertisers: DataFrame, first: str | dt.date, last: str | dt.date, k: int = DEFAULT_K
) -> DataFrame:
    """Both models' lists for every date in ``[first, last]``, filled up from all earlier days.

    Products come in the order of the latest day on which they were viewed (or clicked), then by
    that day's score. A list is short only if no further product was ever viewed (or clicked).
    """
    lo, hi = as_date(first), as_date(last)
    until = hi - dt.timedelta(days=1)
    by_views = daily_view_counts(views, advertisers, None, until).withColumn("score", F.col("views").cast("double"))
    by_ctr = daily_ad_counts(ads, advertisers, None, until).where("clicks > 0")
    by_ctr = by_ctr.withColumn("score", ctr_formula("clicks", "impressions", "share"))
    columns = ["model", "advertiser_id", "product_id", "rank", "score", "source_day", "rec_date"]
    parts = [
        _filled(scores.select("day", "advertiser_id", "product_id", "score"), lo, hi, k).withColumn("model", F.lit(model))
        for model, scores in ((MODEL_VIEWS, by_views), (MODEL_CTR, by_ctr))
    ]
    return parts[0].select(*columns).unionByName(parts[1].select(*columns))
