"""Whether being recommended brings a product more traffic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adrank.functions.dates import as_date
from adrank.functions.rates import ctr as ctr_formula
from adrank.operators.topk import top_k
from adrank.plans.rankings import DEFAULT_K, daily_ad_counts, daily_view_counts
from adrank.schemas import MODEL_CTR, MODEL_VIEWS

MEASURES = ["views", "impressions", "clicks"]


def recommendation_effect(
    views: DataFrame, ads: DataFrame, advertisers: DataFrame, first: str | dt.date, last: str | dt.date, k: int = DEFAULT_K
) -> DataFrame:
    """Next-day traffic of products that just made a list against that of equals that just didn't.

    If the last product on a list has the score of the first one left out, only their ids decided,
    which is as good as chance: all products of that score form a trial. One row per model and
    measure, for the lists served on ``[first, last]``: the means over all trials of both sides'
    averages, and the standard error of their difference.
    """
    lo, hi = as_date(first), as_date(last)
    before, until = lo - dt.timedelta(days=1), hi - dt.timedelta(days=1)  # the days whose lists were served
    viewed = daily_view_counts(views, advertisers, before, hi, cutoff="split")
    shown = daily_ad_counts(ads, advertisers, before, hi, cutoff="split")
    # The next day's traffic of a product is summed beside its counts, so no day is joined with another.
    next_day = Window.partitionBy("advertiser_id", "product_id").orderBy(F.unix_date("day")).rangeBetween(1, 1)
    counts = viewed.unionByName(shown, allowMissingColumns=True)
    counts = counts.withColumns({f"next_{m}": F.coalesce(F.sum(m).over(next_day), F.lit(0)) for m in MEASURES})
    of_views = F.col("views").isNotNull()
    scored = counts.where(F.col("in_time") & (F.col("day") <= F.lit(until)) & (of_views | (F.col("clicks") > 0))).select(
        F.when(of_views, MODEL_VIEWS).otherwise(MODEL_CTR).alias("model"),
        "day",
        "advertiser_id",
        "product_id",
        F.when(of_views, F.col("views").cast("double")).otherwise(ctr_formula("clicks", "impressions", "share")).alias("score"),
        *[F.col(f"next_{m}").alias(m) for m in MEASURES],
    )
    lists = ["model", "day", "advertiser_id"]
    near = top_k(scored, lists, [F.desc("score")], k, ties=True)
    listed = F.col("place") <= k
    trials = (
        near.withColumn("place", F.row_number().over(Window.partitionBy(*lists).orderBy("rank", "product_id")))
        .groupBy(*lists, "rank")
        .agg(
            F.max("place").alias("last_place"),
            *[F.avg(F.when(side, F.col(m))).alias(f"{m}_{name}") for m in MEASURES for name, side in (("listed", listed), ("unlisted", ~listed))],
        )
        .where(F.col("last_place") > k)  # equals on both sides of the list's end
    )
    rows = []
    for model in (MODEL_VIEWS, MODEL_CTR):
        of_model = F.col("model") == model
        number = F.count_if(of_model)
        for m in MEASURES:
            a, b = F.when(of_model, F.col(f"{m}_listed")), F.when(of_model, F.col(f"{m}_unlisted"))
            rows.append(
                F.struct(
                    F.lit(model).alias("model"),
                    F.lit(m).alias("measure"),
                    number.alias("trials"),
                    F.avg(a).alias("listed_mean"),
                    F.avg(b).alias("unlisted_mean"),
                    F.try_divide(F.stddev_samp(a - b), F.sqrt(number)).alias("standard_error"),
                )
            )
    return trials.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))
