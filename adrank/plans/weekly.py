"""The weekly report: how each advertiser's traffic moved, and which products moved it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adrank.functions.dates import as_date
from adrank.operators.cleaning import with_day
from adrank.operators.topk import ordered_list, top_k
from adrank.plans.rankings import daily_ad_counts, daily_view_counts


def weekly_advertiser_report(
    views: DataFrame, ads: DataFrame, advertisers: DataFrame, first: str | dt.date, last: str | dt.date, n: int = 3
) -> DataFrame:
    """One row per active advertiser and week that has traffic in it or in the week before.

    A week is the seven days up to ``week_end``: ``first`` and every seventh date until ``last``.
    Rows are counted by week from the start, and each week's counts also stand as the next week's
    ``previous`` ones, so no week is joined with another.
    """
    lo, hi = as_date(first), as_date(last)
    keys = ["advertiser_id", "week_end"]
    in_report = F.col("week_end").between(F.lit(lo), F.lit(hi))

    def by_week(log: DataFrame) -> DataFrame:
        """The rows of the report's weeks and the one before, each dated to the end of its week."""
        end = F.date_add(F.lit(lo), (7 * F.ceil(F.datediff("day", F.lit(lo)) / 7)).cast("int"))
        return with_day(log, lo - dt.timedelta(days=13), hi).drop("date").withColumn("day", end)

    viewed = daily_view_counts(by_week(views), advertisers)
    # Ad events are only reported by advertiser, so its products are counted as one.
    any_product = by_week(ads).where(F.col("product_id").isNotNull()).withColumn("product_id", F.lit("any"))
    shown = daily_ad_counts(any_product, advertisers).drop("product_id")

    measures = ["views", "impressions", "clicks"]
    totals = (
        viewed.groupBy("day", "advertiser_id").agg(F.sum("views").alias("views"))
        .unionByName(shown, allowMissingColumns=True)
        .withColumn("days_later", F.explode(F.array(F.lit(0), F.lit(7))))
        .withColumn("week_end", F.date_add("day", F.col("days_later")))
        .where(in_report)
        .groupBy(*keys)
        .agg(*[
            F.coalesce(F.sum(F.when(F.col("days_later") == days, F.col(m))), F.lit(0)).alias(f"{prefix}{m}")
            for m in measures for prefix, days in (("", 0), ("previous_", 7))
        ])
    )

    def week(days: int) -> Column:
        """A product's views in the week ``days`` later; null without any."""
        weeks = Window.partitionBy("advertiser_id", "product_id").orderBy(F.unix_date("day"))
        return F.sum("views").over(weeks.rangeBetween(days, days))

    # A product that is no longer viewed has no row in the week that lost its views: the week before adds it.
    changes = F.array(
        F.struct(F.col("day").alias("week_end"), (F.col("views") - F.coalesce("before", F.lit(0))).alias("change")),
        F.struct(F.when(F.col("after").isNull(), F.date_add("day", 7)).alias("week_end"), (-F.col("views")).alias("change")),
    )
    moved = viewed.withColumns({"before": week(-7), "after": week(7)}).select("advertiser_id", "product_id", F.inline(changes))
    moved = moved.where(in_report & (F.col("change") != 0)).withColumn("up", F.col("change") > 0)
    most = top_k(moved, [*keys, "up"], [F.desc(F.abs("change")), F.asc("product_id")], n)
    most = most.withColumn("product", F.struct("product_id", "change")).groupBy(*keys).agg(ordered_list([F.col("rank")], "product", "moved"))
    products = F.coalesce("moved", F.array().cast("array<struct<product_id: string, change: long>>"))
    return totals.join(most, keys, "left").select(
        *totals.columns,
        F.filter(products, lambda p: p["change"] > 0).alias("gained"),
        F.filter(products, lambda p: p["change"] < 0).alias("lost"),
    )
