"""Estimates and models over the logs.

* Sketch-style summaries (distinct products, heavy hitters, quantiles) that
  stay within stated error bounds.
* A sampled CTR estimate.
* Empirical-Bayes CTR: a beta prior per advertiser, used both to rank products
  and to predict click probability on later days.
* A next-day view forecast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adrank.functions.dates import as_date, calendar_days, utc_date_of
from adrank.operators.beta_binomial import fit_priors
from adrank.operators.cleaning import active_ids, ad_type_rows, counted_rows, keep_active, with_day
from adrank.operators.counting import count_ad_events, count_views
from adrank.operators.topk import top_k
from adrank.plans.rankings import DEFAULT_K, daily_view_counts, view_order
from adrank.schemas import CLICK
from adrank.session import checkpoint_root


def product_variety_by_day(views: DataFrame, advertisers: DataFrame) -> DataFrame:
    """Distinct products viewed per active advertiser and day, as ``products_estimate``.

    Counted exactly: Spark plans the distinct count as a two-level
    aggregation on (day, advertiser, product), which spreads a hot advertiser
    over many tasks, and an exact count meets any error bound (HyperLogLog
    could not guarantee exact results for small counts).
    """
    rows = counted_rows(views, active_ids(advertisers))
    return rows.groupBy("day", "advertiser_id").agg(
        F.count_distinct("product_id").cast("double").alias("products_estimate")
    )


def heavy_viewed_products(views: DataFrame, advertisers: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """The k most viewed products per active advertiser over the whole span.

    Counts are exact (so they satisfy any count-error bound); the per-product
    counting is a partial/final aggregation and the top-k keeps at most k rows
    per advertiser per task before its shuffle, so memory stays bounded per task.
    """
    counts = count_views(counted_rows(views, active_ids(advertisers)), ["advertiser_id", "product_id"])
    return top_k(counts, ["advertiser_id"], view_order(), k).select(
        "advertiser_id", "product_id", F.col("views").cast("long").alias("views_estimate")
    )


def product_view_quantiles(views: DataFrame, advertisers: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of daily per-product view counts per advertiser.

    ``percentile_approx`` returns values from the data whose rank is within
    ``n / accuracy`` of the target rank.
    """
    daily = daily_view_counts(views, advertisers)
    return daily.groupBy("advertiser_id").agg(
        F.count(F.lit(1)).alias("values"),
        F.percentile_approx("views", [0.5, 0.9], accuracy).alias("q"),
    ).select(
        "advertiser_id",
        "values",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
    )


def sampled_advertiser_ctr(
    ads: DataFrame, advertisers: DataFrame, fraction: float = 0.1, seed: int = 20251001
) -> DataFrame:
    """Daily CTR per active advertiser estimated from a uniform row sample.

    Each eligible row is kept independently with probability ``fraction``
    (Bernoulli sampling, before any shuffle), so only the sample is aggregated.
    """
    eligible = ad_type_rows(counted_rows_any_product(ads, advertisers))
    sample = eligible.sample(withReplacement=False, fraction=fraction, seed=seed)
    return sample.groupBy("day", "advertiser_id").agg(
        F.count(F.lit(1)).alias("sampled"),
        (F.count_if(F.col("type") == CLICK) / F.count(F.lit(1))).alias("ctr_estimate"),
    )


def counted_rows_any_product(log: DataFrame, advertisers: DataFrame) -> DataFrame:
    """Rows with a valid day of active advertisers, product id not required."""
    return keep_active(with_day(log), active_ids(advertisers))


def _clicks_and_trials(ads: DataFrame, advertisers: DataFrame, first=None, last=None) -> DataFrame:
    rows = counted_rows(ad_type_rows(ads), active_ids(advertisers), first, last)
    counts = count_ad_events(rows, ["advertiser_id", "product_id"])
    return counts.select(
        "advertiser_id",
        "product_id",
        F.col("clicks").cast("long").alias("clicks"),
        (F.col("clicks") + F.col("impressions")).cast("long").alias("trials"),
    ).where(F.col("trials") > 0)


def smoothed_ctr_ranking(ads: DataFrame, advertisers: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Products ranked by CTR shrunk toward the advertiser's fitted beta prior.

    ``score = (clicks + alpha) / (trials + alpha + beta)``, so one lucky click
    no longer beats a product with a long, steady record. Advertisers with
    fewer than two products have no prior and are left out.
    """
    per_product = _clicks_and_trials(ads, advertisers)
    priors = fit_priors(per_product)
    scored = per_product.join(priors, "advertiser_id").withColumn(
        "score", (F.col("clicks") + F.col("alpha")) / (F.col("trials") + F.col("alpha") + F.col("beta"))
    )
    ranked = top_k(scored, ["advertiser_id"], [F.col("score").desc(), F.col("product_id").asc()], k)
    return ranked.select("advertiser_id", "product_id", "clicks", "trials", "alpha", "beta", "score", "rank")


def _known(train: DataFrame, wanted: DataFrame) -> DataFrame:
    """The products of ``wanted`` with the clicks and trials that they and their advertisers have in ``train``."""
    priors = fit_priors(train).select("advertiser_id", (F.col("alpha") + F.col("beta")).alias("strength"))
    advertisers = train.groupBy("advertiser_id").agg(F.sum("clicks").alias("all_clicks"), F.sum("trials").alias("all_trials"))
    overall = train.select(F.sum("clicks") / F.sum("trials")).scalar()
    found = wanted.join(train, ["advertiser_id", "product_id"], "left")
    found = found.join(advertisers, "advertiser_id", "left").join(priors, "advertiser_id", "left")
    found = found.fillna(0, ["clicks", "trials", "all_clicks", "all_trials"])
    return found.withColumn("overall", F.coalesce(overall, F.lit(0.0)))


def _click_probability(least: float) -> Column:
    """A product's click share drawn toward its advertiser's, and that toward the overall one.

    Each is drawn with the weight of ``least`` events, or of the fitted prior if that is stronger.
    """
    share = (F.col("all_clicks") + least * F.col("overall")) / (F.col("all_trials") + least)
    strength = F.greatest("strength", F.lit(least))
    return (F.col("clicks") + strength * share) / (F.col("trials") + strength)


def learned_click_model(
    ads: DataFrame,
    advertisers: DataFrame,
    train_last: str | dt.date,
    test_first: str | dt.date,
    test_last: str | dt.date,
    strengths: tuple[float, ...] = (5.0, 20.0, 80.0, 320.0, 1280.0),
    held_days: int = 14,
) -> DataFrame:
    """Click probability per product learned from days up to ``train_last``, scored on test days.

    The model is hierarchical: products share a beta prior with those of their advertiser, and
    advertisers are drawn toward the overall share, so one without any click is not predicted at 0.
    How strongly is the one of ``strengths`` that predicts the last ``held_days`` training days best
    from those before. Test rows are only counted.
    """
    checkpoint_root(ads.sparkSession)
    split = F.lit(as_date(train_last) - dt.timedelta(days=held_days))
    part = (
        F.when(F.col("day") <= split, "early")
        .when(F.col("day") <= F.lit(as_date(train_last)), "held")
        .when(F.col("day") >= F.lit(as_date(test_first)), "test")
    )
    rows = counted_rows(ad_type_rows(ads), active_ids(advertisers), None, test_last).withColumn("part", part)
    product = ["advertiser_id", "product_id"]
    counts = (
        count_ad_events(rows.where("part IS NOT NULL"), ["part", *product])
        .select("part", *product, "clicks", (F.col("clicks") + F.col("impressions")).alias("trials"))
        .checkpoint()
    )

    def counted(name: str) -> DataFrame:
        return counts.where(F.col("part") == name).select(
            *product, F.col("trials").cast("long").alias("test_events"), F.col("clicks").cast("long").alias("test_clicks")
        )

    def log_loss(p: Column) -> Column:
        p = F.greatest(F.least(p, F.lit(1 - 1e-9)), F.lit(1e-9))
        return -F.sum(F.col("test_clicks") * F.ln(p) + (F.col("test_events") - F.col("test_clicks")) * F.ln(1 - p))

    held = _known(counts.where("part = 'early'").drop("part"), counted("held"))
    losses = held.agg(*(log_loss(_click_probability(s)) for s in strengths)).first()
    best = min(zip(losses, strengths))[1] if losses[0] is not None else strengths[0]
    train = counts.where("part <> 'test'").groupBy(*product).agg(F.sum("clicks").alias("clicks"), F.sum("trials").alias("trials"))
    return _known(train, counted("test")).select(
        *product, _click_probability(best).alias("p_click"), "test_events", "test_clicks"
    )


def view_demand_forecast(
    views: DataFrame,
    advertisers: DataFrame,
    as_of: str | dt.date | None = None,
    history_days: int = 14,
    half_life_days: float = 3.0,
) -> DataFrame:
    """Views per active advertiser and product forecast for the day after ``as_of``.

    The forecast is an exponentially weighted mean of the ``history_days``
    daily counts up to ``as_of`` (default: the latest logged day, leaving out
    rows that are dated after they arrived), a missing day counting as zero views, so a product's recent trend weighs most. One
    aggregation; no per-product state or driver loop.
    """
    if as_of is None:
        arrived = F.col("day") <= utc_date_of("logged_at")
        as_of = counted_rows(views, active_ids(advertisers), extra=arrived).agg(F.max("day")).first()[0]
    if as_of is None:
        as_of = "1970-01-01"  # no rows, so nothing to forecast either
    end = as_date(as_of)
    daily = daily_view_counts(views, advertisers, end - dt.timedelta(days=history_days - 1), end)
    last = F.lit(end)
    decay = 0.5 ** (1.0 / half_life_days)
    norm = sum(decay**j for j in range(history_days))
    age = F.datediff(last, F.col("day"))
    recent = daily.where((age >= 0) & (age < history_days))
    return recent.groupBy("advertiser_id", "product_id").agg(
        (F.sum(F.col("views") * F.pow(F.lit(decay), age)) / F.lit(norm)).alias("views_forecast")
    ).select(
        "advertiser_id",
        "product_id",
        F.date_add(F.lit(last), 1).alias("forecast_date"),
        "views_forecast",
    )


def forecast_accuracy(
    views: DataFrame,
    advertisers: DataFrame,
    first_target: str | dt.date,
    last_target: str | dt.date,
    history_days: int = 14,
    half_life_days: float = 3.0,
) -> DataFrame:
    """Held-out error of the view forecast, per advertiser, over the target days.

    For every target day X in ``[first_target, last_target]`` the forecast is
    made from the days before X only (as ``view_demand_forecast`` with
    ``as_of = X - 1``) and compared with the views actually counted on X. The
    naive forecast "same as the day before" is scored alongside. Each daily
    count is fanned out to the ``history_days`` target days it informs, so all
    targets are scored in one aggregation.
    """
    lo, hi = as_date(first_target), as_date(last_target)
    decay = 0.5 ** (1.0 / half_life_days)
    norm = sum(decay**j for j in range(history_days))
    daily = daily_view_counts(views, advertisers, lo - dt.timedelta(days=history_days), hi)
    keys = ["target", "advertiser_id", "product_id"]
    spread = daily.select(
        "advertiser_id",
        "product_id",
        "views",
        "day",
        F.explode(
            calendar_days(
                F.greatest(F.date_add("day", 1), F.lit(lo)), F.least(F.date_add("day", history_days), F.lit(hi))
            )
        ).alias("target"),
    )
    forecast = spread.groupBy(*keys).agg(
        (F.sum(F.col("views") * F.pow(F.lit(decay), F.datediff("target", "day") - 1)) / F.lit(norm)).alias("forecast"),
        F.sum(F.when(F.datediff("target", "day") == 1, F.col("views")).otherwise(0)).alias("naive"),
    )
    actual = daily.where(F.col("day") >= F.lit(lo)).select(
        F.col("day").alias("target"), "advertiser_id", "product_id", F.col("views").alias("actual")
    )
    scored = forecast.join(actual, keys, "full").select(
        "advertiser_id",
        F.coalesce("forecast", F.lit(0.0)).alias("forecast"),
        F.coalesce("naive", F.lit(0)).cast("double").alias("naive"),
        F.coalesce("actual", F.lit(0)).cast("double").alias("actual"),
    )
    return scored.groupBy("advertiser_id").agg(
        F.count(F.lit(1)).alias("scored"),
        F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("mae"),
        F.sqrt(F.avg(F.pow(F.col("forecast") - F.col("actual"), 2))).alias("rmse"),
        F.avg(F.abs(F.col("naive") - F.col("actual"))).alias("naive_mae"),
        F.sqrt(F.avg(F.pow(F.col("naive") - F.col("actual"), 2))).alias("naive_rmse"),
    )
