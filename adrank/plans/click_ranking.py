"""Lists ranked by the clicks that each product is expected to draw the next day, learned from both logs."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adrank.functions.dates import as_date, calendar_days, drop_day
from adrank.operators.cleaning import active_ids, ad_type_rows, counted_rows
from adrank.operators.counting import count_ad_events, count_views
from adrank.operators.topk import top_k
from adrank.plans.rankings import DEFAULT_K
from adrank.plans.traffic import compare_windows_of_counts
from adrank.session import fresh_work_dir, stage

PRODUCT = ["advertiser_id", "product_id"]
COUNTS = ["views", "impressions", "clicks"]
#: Days after which an event counts half: one feature for each count and each of these.
HALF_LIVES = (2, 7, 30)
FEATURES = [f"{c}_{h}" for c in COUNTS for h in HALF_LIVES]


def _seen_counts(views: DataFrame, ads: DataFrame, advertisers: DataFrame, last: dt.date) -> DataFrame:
    """Counts per day, product and ``seen``, the day whose run is the first that may use them; each log has rows of its own."""
    active, keys, none = active_ids(advertisers), ["day", "seen", *PRODUCT], F.lit(0).cast("long")
    seen = F.greatest("day", drop_day())
    viewed = count_views(counted_rows(views, active, None, last).withColumn("seen", seen), keys)
    shown = count_ad_events(counted_rows(ad_type_rows(ads), active, None, last).withColumn("seen", seen), keys)
    return viewed.withColumns({"impressions": none, "clicks": none}).unionByName(shown.withColumn("views", none))


def _with_sums(counts: DataFrame, as_of: dt.date) -> DataFrame:
    """``counts`` with each product's faded counts added up from row to row, and ``until``, when its next row is seen.

    All features of a product fade alike from day to day. So they are running sums, weighed as of
    one day, which hold until more of the product's rows are seen.
    """
    each = Window.partitionBy(*PRODUCT).orderBy("seen", "day")
    upto = each.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    age = F.datediff(F.lit(as_of), "day")
    counts = counts.repartition(*PRODUCT)  # before the many columns of the sums are there
    sums = [F.sum(F.col(c) * F.pow(F.lit(0.5), age / F.lit(h))).over(upto).alias(f"{c}_{h}") for c in COUNTS for h in HALF_LIVES]
    return counts.select("*", F.lead("seen").over(each).alias("until"), F.lit(as_of).alias("as_of"), *sums)


def _past_features(counts: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """FEATURES per product and ``target`` day in ``[start, end]``, from the counts seen before that day.

    ``counts`` may come with their sums, which are then used as they are.
    """
    sums = (counts if "as_of" in counts.columns else _with_sums(counts, end)).where(F.col("seen") < F.lit(end))
    # Of the rows seen on one day only the last, which has the sums of all, has days before the next.
    last = F.least(F.coalesce("until", F.lit(end)), F.lit(end))
    targets = calendar_days(F.greatest(F.date_add("seen", 1), F.lit(start)), last)
    ahead = F.datediff("as_of", "target") + 1
    return sums.withColumn("target", F.explode(targets)).select(
        *PRODUCT, "target", *((F.col(f"{c}_{h}") * F.pow(F.lit(2.0), ahead / F.lit(h))).alias(f"{c}_{h}") for c in COUNTS for h in HALF_LIVES)
    )


def _staged_counts(views: DataFrame, ads: DataFrame, advertisers: DataFrame, last: dt.date) -> DataFrame:
    """The counts and their sums, written once for all that is read from them."""
    counts = _with_sums(_seen_counts(views, ads, advertisers, last), last)
    return stage(counts, f"{fresh_work_dir(views.sparkSession, 'click_ranking')}/counts")


def next_day_click_ranking(
    views: DataFrame,
    ads: DataFrame,
    advertisers: DataFrame,
    first: str | dt.date,
    last: str | dt.date,
    k: int = DEFAULT_K,
    train_days: int = 14,
) -> DataFrame:
    """For each day in ``[first, last]``, each active advertiser's ``k`` products with most expected clicks.

    A list uses only rows of earlier days that had landed by 01:00 UTC of its day. Expected clicks are
    a linear function of a product's past views, impressions and clicks, recent ones weighing more. It
    is fitted to the clicks of the first half of the ``train_days`` days before ``first``, and scaled
    to what its lists would have drawn in the second half, all as known when the first list is made. ``clicks`` are those that the product drew on the day of the list.
    """
    return _ranked(_staged_counts(views, ads, advertisers, as_date(last)), as_date(first), as_date(last), k, train_days)


def _ranked(counts: DataFrame, lo: dt.date, hi: dt.date, k: int, train_days: int = 14) -> DataFrame:
    """The lists of ``next_day_click_ranking``, from the counts that ``_staged_counts`` returns."""
    start = lo - dt.timedelta(days=train_days)
    held = lo - dt.timedelta(days=train_days // 2)
    day = dt.timedelta(days=1)

    def with_clicks(rows: DataFrame, known: DataFrame) -> DataFrame:
        drawn = known.where("clicks > 0").groupBy(*PRODUCT, F.col("day").alias("target")).agg(F.sum("clicks").alias("clicks"))
        return rows.join(drawn, [*PRODUCT, "target"], "left").fillna(0, ["clicks"])

    def listed(first_target: dt.date, last_target: dt.date) -> DataFrame:
        rows = _past_features(counts, first_target, last_target)
        rows = rows.select(*PRODUCT, "target", F.greatest(expected, F.lit(0.0)).alias("expected_clicks"))
        return top_k(rows, ["target", "advertiser_id"], [F.col("expected_clicks").desc(), F.col("product_id").asc()], k)

    known = counts.where(F.col("seen") < F.lit(lo))
    expected, scale = F.lit(0.0), 1.0
    if start < held and not known.where(F.col("seen") < F.lit(held - day)).isEmpty():
        early = with_clicks(_past_features(counts, start, held - day), known)
        early = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(early).select("features", "clicks")
        model = LinearRegression(labelCol="clicks", fitIntercept=False, regParam=1e-4, elasticNetParam=0.0, solver="normal").fit(early)
        expected = sum((F.col(f) * float(w) for f, w in zip(FEATURES, model.coefficients)), F.lit(0.0))
        # The products at the top of a list are there partly by luck, so they draw less than expected.
        drawn = with_clicks(listed(held, lo - day), known).select(F.try_divide(F.sum("clicks"), F.sum("expected_clicks")))
        scale = drawn.first()[0] or 1.0
    lists = listed(lo, hi)
    return with_clicks(lists, counts).select(
        *PRODUCT, "rank", (F.col("expected_clicks") * scale).alias("expected_clicks"), "clicks", F.col("target").alias("rec_date")
    )


def compare_click_rankings(
    views: DataFrame, ads: DataFrame, advertisers: DataFrame, first: str | dt.date, last: str | dt.date, k: int = DEFAULT_K
) -> DataFrame:
    """Lists made and clicks drawn in ``[first, last]`` by the learned ranking and by both simple ones on the day before.

    All lists are made from the same counts, so each log is read once.
    """
    lo, hi = as_date(first), as_date(last)
    counts = _staged_counts(views, ads, advertisers, hi)
    learned = _ranked(counts, lo, hi, k).agg(
        F.count_if(F.col("rank") == 1).alias("lists"), F.coalesce(F.sum("clicks"), F.lit(0)).alias("clicks")
    )
    simple = compare_windows_of_counts(counts.select("day", *PRODUCT, *COUNTS), lo, hi, windows=(1,), k=k)
    return simple.select("model", "lists", "clicks").unionByName(learned.withColumn("model", F.lit("expected_clicks")))
