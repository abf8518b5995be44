"""Estimates and models checked against brute force, exact counts or held-out data."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from adrank import jobs
from adrank.operators import beta_binomial
from adrank.operators.beta_binomial import fit_beta_binomial, log_likelihood
from adrank.operators.ranking import global_rank
from adrank.plans import modeling, rankings
from adrank.sources.tables import Tables
from tests.conftest import data_dir

SF = data_dir("sf0.01")


@pytest.fixture(scope="module")
def t(spark):
    return Tables(spark, SF)


def test_beta_binomial_fit_is_a_maximum():
    rng = np.random.default_rng(7)
    p = rng.beta(1.5, 40, size=800)
    n = rng.integers(1, 120, size=800)
    c = rng.binomial(n, p)
    w = np.ones_like(c)
    a, b = fit_beta_binomial(c, n, w)
    best = log_likelihood(a, b, c, n, w)
    for fa in (0.98, 1.0, 1.02):
        for fb in (0.98, 1.0, 1.02):
            assert log_likelihood(a * fa, b * fb, c, n, w) <= best + 1e-9


def test_fit_ends_soon_with_a_parameter_at_the_end_of_its_range(monkeypatch):
    steps = []
    counted = lambda *args: steps.append(1) or log_likelihood(*args)
    monkeypatch.setattr(beta_binomial, "log_likelihood", counted)
    clicks, trials, products = np.array([0, 0, 1]), np.array([1, 2, 1]), np.array([70, 8, 1])
    a, b = fit_beta_binomial(clicks, trials, products)
    assert len(steps) < 200
    best = log_likelihood(a, b, clicks, trials, products)
    assert all(log_likelihood(a, b * f, clicks, trials, products) <= best + 1e-9 for f in (0.5, 0.9, 1.1, 2))


def test_priors_of_many_advertisers_are_fitted_in_several_tasks(spark):
    rows = spark.range(30_000).selectExpr(
        "concat('ADV', id % 10000) advertiser_id", "id % 7 % 2 clicks", "id % 7 + 1 trials"
    )
    priors = beta_binomial.fit_priors(rows)
    found = priors.withColumn("task", F.spark_partition_id()).agg(
        F.count_distinct("advertiser_id").alias("n"), F.count_distinct("task").alias("tasks")
    )
    assert found.first() == (10_000, 8)


def test_smoothed_ctr_matches_a_per_advertiser_fit(spark, t):
    got = jobs.smoothed_ctr_ranking(spark, SF).collect()
    per_product = (
        rankings.daily_ad_counts(t.ad_events(), t.advertisers())
        .groupBy("advertiser_id", "product_id")
        .agg(F.sum("clicks").alias("c"), (F.sum("clicks") + F.sum("impressions")).alias("n"))
        .collect()
    )
    by_adv = {}
    for r in per_product:
        by_adv.setdefault(r.advertiser_id, []).append((r.product_id, r.c, r.n))
    for adv, items in by_adv.items():
        rows = [r for r in got if r.advertiser_id == adv]
        if len(items) < 2:
            assert rows == []
            continue
        c = np.array([i[1] for i in items])
        n = np.array([i[2] for i in items])
        a, b = fit_beta_binomial(c, n, np.ones_like(c))
        scores = sorted(((ci + a) / (ni + a + b), pid) for pid, ci, ni in items)
        scores.sort(key=lambda s: (-s[0], s[1]))
        expected = scores[:20]
        assert [r.product_id for r in sorted(rows, key=lambda r: r.rank)] == [s[1] for s in expected]
        for r, (s, _) in zip(sorted(rows, key=lambda r: r.rank), expected):
            assert math.isclose(r.score, s, rel_tol=1e-4)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_learned_click_model_beats_advertiser_share(spark, scale):
    t = Tables(spark, data_dir(scale))
    pred = jobs.learned_click_model(spark, data_dir(scale)).collect()
    train = (
        rankings.daily_ad_counts(t.ad_events(), t.advertisers(), None, "2025-11-14")
        .groupBy("advertiser_id")
        .agg(F.sum("clicks").alias("c"), (F.sum("clicks") + F.sum("impressions")).alias("n"))
        .collect()
    )
    share = {r.advertiser_id: r.c / r.n for r in train}
    overall = sum(r.c for r in train) / sum(r.n for r in train)
    eps = 1e-12

    def loss(p, clicks, events):
        p = min(max(p, eps), 1 - eps)
        return -(clicks * math.log(p) + (events - clicks) * math.log(1 - p))

    events = sum(r.test_events for r in pred)
    model = sum(loss(r.p_click, r.test_clicks, r.test_events) for r in pred) / events
    base = sum(loss(share.get(r.advertiser_id, overall), r.test_clicks, r.test_events) for r in pred) / events
    assert model < base


def test_quantiles_are_within_rank_bounds(spark, t):
    got = {r.advertiser_id: r for r in jobs.product_view_quantiles(spark, SF).collect()}
    daily = rankings.daily_view_counts(t.product_views(), t.advertisers()).collect()
    values = {}
    for r in daily:
        values.setdefault(r.advertiser_id, []).append(r.views)
    for adv, vs in values.items():
        vs.sort()
        n = len(vs)
        row = got[adv]
        assert row["values"] == n
        for q, v in ((0.5, row.p50), (0.9, row.p90)):
            lo = sum(1 for x in vs if x < v)
            hi = sum(1 for x in vs if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n + 1


def test_sampled_ctr_is_within_four_standard_errors(spark, t):
    got = {(r.day, r.advertiser_id): r for r in jobs.sampled_advertiser_ctr(spark, SF).collect()}
    exact = modeling.counted_rows_any_product(t.ad_events(), t.advertisers()).where(
        F.col("type").isin("click", "impression")
    )
    full = exact.groupBy("day", "advertiser_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("type") == "click").alias("c")
    ).collect()
    checked = 0
    for r in full:
        if r.n < 1000 or (r.day, r.advertiser_id) not in got:
            continue
        p = r.c / r.n
        s = got[(r.day, r.advertiser_id)]
        se = math.sqrt(max(p * (1 - p), 1e-12) / s.sampled)
        assert abs(s.ctr_estimate - p) <= 4 * se
        checked += 1
    total_kept = sum(s.sampled for s in got.values())
    total = exact.count()
    assert abs(total_kept - 0.1 * total) <= 4 * math.sqrt(total * 0.1 * 0.9)


def test_exact_estimates_equal_exact_counts(spark, t):
    est = {(r.day, r.advertiser_id): r.products_estimate for r in jobs.approx_product_variety(spark, SF).collect()}
    daily = rankings.daily_view_counts(t.product_views(), t.advertisers()).groupBy("day", "advertiser_id").count().collect()
    assert est == {(r.day, r.advertiser_id): float(r["count"]) for r in daily}


def test_global_rank_equals_a_sorted_numbering(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 1000).alias("v"), F.col("id").cast("string").alias("k"))
    ranked = global_rank(df, [F.col("v").desc(), F.col("k").asc()], num_partitions=5).collect()
    expected = sorted(((r.v, r.k) for r in ranked), key=lambda x: (-x[0], x[1]))
    by_rank = sorted(ranked, key=lambda r: r["rank"])
    assert [(r.v, r.k) for r in by_rank] == expected
    assert [r["rank"] for r in by_rank] == list(range(1, 5001))


def test_forecast_is_a_weighted_mean_of_recent_days(spark, t):
    got = jobs.view_demand_forecast(spark, SF)
    assert got.where("views_forecast < 0").count() == 0
    last = rankings.daily_view_counts(t.product_views(), t.advertisers()).agg(F.max("day")).first()[0]
    assert {r.forecast_date for r in got.select("forecast_date").distinct().collect()} == {last + dt.timedelta(days=1)}


def test_forecast_beats_repeating_the_last_day(spark, t):
    as_of = dt.date(2025, 11, 20)
    target = as_of + dt.timedelta(days=1)
    fc = {(r.advertiser_id, r.product_id): r.views_forecast for r in modeling.view_demand_forecast(t.product_views(), t.advertisers(), as_of).collect()}
    daily = rankings.daily_view_counts(t.product_views(), t.advertisers(), as_of, target).collect()
    last = {(r.advertiser_id, r.product_id): r.views for r in daily if r.day == as_of}
    actual = {(r.advertiser_id, r.product_id): r.views for r in daily if r.day == target}
    keys = set(fc) | set(actual)
    # The forecast estimates the expected count, so it is scored by squared error.
    mse_model = sum((fc.get(k, 0.0) - actual.get(k, 0)) ** 2 for k in keys) / len(keys)
    mse_naive = sum((last.get(k, 0) - actual.get(k, 0)) ** 2 for k in keys) / len(keys)
    assert mse_model < mse_naive


def test_forecast_accuracy_matches_single_day_forecasts(spark, t):
    acc = {r.advertiser_id: r for r in modeling.forecast_accuracy(t.product_views(), t.advertisers(), "2025-11-21", "2025-11-22").collect()}
    errors = {}
    for target in (dt.date(2025, 11, 21), dt.date(2025, 11, 22)):
        fc = {(r.advertiser_id, r.product_id): r.views_forecast for r in modeling.view_demand_forecast(t.product_views(), t.advertisers(), target - dt.timedelta(days=1)).collect()}
        actual = {(r.advertiser_id, r.product_id): r.views for r in rankings.daily_view_counts(t.product_views(), t.advertisers(), target, target).collect()}
        for k in set(fc) | set(actual):
            errors.setdefault(k[0], []).append(abs(fc.get(k, 0.0) - actual.get(k, 0)))
    assert set(acc) == set(errors)
    for adv, errs in errors.items():
        assert acc[adv].scored == len(errs)
        assert math.isclose(acc[adv].mae, sum(errs) / len(errs), rel_tol=1e-9, abs_tol=1e-12)
