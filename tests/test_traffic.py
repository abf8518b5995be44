"""Traffic reports and forecasts over small logs whose results are worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from adrank.plans import audits, effect, modeling, traffic, weekly
from adrank.schemas import AD_EVENTS, PRODUCT_VIEWS

DAY = dt.date(2025, 3, 1)


def view(n: int, product: str = "p", logged: int | None = None) -> tuple:
    day = DAY + dt.timedelta(days=n)
    arrival = DAY + dt.timedelta(days=n if logged is None else logged)
    return "A", product, day.isoformat(), dt.datetime(arrival.year, arrival.month, arrival.day, 12)


@pytest.fixture(scope="module")
def allowed(spark):
    return spark.createDataFrame([("A",)], "advertiser_id string")


def test_a_spike_is_an_anomaly_and_a_steady_level_is_not(spark, allowed):
    views = spark.createDataFrame([view(n) for n in range(5)] + [view(4)] * 7, PRODUCT_VIEWS)
    ads = spark.createDataFrame([], AD_EVENTS)
    found = traffic.traffic_anomalies(views, ads, allowed, DAY + dt.timedelta(4), DAY + dt.timedelta(5), history_days=4)
    assert [tuple(r) for r in found.collect()] == [("A", DAY + dt.timedelta(4), "views", 8, 1.0, 0.0)]


def test_longer_windows_find_the_product_that_yesterday_missed(spark, allowed):
    views = spark.createDataFrame([view(0, "old")] * 3 + [view(1, "new"), view(2, "old")], PRODUCT_VIEWS)
    ads = spark.createDataFrame([], AD_EVENTS)
    day = DAY + dt.timedelta(2)
    found = traffic.compare_ranking_windows(views, ads, allowed, day, day, windows=(1, 2, 0), k=1).collect()
    drawn = {(r.model, r.window_days): (r.lists, r.views, r.view_share, r.clicks, r.click_share) for r in found}
    assert drawn == {
        ("top_20", 1): (1, 0, 0.0, 0, None),
        ("top_20", 2): (1, 1, 1.0, 0, None),
        ("top_20", 0): (1, 1, 1.0, 0, None),
        **{("top_20_ctr", w): (0, 0, 0.0, 0, None) for w in (1, 2, 0)},
    }


def test_forecast_ignores_a_row_dated_after_it_arrived(spark, allowed):
    views = spark.createDataFrame([view(0), view(1), view(9999, logged=1)], PRODUCT_VIEWS)
    found = modeling.view_demand_forecast(views, allowed).collect()
    assert [(r.product_id, r.forecast_date) for r in found] == [("p", DAY + dt.timedelta(2))]
    assert modeling.view_demand_forecast(views.limit(0), allowed).isEmpty()


def test_misdated_rows_do_not_stretch_the_calendar_of_gaps(spark, allowed):
    views = spark.createDataFrame([view(0), view(2), view(-600_000, logged=1), view(9999, logged=1)], PRODUCT_VIEWS)
    found = audits.advertiser_activity_gaps(views, spark.createDataFrame([], AD_EVENTS), allowed)
    assert [tuple(r) for r in found.collect()] == [("A", DAY + dt.timedelta(1))]


def test_an_advertiser_without_clicks_is_not_predicted_at_zero(spark):
    at = dt.datetime(2025, 3, 1, 12)
    shown = [("A", p, "impression", "2025-03-01", at) for p in "pq" * 20]
    other = [("B", p, kind, "2025-03-01", at) for p in "pq" for kind in ["click"] + ["impression"] * 9]
    later = [("A", "p", "click", "2025-03-02", at), ("C", "p", "impression", "2025-03-02", at)]
    ads = spark.createDataFrame(shown + other + later, AD_EVENTS)
    allow = spark.createDataFrame([("A",), ("B",), ("C",)], "advertiser_id string")
    found = modeling.learned_click_model(ads, allow, DAY, DAY + dt.timedelta(1), DAY + dt.timedelta(1)).collect()
    p = {r.advertiser_id: r.p_click for r in found}
    assert 0 < p["A"] < p["C"] == pytest.approx(2 / 60)


def test_products_that_share_the_last_place_are_compared_by_the_next_day(spark):
    allow = spark.createDataFrame([("A",), ("A",), (None,)], "advertiser_id string")
    first = [view(0, "p"), view(0, "q"), view(0, "q", logged=5), view(0, "r", logged=5), view(0, None)]
    views = spark.createDataFrame(first + [view(1, "p"), view(1, "p", logged=5), view(1, None)], PRODUCT_VIEWS)
    at = dt.datetime(2025, 3, 2, 12)
    ads = spark.createDataFrame([("A", p, "click", "2025-03-02", at) for p in ("q", "r", None)], AD_EVENTS)
    served = DAY + dt.timedelta(1)
    found = {(r.model, r.measure): tuple(r)[2:] for r in effect.recommendation_effect(views, ads, allow, served, served, k=1).collect()}
    assert found == {
        ("top_20", "views"): (1, 2.0, 0.0, None),
        ("top_20", "impressions"): (1, 0.0, 0.0, None),
        ("top_20", "clicks"): (1, 0.0, 1.0, None),
        **{("top_20_ctr", m): (0, None, None, None) for m in effect.MEASURES},
    }


def test_a_week_reports_products_that_came_went_and_returned(spark):
    allow = spark.createDataFrame([("A",), ("A",), (None,)], "advertiser_id string")
    days = [(-7, "gone"), (-7, "gone"), (-7, "same"), (0, "same"), (-6, "new"), (-1, "new"), (14, "gone"), (0, None)]
    views = spark.createDataFrame([view(n, p) for n, p in days], PRODUCT_VIEWS)
    at = dt.datetime(2025, 3, 1, 12)
    events = [("p", "click"), ("q", "click"), (None, "click"), ("p", "impression"), ("p", None), ("p", "Click")]
    ads = spark.createDataFrame([("A", p, kind, "2025-03-01", at) for p, kind in events], AD_EVENTS)
    last = DAY + dt.timedelta(22)  # in a fourth week, which ends later and is not reported
    found = sorted(map(tuple, weekly.weekly_advertiser_report(views, ads, allow, DAY, last).collect()))
    later = [DAY + dt.timedelta(n) for n in (7, 14, 21)]
    assert found == [
        ("A", DAY, 3, 3, 1, 0, 2, 0, [("new", 2)], [("gone", -2)]),
        ("A", later[0], 0, 3, 0, 1, 0, 2, [], [("new", -2), ("same", -1)]),
        ("A", later[1], 1, 0, 0, 0, 0, 0, [("gone", 1)], []),
        ("A", later[2], 0, 1, 0, 0, 0, 0, [], [("gone", -1)]),
    ]
