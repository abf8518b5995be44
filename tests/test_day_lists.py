"""Lists of many days read off running totals equal those that plain Python ranks day by day."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from adrank.operators import day_lists

FIRST, LAST, K = dt.date(2025, 3, 5), dt.date(2025, 3, 8), 3


@pytest.fixture(scope="module")
def counts():
    """Made-up counts with many ties: an advertiser of 30 products and one of 2."""
    dice, found = random.Random(5), {}
    for advertiser, products in (("large", 30), ("small", 2)):
        for n in range(products):
            for day in range(8):
                if dice.random() < 0.6:
                    found[advertiser, f"p{n}", dt.date(2025, 3, 1) + dt.timedelta(day)] = tuple(dice.randrange(3) for _ in range(3))
    return found


@pytest.fixture(params=[100_000, 20])
def daily(spark, counts, monkeypatch, request):
    monkeypatch.setattr(day_lists, "ROWS_AT_ONCE", request.param)  # the lower one deals the large advertiser to several tasks
    rows = [(*key, *values) for key, values in counts.items()]
    return spark.createDataFrame(rows, "advertiser_id string, product_id string, day date, views long, impressions long, clicks long")


def ranked(counts, advertiser, first, last, score):
    """The K best products of the days from ``first`` to ``last``, with their scores."""
    sums = {}
    for (a, product, day), values in counts.items():
        if a == advertiser and first <= day <= last:
            sums[product] = [x + y for x, y in zip(sums.get(product, (0, 0, 0)), values)]
    scores = {p: score(*s) for p, s in sums.items()}
    return sorted(((p, s) for p, s in scores.items() if s > 0), key=lambda x: (-x[1], x[0]))[:K]


def test_windows_of_days(daily, counts):
    models = {"top_20": lambda v, i, c: v, "top_20_ctr": lambda v, i, c: c and c / (c + i)}
    expected = {}
    for model, score in models.items():
        for window in (1, 3, 0):
            drawn = Counter(lists=0, views=0, clicks=0)
            for n in range((LAST - FIRST).days + 1):
                day = FIRST + dt.timedelta(n)
                for advertiser in ("large", "small"):
                    start = day - dt.timedelta(window) if window else dt.date.min
                    products = ranked(counts, advertiser, start, day - dt.timedelta(1), score)
                    drawn["lists"] += bool(products)
                    for product, _ in products:
                        views, _, clicks = counts.get((advertiser, product, day), (0, 0, 0))
                        drawn.update(views=views, clicks=clicks)
            expected[model, window] = (drawn["lists"], drawn["views"], drawn["clicks"])
    found = day_lists.drawn_by_window(daily, FIRST, LAST, (1, 3, 0), K).collect()
    assert {(r.model, r.window_days): (r.lists, r.views, r.clicks) for r in found} == expected


def test_all_days_up_to_each(daily, counts):
    expected = [
        (advertiser, product, views, rank, day)
        for day in (FIRST + dt.timedelta(n) for n in range((LAST - FIRST).days + 1))
        for advertiser in ("large", "small")
        for rank, (product, views) in enumerate(ranked(counts, advertiser, dt.date.min, day, lambda v, i, c: v), 1)
    ]
    found = day_lists.cumulative_lists(daily, FIRST, LAST, K).select("advertiser_id", "product_id", "views", "rank", "as_of")
    assert sorted(map(tuple, found.collect())) == sorted(expected)
