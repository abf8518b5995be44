"""Both daily rankings against a plain-Python brute force on random small logs.

Every row is generated for the test: ids include case and space variants of
listed ids, dates include times, impossible days and junk, and rows repeat.
"""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from adrank.functions.dates import DAY_TEXT_PATTERN
from adrank.plans import rankings
from adrank.schemas import AD_EVENTS, ADVERTISERS, PRODUCT_VIEWS

DAY = dt.date(2025, 3, 10)
IDS = st.sampled_from(["A", "B", "a", " A", "C", None])
PRODUCTS = st.sampled_from(["p1", "p2", "p3", "P1", "004211", "37e912", None])
DATES = st.sampled_from(
    ["2025-03-10", "2025-03-10 07:00:00", "2025-03-10T23:59:59", "2025-03-09", "2025-02-30", "10/03/2025", "", None]
)
TYPES = st.sampled_from(["impression", "click", "Click", "hover", None])
LOGGED = dt.datetime(2025, 3, 10, 12, tzinfo=dt.timezone.utc)


def day_of(text):
    if text is None or not re.match(DAY_TEXT_PATTERN, text):
        return None
    try:
        return dt.date.fromisoformat(text[:10])
    except ValueError:
        return None


def expected_views(views, allow, k):
    counts = Counter((a, p) for a, p, d, _ in views if a in allow and p is not None and day_of(d) == DAY)
    out = []
    for adv in {a for a, _ in counts}:
        items = sorted(((-n, p) for (a, p), n in counts.items() if a == adv))[:k]
        out += [(adv, p, -n, i + 1) for i, (n, p) in enumerate(items)]
    return sorted(out)


def expected_ctr(ads, allow, k):
    clicks, imps = Counter(), Counter()
    for a, p, t, d, _ in ads:
        if a in allow and p is not None and day_of(d) == DAY:
            if t == "click":
                clicks[(a, p)] += 1
            elif t == "impression":
                imps[(a, p)] += 1
    out = []
    for adv in {a for a, _ in clicks}:
        items = sorted((-(clicks[key] / (clicks[key] + imps[key])), key[1]) for key in clicks if key[0] == adv)[:k]
        out += [(adv, p, i + 1) for i, (_, p) in enumerate(items)]
    return sorted(out)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    views=st.lists(st.tuples(IDS, PRODUCTS, DATES), max_size=40),
    ads=st.lists(st.tuples(IDS, PRODUCTS, TYPES, DATES), max_size=40),
    repeat=st.integers(min_value=1, max_value=3),
    k=st.integers(min_value=1, max_value=3),
)
def test_daily_rankings_match_brute_force(spark, views, ads, repeat, k):
    allow_rows = [("A",), ("B",), ("B",)]
    allow = {"A", "B"}
    v_rows = [(a, p, d, LOGGED) for a, p, d in views] * repeat
    a_rows = [(a, p, t, d, LOGGED) for a, p, t, d in ads] * repeat
    adv = spark.createDataFrame(allow_rows, ADVERTISERS)
    v = spark.createDataFrame(v_rows, PRODUCT_VIEWS)
    a = spark.createDataFrame(a_rows, AD_EVENTS)
    got_v = sorted(
        (r.advertiser_id, r.product_id, r.views, r.rank) for r in rankings.top_products(v, adv, DAY, k).collect()
    )
    assert got_v == expected_views(v_rows, allow, k)
    got_c = sorted((r.advertiser_id, r.product_id, r.rank) for r in rankings.top_ctr(a, adv, DAY, k).collect())
    assert got_c == expected_ctr(a_rows, allow, k)
