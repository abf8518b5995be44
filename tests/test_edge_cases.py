"""Hand-made tables exercising the ranking and report rules one by one.

Every row below is made up for the test. Advertisers: ``A`` and ``B`` are
listed (``B`` twice), ``C`` is listed but has no events, ``X`` is not listed,
and ``a`` (a lower-cased copy of ``A``) is not listed either.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest

from adrank import jobs
from adrank.plans import rankings
from adrank.schemas import AD_EVENTS, ADVERTISERS, PRODUCT_VIEWS, STORED_TOP_20, STORED_TOP_20_CTR
from adrank.sources.tables import Tables

UTC = dt.timezone.utc


def ts(day: str, hour: int = 12) -> dt.datetime:
    d = dt.date.fromisoformat(day)
    return dt.datetime(d.year, d.month, d.day, hour, tzinfo=UTC)


def rows(adv, product, date, copies, logged=None, type_=None):
    logged = logged or ts(date[:10] if date and date[:4].isdigit() else "2024-03-01")
    if type_ is None:
        return [(adv, product, date, logged)] * copies
    return [(adv, product, type_, date, logged)] * copies


VIEWS = (
    rows("A", "p1", "2024-03-01", 3)
    + rows("A", "p2", "2024-03-01", 2)
    + rows("A", "p3", "2024-03-01 08:00:00", 1)
    + rows("A", "p3", "2024-03-01T09:30:00", 1)
    + rows("A", None, "2024-03-01", 5)
    + rows("B", "001234", "2024-03-01", 1)
    + rows("X", "p1", "2024-03-01", 9)
    + rows("a", "p1", "2024-03-01", 9)
    + rows("A", "p3", "2024-02-29", 4)
    + rows("A", "p9", "2024-03-02", 7)
    + rows("A", "p9", "2024-02-30", 8, logged=ts("2024-03-01"))
    + rows("A", "p9", "01/03/2024", 8, logged=ts("2024-03-01"))
    + rows("A", "p9", None, 8, logged=ts("2024-03-01"))
    # Lands after the 2024-03-01 run started: late for that run.
    + rows("A", "p8", "2024-03-01", 6, logged=ts("2024-03-02", 3))
)

ADS = (
    rows("A", "p1", "2024-03-01", 1, type_="click")
    + rows("A", "p1", "2024-03-01", 3, type_="impression")
    + rows("A", "p1", "2024-03-01", 2, type_="hover")
    + rows("A", "p1", "2024-03-01", 2, type_="Click")
    + rows("A", "p2", "2024-03-01", 5, type_="impression")
    + rows("A", "p3", "2024-03-01", 1, type_="click")
    + rows("B", "001234", "2024-03-01", 1, type_="impression")
    + rows("X", "p1", "2024-03-01", 1, type_="click")
    + rows("A", "p2", "2024-02-29", 1, type_="impression")
)

ALLOW = [("A",), ("B",), ("B",), ("C",)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("hand"))
    spark.createDataFrame(ALLOW, ADVERTISERS).write.parquet(f"{root}/advertisers.parquet")
    spark.createDataFrame(VIEWS, PRODUCT_VIEWS).write.parquet(f"{root}/product_views.parquet")
    spark.createDataFrame(ADS, AD_EVENTS).write.parquet(f"{root}/ad_events.parquet")
    # Stored history = a backfill of 2024-02-29 .. 2024-03-01 with k = 2, as the daily job wrote it.
    back = jobs.backfill_rankings(spark, root, first="2024-02-29", last="2024-03-01", k=2).collect()
    top = [
        (r.advertiser_id, r.product_id, r.views, r.rec_date.isoformat())
        for r in back
        if r.model == "top_20"
    ]
    ctr = [
        (r.advertiser_id, r.product_id, r.clicks, r.impressions, r.ctr, r.rec_date.isoformat() + " 00:00:00")
        for r in back
        if r.model == "top_20_ctr"
    ]
    spark.createDataFrame(top, STORED_TOP_20).write.parquet(f"{root}/top_20.parquet")
    spark.createDataFrame(ctr, STORED_TOP_20_CTR).write.parquet(f"{root}/top_20_ctr.parquet")
    return root


def as_lists(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_most_viewed_ties_nulls_and_allow_list(spark, folder):
    got = as_lists(jobs.top_products(spark, folder, day="2024-03-01", k=2), "advertiser_id", "product_id", "views", "rank", "rec_date")
    d = dt.date(2024, 3, 2)
    assert got == [("A", "p1", 3, 2, d), ("A", "p8", 6, 1, d), ("B", "001234", 1, 1, d)]


def test_most_viewed_as_the_scheduled_run_saw_it(spark, folder):
    got = as_lists(jobs.top_products_at_cutoff(spark, folder, day="2024-03-01", k=2).where("model = 'top_20'"), "advertiser_id", "product_id", "views", "rank")
    assert got == [("A", "p1", 3, 1), ("A", "p2", 2, 2), ("B", "001234", 1, 1)]


def test_ctr_share_formula_and_unknown_types(spark, folder):
    got = as_lists(jobs.top_ctr(spark, folder, day="2024-03-01", k=2), "advertiser_id", "product_id", "clicks", "impressions", "ctr", "rank")
    assert got == [("A", "p1", 1, 3, 0.25, 2), ("A", "p3", 1, 0, 1.0, 1)]


def test_day_without_clicks_gives_no_rows(spark, folder):
    assert jobs.top_ctr(spark, folder, day="2024-02-29", k=2).count() == 0


def test_cumulative_rankings(spark, folder):
    got = as_lists(jobs.top_products_cumulative(spark, folder, day="2024-03-01", k=2), "advertiser_id", "product_id", "views", "rank", "rec_date")
    d = dt.date(2024, 3, 1)
    assert got == [("A", "p3", 6, 1, d), ("A", "p8", 6, 2, d), ("B", "001234", 1, 1, d)]
    ratio = as_lists(jobs.top_ctr_cumulative(spark, folder, day="2024-03-01", k=2), "advertiser_id", "product_id", "ctr")
    assert ratio[0][1] == "p1" and math.isclose(ratio[0][2], 1 / 3)
    assert ratio[1][1] == "p3" and math.isinf(ratio[1][2])


def test_cumulative_each_day_matches_single_days(spark, folder):
    each = jobs.cumulative_rankings_each_day(spark, folder, first="2024-02-29", last="2024-03-02", k=2)
    for day in ["2024-02-29", "2024-03-01", "2024-03-02"]:
        single = jobs.top_products_cumulative(spark, folder, day=day, k=2)
        assert as_lists(each.where(f"rec_date = DATE'{day}'"), "advertiser_id", "product_id", "views", "rank") == as_lists(
            single, "advertiser_id", "product_id", "views", "rank"
        )


def test_statistics_sections(spark, folder):
    doc = jobs.stats_report(spark, folder, as_of="2024-03-02").collect()[0]
    assert doc.advertiser_count == 2 and doc.advertisers == ["A", "B"]
    assert [(e.advertiser_id, e.products) for e in doc.most_varied] == [("A", 3), ("B", 1)]
    assert [(e.advertiser_id, e.products) for e in doc.least_varied] == [("B", 1), ("A", 3)]
    assert [(e.product_id, e.times) for e in doc.most_recommended["A"]] == [("p1", 2), ("p3", 2), ("p8", 1)]
    assert [(e.product_id, e.times) for e in doc.most_recommended["B"]] == [("001234", 1)]
    assert {k: [(e.advertiser_id, e.matches) for e in v] for k, v in doc.overlap.items()} == {"2024-03-02": [("A", 1)]}


def test_input_order_does_not_matter(spark, folder):
    t = Tables(spark, folder)
    shuffled = t.product_views().repartition(7).orderBy("logged_at", ascending=False)
    a = rankings.top_products(t.product_views(), t.advertisers(), "2024-03-01", 2)
    b = rankings.top_products(shuffled, t.advertisers(), "2024-03-01", 2)
    assert as_lists(a, *a.columns) == as_lists(b, *b.columns)


def test_validation_counts(spark, folder):
    got = {r.log: r for r in jobs.log_quality_report(spark, folder).collect()}
    v = got["product_views"]
    assert v.rows == len(VIEWS)
    assert v.no_day == 8 + 8 + 8
    assert v.null_product == 5
    assert v.inactive == 18
    a = got["ad_events"]
    assert a.unknown_type == 4
    idle = [r.advertiser_id for r in jobs.idle_active_advertisers(spark, folder).collect()]
    assert idle == ["C"]
    inactive = {r.advertiser_id: (r.views, r.ad_events) for r in jobs.inactive_advertiser_traffic(spark, folder).collect()}
    assert inactive == {"X": (9, 1), "a": (9, 0)}


def test_landing_splits_every_row_once(spark, folder, tmp_path):
    from adrank.plans.ingest import ingest_log

    t = Tables(spark, folder)
    landed = ingest_log(t.product_views(), str(tmp_path / "valid"), str(tmp_path / "bad"))
    bad = spark.read.parquet(str(tmp_path / "bad"))
    landed_rows = landed.count()
    assert landed_rows + bad.count() == len(VIEWS)
    assert set(r.reason for r in bad.collect()) == {"invalid_day", "null_product"}
    again = ingest_log(t.product_views(), str(tmp_path / "valid"), str(tmp_path / "bad"))
    assert again.count() == landed_rows


def test_csv_reads_both_infinity_spellings(spark, tmp_path):
    from adrank.sources import csv_io

    path = csv_io.ranking_csv_path(str(tmp_path), "top_20_ctr", "2024-03-02")
    import os

    os.makedirs(path)
    # Made-up rows, one written the way pandas spells infinity and one the way Spark does.
    with open(os.path.join(path, "part-0.csv"), "w") as f:
        f.write("advertiser_id,product_id,clicks,impressions,ctr,rank,rec_date\n")
        f.write("A,p3,1,0,inf,1,2024-03-02\nA,p4,2,0,Infinity,2,2024-03-02\n")
    back = csv_io.read_ranking_csv(spark, str(tmp_path), "top_20_ctr", "2024-03-02").collect()
    assert [r.ctr for r in back] == [float("inf"), float("inf")]


def test_daily_run_quarantines_its_invalid_arrivals(spark, folder, tmp_path):
    from adrank.plans import pipeline
    from adrank.sources.history_store import HistoryStore

    t = Tables(spark, folder)
    store = HistoryStore(spark, str(tmp_path / "h")).create()
    rows = pipeline.daily_run(
        t.product_views(), t.ad_events(), t.advertisers(), "2024-03-01", store, str(tmp_path / "q"), k=2
    ).collect()
    assert sorted((r.model, r.advertiser_id, r.product_id, r.rank) for r in rows) == [
        ("top_20", "A", "p1", 2),
        ("top_20", "A", "p8", 1),
        ("top_20", "B", "001234", 1),
        ("top_20_ctr", "A", "p1", 2),
        ("top_20_ctr", "A", "p3", 1),
    ]
    bad = spark.read.parquet(str(tmp_path / "q")).where("log = 'product_views'")
    reasons = {r.reason: r["count"] for r in bad.groupBy("reason").count().collect()}
    assert reasons == {"invalid_day": 24, "null_product": 5}


def test_statistics_json_round_trip(spark, folder):
    import json

    doc = jobs.stats_report(spark, folder, as_of="2024-03-02").collect()[0]
    text = jobs.stats_report_json(spark, folder, as_of="2024-03-02").collect()[0].document
    parsed = json.loads(text)
    assert parsed["advertiser_count"] == doc.advertiser_count
    assert parsed["advertisers"] == doc.advertisers
    assert parsed["most_varied"] == [{"advertiser_id": e.advertiser_id, "products": e.products} for e in doc.most_varied]
    assert parsed["overlap"] == {"2024-03-02": [{"advertiser_id": "A", "matches": 1}]}
    assert [e["product_id"] for e in parsed["most_recommended"]["A"]] == ["p1", "p3", "p8"]
