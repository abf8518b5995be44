"""One history that every daily run adds to, the reports over it, and lookups that read little of it."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from adrank import jobs
from adrank.plans import pipeline, rankings
from adrank.sources.history_store import HistoryStore
from adrank.sources.tables import Tables
from tests.conftest import as_bag, data_dir

SF = data_dir("sf0.001")
DAYS = ["2025-11-13", "2025-11-14"]


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory):
    """Two days run into one folder, the first of them twice."""
    folder = str(tmp_path_factory.mktemp("kept") / "history")
    for day in [*DAYS, DAYS[0]]:
        jobs.daily_recommendation_run(spark, SF, day, history=folder)
    return folder


@pytest.fixture(scope="module")
def listed(spark):
    """The rows that both days' lists should have: (model, advertiser, product, date)."""
    t = Tables(spark, SF)
    rows = []
    for day in DAYS:
        ranked = rankings.model_rows(
            rankings.top_products(t.product_views(), t.advertisers(), day),
            rankings.top_ctr(t.ad_events(), t.advertisers(), day),
        )
        rows += [(r.model, r.advertiser_id, r.product_id, r.rec_date) for r in ranked.orderBy("rank").collect()]
    return rows


def test_reports_read_what_the_daily_runs_stored(spark, history, listed):
    as_of = "2025-11-15"
    combined = jobs.combined_rankings(spark, SF, as_of, history=history)
    assert Counter(map(tuple, combined.collect())) == Counter(listed)

    lists = {}
    for model, advertiser, product, date in listed:
        if date == dt.date(2025, 11, 15):
            lists.setdefault((model, advertiser), []).append(product)
    served = jobs.recommendations(spark, SF, as_of, history=history).collect()
    assert {(r.model, r.advertiser_id): r.products for r in served} == lists

    pairs = Counter((date, advertiser, product) for _, advertiser, product, date in listed)
    matches = Counter((date, advertiser) for (date, advertiser, _), models in pairs.items() if models == 2)
    overlap = jobs.model_overlap(spark, SF, as_of, history=history).collect()
    assert {(r.rec_date, r.advertiser_id): r.matches for r in overlap} == matches

    document = jobs.stats_report(spark, SF, as_of, history=history).first()
    assert document.advertisers == sorted({advertiser for _, advertiser, _, _ in listed})


def test_a_later_session_finds_the_stored_dates(spark, history, listed):
    again = HistoryStore(spark, history, name="read_again").create()  # a name that the catalog doesn't know yet
    assert sum(again.read(m).count() for m in ("top_20", "top_20_ctr")) == len(listed)


def test_catch_up_fills_the_kept_history(spark, history):
    first, last = "2025-11-13", "2025-11-15"
    added = jobs.catch_up_missing_days(spark, SF, first, last, history=history)
    assert {r.rec_date for r in added.select("rec_date").distinct().collect()} == {dt.date(2025, 11, 13)}


def test_daily_run_reads_each_log_once_and_sets_aside_its_invalid_rows(spark, tmp_path):
    t, day = Tables(spark, data_dir("odd")), "2025-11-14"
    for log, name, has_type in ((t.product_views(), "product_views", False), (t.ad_events(), "ad_events", True)):
        ranked_from = pipeline.validated(log, name, day, str(tmp_path), has_type)
        assert all(str(tmp_path) in f for f in ranked_from.inputFiles())
        count = rankings.daily_ad_counts if has_type else rankings.daily_view_counts
        want = count(log, t.advertisers(), day, day).collect()
        assert want and as_bag(count(ranked_from, t.advertisers(), day, day).collect()) == as_bag(want)
        start = dt.datetime(2025, 11, 14, 1, tzinfo=dt.timezone.utc)
        arrived = log.where((F.col("logged_at") >= F.lit(start)) & (F.col("logged_at") < F.lit(start + dt.timedelta(1))))
        bad = arrived.where(pipeline.quarantine_reason(has_type).isNotNull())
        aside = spark.read.parquet(str(tmp_path)).where(F.col("log") == name).select(*log.columns)
        assert as_bag(aside.collect()) == as_bag(bad.collect())


def test_lookup_of_one_advertiser_reads_little_of_its_date(spark, tmp_path):
    store, date = HistoryStore(spark, str(tmp_path / "h")).create(), dt.date(2025, 1, 2)
    rows = spark.range(400_000).select(
        F.lpad(F.pmod(F.xxhash64("id"), F.lit(20_000)).cast("string"), 20, "A").alias("advertiser_id"),
        F.col("id").cast("string").alias("product_id"),
        F.col("id").alias("views"),
        F.lit(1).alias("rank"),
        F.lit(date).alias("rec_date"),
    )
    store.replace_date("top_20", rows, date)
    wanted = F.col("advertiser_id") == "A" * 16 + "1234"
    found = store.read("top_20").where((F.col("rec_date") == F.lit(date)) & wanted)
    plan = found.select("product_id")._jdf.queryExecution().executedPlan()
    assert plan.executeCollect() and found.count() == rows.where(wanted).count()
    scan = plan.collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() <= 40_000
