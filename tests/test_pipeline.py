"""Laws of the daily job and its multi-day forms, and round trips through the sinks."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from adrank.plans import history_tables, pipeline, rankings
from adrank.operators.history import typed_history
from adrank.sources import csv_io
from adrank.sources.history_store import HistoryStore
from adrank.sources.tables import Tables
from tests.conftest import as_bag, assert_same_rows, data_dir

SF = data_dir("sf0.001")
COLS = ["model", "advertiser_id", "product_id", "rank", "views", "clicks", "impressions", "ctr", "rec_date"]


@pytest.fixture(scope="module")
def t(spark):
    return Tables(spark, SF)


def test_backfill_equals_the_union_of_daily_runs(spark, t, tmp_path):
    store = HistoryStore(spark, str(tmp_path / "h")).create()
    back = pipeline.backfill(
        t.product_views(), t.ad_events(), t.advertisers(), "2025-11-10", "2025-11-14", store, str(tmp_path / "s"), 20
    ).select(*COLS)
    union = None
    for i in range(5):
        day = dt.date(2025, 11, 10) + dt.timedelta(days=i)
        one = rankings.model_rows(
            rankings.top_products(t.product_views(), t.advertisers(), day),
            rankings.top_ctr(t.ad_events(), t.advertisers(), day),
        )
        union = one if union is None else union.unionByName(one)
    assert_same_rows(back.collect(), union.select(*COLS).collect(), "backfill")


def test_daily_run_is_idempotent_and_clears_an_empty_model(spark, t, tmp_path):
    store = HistoryStore(spark, str(tmp_path / "h")).create()
    first = pipeline.daily_run(t.product_views(), t.ad_events(), t.advertisers(), "2025-11-14", store).collect()
    second = pipeline.daily_run(t.product_views(), t.ad_events(), t.advertisers(), "2025-11-14", store).collect()
    assert as_bag(first) == as_bag(second) and len(first) > 0
    # Rerun with a log that has no clicks: that model's date must become empty, not stale.
    no_clicks = t.ad_events().where(F.col("type") != "click")
    pipeline.daily_run(t.product_views(), no_clicks, t.advertisers(), "2025-11-14", store)
    assert store.read("top_20_ctr").where("rec_date = DATE'2025-11-15'").count() == 0
    assert store.read("top_20").where("rec_date = DATE'2025-11-15'").count() > 0


def test_catch_up_fills_gaps_once(spark, t, tmp_path):
    store = HistoryStore(spark, str(tmp_path / "h")).create()
    history_tables.load_history(store, typed_history(t.top_20(), t.top_20_ctr()))
    before = pipeline.missing_dates(store, "2025-10-02", "2025-11-30")
    assert any(before.values())
    added = pipeline.catch_up(
        t.product_views(), t.ad_events(), t.advertisers(), store, "2025-10-02", "2025-11-30", str(tmp_path / "s1")
    )
    assert added.count() > 0
    assert {r.rec_date for r in added.select("rec_date").distinct().collect()} <= set(before["top_20"]) | set(before["top_20_ctr"])
    again = pipeline.catch_up(
        t.product_views(), t.ad_events(), t.advertisers(), store, "2025-10-02", "2025-11-30", str(tmp_path / "s2")
    )
    assert again.count() == 0


def test_csv_round_trip_keeps_values_and_text_ids(spark, t, tmp_path):
    views = rankings.top_products(t.product_views(), t.advertisers(), "2025-11-14")
    ctr = rankings.top_ctr(t.ad_events(), t.advertisers(), "2025-11-14")
    root = str(tmp_path / "csv")
    for model, df in (("top_20", views), ("top_20_ctr", ctr)):
        csv_io.write_ranking_csv(df, root, model, "2025-11-15")
        csv_io.write_ranking_csv(df, root, model, "2025-11-15")  # rerun overwrites
        back = csv_io.read_ranking_csv(spark, root, model, "2025-11-15")
        assert_same_rows(back.collect(), df.collect(), model)
    # Numeric-looking ids (made up for the test) stay text.
    odd = spark.createDataFrame(
        [("A", "004211", 3, 1, dt.date(2025, 1, 2)), ("A", "37e912", 2, 2, dt.date(2025, 1, 2))],
        "advertiser_id string, product_id string, views long, rank int, rec_date date",
    )
    csv_io.write_ranking_csv(odd, root, "top_20", "2025-01-02")
    assert sorted(r.product_id for r in csv_io.read_ranking_csv(spark, root, "top_20", "2025-01-02").collect()) == ["004211", "37e912"]


def test_purge_keeps_the_table(spark, t, tmp_path):
    store = HistoryStore(spark, str(tmp_path / "h")).create()
    history_tables.load_history(store, typed_history(t.top_20(), t.top_20_ctr()))
    assert store.read("top_20").count() == t.top_20().count()
    store.purge("top_20")
    assert store.read("top_20").count() == 0
    assert store.read("top_20").columns == ["model", "advertiser_id", "product_id", "rank", "views", "rec_date"]
    assert store.read("top_20_ctr").count() == t.top_20_ctr().count()


def test_clean_history_has_one_row_per_key(spark, t):
    clean = history_tables.clean_history(t.top_20(), t.top_20_ctr())
    keys = clean.select("model", "advertiser_id", "product_id", "rec_date")
    assert keys.count() == keys.distinct().count()
    assert keys.distinct().count() == typed_history(t.top_20(), t.top_20_ctr()).select(
        "model", "advertiser_id", "product_id", "rec_date"
    ).distinct().count()


def test_landed_logs_give_the_same_rankings_and_prune_days(spark, t, tmp_path):
    from adrank.plans.ingest import ingest_log

    views = ingest_log(t.product_views(), str(tmp_path / "v"), str(tmp_path / "vq"))
    ads = ingest_log(t.ad_events(), str(tmp_path / "a"), str(tmp_path / "aq"), has_type=True)
    raw = rankings.rankings_for_days(t.product_views(), t.ad_events(), t.advertisers(), "2025-11-10", "2025-11-14")
    landed = rankings.rankings_for_days(views, ads, t.advertisers(), "2025-11-10", "2025-11-14")
    assert_same_rows(landed.collect(), raw.collect(), "landed")
    plan = rankings.top_products(views, t.advertisers(), "2025-11-14")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan and "(day#" in plan
    staged = pipeline.prepare_log(views, t.advertisers(), "2025-11-14").collect()
    assert as_bag(staged) == as_bag(pipeline.prepare_log(t.product_views(), t.advertisers(), "2025-11-14").collect())


def test_daily_run_on_landed_logs_matches_raw(spark, t, tmp_path):
    from adrank.plans.ingest import ingest_log

    views = ingest_log(t.product_views(), str(tmp_path / "v"), str(tmp_path / "vq"))
    ads = ingest_log(t.ad_events(), str(tmp_path / "a"), str(tmp_path / "aq"), has_type=True)
    raw_store = HistoryStore(spark, str(tmp_path / "raw")).create()
    landed_store = HistoryStore(spark, str(tmp_path / "landed")).create()
    raw = pipeline.daily_run(
        t.product_views(), t.ad_events(), t.advertisers(), "2025-11-14", raw_store, str(tmp_path / "q1")
    ).collect()
    landed = pipeline.daily_run(views, ads, t.advertisers(), "2025-11-14", landed_store, str(tmp_path / "q2")).collect()
    assert as_bag(raw) == as_bag(landed) and len(raw) > 0


def test_csv_inputs_give_the_same_rankings(spark, t, tmp_path):
    for name in ("advertisers", "product_views", "ad_events"):
        t.read(name).write.option("header", True).csv(str(tmp_path / f"{name}.csv"))
    csv = Tables(spark, str(tmp_path), fmt="csv")
    got = rankings.rankings_for_days(csv.product_views(), csv.ad_events(), csv.advertisers(), "2025-11-10", "2025-11-14")
    want = rankings.rankings_for_days(t.product_views(), t.ad_events(), t.advertisers(), "2025-11-10", "2025-11-14")
    assert_same_rows(got.collect(), want.collect(), "csv inputs")
    # Numeric-looking product ids stay text with the declared schema.
    assert csv.product_views().schema["product_id"].dataType.simpleString() == "string"
