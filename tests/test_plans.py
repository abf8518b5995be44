"""The physical plans have the shape the design relies on."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from adrank import jobs
from adrank.plans import complete_lists, service, weekly
from adrank.sources.history_store import HistoryStore
from adrank.sources.tables import Tables
from tests.conftest import data_dir

SF = data_dir("sf0.001")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_ranking_prunes_filters_and_limits_before_the_shuffle(spark):
    p = plan(jobs.top_products(spark, SF))
    assert "WindowGroupLimit" in p
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2025-11-14), LessThan(date,2025-11-15)" in p
    assert "ReadSchema: struct<advertiser_id:string,product_id:string,date:string>" in p
    assert "BroadcastHashJoin" in p or "BroadcastQueryStage" in p
    assert "Python" not in p


def test_cutoff_reaches_the_scan(spark):
    p = plan(jobs.top_products_at_cutoff(spark, SF))
    assert "LessThan(logged_at,2025-11-15 01:00:00" in p


@pytest.mark.parametrize(
    "name", ["top_ctr", "backfill_rankings", "model_overlap", "stats_report", "daily_list_churn", "late_data_restatement"]
)
def test_no_python_on_the_hot_path(spark, name):
    df = getattr(jobs, name)(spark, SF)
    assert "Python" not in plan(df) and "ArrowEval" not in plan(df)


def test_report_window_is_pushed_to_the_stored_tables(spark):
    p = plan(jobs.model_overlap(spark, SF))
    assert "GreaterThanOrEqual(fecha_recom,2025-11-03)" in p
    assert "LessThan(fecha_recom" in p


def test_full_lists_are_spread_over_their_dates_after_the_last_shuffle(spark):
    scores = spark.createDataFrame([(dt.date(2025, 3, 1), "A", "p", 1.0)], "day date, advertiser_id string, product_id string, score double")
    p = plan(complete_lists._filled(scores, dt.date(2025, 3, 2), dt.date(2025, 3, 9), 20))
    assert p.index("Generate explode") < p.index("Exchange") and p.count("Exchange") == 2


def test_weekly_reports_shuffle_the_history_once(spark, tmp_path):
    store = HistoryStore(spark, str(tmp_path / "history")).create()
    assert plan(service.weekly_reports(store, "2025-03-02", "2025-03-09")).count("Exchange") == 1


def test_effect_of_lists_reads_each_log_once_and_joins_no_days(spark):
    p = plan(jobs.recommendation_effect(spark, SF))
    assert len(re.findall(r"FileScan parquet \[advertiser_id#\d+,product_id", p)) == 2
    assert p.count("Exchange hashpartitioning(day") == 2 and "SortMergeJoin" not in p


def test_weekly_report_reads_each_log_once(spark):
    t = Tables(spark, SF)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that the plan shows what is reused before it runs
    try:
        p = plan(weekly.weekly_advertiser_report(t.product_views(), t.ad_events(), t.advertisers(), "2025-10-18", "2025-11-29"))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert len(re.findall(r"FileScan parquet \[advertiser_id#\d+,product_id", p)) == 2
