"""The daily service run by run, and the click ranking that learns from what had landed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from adrank import jobs
from adrank.plans import click_ranking, service
from adrank.sources.history_store import HistoryStore
from adrank.sources.tables import Tables
from tests.conftest import data_dir

DAYS = [dt.date(2025, 11, d) for d in (3, 4, 5)]


def test_runs_in_turn_repeated_or_at_once_leave_the_same_history(spark, tmp_path):
    t = Tables(spark, data_dir("sf0.001"))

    def run(store, name, first, last, since):
        logs = t.product_views(), t.ad_events(), t.advertisers()
        service.run_days(*logs, first, last, store, str(tmp_path / name), str(tmp_path / f"{name}-staging"), since)

    def reported(store):
        return sorted(map(str, service.weekly_reports(store, DAYS[0], DAYS[-1] + dt.timedelta(1)).collect()))

    turns = HistoryStore(spark, str(tmp_path / "turns" / "history")).create()
    for n, day in enumerate(DAYS):
        run(turns, "turns", day, day, day if n else None)
    once = HistoryStore(spark, str(tmp_path / "once" / "history")).create()
    run(once, "once", DAYS[0], DAYS[-1], None)
    expected = reported(once)
    assert expected and reported(turns) == expected
    landed = spark.read.parquet(str(tmp_path / "turns" / "product_views")).count()
    assert landed == spark.read.parquet(str(tmp_path / "once" / "product_views")).count()
    run(turns, "turns", DAYS[1], DAYS[1], DAYS[1])
    assert reported(turns) == expected
    assert spark.read.parquet(str(tmp_path / "turns" / "product_views")).count() == landed


def test_learned_lists_draw_more_clicks_than_both_simple_models(spark):
    clicks = {r.model: r.clicks for r in jobs.compare_click_rankings(spark, data_dir("sf0.01")).collect()}
    assert clicks["expected_clicks"] > max(clicks["top_20"], clicks["top_20_ctr"])


def test_comparing_click_rankings_reads_each_log_once(spark):
    t, read = Tables(spark, data_dir("sf0.001")), []

    def counted(log):
        rows, count = log.limit(500).collect(), spark.sparkContext.accumulator(0)
        read.append((count, len(rows)))
        return spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(lambda row: count.add(1) or row), log.schema)

    logs = counted(t.product_views()), counted(t.ad_events())
    found = click_ranking.compare_click_rankings(*logs, t.advertisers(), dt.date(2025, 10, 20), dt.date(2025, 10, 22)).collect()
    assert len(found) == 3 and all(count.value == rows for count, rows in read)


def test_learned_lists_ignore_what_had_not_landed(spark):
    t, day = Tables(spark, data_dir("sf0.001")), dt.date(2025, 11, 20)
    start = F.lit(dt.datetime(2025, 11, 20, 1, tzinfo=dt.timezone.utc))

    def listed(keep):
        logs = t.product_views().where(keep), t.ad_events().where(keep)
        rows = click_ranking.next_day_click_ranking(*logs, t.advertisers(), day, day).collect()
        return sorted((r.advertiser_id, r.rank, r.product_id, round(r.expected_clicks, 9)) for r in rows)

    everything = listed(F.lit(True))
    assert everything and everything == listed((F.col("logged_at") < start) & (F.col("date") < "2025-11-20"))


def test_click_ranking_of_empty_logs_is_empty(spark):
    t = Tables(spark, data_dir("sf0.001"))
    logs = t.product_views().limit(0), t.ad_events().limit(0)
    assert click_ranking.next_day_click_ranking(*logs, t.advertisers(), DAYS[0], DAYS[1]).isEmpty()


def test_expected_clicks_are_close_to_those_drawn(spark):
    rows = jobs.next_day_click_ranking(spark, data_dir("sf0.1"))
    expected, drawn = rows.agg(F.sum("expected_clicks"), F.sum("clicks")).first()
    assert abs(expected - drawn) <= 0.3 * drawn


def test_click_features_are_the_faded_counts_seen_before_each_day(spark):
    day = dt.date(2025, 11, 1).replace
    counts = [(day(day=1), day(day=1), 4, 2, 1), (day(day=1), day(day=4), 3, 0, 0), (day(day=4), day(day=4), 0, 5, 2), (day(day=7), day(day=7), 9, 9, 9)]
    rows = [(d, seen, "A", "p", *n) for d, seen, *n in counts]
    counted = spark.createDataFrame(rows, "day date, seen date, advertiser_id string, product_id string, views long, impressions long, clicks long")
    found = {r.target.day: r for r in click_ranking._past_features(counted, day(day=2), day(day=7)).collect()}
    assert sorted(found) == [2, 3, 4, 5, 6, 7]
    for target, row in found.items():
        for i, name in enumerate(("views", "impressions", "clicks")):
            for half in click_ranking.HALF_LIVES:
                past = sum(n[i] * 0.5 ** ((target - d.day - 1) / half) for d, seen, *n in counts if seen.day < target)
                assert abs(row[f"{name}_{half}"] - past) < 1e-9
