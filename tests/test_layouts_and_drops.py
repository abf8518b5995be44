"""Tables of one or several files, logs that land in parts, and awkward text; all rows are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from adrank import jobs
from adrank.functions.dates import parse_log_day
from adrank.plans.ingest import ingest_log
from adrank.schemas import PRODUCT_VIEWS, VIEW_RANKING
from adrank.sources import csv_io

UTC = dt.timezone.utc


def view(day: int, product: str, late: int = 0, date: str | None = None):
    return ("A", product, date or f"2025-03-{day:02d}", dt.datetime(2025, 3, day + late, 9, tzinfo=UTC))


ROWS = [view(d, p) for d in range(1, 9) for p in ("p1", "p2")] + [view(2, "p1", date="2099-01-01"), view(9, "p1")]


@pytest.mark.parametrize("files", [1, 3])
def test_streams_take_tables_of_any_layout(spark, tmp_path, files):
    views = spark.createDataFrame(ROWS, PRODUCT_VIEWS)
    views.repartition(files).write.parquet(str(tmp_path / "product_views.parquet"))
    spark.createDataFrame([("A",)], "advertiser_id string").write.parquet(str(tmp_path / "advertisers.parquet"))
    counts = jobs.stream_daily_view_counts(spark, str(tmp_path))
    assert counts.count() == len(ROWS) and counts.agg(F.max("views")).first()[0] == 1
    assert jobs.stream_ingest_quarantine(spark, str(tmp_path)).count() == len(ROWS)


def test_a_log_in_two_drops_lands_like_one(spark, tmp_path):
    early, late = [view(1, "p1"), view(2, "p1")], [view(1, "p2", late=3), view(3, "p1")]
    valid, bad = str(tmp_path / "valid"), str(tmp_path / "bad")
    for name, rows in (("first", early), ("second", late), ("second", late)):
        landed = ingest_log(spark.createDataFrame(rows, PRODUCT_VIEWS), valid, bad, drop=name)
    assert sorted((r.day.day, r.product_id) for r in landed.collect()) == [(1, "p1"), (1, "p2"), (2, "p1"), (3, "p1")]


def test_an_empty_log_lands(spark, tmp_path):
    assert ingest_log(spark.createDataFrame([], PRODUCT_VIEWS), str(tmp_path / "v"), str(tmp_path / "b")).count() == 0


def test_csv_keeps_ids_as_they_are(spark, tmp_path):
    ids = [" p1", "p1 ", 'a"b', "a,b", "a\\b", "a\nb", '"', "\\"]
    day = dt.date(2025, 3, 2)
    values = {"advertiser_id": "A", "rec_date": day}
    rows = [tuple(values.get(f, i if f == "product_id" else n + 1) for f in VIEW_RANKING.fieldNames()) for n, i in enumerate(ids)]
    csv_io.write_ranking_csv(spark.createDataFrame(rows, VIEW_RANKING), str(tmp_path), "top_20", day)
    assert [r.product_id for r in csv_io.read_ranking_csv(spark, str(tmp_path), "top_20", day).orderBy("rank").collect()] == ids


def test_no_day_ends_in_a_line_break(spark):
    rows = [("2025-03-01\n",), ("2025-03-01 10:00:00\n",), ("2025-03-01 10:00:00",)]
    days = spark.createDataFrame(rows, "date string").select(parse_log_day("date")).collect()
    assert [r[0] for r in days] == [None, None, dt.date(2025, 3, 1)]
