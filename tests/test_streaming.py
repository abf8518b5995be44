"""Streaming counts close each day on arrival time, exactly once, whatever the day text says.

All rows are made up for the test and land in three files, one per
micro-batch, in arrival order.
"""

from __future__ import annotations

import datetime as dt
import time

from adrank.schemas import ADVERTISERS, PRODUCT_VIEWS
from adrank.streaming import daily_counts, ingest, rankings

UTC = dt.timezone.utc


def at(day: str, hour: int, minute: int = 0) -> dt.datetime:
    d = dt.date.fromisoformat(day)
    return dt.datetime(d.year, d.month, d.day, hour, minute, tzinfo=UTC)


BATCHES = [
    [
        ("A", "p1", "2025-03-01", at("2025-03-01", 10)),
        ("A", "p1", "2025-03-01", at("2025-03-01", 10)),
        # A valid day far ahead of its arrival: it counts for that day and must
        # not make the stream treat the days in between as closed.
        ("A", "p7", "2025-03-20", at("2025-03-01", 11)),
        ("A", "p2", "2025-03-01 23:59:59", at("2025-03-01", 23)),
    ],
    [
        # Day 03-01 still counts until 03-02 01:00.
        ("A", "p1", "2025-03-01", at("2025-03-02", 0, 30)),
        ("A", "p3", "2025-03-02", at("2025-03-02", 0, 40)),
        ("B", "p1", "2025-03-02T08:00:00", at("2025-03-02", 8)),
        ("A", "p1", "2025-02-31", at("2025-03-02", 9)),
        ("Z", "p1", "2025-03-02", at("2025-03-02", 9)),
    ],
    [
        # Lands after 03-01 closed: late, goes to the side output.
        ("A", "p1", "2025-03-01", at("2025-03-02", 2)),
        ("A", "p3", "2025-03-02", at("2025-03-03", 0, 10)),
        ("A", "p9", "2025-03-21", at("2025-03-25", 5)),
    ],
]


def test_counts_close_on_arrival_and_route_late_rows(spark, tmp_path):
    source = tmp_path / "landing"
    for i, rows in enumerate(BATCHES):
        spark.createDataFrame(rows, PRODUCT_VIEWS).coalesce(1).write.parquet(str(tmp_path / f"part{i}"))
        f = next((tmp_path / f"part{i}").glob("part-*.parquet"))
        source.mkdir(exist_ok=True)
        (source / f"{i:03d}.parquet").write_bytes(f.read_bytes())
        time.sleep(0.05)
    allow = spark.createDataFrame([("A",), ("B",)], ADVERTISERS)
    args = dict(
        spark=spark,
        source=str(source),
        advertisers=allow,
        sink=str(tmp_path / "counts"),
        late_sink=str(tmp_path / "late"),
        checkpoint=str(tmp_path / "ckpt"),
        max_files_per_trigger=1,
    )
    daily_counts.run_daily_counts(**args)
    got = sorted(tuple(r) for r in daily_counts.read_counts(spark, str(tmp_path / "counts")).collect())
    d = dt.date.fromisoformat
    assert got == [
        (d("2025-03-01"), "A", "p1", 3),
        (d("2025-03-01"), "A", "p2", 1),
        (d("2025-03-02"), "A", "p3", 2),
        (d("2025-03-02"), "B", "p1", 1),
        (d("2025-03-20"), "A", "p7", 1),
    ]
    late = sorted((r.day, r.product_id) for r in spark.read.parquet(str(tmp_path / "late")).collect())
    assert late == [(d("2025-03-01"), "p1"), (d("2025-03-21"), "p9")]
    # Running again on the same checkpoint finds nothing new and repeats nothing.
    daily_counts.run_daily_counts(**args)
    again = sorted(tuple(r) for r in daily_counts.read_counts(spark, str(tmp_path / "counts")).collect())
    assert again == got


def test_the_last_days_close_when_the_input_has_ended(spark, tmp_path):
    rows = BATCHES[0] + BATCHES[1]
    spark.createDataFrame(rows, PRODUCT_VIEWS).write.parquet(str(tmp_path / "log"))
    allow = spark.createDataFrame([("A",), ("B",)], ADVERTISERS)
    args = (allow, *(str(tmp_path / p) for p in ("counts", "late", "ckpt")))

    def days():
        return sorted((r.day.isoformat(), r.product_id, r.views) for r in daily_counts.read_counts(spark, args[1]).collect())

    daily_counts.run_daily_counts(spark, str(tmp_path / "log"), *args)
    closed = [("2025-03-01", "p1", 3), ("2025-03-01", "p2", 1)]
    assert days() == closed
    for _ in range(2):
        daily_counts.end_input(spark, *args)
        assert days() == closed + [("2025-03-02", "p1", 1), ("2025-03-02", "p3", 1), ("2025-03-20", "p7", 1)]


def test_no_delivery_is_lost(spark, tmp_path):
    """A row that was logged in time but delivered after its day closed is late; counts and late rows add up to the input."""
    allow = spark.createDataFrame([("A",), ("B",)], ADVERTISERS)
    args = (allow, *(str(tmp_path / p) for p in ("counts", "late", "ckpt")))
    held_back = [("A", "p1", "2025-03-01", at("2025-03-01", 12)), ("A", "p3", "2025-03-02", at("2025-03-02", 12))]
    after_end = [("A", "p1", "2025-03-30", at("2025-03-30", 12))]
    for i, rows in enumerate([BATCHES[0], BATCHES[1], held_back, BATCHES[2], after_end]):
        if rows is after_end:
            daily_counts.end_input(spark, *args)
        spark.createDataFrame(rows, PRODUCT_VIEWS).coalesce(1).write.mode("append").parquet(str(tmp_path / "log"))
        daily_counts.run_daily_counts(spark, str(tmp_path / "log"), *args)
    late = sorted((r.day.isoformat(), r.logged_at.day) for r in daily_counts.read_late(spark, args[2]).collect())
    assert late == [("2025-03-01", 1), ("2025-03-01", 2), ("2025-03-21", 25), ("2025-03-30", 30)]
    views = {(r.day.isoformat(), r.product_id): r.views for r in daily_counts.read_counts(spark, args[1]).where("advertiser_id = 'A'").collect()}
    assert views == {("2025-03-01", "p1"): 3, ("2025-03-01", "p2"): 1, ("2025-03-02", "p3"): 3, ("2025-03-20", "p7"): 1}


def test_a_repeated_batch_changes_nothing(spark, tmp_path):
    counts = daily_counts.DayCounts(spark, spark.createDataFrame([("A",)], ADVERTISERS), *(str(tmp_path / p) for p in ("counts", "late", "ckpt")))
    batches = [spark.createDataFrame(rows, PRODUCT_VIEWS) for rows in BATCHES]

    def outputs():
        return sorted(map(tuple, daily_counts.read_counts(spark, counts.sink).collect())), daily_counts.read_late(spark, counts.late_sink).count()

    for i, rows in enumerate(batches):
        counts.take(rows, i)
        once = outputs()
        counts.take(rows, i)
        assert outputs() == once


def test_rankings_and_landing_streams(spark, tmp_path):
    source = tmp_path / "landing"
    source.mkdir()
    rows = [r for batch in BATCHES for r in batch]
    spark.createDataFrame(rows, PRODUCT_VIEWS).coalesce(1).write.parquet(str(tmp_path / "one"))
    f = next((tmp_path / "one").glob("part-*.parquet"))
    (source / "000.parquet").write_bytes(f.read_bytes())
    allow = spark.createDataFrame([("A",), ("B",)], ADVERTISERS)
    q = rankings.start_stream_rankings(spark, str(source), allow, str(tmp_path / "hist"), str(tmp_path / "ck1"), k=1)
    q.awaitTermination()
    top = sorted(tuple(r) for r in rankings.read_stream_rankings(spark, str(tmp_path / "hist")).collect())
    d = dt.date.fromisoformat
    assert top == [
        ("A", "p1", 3, 1, d("2025-03-02")),
        ("A", "p3", 2, 1, d("2025-03-03")),
        ("A", "p7", 1, 1, d("2025-03-21")),
        ("B", "p1", 1, 1, d("2025-03-03")),
    ]
    q = ingest.start_stream_ingest(spark, str(source), str(tmp_path / "valid"), str(tmp_path / "bad"), str(tmp_path / "ck2"))
    q.awaitTermination()
    landed = ingest.read_stream_landed(spark, str(tmp_path / "valid")).count()
    bad = spark.read.parquet(str(tmp_path / "bad")).count()
    assert landed == len(rows) - 1 and bad == 1
