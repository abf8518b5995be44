"""The daily job and its multi-day forms.

* ``prepare_log``   -- one day's events of active advertisers, staged.
* ``daily_run``     -- validate, rank both models for a day, replace that date.
* ``backfill``      -- every day of a span in one job, as repeated daily runs would.
* ``catch_up``      -- only the dates missing from each history table.

Writes go through ``HistoryStore``, which replaces whole dates, so reruns are
idempotent and a stopped multi-day job can simply be run again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrank.functions.dates import as_date, cutoff_instant, day_text_prefilter, parse_log_day
from adrank.operators.cleaning import active_ids, is_landed, keep_active, quarantine_reason
from adrank.plans.rankings import DEFAULT_K, daily_ad_counts, daily_view_counts, model_rows, rank_ctr, rank_views
from adrank.schemas import MODEL_CTR, MODEL_RANKING, MODEL_VIEWS, MODELS
from adrank.session import stage
from adrank.sources.history_store import HistoryStore


def prepare_log(log: DataFrame, advertisers: DataFrame, day: str | dt.date, has_type: bool = False) -> DataFrame:
    """One day's rows of active advertisers, every column kept and ``date`` parsed.

    Rows with a null product (or any type, for ad events) are kept: this is
    the staged input of the day, and the rankings decide what counts.
    """
    d = as_date(day)
    if is_landed(log):
        rows = log.where(F.col("day") == F.lit(d)).withColumnRenamed("day", "date")
    else:
        rows = (
            log.where(day_text_prefilter(d))
            .withColumn("date", parse_log_day("date"))
            .where(F.col("date") == F.lit(d))
        )
    cols = ["advertiser_id", "product_id"] + (["type"] if has_type else []) + ["date"]
    return keep_active(rows.select(*cols), active_ids(advertisers))


def store_rows(store: HistoryStore, first: str | dt.date | None = None, last: str | dt.date | None = None) -> DataFrame:
    """Both tables of a store as one ranking table (``model``, scores, ``rank``, ``rec_date``)."""

    def bounded(df: DataFrame) -> DataFrame:
        if first is not None:
            df = df.where(F.col("rec_date") >= F.lit(as_date(first)))
        if last is not None:
            df = df.where(F.col("rec_date") <= F.lit(as_date(last)))
        return df

    return model_rows(bounded(store.read(MODEL_VIEWS)), bounded(store.read(MODEL_CTR)))


def _arrived_during_run_window(day: dt.date):
    """Rows that landed between the previous run and this one (the run's increment)."""
    lo = cutoff_instant(day - dt.timedelta(days=1))
    hi = cutoff_instant(day)
    return (F.col("logged_at") >= F.lit(lo)) & (F.col("logged_at") < F.lit(hi))


def validated(log: DataFrame, name: str, day: str | dt.date, path: str, has_type: bool = False) -> DataFrame:
    """The rows that the run for ``day`` may rank; those that landed for it and fail validation are set aside.

    The log is read once: what either side needs is staged below ``path``, in a folder that readers
    of the quarantine skip. Each raw row lands in exactly one run window, so each invalid row is
    quarantined by exactly one run, with a reason; the folders of a run are replaced on rerun. A
    landed log was validated when it landed and is returned as it is.
    """
    if is_landed(log):
        return log
    d = as_date(day)
    arrived, of_day = _arrived_during_run_window(d), day_text_prefilter(d)
    needed = (
        log.where(arrived | of_day)  # alone, so that the scan can skip row groups by it
        .withColumn("reason", F.when(arrived, quarantine_reason(has_type)))
        .where(F.col("reason").isNotNull() | of_day)
    )
    staged = stage(needed, f"{path}/_staged/{name}/{d.isoformat()}")
    bad = staged.where(F.col("reason").isNotNull())
    bad.write.mode("overwrite").parquet(f"{path}/log={name}/run_day={d.isoformat()}")
    return staged.drop("reason")


def daily_run(
    views: DataFrame,
    ads: DataFrame,
    advertisers: DataFrame,
    day: str | dt.date,
    store: HistoryStore,
    quarantine_path: str | None = None,
    k: int = DEFAULT_K,
) -> DataFrame:
    """The daily job for ``day``: validate, rank both models, replace ``day + 1`` in both tables.

    Returns the rows now stored for ``day + 1``. Running it twice leaves the
    same rows; a model with no result leaves its date empty.
    """
    d = as_date(day)
    rec_date = d + dt.timedelta(days=1)
    if quarantine_path is not None:
        views = validated(views, "product_views", d, quarantine_path)
        ads = validated(ads, "ad_events", d, quarantine_path, has_type=True)
    views_ranked = rank_views(daily_view_counts(views, advertisers, d, d), k)
    ctr_ranked = rank_ctr(daily_ad_counts(ads, advertisers, d, d), k)
    store.replace_date(MODEL_VIEWS, views_ranked, rec_date)
    store.replace_date(MODEL_CTR, ctr_ranked, rec_date)
    return store_rows(store, rec_date, rec_date)


def _ranked_days(
    views: DataFrame,
    ads: DataFrame,
    advertisers: DataFrame,
    days: dict[str, list[dt.date]],
    k: int,
) -> DataFrame:
    """Both models, each for its own set of days (a bounded list of dates)."""
    parts = {}
    for model, wanted in days.items():
        if not wanted:
            continue
        lo, hi = min(wanted), max(wanted)
        if model == MODEL_VIEWS:
            counts = daily_view_counts(views, advertisers, lo, hi).where(F.col("day").isin(*wanted))
            parts[model] = rank_views(counts, k)
        else:
            counts = daily_ad_counts(ads, advertisers, lo, hi).where(F.col("day").isin(*wanted))
            parts[model] = rank_ctr(counts, k)
    if not parts:
        return None
    return model_rows(parts.get(MODEL_VIEWS), parts.get(MODEL_CTR))


def _present_dates(staged: DataFrame) -> dict[str, set[dt.date]]:
    """Per model, the dates a staged ranking has rows for (at most the span's days)."""
    out: dict[str, set[dt.date]] = {m: set() for m in MODELS}
    for r in staged.select("model", "rec_date").distinct().collect():
        out[r.model].add(r.rec_date)
    return out


def _span(first: str | dt.date, last: str | dt.date) -> list[dt.date]:
    lo, hi = as_date(first), as_date(last)
    return [lo + dt.timedelta(days=i) for i in range((hi - lo).days + 1)]


def backfill(
    views: DataFrame,
    ads: DataFrame,
    advertisers: DataFrame,
    first: str | dt.date,
    last: str | dt.date,
    store: HistoryStore,
    staging_path: str,
    k: int = DEFAULT_K,
) -> DataFrame:
    """Rank every day in ``[first, last]`` in one job and replace those dates in the store.

    The rankings are computed once (one scan per log, ``day`` in the keys)
    and staged, then each model's dates are replaced from the staged table,
    so a rerun or a resumed backfill never appends a date twice. Uses the
    current allow-list for every day.
    """
    days = _span(first, last)
    ranked = _ranked_days(views, ads, advertisers, {m: days for m in MODELS}, k)
    store_all(store, stage(ranked, staging_path), first, last)
    return store_rows(store, days[0] + dt.timedelta(days=1), days[-1] + dt.timedelta(days=1))


def store_all(store: HistoryStore, staged: DataFrame, first: str | dt.date, last: str | dt.date) -> None:
    """Replace the lists of both models for every run day in ``[first, last]`` with those in ``staged``."""
    rec_dates = [d + dt.timedelta(days=1) for d in _span(first, last)]
    present = _present_dates(staged)
    for model in MODELS:
        store.replace_dates(model, staged, rec_dates, present[model])


def missing_dates(
    store: HistoryStore, first_rec_date: str | dt.date, last_rec_date: str | dt.date
) -> dict[str, list[dt.date]]:
    """Per model, the dates in the range without any stored row (a list bounded by the range)."""
    wanted = _span(first_rec_date, last_rec_date)
    out = {}
    for model in MODELS:
        have = {
            r[0]
            for r in store.dates(model)
            .where(F.col("rec_date").between(F.lit(wanted[0]), F.lit(wanted[-1])))
            .collect()
        }
        out[model] = [d for d in wanted if d not in have]
    return out


def catch_up(
    views: DataFrame,
    ads: DataFrame,
    advertisers: DataFrame,
    store: HistoryStore,
    first_rec_date: str | dt.date,
    last_rec_date: str | dt.date,
    staging_path: str,
    k: int = DEFAULT_K,
) -> DataFrame:
    """Compute and store only the dates missing from each history table.

    Returns the rows written. Dates already stored are left alone even if
    their lists look wrong; a second run finds nothing to do and returns no
    rows.
    """
    missing = missing_dates(store, first_rec_date, last_rec_date)
    run_days = {m: [d - dt.timedelta(days=1) for d in ds] for m, ds in missing.items()}
    ranked = _ranked_days(views, ads, advertisers, run_days, k)
    if ranked is None:
        return views.sparkSession.createDataFrame([], MODEL_RANKING)
    staged = stage(ranked, staging_path)
    present = _present_dates(staged)
    for model in MODELS:
        if missing[model]:
            store.replace_dates(model, staged, missing[model], present[model])
    return staged
