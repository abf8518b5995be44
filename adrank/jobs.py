"""Ready-to-run jobs over a data folder.

Each job takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` (see ``adrank.sources.Tables``) and returns a DataFrame. Run
parameters have defaults that fit the sample history, whose logs span
2025-10-01 to 2025-11-29: a run day in the middle of the span, a report date
a few days earlier, and the whole span for multi-day jobs. Pass other values
as keyword arguments.

Jobs that write (staging, history tables, CSV, JDBC, streams) write under a
fresh folder below the session's ``spark.checkpoint.dir`` and return what
they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adrank.functions.dates import as_date
from adrank.operators.cleaning import active_ids
from adrank.operators.history import typed_history
from adrank.plans import (
    audits,
    click_ranking,
    complete_lists,
    effect,
    history_tables,
    ingest,
    modeling,
    pipeline,
    rankings,
    reports,
    republish,
    service,
    summaries,
    traffic,
    weekly,
)
from adrank.schemas import MODEL_CTR, MODEL_VIEWS
from adrank.session import fresh_work_dir
from adrank.sources import csv_io, jdbc_io
from adrank.sources.history_store import HistoryStore
from adrank.sources.tables import Tables
from adrank.streaming import daily_counts as stream_counts
from adrank.streaming import ingest as stream_ingest
from adrank.streaming import rankings as stream_rankings

# Default run parameters for the sample history.
RUN_DAY = "2025-11-14"
AS_OF = "2025-11-09"
SPAN_FIRST = "2025-10-01"
SPAN_LAST = "2025-11-29"
REC_FIRST = "2025-10-02"
REC_LAST = "2025-11-30"
TEST_FIRST = "2025-11-15"
K = 20
DAYS = 7
N = 3


def _t(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


def _store(spark: SparkSession, history: str | None, work: str) -> HistoryStore:
    """The history kept in the folder ``history``, or a new one in the job's own folder."""
    return HistoryStore(spark, history or f"{work}/history").create()


def _stored(spark: SparkSession, data_dir: str, history: str | None) -> tuple[DataFrame, DataFrame]:
    """Both models' stored lists: those that the daily jobs keep in ``history``, or the data folder's serving tables."""
    if history:
        store = HistoryStore(spark, history).create()
        return store.read(MODEL_VIEWS), store.read(MODEL_CTR)
    t = _t(spark, data_dir)
    return t.top_20(), t.top_20_ctr()


def _next(day) -> dt.date:
    return as_date(day) + dt.timedelta(days=1)


# --------------------------------------------------------------------------- inputs and staging


def load_active_advertisers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The allow-list as a clean set: distinct non-null ids exactly as stored."""
    return active_ids(_t(spark, data_dir).advertisers())


def prepare_product_views(spark: SparkSession, data_dir: str, day: str = RUN_DAY) -> DataFrame:
    """The view log cut to ``day`` and active advertisers, staged (replaced on each run) and read back."""
    t = _t(spark, data_dir)
    prepared = pipeline.prepare_log(t.product_views(), t.advertisers(), day)
    return pipeline.stage(prepared, f"{fresh_work_dir(spark, 'staging')}/product_views")


def prepare_ad_events(spark: SparkSession, data_dir: str, day: str = RUN_DAY) -> DataFrame:
    """The ad event log cut to ``day`` and active advertisers, staged and read back."""
    t = _t(spark, data_dir)
    prepared = pipeline.prepare_log(t.ad_events(), t.advertisers(), day, has_type=True)
    return pipeline.stage(prepared, f"{fresh_work_dir(spark, 'staging')}/ad_events")


def ingest_product_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the view log as typed rows partitioned by day; invalid rows go to quarantine."""
    work = fresh_work_dir(spark, "ingest")
    return ingest.ingest_log(
        _t(spark, data_dir).product_views(), f"{work}/product_views", f"{work}/quarantine/product_views"
    )


def ingest_ad_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the ad event log as typed rows partitioned by day; invalid rows go to quarantine."""
    work = fresh_work_dir(spark, "ingest")
    return ingest.ingest_log(
        _t(spark, data_dir).ad_events(), f"{work}/ad_events", f"{work}/quarantine/ad_events", has_type=True
    )


# --------------------------------------------------------------------------- counts and rankings


def daily_product_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per day, active advertiser and product over the whole log."""
    t = _t(spark, data_dir)
    return rankings.daily_view_counts(t.product_views(), t.advertisers())


def daily_ad_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions and clicks per day, active advertiser and product."""
    t = _t(spark, data_dir)
    return rankings.daily_ad_counts(t.ad_events(), t.advertisers()).select(
        "day", "advertiser_id", "product_id", "impressions", "clicks"
    )


def top_products(spark: SparkSession, data_dir: str, day: str = RUN_DAY, k: int = K) -> DataFrame:
    """Each active advertiser's k most viewed products on ``day``, stamped ``day + 1``."""
    t = _t(spark, data_dir)
    return rankings.top_products(t.product_views(), t.advertisers(), day, k)


def top_ctr(spark: SparkSession, data_dir: str, day: str = RUN_DAY, k: int = K) -> DataFrame:
    """Each active advertiser's k best-CTR products on ``day``, stamped ``day + 1``."""
    t = _t(spark, data_dir)
    return rankings.top_ctr(t.ad_events(), t.advertisers(), day, k)


def top_products_cumulative(spark: SparkSession, data_dir: str, day: str = RUN_DAY, k: int = K) -> DataFrame:
    """Most viewed over all history through ``day``, stamped ``day``."""
    t = _t(spark, data_dir)
    return rankings.top_products_cumulative(t.product_views(), t.advertisers(), day, k)


def top_ctr_cumulative(spark: SparkSession, data_dir: str, day: str = RUN_DAY, k: int = K) -> DataFrame:
    """Best clicks per impression over all history through ``day``, stamped ``day``."""
    t = _t(spark, data_dir)
    return rankings.top_ctr_cumulative(t.ad_events(), t.advertisers(), day, k)


def top_products_trailing_week(spark: SparkSession, data_dir: str, day: str = RUN_DAY, k: int = K) -> DataFrame:
    """Most viewed over the seven days ending on ``day``, stamped ``day + 1``."""
    t = _t(spark, data_dir)
    return rankings.top_products_trailing_week(t.product_views(), t.advertisers(), day, k)


def cumulative_rankings_each_day(
    spark: SparkSession, data_dir: str, first: str = SPAN_FIRST, last: str = SPAN_LAST, k: int = K
) -> DataFrame:
    """The cumulative most-viewed ranking for every day of the span, in one job."""
    t = _t(spark, data_dir)
    return rankings.cumulative_rankings_each_day(t.product_views(), t.advertisers(), first, last, k)


def top_products_at_cutoff(spark: SparkSession, data_dir: str, day: str = RUN_DAY, k: int = K) -> DataFrame:
    """Both models for ``day`` from the rows that had landed when its run started."""
    t = _t(spark, data_dir)
    return rankings.rankings_at_cutoff(t.product_views(), t.ad_events(), t.advertisers(), day, k)


# --------------------------------------------------------------------------- the daily job and its forms


def daily_recommendation_run(
    spark: SparkSession, data_dir: str, day: str = RUN_DAY, k: int = K, history: str | None = None
) -> DataFrame:
    """The daily job for ``day``; returns the rows stored for ``day + 1`` in both history tables.

    Give every run the same folder as ``history`` to keep one history; the reports read it from there.
    """
    t = _t(spark, data_dir)
    work = fresh_work_dir(spark, "daily_run")
    store = _store(spark, history, work)
    return pipeline.daily_run(
        t.product_views(), t.ad_events(), t.advertisers(), day, store, f"{work}/quarantine", k
    )


def backfill_rankings(
    spark: SparkSession,
    data_dir: str,
    first: str = SPAN_FIRST,
    last: str = SPAN_LAST,
    k: int = K,
    history: str | None = None,
) -> DataFrame:
    """Both models for every day of the span in one job, stored date by date (in ``history``, if given)."""
    t = _t(spark, data_dir)
    work = fresh_work_dir(spark, "backfill")
    store = _store(spark, history, work)
    return pipeline.backfill(
        t.product_views(), t.ad_events(), t.advertisers(), first, last, store, f"{work}/staging", k
    )


def catch_up_missing_days(
    spark: SparkSession,
    data_dir: str,
    first_rec: str = REC_FIRST,
    last_rec: str = REC_LAST,
    k: int = K,
    history: str | None = None,
) -> DataFrame:
    """Compute only the dates missing from ``history``, or from the serving tables (loaded into a typed store first)."""
    t = _t(spark, data_dir)
    work = fresh_work_dir(spark, "catch_up")
    store = _store(spark, history, work)
    if not history:
        history_tables.load_history(store, typed_history(t.top_20(), t.top_20_ctr()))
    return pipeline.catch_up(
        t.product_views(), t.ad_events(), t.advertisers(), store, first_rec, last_rec, f"{work}/staging", k
    )


def replay_daily_service(
    spark: SparkSession, data_dir: str, first: str = SPAN_FIRST, last: str = SPAN_LAST, k: int = K
) -> DataFrame:
    """Land, rank and store each day as its run saw it, then report each run's last seven days from that history."""
    t = _t(spark, data_dir)
    work = fresh_work_dir(spark, "service")
    store = HistoryStore(spark, f"{work}/history").create()
    logs = t.product_views(), t.ad_events(), t.advertisers()
    service.run_days(*logs, first, last, store, f"{work}/landed", f"{work}/staging", k=k)
    return service.weekly_reports(store, _next(first), _next(last))


def late_data_restatement(
    spark: SparkSession, data_dir: str, first: str = SPAN_FIRST, last: str = SPAN_LAST, k: int = K
) -> DataFrame:
    """Daily lists that rows landing after the run's cutoff would change."""
    t = _t(spark, data_dir)
    return audits.late_data_restatement(t.product_views(), t.ad_events(), t.advertisers(), first, last, k)


def published_vs_recomputed(
    spark: SparkSession, data_dir: str, first_rec: str = REC_FIRST, last_rec: str = REC_LAST, k: int = K
) -> DataFrame:
    """Stored lists against a recomputation from the logs."""
    t = _t(spark, data_dir)
    return audits.published_vs_recomputed(
        t.top_20(), t.top_20_ctr(), t.product_views(), t.ad_events(), t.advertisers(), first_rec, last_rec, k
    )


def ranking_backtest(
    spark: SparkSession, data_dir: str, first: str = SPAN_FIRST, last: str = "2025-11-28", k: int = K
) -> DataFrame:
    """Share of each served list's products viewed or clicked on the serving day."""
    t = _t(spark, data_dir)
    return audits.ranking_backtest(t.product_views(), t.ad_events(), t.advertisers(), first, last, k)


# --------------------------------------------------------------------------- sinks


def export_rankings_csv(spark: SparkSession, data_dir: str, day: str = RUN_DAY, k: int = K) -> DataFrame:
    """Write the day's two rankings as CSV with a header and return them read back."""
    t = _t(spark, data_dir)
    root = f"{fresh_work_dir(spark, 'export')}/csv"
    rec = _next(day)
    views = rankings.top_products(t.product_views(), t.advertisers(), day, k)
    ctr = rankings.top_ctr(t.ad_events(), t.advertisers(), day, k)
    csv_io.write_ranking_csv(views, root, MODEL_VIEWS, rec)
    csv_io.write_ranking_csv(ctr, root, MODEL_CTR, rec)
    return rankings.model_rows(
        csv_io.read_ranking_csv(spark, root, MODEL_VIEWS, rec), csv_io.read_ranking_csv(spark, root, MODEL_CTR, rec)
    )


def publish_rankings_jdbc(spark: SparkSession, data_dir: str, day: str = RUN_DAY, k: int = K) -> DataFrame:
    """Append the day's two rankings to the serving tables over JDBC and return the appended rows.

    Without a database of its own to point at, the job uses an embedded Derby
    database in its work folder (visible only to this Spark process).
    """
    t = _t(spark, data_dir)
    work = fresh_work_dir(spark, "publish")
    if "://" in work and not work.startswith("file:"):
        raise RuntimeError("the embedded database needs a local work folder; pass a JDBC url instead")
    url = f"jdbc:derby:{work.removeprefix('file:')}/serving;create=true"
    return publish_to(spark, t, url, day, k, rejects=f"{work}/rejects")


def publish_to(
    spark: SparkSession,
    t: Tables,
    url: str,
    day: str = RUN_DAY,
    k: int = K,
    properties: dict | None = None,
    rejects: str | None = None,
) -> DataFrame:
    """Publish the day's rankings to the serving tables at ``url`` and read back the day's rows.

    Rows that the serving tables can't hold are appended to the folder ``rejects``.
    """
    rec = _next(day)
    views = rankings.top_products(t.product_views(), t.advertisers(), day, k)
    ctr = rankings.top_ctr(t.ad_events(), t.advertisers(), day, k)
    jdbc_io.append_ranking(views, MODEL_VIEWS, url, properties=properties, rejects=rejects)
    jdbc_io.append_ranking(ctr, MODEL_CTR, url, properties=properties, rejects=rejects)
    a = jdbc_io.read_serving_table(spark, MODEL_VIEWS, url, properties=properties, dates=[rec])
    b = jdbc_io.read_serving_table(spark, MODEL_CTR, url, properties=properties, dates=[rec])
    return a.select(
        F.lit(MODEL_VIEWS).alias("target"),
        "adv_id",
        "product_id",
        F.col("cantidad").cast("int").alias("cantidad"),
        F.lit(None).cast("int").alias("click"),
        F.lit(None).cast("int").alias("impression"),
        F.lit(None).cast("float").alias("clickthroughrate"),
        "fecha_recom",
    ).unionByName(
        b.select(
            F.lit(MODEL_CTR).alias("target"),
            "adv_id",
            "product_id",
            F.lit(None).cast("int").alias("cantidad"),
            F.col("click").cast("int").alias("click"),
            F.col("impression").cast("int").alias("impression"),
            F.col("clickthroughrate").cast("float").alias("clickthroughrate"),
            "fecha_recom",
        )
    )


# --------------------------------------------------------------------------- history tables


def read_ranking_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both stored histories as one typed table, rows as stored."""
    t = _t(spark, data_dir)
    return typed_history(t.top_20(), t.top_20_ctr())


def create_ranking_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create typed date-partitioned tables, load the stored rankings, and report rows per partition."""
    t = _t(spark, data_dir)
    store = HistoryStore(spark, f"{fresh_work_dir(spark, 'tables')}/history").create()
    history_tables.load_history(store, typed_history(t.top_20(), t.top_20_ctr()))
    return history_tables.partition_rows(store)


def retype_date_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored tables anew with ``fecha_recom`` as ``YYYY-MM-DD``; sources stay unchanged."""
    t = _t(spark, data_dir)
    work = fresh_work_dir(spark, "retype")
    views, ctr = history_tables.retyped_dates(t.top_20(), t.top_20_ctr())
    views.write.mode("overwrite").parquet(f"{work}/top_20")
    ctr.write.mode("overwrite").parquet(f"{work}/top_20_ctr")
    cols = ["model", "adv_id", "product_id", "fecha_recom"]
    return spark.read.parquet(f"{work}/top_20").select(*cols).unionByName(
        spark.read.parquet(f"{work}/top_20_ctr").select(*cols)
    )


def purge_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the typed most-viewed table, empty it, and return its (empty) content."""
    t = _t(spark, data_dir)
    store = HistoryStore(spark, f"{fresh_work_dir(spark, 'purge')}/history").create()
    history_tables.load_history(store, typed_history(t.top_20(), t.top_20_ctr()))
    store.purge(MODEL_VIEWS)
    return store.read(MODEL_VIEWS).select("model", "advertiser_id", "product_id", "views", "rec_date")


def rebuild_clean_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per model, advertiser, product and date, written as typed partitioned tables."""
    t = _t(spark, data_dir)
    store = HistoryStore(spark, f"{fresh_work_dir(spark, 'clean')}/history").create()
    history_tables.load_history(store, history_tables.clean_history(t.top_20(), t.top_20_ctr()))
    return history_tables.typed_store_rows(store).select(
        "model", "advertiser_id", "product_id", "rec_date", "views", "clicks", "impressions", "ctr"
    )


# --------------------------------------------------------------------------- reports
#
# Each takes the folder of a kept ``history``; without one it reads the serving tables of the data folder.


def recommendations(spark: SparkSession, data_dir: str, as_of: str = AS_OF, history: str | None = None) -> DataFrame:
    """Each advertiser's list per model on ``as_of``."""
    return reports.recommendations(*_stored(spark, data_dir, history), as_of)


def recommendation_history(
    spark: SparkSession, data_dir: str, as_of: str = AS_OF, days: int = DAYS, history: str | None = None
) -> DataFrame:
    """A week of daily lists per advertiser and model, for advertisers in both models."""
    return reports.recommendation_history(*_stored(spark, data_dir, history), as_of, days)


def advertiser_history_documents(
    spark: SparkSession,
    data_dir: str,
    as_of: str = AS_OF,
    days: int = DAYS,
    advertiser: str | None = None,
    history: str | None = None,
) -> DataFrame:
    """Every advertiser's last week of lists as one JSON document each, written and read back; or one advertiser's."""
    documents = reports.history_documents(*_stored(spark, data_dir, history), as_of, days, advertiser)
    path = f"{fresh_work_dir(spark, 'history_documents')}/documents"
    documents.write.json(path)
    return spark.read.schema(documents.schema).json(path)


def ranking_lists(spark: SparkSession, data_dir: str, history: str | None = None) -> DataFrame:
    """Every stored daily list as an ordered product array."""
    return reports.ranking_lists(*_stored(spark, data_dir, history))


def advertiser_summary(spark: SparkSession, data_dir: str, history: str | None = None) -> DataFrame:
    """Number and sorted list of advertisers in either model at any date."""
    return reports.advertiser_summary(*_stored(spark, data_dir, history))


def advertisers_per_model(spark: SparkSession, data_dir: str, history: str | None = None) -> DataFrame:
    """Which advertisers each model has ever ranked."""
    return reports.advertisers_per_model(*_stored(spark, data_dir, history))


def combined_rankings(
    spark: SparkSession, data_dir: str, as_of: str = AS_OF, days: int = DAYS, history: str | None = None
) -> DataFrame:
    """Both models' rows of the week stacked with a model column."""
    return reports.combined_rankings(*_stored(spark, data_dir, history), as_of, days)


def model_overlap(
    spark: SparkSession, data_dir: str, as_of: str = AS_OF, days: int = DAYS, history: str | None = None
) -> DataFrame:
    """Shared recommendations per date and advertiser in the week."""
    return reports.model_overlap(*_stored(spark, data_dir, history), as_of, days)


def model_overlap_all_dates(spark: SparkSession, data_dir: str, history: str | None = None) -> DataFrame:
    """Shared recommendations per date and advertiser over the whole history."""
    return reports.model_overlap_all_dates(*_stored(spark, data_dir, history))


def most_recommended(
    spark: SparkSession, data_dir: str, as_of: str = AS_OF, days: int = DAYS, n: int = N, history: str | None = None
) -> DataFrame:
    """Each advertiser's n most often recommended products in the week."""
    return reports.most_recommended(*_stored(spark, data_dir, history), as_of, days, n)


def product_variety(
    spark: SparkSession, data_dir: str, as_of: str = AS_OF, days: int = DAYS, history: str | None = None
) -> DataFrame:
    """Distinct recommended products per advertiser in the week."""
    return reports.product_variety(*_stored(spark, data_dir, history), as_of, days)


def most_varied_advertisers(
    spark: SparkSession, data_dir: str, as_of: str = AS_OF, days: int = DAYS, n: int = N, history: str | None = None
) -> DataFrame:
    """The n advertisers with the most distinct recommended products."""
    return reports.most_varied_advertisers(*_stored(spark, data_dir, history), as_of, days, n)


def least_varied_advertisers(
    spark: SparkSession, data_dir: str, as_of: str = AS_OF, days: int = DAYS, n: int = N, history: str | None = None
) -> DataFrame:
    """The n advertisers with the fewest distinct recommended products."""
    return reports.least_varied_advertisers(*_stored(spark, data_dir, history), as_of, days, n)


def stats_report(
    spark: SparkSession, data_dir: str, as_of: str = AS_OF, days: int = DAYS, n: int = N, history: str | None = None
) -> DataFrame:
    """The statistics document as one row."""
    return reports.stats_report(*_stored(spark, data_dir, history), as_of, days, n)


def stats_report_json(
    spark: SparkSession, data_dir: str, as_of: str = AS_OF, days: int = DAYS, n: int = N, history: str | None = None
) -> DataFrame:
    """The statistics document serialised as JSON."""
    return reports.stats_report_json(*_stored(spark, data_dir, history), as_of, days, n)


# --------------------------------------------------------------------------- audits


def log_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log, counts of the defects validation must catch."""
    t = _t(spark, data_dir)
    return audits.log_quality_report(t.product_views(), t.ad_events(), t.advertisers())


def late_arrival_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log and day, rows that landed after the daily run's cutoff."""
    t = _t(spark, data_dir)
    return audits.late_arrival_summary(t.product_views(), t.ad_events())


def advertiser_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views, impressions, clicks and products viewed per advertiser and day, active or not."""
    t = _t(spark, data_dir)
    return audits.advertiser_daily_activity(t.product_views(), t.ad_events(), t.advertisers())


def inactive_advertiser_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic of advertisers that are not on the allow-list."""
    t = _t(spark, data_dir)
    return audits.inactive_advertiser_traffic(t.product_views(), t.ad_events(), t.advertisers())


def idle_active_advertisers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow-listed advertisers without any log row."""
    t = _t(spark, data_dir)
    return audits.idle_active_advertisers(t.product_views(), t.ad_events(), t.advertisers())


def advertiser_traffic_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each advertiser's share of all product views and its rank."""
    return audits.advertiser_traffic_share(_t(spark, data_dir).product_views())


def advertiser_activity_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days inside the logs' span on which an allow-listed advertiser had no counted event."""
    t = _t(spark, data_dir)
    return audits.advertiser_activity_gaps(t.product_views(), t.ad_events(), t.advertisers())


def new_products_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per active advertiser and day, products viewed for the first time."""
    t = _t(spark, data_dir)
    return audits.new_products_by_day(t.product_views(), t.advertisers())


def top_list_view_share(spark: SparkSession, data_dir: str, day: str = RUN_DAY, k: int = K) -> DataFrame:
    """Share of each active advertiser's views on ``day`` captured by its top-k list."""
    t = _t(spark, data_dir)
    return audits.top_list_view_share(t.product_views(), t.advertisers(), day, k)


def product_ctr_both_formulas(spark: SparkSession, data_dir: str) -> DataFrame:
    """CTR per active advertiser and product over all days under both formulas."""
    t = _t(spark, data_dir)
    return audits.product_ctr_both_formulas(t.ad_events(), t.advertisers())


def history_duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored lists holding a product more than once."""
    t = _t(spark, data_dir)
    return audits.history_duplicate_audit(t.top_20(), t.top_20_ctr())


def missing_run_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates without stored rows inside each model's stored range."""
    t = _t(spark, data_dir)
    return audits.missing_run_dates(t.top_20(), t.top_20_ctr())


def daily_list_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products entering and leaving each stored list."""
    t = _t(spark, data_dir)
    return audits.daily_list_churn(t.top_20(), t.top_20_ctr())


def recommendation_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive days a product stayed in its most-viewed list."""
    return audits.recommendation_streaks(_t(spark, data_dir).top_20())


def model_list_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jaccard similarity of the two models' lists per advertiser and date."""
    t = _t(spark, data_dir)
    return audits.model_list_jaccard(t.top_20(), t.top_20_ctr())


def rolling_variety_by_day(spark: SparkSession, data_dir: str, days: int = DAYS) -> DataFrame:
    """Seven-day product variety of every advertiser for every stored date."""
    t = _t(spark, data_dir)
    return audits.rolling_variety_by_day(t.top_20(), t.top_20_ctr(), days)


# --------------------------------------------------------------------------- estimates and models


def approx_product_variety(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct products viewed per active advertiser and day."""
    t = _t(spark, data_dir)
    return modeling.product_variety_by_day(t.product_views(), t.advertisers())


def approx_top_viewed_products(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    """The heaviest-viewed products per active advertiser over the whole span."""
    t = _t(spark, data_dir)
    return modeling.heavy_viewed_products(t.product_views(), t.advertisers(), k)


def product_view_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile of daily per-product view counts per advertiser."""
    t = _t(spark, data_dir)
    return modeling.product_view_quantiles(t.product_views(), t.advertisers())


def sampled_advertiser_ctr(spark: SparkSession, data_dir: str, fraction: float = 0.1) -> DataFrame:
    """Daily advertiser CTR estimated from a uniform sample of ad events."""
    t = _t(spark, data_dir)
    return modeling.sampled_advertiser_ctr(t.ad_events(), t.advertisers(), fraction)


def smoothed_ctr_ranking(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    """Products ranked by CTR shrunk toward the advertiser's fitted beta prior."""
    t = _t(spark, data_dir)
    return modeling.smoothed_ctr_ranking(t.ad_events(), t.advertisers(), k)


def learned_click_model(
    spark: SparkSession,
    data_dir: str,
    train_last: str = RUN_DAY,
    test_first: str = TEST_FIRST,
    test_last: str = SPAN_LAST,
) -> DataFrame:
    """Click probability learned on earlier days, predicted per product for later days."""
    t = _t(spark, data_dir)
    return modeling.learned_click_model(t.ad_events(), t.advertisers(), train_last, test_first, test_last)


def next_day_click_ranking(
    spark: SparkSession, data_dir: str, first: str = "2025-11-16", last: str = SPAN_LAST, k: int = K
) -> DataFrame:
    """Daily lists of the products expected to draw the most clicks, with the clicks that they drew."""
    t = _t(spark, data_dir)
    return click_ranking.next_day_click_ranking(t.product_views(), t.ad_events(), t.advertisers(), first, last, k)


def compare_click_rankings(
    spark: SparkSession, data_dir: str, first: str = "2025-11-16", last: str = SPAN_LAST, k: int = K
) -> DataFrame:
    """Clicks drawn by the learned daily lists beside those of both simple models."""
    t = _t(spark, data_dir)
    return click_ranking.compare_click_rankings(t.product_views(), t.ad_events(), t.advertisers(), first, last, k)


def view_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-day views per active advertiser and product."""
    t = _t(spark, data_dir)
    return modeling.view_demand_forecast(t.product_views(), t.advertisers())


def forecast_accuracy(
    spark: SparkSession, data_dir: str, first_target: str = "2025-11-16", last_target: str = SPAN_LAST
) -> DataFrame:
    """Held-out error of the next-day view forecast per advertiser, against repeating the last day."""
    t = _t(spark, data_dir)
    return modeling.forecast_accuracy(t.product_views(), t.advertisers(), first_target, last_target)


def traffic_anomalies(
    spark: SparkSession, data_dir: str, first: str = "2025-10-15", last: str = SPAN_LAST
) -> DataFrame:
    """Days on which an active advertiser's views, impressions or clicks leave their usual level."""
    t = _t(spark, data_dir)
    return traffic.traffic_anomalies(t.product_views(), t.ad_events(), t.advertisers(), first, last)


def compare_ranking_windows(
    spark: SparkSession, data_dir: str, first: str = "2025-10-29", last: str = SPAN_LAST
) -> DataFrame:
    """Next-day views and clicks of lists built from one day, a week, four weeks or all history."""
    t = _t(spark, data_dir)
    return traffic.compare_ranking_windows(t.product_views(), t.ad_events(), t.advertisers(), first, last)


# --------------------------------------------------------------------------- kept summaries and lists


def _written_by_date(rows: DataFrame, purpose: str, date: str) -> DataFrame:
    """``rows`` written to a new folder, one partition per date (a rerun into it replaces its dates), and read back."""
    path = f"{fresh_work_dir(rows.sparkSession, purpose)}/{purpose}"
    writer = rows.hint("rebalance", date).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(date).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)


def view_summaries_any_span(
    spark: SparkSession, data_dir: str, first: str = "2025-10-28", last: str = SPAN_LAST, k: int = K
) -> DataFrame:
    """Views, distinct and most viewed products of the 7 and 28 days up to each date, from stored daily summaries."""
    t = _t(spark, data_dir)
    folder = f"{fresh_work_dir(spark, 'summaries')}/views"
    summaries.write_view_summaries(t.product_views(), t.advertisers(), folder, None, last)
    return summaries.views_of_spans(summaries.read_view_summaries(spark, folder), first, last, k=k)


def advance_cumulative_rankings(spark: SparkSession, data_dir: str, day: str = RUN_DAY, k: int = K) -> DataFrame:
    """Both models over all history through ``day``, from the totals of the day before and one day of the logs."""
    t = _t(spark, data_dir)
    folder = f"{fresh_work_dir(spark, 'totals')}/products"
    logs = t.product_views(), t.ad_events()
    summaries.start_totals(*logs, folder, as_date(day) - dt.timedelta(days=1))
    summaries.advance_totals(*logs, folder, day)
    return summaries.cumulative_rankings(spark, folder, t.advertisers(), day, k)


def weekly_advertiser_report(
    spark: SparkSession, data_dir: str, first: str = "2025-10-18", last: str = SPAN_LAST
) -> DataFrame:
    """Each advertiser's traffic per week beside the week before, with the products that gained and lost most views."""
    t = _t(spark, data_dir)
    report = weekly.weekly_advertiser_report(t.product_views(), t.ad_events(), t.advertisers(), first, last)
    return _written_by_date(report, "weekly_report", "week_end")


def complete_recommendation_lists(
    spark: SparkSession, data_dir: str, first: str = REC_FIRST, last: str = REC_LAST, k: int = K
) -> DataFrame:
    """Both models' lists for every date, filled up from earlier days where the last one brings too few products."""
    t = _t(spark, data_dir)
    lists = complete_lists.complete_lists(t.product_views(), t.ad_events(), t.advertisers(), first, last, k)
    return _written_by_date(lists, "complete_lists", "rec_date")


def republish_late_rankings(
    spark: SparkSession, data_dir: str, first_run: str = REC_FIRST, last_run: str = "2025-12-20", k: int = K
) -> DataFrame:
    """Every version of every list that the daily runs published as late rows arrived."""
    t = _t(spark, data_dir)
    history = f"{fresh_work_dir(spark, 'published')}/lists"
    logs = t.product_views(), t.ad_events(), t.advertisers()
    republish.publish_runs(*logs, history, first_run, last_run, SPAN_FIRST, SPAN_LAST, k)
    columns = ["model", "advertiser_id", "rec_date", "published_on", "version", "products"]
    return republish.read_published(spark, history).select(*columns)


def recommendation_effect(spark: SparkSession, data_dir: str, first: str = REC_FIRST, last: str = SPAN_LAST) -> DataFrame:
    """Whether listed products draw more traffic than equals that just missed the list."""
    t = _t(spark, data_dir)
    return effect.recommendation_effect(t.product_views(), t.ad_events(), t.advertisers(), first, last)


# --------------------------------------------------------------------------- streams


def _stream_counts(spark: SparkSession, data_dir: str, has_type: bool) -> DataFrame:
    t = _t(spark, data_dir)
    work = fresh_work_dir(spark, "stream_counts")
    name = "ad_events" if has_type else "product_views"
    args = t.advertisers(), f"{work}/counts", f"{work}/late", f"{work}/checkpoint", has_type
    stream_counts.run_daily_counts(spark, t.path(name), *args)
    stream_counts.end_input(spark, *args)
    return stream_counts.read_counts(spark, f"{work}/counts", has_type)


def stream_daily_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The view log as a stream: per-product counts of each day, emitted once the day closes."""
    return _stream_counts(spark, data_dir, has_type=False)


def stream_daily_ad_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ad event log as a stream: impressions and clicks of each day once it closes."""
    return _stream_counts(spark, data_dir, has_type=True).select(
        "day", "advertiser_id", "product_id", "impressions", "clicks"
    )


def stream_daily_rankings(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    """Each closed day's most-viewed top k per active advertiser, written from a stream."""
    t = _t(spark, data_dir)
    work = fresh_work_dir(spark, "stream_rankings")
    args = t.advertisers(), f"{work}/history", f"{work}/checkpoint", k
    stream_rankings.start_stream_rankings(spark, t.path("product_views"), *args).awaitTermination()
    stream_rankings.end_input(spark, *args)
    return stream_rankings.read_stream_rankings(spark, f"{work}/history")


def stream_ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The view log landed continuously as typed day-partitioned rows, invalid rows set aside."""
    t = _t(spark, data_dir)
    work = fresh_work_dir(spark, "stream_ingest")
    q = stream_ingest.start_stream_ingest(
        spark, t.path("product_views"), f"{work}/valid", f"{work}/quarantine", f"{work}/checkpoint"
    )
    q.awaitTermination()
    return stream_ingest.read_stream_landed(spark, f"{work}/valid")

