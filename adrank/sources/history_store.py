"""The ranking history store: one typed table per model, partitioned by ``rec_date``.

Tables are parquet tables registered in the session catalog over a folder,
so a date is replaced with ``INSERT OVERWRITE ... PARTITION``: a rerun
replaces the date instead of appending it twice, and an empty result clears
the date instead of leaving stale rows (a dynamic overwrite would keep them).
The files of a date are sorted by advertiser, so a lookup of one advertiser
reads only the row groups and pages whose range holds its id.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adrank.functions.dates import as_date
from adrank.schemas import MODELS, STORE_COLUMNS, STORE_DDL


@contextmanager
def overwrite_mode(spark: SparkSession, mode: str) -> Iterator[None]:
    """Run table inserts under a partition overwrite mode, restoring the session's setting after.

    ``insertInto`` does not take the mode as a writer option, only from the
    session.
    """
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    spark.conf.set(key, mode)
    try:
        yield
    finally:
        spark.conf.set(key, before)


class HistoryStore:
    """Typed, date-partitioned history tables for both models under one folder."""

    def __init__(self, spark: SparkSession, root: str, name: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        token = name or hashlib.sha1(self.root.encode()).hexdigest()[:12]
        self.prefix = "adrank_" + re.sub(r"[^A-Za-z0-9_]", "_", token)

    # ------------------------------------------------------------------ layout

    def table(self, model: str) -> str:
        self._check(model)
        return f"{self.prefix}_{model}"

    def location(self, model: str) -> str:
        self._check(model)
        return f"{self.root}/{model}"

    @staticmethod
    def _check(model: str) -> None:
        if model not in MODELS:
            raise ValueError(f"unknown model {model!r}; valid names are {', '.join(MODELS)}")

    def create(self) -> HistoryStore:
        """Create both tables (if absent) with declared types, partitioned by ``rec_date``.

        Over a folder that an earlier session filled, its dates are there again.
        """
        for model in MODELS:
            known = self.spark.catalog.tableExists(self.table(model))
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.table(model)} ({STORE_DDL[model]}) "
                f"USING parquet PARTITIONED BY (rec_date) LOCATION '{self.location(model)}'"
            )
            if not known:  # appending nothing makes the folder where there is none
                self.append(model, self.spark.createDataFrame([], self.read(model).schema))
            self.spark.catalog.recoverPartitions(self.table(model))
        return self

    # ------------------------------------------------------------------ reads

    def read(self, model: str) -> DataFrame:
        self.spark.catalog.refreshTable(self.table(model))
        return self.spark.table(self.table(model))

    def dates(self, model: str) -> DataFrame:
        """Distinct stored dates of one model."""
        return self.read(model).select("rec_date").distinct()

    # ------------------------------------------------------------------ writes

    def rows_for(self, model: str, rows: DataFrame) -> DataFrame:
        """The rows of ``model`` from a ranking table, in the store's column order."""
        cols = STORE_COLUMNS[model]
        if "model" not in rows.columns:
            rows = rows.withColumn("model", F.lit(model))
        return rows.where(F.col("model") == model).select(*cols)

    @staticmethod
    def _in_order(rows: DataFrame) -> DataFrame:
        """Rows in files that each hold a range of advertisers of a date, sorted."""
        order = "rec_date", "advertiser_id"
        return rows.repartitionByRange(*order).sortWithinPartitions(*order)

    def insert_dates(self, model: str, rows: DataFrame) -> None:
        """Replace every date present in ``rows`` with those rows; other dates stay."""
        with overwrite_mode(self.spark, "dynamic"):
            self._in_order(self.rows_for(model, rows)).write.insertInto(self.table(model), overwrite=True)

    def replace_date(self, model: str, rows: DataFrame, rec_date: str | dt.date) -> None:
        """Replace one date of a model with ``rows`` (which may be empty)."""
        d = as_date(rec_date)
        view = f"{self.table(model)}_incoming"
        dated = self.rows_for(model, rows).where(F.col("rec_date") == F.lit(d))
        self._in_order(dated).createOrReplaceTempView(view)
        cols = ", ".join(c for c in STORE_COLUMNS[model] if c != "rec_date")
        self.spark.sql(
            f"INSERT OVERWRITE TABLE {self.table(model)} PARTITION (rec_date = DATE '{d.isoformat()}') "
            f"SELECT {cols} FROM {view}"
        )
        self.spark.catalog.dropTempView(view)

    def replace_dates(
        self,
        model: str,
        rows: DataFrame,
        rec_dates: Iterable[str | dt.date],
        present: Iterable[dt.date] | None = None,
    ) -> None:
        """Replace every date in ``rec_dates`` with the rows of ``rows`` for it.

        ``rows`` should be materialised (a written table) so it is computed
        once. Dates with rows are replaced in one dynamic-overwrite insert;
        dates without rows are cleared one by one, which only happens for
        days without qualifying events. ``present``, when the caller already
        knows which dates have rows, saves one pass over ``rows``.
        """
        wanted = sorted({as_date(d) for d in rec_dates})
        if not wanted:
            return
        rows = self.rows_for(model, rows).where(F.col("rec_date").isin(*wanted))
        if present is None:
            present = {r[0] for r in rows.select("rec_date").distinct().collect()}
        else:
            present = set(present) & set(wanted)
        if present:
            self.insert_dates(model, rows.where(F.col("rec_date").isin(*sorted(present))))
        empty = self.spark.createDataFrame([], rows.schema)
        for d in wanted:
            if d not in present:
                self.replace_date(model, empty, d)

    def append(self, model: str, rows: DataFrame) -> None:
        """Append rows without replacing anything (the serving tables' original behaviour)."""
        self.rows_for(model, rows).write.mode("append").insertInto(self.table(model))

    def purge(self, model: str) -> None:
        """Remove every row of a model's table; the table, its columns and partitioning stay."""
        empty = self.spark.createDataFrame([], self.read(model).schema)
        with overwrite_mode(self.spark, "static"):
            empty.write.insertInto(self.table(model), overwrite=True)
