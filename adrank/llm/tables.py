"""Reading the text tables, and writing intermediate ones to the folder that all executors share."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adrank.session import fresh_work_dir

#: A word: a run of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"
#: Spark's setting by which a query's shuffle files go when it ends, not when the driver next collects its garbage.
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Where this process has written the tables that ``staged`` returned.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def staged(rows: DataFrame, purpose: str) -> DataFrame:
    """``rows`` written to a new folder on shared storage and read back, so that a lost executor costs no recomputation.

    What was shuffled for them is not needed again, so Spark is told to drop it at once.
    """
    spark = rows.sparkSession
    path = f"{fresh_work_dir(spark, purpose)}/rows"
    before = spark.conf.get(DROP_SHUFFLES, None)
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        rows.write.parquet(path)
    finally:
        spark.conf.unset(DROP_SHUFFLES) if before is None else spark.conf.set(DROP_SHUFFLES, before)
    _folders[found := spark.read.schema(rows.schema).parquet(path)] = path
    return found


def emptied(rows: DataFrame) -> None:
    """Free the disk that ``rows`` take, which must come from ``staged`` as they are. Nothing may read them from now on."""
    rows.sparkSession.createDataFrame([], rows.schema).write.mode("overwrite").parquet(_folders.pop(rows))


def located(docs: DataFrame) -> tuple[DataFrame, Column]:
    """``docs`` and an expression that tells its rows apart: the file and the place in it.

    Rows that don't come straight from files are written to files first.
    """
    place = F.struct(
        F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").cast("long").alias("row")
    )
    try:
        docs.select(place)
    except AnalysisException:
        docs = staged(docs, "located")
    return docs, place


def without(docs: DataFrame, place: Column, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``place``, as given by ``located``, is in ``dropped (place)``."""
    rows = docs.select(place.alias("place"), F.struct(*docs.columns).alias("row"))
    return rows.join(dropped, "place", "left_anti").select("row.*")
