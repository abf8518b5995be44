"""CSV export of rankings, readable back with the same values.

Files carry a header and are read back with a declared schema, so product
ids that look numeric (``004211``, ``37e912``) stay text and doubles keep
their exact value (Spark writes the shortest text that round-trips).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from adrank.functions.dates import as_date
from adrank.schemas import CTR_RANKING, MODEL_CTR, MODEL_VIEWS, VIEW_RANKING

RANKING_SCHEMAS = {MODEL_VIEWS: VIEW_RANKING, MODEL_CTR: CTR_RANKING}

# Written and read alike, so that ids keep outer spaces, quotes, backslashes and line breaks.
EXACT_TEXT = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "quote": '"', "escape": '"'}


def ranking_csv_path(root: str, model: str, rec_date: str | dt.date) -> str:
    return f"{root.rstrip('/')}/{model}/rec_date={as_date(rec_date).isoformat()}"


def write_ranking_csv(ranking: DataFrame, root: str, model: str, rec_date: str | dt.date) -> str:
    """Write one model's ranking for one date as CSV with a header, replacing a previous export.

    Rows are globally ordered by advertiser, then rank: the sort range
    partitions the rows, so the part files in name order hold the ordered
    list without funnelling the day through one task.
    """
    path = ranking_csv_path(root, model, rec_date)
    cols = RANKING_SCHEMAS[model].fieldNames()
    (
        ranking.select(*cols)
        .orderBy("advertiser_id", "rank")
        .write.mode("overwrite")
        .options(header=True, **EXACT_TEXT)
        .csv(path)
    )
    return path


def read_ranking_csv(spark: SparkSession, root: str, model: str, rec_date: str | dt.date) -> DataFrame:
    """Read an exported ranking back with its declared schema.

    ``inf`` (as pandas writes it) and ``Infinity`` (as Spark writes it) both
    read back as +Infinity.
    """
    return (
        spark.read.schema(RANKING_SCHEMAS[model])
        .options(header=True, multiLine=True, mode="FAILFAST", **EXACT_TEXT)
        .option("positiveInf", "inf")
        .option("negativeInf", "-inf")
        .csv(ranking_csv_path(root, model, rec_date))
    )
