"""Reading the input tables with declared schemas.

A data folder holds one table per name: ``advertisers``, ``product_views``,
``ad_events``, ``top_20`` and ``top_20_ctr``, stored as ``<name>.parquet``
(a file or a folder) or, with ``fmt='csv'``, as ``<name>.csv`` with a header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adrank import schemas

TABLE_SCHEMAS = {
    "advertisers": schemas.ADVERTISERS,
    "product_views": schemas.PRODUCT_VIEWS,
    "ad_events": schemas.AD_EVENTS,
    "top_20": schemas.STORED_TOP_20,
    "top_20_ctr": schemas.STORED_TOP_20_CTR,
}


class Tables:
    """Declared-schema access to the tables of one data folder."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        if fmt not in ("parquet", "csv"):
            raise ValueError(f"unsupported format {fmt!r}")
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.{self.fmt}"

    def read(self, name: str) -> DataFrame:
        schema = TABLE_SCHEMAS[name]
        reader = self.spark.read.schema(schema)
        if self.fmt == "csv":
            # FAILFAST: a row that does not fit the declared types is an error, not a null.
            return reader.option("header", True).option("mode", "FAILFAST").csv(self.path(name))
        return reader.parquet(self.path(name))

    def advertisers(self) -> DataFrame:
        return self.read("advertisers")

    def product_views(self) -> DataFrame:
        return self.read("product_views")

    def ad_events(self) -> DataFrame:
        return self.read("ad_events")

    def top_20(self) -> DataFrame:
        return self.read("top_20")

    def top_20_ctr(self) -> DataFrame:
        return self.read("top_20_ctr")

    def stored(self, model: str) -> DataFrame:
        if model not in schemas.MODELS:
            raise ValueError(f"unknown model {model!r}; valid names are {', '.join(schemas.MODELS)}")
        return self.read(model)
