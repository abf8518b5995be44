"""Exact duplicates by a keyed stream.

Every document arrives as a digest of its normalised text, an identifier and the place of its
content. A stream keeps one entry a digest on disk, without expiry: how many documents had it, and
the one that stays. Documents that met an entry of another document are then compared with it byte
for byte, read from where their content lies.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adrank.llm.tables import located, staged, without
from adrank.session import fresh_work_dir

WHITE = " \t\n\x0b\x0c\r"
#: Bytes of arrivals that one batch of the stream takes.
BATCH = 1 << 34
STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "64",
    "spark.sql.streaming.stateStore.maintenanceInterval": "10s",  # after which stores of ended streams free their memory
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",  # else each partition's store reserves several MB of disk
}


def without_white_space(text: Column) -> Column:
    """The text without its ASCII white space; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    for c in WHITE:
        text = F.replace(text, F.lit(c), F.lit(""))
    return text


def _keyed_state(spark: SparkSession, work: str, arrivals: StructType) -> DataFrame:
    """``(digest, size, best)``: the stream's entries once it has taken all of ``work/arrivals``."""
    own = spark.newSession()  # the stream's settings stay out of the caller's session
    for name, value in STORE.items():
        own.conf.set(name, value)
    own.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    entries = (
        own.readStream.schema(arrivals)
        .option("maxBytesPerTrigger", BATCH)
        .parquet(f"{work}/arrivals")
        .groupBy("digest")
        .agg(F.count(F.lit(1)).alias("size"), F.max("rank").alias("best"))
    )
    stream = (
        entries.writeStream.format("noop")
        .outputMode("update")
        .option("checkpointLocation", f"{work}/state")
        .trigger(availableNow=True)
        .start()
    )
    stream.awaitTermination()
    return spark.read.format("statestore").load(f"{work}/state").select("key.*", "value.*").toDF("digest", "size", "best")


def duplicate_groups(docs: DataFrame, digest: Callable[[Column], Column] = lambda text: F.sha2(text, 256)) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, digest)`` for every row of ``docs (doc_id, text)``.

    Texts are equal if they are the same without ASCII white space; a null text is empty. Of equal
    texts the one with the most characters stays, then the smallest doc_id (null last); of rows
    that repeat in full, one stays. Texts that differ but share a digest are told apart.
    """
    docs, place = located(docs)
    spark = docs.sparkSession
    work = fresh_work_dir(spark, "keyed-state")
    rows = docs.select(
        "doc_id",
        digest(without_white_space(F.col("text"))).alias("digest"),
        F.struct(
            F.length(F.coalesce("text", F.lit(""))).alias("chars"),
            F.bitwise_not("doc_id").alias("below"),  # falls as doc_id rises
            place.alias("place"),
        ).alias("rank"),
    )
    rows.write.parquet(f"{work}/arrivals")
    rows = spark.read.schema(rows.schema).parquet(f"{work}/arrivals")
    groups = _keyed_state(spark, work, rows.schema)
    found = rows.join(groups, "digest")
    met = found.where("size > 1").select("rank", "digest")
    texts = (
        docs.select(place.alias("place"), "text")
        .join(met.select("rank.place", "rank", "digest"), "place")
        .select("rank", "digest", without_white_space(F.col("text")).alias("text"))
    )
    unequal = staged(
        texts.groupBy("digest").agg(F.min("text").alias("low"), F.max("text").alias("high")).where("low <> high").select("digest"),
        "unequal",
    )
    if not unequal.isEmpty():
        texts = texts.join(unequal, "digest")
        by_text = texts.groupBy("digest", "text").agg(F.count(F.lit(1)).alias("own_size"), F.max("rank").alias("own_best"))
        own = texts.join(by_text, ["digest", "text"]).select("rank", "own_size", "own_best")
        found = found.join(own, "rank", "left").withColumns(
            {"size": F.coalesce("own_size", "size"), "best": F.coalesce("own_best", "best")}
        )
    return found.select(
        "doc_id",
        F.bitwise_not("best.below").alias("keep_id"),
        F.col("size").alias("group_size"),
        (F.col("rank") == F.col("best")).alias("kept"),
        "digest",
        F.col("rank.place").alias("place"),
    )


def without_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each text, whole and with all its columns."""
    docs, place = located(docs)
    return without(docs, place, duplicate_groups(docs).where("not kept").select("place"))
