"""The operators of this package over the tables of one folder, each as a query of ``(spark, data_dir)``."""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adrank.llm import (
    chats,
    classifier,
    exact,
    mixing,
    packing,
    passages,
    periodic,
    personal,
    prefix_trie,
    quality_rules,
    simhash,
    urls,
    vectors,
)
from adrank.llm.tables import SPACE, located, staged, table


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, which one of those with the same text stays."""
    groups = exact.duplicate_groups(table(spark, data_dir, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document its SimHash and the group of near duplicates that it belongs to."""
    found = simhash.near_duplicates(table(spark, data_dir, "documents"), words=4, max_bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def byte_ranks(tokenizer_dir: str | None = None) -> str:
    """The vocabulary file's text; the folder defaults to the setting TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")) as f:
        return f.read()


def added_tokens(tokenizer_dir: str | None = None) -> dict[str, int]:
    """The tokens that the vocabulary has besides those of ``byte_ranks``, with their ids."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")) as f:
        return {token["content"]: token["id"] for token in json.load(f)["added_tokens"]}


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens, with a checksum of its ids."""
    pieces = packing.packed_sequences(table(spark, data_dir, "documents"), byte_ranks(), added_tokens())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


#: Weights of the sources in the mix, dealt in turn to the sources in the order of their names.
SOURCE_WEIGHTS = (5, 2, 1)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix of sources takes, repeats counted."""
    docs = table(spark, data_dir, "documents").select("doc_id", "source", mixing.words(F.col("text")).alias("size"))
    docs = staged(docs, "sizes")
    taken = mixing.with_copies(docs, mixing.source_rates(docs, mixing.by_code_point(SOURCE_WEIGHTS)))
    return taken.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


#: Sites whose language is wanted or not; the longest that fits decides.
SITES = [
    urls.Rule("com/", "allow", 1),
    urls.Rule("example.com/en/", "block", 1),
    urls.Rule("www.example.com/en/", "allow", 1),
    urls.Rule("net/es/", "block", 1),
    urls.Rule("net/fr/", "block", 1),
]


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's url is allowed, by the site rules or else by what kind of page it looks like."""
    rules = urls.rule_table(spark, SITES + urls.WITHOUT_TEXT)
    found = urls.judged(table(spark, data_dir, "pages").select("page_id", "url"), rules)
    return found.select("page_id", "host", "path", F.when(F.col("rank") == 1, F.col("pattern")).alias("rule"), "verdict")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data."""
    found = table(spark, data_dir, "documents").select("doc_id", personal.personal_data(F.col("text")).alias("found"))
    base = ["email", "ip", "card", "phone"]
    return found.select(
        "doc_id",
        *(F.size(personal.of_kinds(F.col("found"), [kind])).cast("long").alias(f"n_{kind}") for kind in base),
        F.sha2(personal.written(personal.of_kinds(F.col("found"), base)), 256).alias("base_sha256"),
        personal.written(F.col("found")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts that quality rules need for each document, and whether it and its source pass them."""
    return quality_rules.judged(table(spark, data_dir, "documents").select("doc_id", F.col("source").alias("host"), "text"))


def quality_network(spark: SparkSession, data_dir: str) -> classifier.Network:
    """A network fitted to the labelled documents, without those held out."""
    labels = table(spark, data_dir, "labels").where(~held_out()).select("doc_id", F.col("quality").alias("label"))
    return classifier.fitted(table(spark, data_dir, "documents"), labels)


def held_out() -> Column:
    """A third of all documents, by their ids, which no classifier learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's probability of being good text."""
    score = classifier.quality(F.col("text"), quality_network(spark, data_dir))
    found = table(spark, data_dir, "documents").select("doc_id", held_out().alias("held_out"), score.alias("score"))
    return found.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def maximal_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged conversations in the chat format, without those that others continue."""
    return chats.maximal_conversations(table(spark, data_dir, "conversations"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where documents hold passages that other documents hold too."""
    return passages.repeated_passages(table(spark, data_dir, "documents"))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """For each document how many periodic runs it has, the longest one, and digests of all runs and of the text without repeats."""
    docs, place = located(docs)
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), SPACE, " "))
    rows = docs.select("doc_id", place.alias("place"), F.sha2(words, 256).alias("plain_sha256"))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length, (-r.start).alias("left"), (-r.period).alias("short"))))
    written = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    found = periodic.periodic_texts(docs).select(
        "place",
        F.size("runs").cast("long").alias("n_runs"),
        longest.alias("longest"),
        F.sha2(F.array_join(written, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
    length, start, period = F.col("longest.length"), -F.col("longest.left"), -F.col("longest.short")
    return rows.join(found, "place", "left").select(
        "doc_id",
        F.coalesce("n_runs", F.lit(0).cast("long")).alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.coalesce("runs_sha256", F.sha2(F.lit(""), 256)).alias("runs_sha256"),
        F.coalesce("collapsed_sha256", "plain_sha256").alias("collapsed_sha256"),
    )


#: Ids that are written out at once for a digest.
IDS = 4096


def _digests(ends: DataFrame) -> DataFrame:
    """``(end_id, ids_sha256)``: a digest of each group's ids in ``ends (conv_id, end_id)``, in order and comma-joined.

    Groups can be large: stretches of their ids are written side by side, and one task then only
    reads them in order.
    """
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    stretches = ends.groupBy("end_id", F.floor(F.col("conv_id") / IDS).alias("at")).agg(ids.alias("ids"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest = None, None
        for batch in batches:
            done = []
            for end_id, ids in zip(batch["end_id"].to_pylist(), batch["ids"].to_pylist()):
                if end_id != now:
                    done += [(now, digest.hexdigest())] if digest else []
                    now, digest = end_id, hashlib.sha256(ids.encode())
                else:
                    digest.update(b"," + ids.encode())
            yield pa.RecordBatch.from_pylist([{"end_id": i, "ids_sha256": d} for i, d in done], schema)
        if digest:
            yield pa.RecordBatch.from_pylist([{"end_id": now, "ids_sha256": digest.hexdigest()}], schema)

    schema = pa.schema({"end_id": pa.int64(), "ids_sha256": pa.string()})
    ordered = stretches.repartition("end_id").sortWithinPartitions("end_id", "at").select("end_id", "ids")
    return ordered.mapInArrow(hashed, "end_id long, ids_sha256 string")


def shared_beginnings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Each beginning that conversations have, how many share it, what keeping it once saves, and a digest of those that end there."""
    trie = prefix_trie.prefix_trie(turns, conversations)
    return trie.nodes.join(_digests(trie.ends), "end_id", "left").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        F.col("saved").alias("saved_tokens"),
        F.coalesce("ids_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each embedding how many others are nearly equal to it, and the group of near duplicates that it belongs to."""
    found = vectors.near_vectors(table(spark, data_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
