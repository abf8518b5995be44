"""Rules for the quality of documents, and verdicts on the hosts that they come from.

A host's share of documents that fail a rule is drawn towards the share of all hosts, the more the
fewer documents it has, by a beta prior that is fitted to the hosts themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adrank.llm.arrays import let, total
from adrank.llm.tables import SPACE, WORD, staged

WINDOW = 5
#: Share of failing documents from which a host is left out.
BAD_HOST = 0.5


def repeated_words(words: Column) -> Column:
    """Number of words in windows of five words that an array of words holds more than once."""

    def covered(order: Column) -> Column:
        twice = F.filter(
            order,
            lambda x, i: F.coalesce(x["hash"] == F.get(order, i - 1)["hash"], F.lit(False))
            | F.coalesce(x["hash"] == F.get(order, i + 1)["hash"], F.lit(False)),
        )
        places = F.sort_array(F.transform(twice, lambda x: x["at"]))
        return let(places, lambda places: total(
            F.transform(places, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(places, i + 1) - at, F.lit(WINDOW))))
        ))

    def count(hashes: Column) -> Column:
        order = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(let(order, covered))

    def windows(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(words) - WINDOW)
        return F.transform(starts, lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(WINDOW))))

    return F.when(F.size(words) > WINDOW, let(windows(words), count)).otherwise(0)


def measures(text: Column) -> Column:
    """A struct of counts over a whole text; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return let(F.array_remove(F.split(text, SPACE), ""), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        let(lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        repeated_words(words).cast("long").alias("n_repeat_words"),
    ))


def host_verdicts(rows: DataFrame) -> DataFrame:
    """``(host, fail_rate, passed)`` from ``rows (host, failed)``; a null host is a host."""
    hosts = rows.groupBy("host").agg(F.count(F.lit(1)).alias("n"), F.count_if("failed").alias("fails"))
    n, rate = F.col("n"), F.col("fails") / F.col("n")
    size, number, mean, square = hosts.agg(
        F.sum("n"), F.count(F.lit(1)), F.sum("fails") / F.sum("n"), F.sum(n * rate * rate) / F.sum("n")
    ).first()
    strength = 0.0
    if size and 0 < mean < 1:
        chance = mean * (1 - mean)
        # what hosts differ by beyond chance; equal hosts get a prior as strong as all the data
        spread = max(square - mean**2 - chance * number / size, chance / (size + 1))
        strength = max(0.0, chance / spread - 1)
    shrunk = (F.col("fails") + strength * (mean or 0.0)) / (n + strength)
    return hosts.select("host", shrunk.alias("fail_rate"), (shrunk < BAD_HOST).alias("passed"))


def judged(docs: DataFrame) -> DataFrame:
    """``(doc_id, host, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, fail_rate, kept)``.

    ``docs`` has ``doc_id``, ``host`` and ``text``. A document fails with under 10 words or with over
    a fifth of its words in repeated windows. For its host it also counts as failed with symbols for
    over a tenth of its characters, or words of 2 characters or less, or 15 or more, on average. A
    document stays if it doesn't fail itself and its host passes.
    """
    rows = staged(docs.select("doc_id", "host", measures(F.col("text")).alias("m")).select("doc_id", "host", "m.*"), "measures")
    base = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    long = F.col("word_chars") / F.greatest("n_words", F.lit(1))
    rows = rows.withColumn("base_failed", base).withColumn(
        "failed", base | (10 * F.col("n_symbols") > F.col("word_chars")) | (long <= 2) | (long >= 15)
    )
    hosts = host_verdicts(rows).withColumnRenamed("host", "of")
    return (
        rows.join(hosts, F.col("host").eqNullSafe(F.col("of")))
        .withColumn("kept", ~F.col("base_failed") & F.col("passed"))
        .drop("of", "failed", "passed")
    )
