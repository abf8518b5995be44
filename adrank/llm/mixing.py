"""Mixing the sources of a corpus to target weights, by repeating and dropping documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adrank.llm.tables import WORD, staged

#: Slices of a source's draws among which the cut is set.
SLICES = 4096


def words(text: Column) -> Column:
    """Number of words; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def by_code_point(weights: tuple[float, ...]) -> Column:
    """Weights dealt in turn to the sources in the order of their names' code points, null last."""
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return F.get(F.array(*(F.lit(float(w)) for w in weights)), place % len(weights))


def targets(sizes: DataFrame, share: float, most: float) -> DataFrame:
    """``sizes (source, weight, source_size)`` with a ``target`` for each source.

    The targets share ``share`` times the whole size by weight, but none exceeds ``most`` times its
    source's size; what is cut off goes to the others by weight. Sources are ordered by the level
    (target over weight) at which they are full. The common level of those that aren't full is the
    largest that any beginning of that order leaves to the rest. One row a source: small, whatever
    the corpus.
    """
    full = most * F.col("source_size")
    order = Window.orderBy(full / F.col("weight"), F.asc_nulls_last("source"))
    before, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    every = Window.partitionBy()
    left = share * F.sum("source_size").over(every) - F.coalesce(F.sum(full).over(before), F.lit(0.0))
    return (
        sizes.withColumn("level", left / F.sum("weight").over(rest))
        .withColumn("level", F.max("level").over(every))
        .withColumn("target", F.least(full, F.col("weight") * F.col("level")))
        .drop("level")
    )


def _draw(seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(SLICES)).cast("int")


def source_rates(sizes: DataFrame, weight: Column, share: float = 1.5, most: float = 2.0, seed: int = 42) -> DataFrame:
    """How often each source's documents are taken, from ``sizes (doc_id, source, size)``.

    ``weight`` is an expression over a table with one row a source. A source's rate is its target
    over its size. ``whole`` is the rate's integer part; ``cut`` is the draw up to which a document
    is taken once more. It lies where the words under it come closest to the rate's fraction of
    the source's words, so that a few long documents don't throw a source off its target.
    """
    slices = sizes.groupBy("source", _draw(seed).alias("slice")).agg(F.sum("size").alias("size"))
    rates = (
        targets(slices.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", weight), share, most)
        .withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
        .withColumn("whole", F.floor("rate"))
        .withColumn("wanted", (F.col("rate") - F.col("whole")) * F.col("source_size"))
        .withColumnRenamed("source", "of")
    )
    upto = F.sum("size").over(Window.partitionBy("source").orderBy("slice"))
    under = F.col("upto") - F.col("size") / 2 < F.col("wanted")  # taking the slice brings the source closer
    return (
        slices.withColumn("upto", upto)
        .join(rates, F.col("source").eqNullSafe(F.col("of")))
        .groupBy("of", "source_size", "target", "whole")
        .agg(F.coalesce(F.max(F.when(under, F.col("slice"))), F.lit(-1)).alias("cut"))
    )


def with_copies(docs: DataFrame, rates: DataFrame, seed: int = 42) -> DataFrame:
    """``docs (doc_id, source, ...)`` with ``source_size``, ``target`` and ``copies``: how often the mix takes each row.

    That is ``whole`` times, and once more if the document's draw, a hash of its id and the seed,
    is under its source's cut. Rows that repeat a doc_id share its draw. A null source is a source.
    """
    copies = F.col("whole") + (_draw(seed) <= F.col("cut")).cast("long")
    return (
        docs.join(rates, F.col("source").eqNullSafe(F.col("of"))).withColumn("copies", copies).drop("of", "whole", "cut")
    )


def mixed(docs: DataFrame, weight: Column, **options) -> DataFrame:
    """The mix itself: the rows of ``docs (doc_id, source, text, ...)``, each as often as it is taken."""
    sizes = staged(docs.select("doc_id", "source", words(F.col("text")).alias("size")), "sizes")
    rows = docs.select("doc_id", "source", F.struct("*").alias("row"))  # its other columns can't clash then
    taken = with_copies(rows, source_rates(sizes, weight, **options)).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
