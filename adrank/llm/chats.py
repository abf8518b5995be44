"""Logged conversations as training texts, without those that a longer log repeats.

Chat services often log a conversation anew after each turn, so most logs are the beginning of a
longer one. A rolling hash of the turns so far tells: a conversation whose last hash is an earlier
hash of another is a prefix of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adrank.llm.tables import staged

#: Turns in one rendered text at most; a longer conversation continues in the next part.
PART = 256
#: Marks of the chat format. A text that holds them has a blank put inside, so that it can't end a turn.
START, END = "<|im_start|>", "<|im_end|>"


def numbered(turns: DataFrame) -> DataFrame:
    """``turns`` with ``at``, each one's place in its conversation from 0, and ``so_far``, a hash of the turns up to it.

    Both are sums over stretches of turn numbers first and over single turns then, so that a very
    long conversation is not one task's work.
    """
    order = ["turn", "role", "text"]
    rows = turns.withColumn("stretch", F.floor(F.col("turn") / PART))
    sizes = rows.groupBy("conv_id", "stretch").agg(F.count(F.lit(1)).alias("n"))
    ahead = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("stretch")).rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(
        F.col("conv_id").alias("c"), F.col("stretch").alias("s"), F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("before")
    )
    inside = Window.partitionBy("conv_id", "stretch").orderBy(*order)
    rows = (
        rows.withColumn("row", F.row_number().over(inside))
        .join(sizes, F.col("conv_id").eqNullSafe(F.col("c")) & F.col("stretch").eqNullSafe(F.col("s")))
        .withColumn("at", F.col("before") + F.col("row") - 1)
        .drop("c", "s", "before", "row")
    )
    hashes = [F.xxhash64(F.lit(seed), "at", F.col("role").isNull(), "role", F.col("text").isNull(), "text") for seed in (1, 2)]
    rows = staged(rows.withColumns({"h1": hashes[0], "h2": hashes[1]}), "turns")
    whole = rows.groupBy("conv_id", "stretch").agg(F.bit_xor("h1").alias("h1"), F.bit_xor("h2").alias("h2"))
    earlier = whole.select(
        F.col("conv_id").alias("c"),
        F.col("stretch").alias("s"),
        *(F.coalesce(F.bit_xor(h).over(ahead), F.lit(0)).alias(f"{h}_before") for h in ("h1", "h2")),
    )
    upto = Window.partitionBy("conv_id", "stretch").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    rolling = [F.bit_xor(h).over(upto).bitwiseXOR(F.col(f"{h}_before")).alias(h) for h in ("h1", "h2")]
    return rows.join(earlier, F.col("conv_id").eqNullSafe(F.col("c")) & F.col("stretch").eqNullSafe(F.col("s"))).select(
        "conv_id", "at", "role", "text", F.struct(*rolling).alias("so_far")
    )


def rendered(role: Column, text: Column) -> Column:
    """One turn in the chat format; a null role is a user, a null text is empty."""

    def plain(value: Column) -> Column:
        return F.replace(F.replace(value, F.lit(START), F.lit("<| im_start|>")), F.lit(END), F.lit("<| im_end|>"))

    role, text = plain(F.coalesce(role, F.lit("user"))), plain(F.coalesce(text, F.lit("")))
    return F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(END + "\n"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``(conv_id, n_turns, n_logs, part, text)``: the conversations of ``turns (conv_id, turn, role, text)`` that no other continues.

    Of equal conversations the one with the smallest conv_id stays; ``n_logs`` counts them. Turns
    are ordered by number, then role and text, nulls first but for the number; repeated rows are
    turns of their own. ``text`` holds up to PART turns; longer conversations have several parts.
    """
    rows = staged(numbered(turns.select("conv_id", "turn", "role", "text")), "numbered")
    ends = rows.groupBy("conv_id").agg(F.max(F.struct("at", "so_far")).alias("end")).select("conv_id", "end.*")
    same = ends.groupBy("at", "so_far").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_logs"))
    last = ends.select(F.col("conv_id").alias("c"), F.col("at").alias("last"))
    inner = rows.join(last, F.col("conv_id").eqNullSafe(F.col("c"))).where("at < last").select("so_far").distinct()
    kept = same.join(inner, "so_far", "left_anti").select(
        F.col("conv_id").alias("c"), (F.col("at") + 1).alias("n_turns"), "n_logs"
    )
    turn = F.struct("at", rendered(F.col("role"), F.col("text")).alias("text"))
    return (
        rows.join(kept, F.col("conv_id").eqNullSafe(F.col("c")))
        .groupBy("conv_id", "n_turns", "n_logs", F.floor(F.col("at") / PART).alias("part"))
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .select("conv_id", "n_turns", "n_logs", "part", F.array_join("turns.text", "").alias("text"))
    )
