"""Allow and block rules for urls.

A rule is looked up by its rarest literal token: a url's tokens fetch the few rules that could fit
it, and only those run their regular expression.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """``pattern`` is a host, which stands for its subdomains too, and the beginning of a path.

    ``*`` stands for any characters. Rules of a higher ``rank`` outrank longer patterns.
    """

    pattern: str
    verdict: str
    rank: int = 0


#: Pages that hold forms, baskets or search results rather than text.
WITHOUT_TEXT = [
    Rule(f"*/{part}/", "block")
    for part in ("login", "signup", "register", "cart", "checkout", "basket", "search", "wp-admin", "cgi-bin")
]


#: Alphanumeric runs of a pattern that any fitting url holds whole.
TOKEN = r"(?<![*A-Za-z0-9])[A-Za-z0-9]+(?=[^*A-Za-z0-9])"


def rule_table(spark: SparkSession, rules: list[Rule]) -> DataFrame:
    """A short list of rules as a table; longer ones are better read from where they are kept."""
    rows = F.array(*(F.struct(*(F.lit(v).alias(n) for n, v in zip(Rule._fields, rule))) for rule in rules))
    return spark.range(1).select(F.inline(rows))


def with_site(pages: DataFrame) -> DataFrame:
    """``pages (url, ...)`` with ``host``, in lower case, and ``path``; both are empty without a ``://``."""
    url, parts = F.coalesce("url", F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, parts, 1), string.ascii_uppercase, string.ascii_lowercase)
    return pages.withColumns({"host": host, "path": F.regexp_extract(url, parts, 2)})


def judged(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``pages (url, ...)`` with ``host``, ``path``, ``pattern``, ``rank`` and ``verdict`` of the rule that decides.

    ``rules (pattern, verdict, rank)`` is a table of any length. Of the rules that fit, the highest
    rank decides, then the longest pattern, then a block. Without one, ``pattern`` and ``rank`` are
    null and the verdict is ``default``. Each distinct host and path is judged once, however many
    pages share it. Repeated rules count once, and those without a pattern never fit.
    """
    pages = with_site(pages).withColumn("_site", F.concat("host", "path"))
    sites = pages.select("_site").distinct()
    tokens = sites.select(
        "_site", F.explode(F.array_distinct(F.concat(F.array(F.lit("")), F.split("_site", "[^A-Za-z0-9]+")))).alias("token")
    )
    literal = F.regexp_replace(F.regexp_replace("pattern", r"([^\w*])", r"\\$1"), r"\*", ".*")
    own = F.regexp_extract_all("pattern", F.lit(TOKEN), F.lit(0))
    entries = rules.select(
        "pattern",
        "verdict",
        "rank",
        F.concat(F.lit(r"(?s)^(?:[^/]*\.)?"), literal).alias("regex"),
        F.explode(F.when(F.size(own) > 0, own).otherwise(F.array(F.lit("")))).alias("token"),
    )
    seen = tokens.join(entries.select("token").distinct(), "token").groupBy("token").agg(F.count(F.lit(1)).alias("seen"))
    index = (
        entries.join(seen, "token", "left")
        .groupBy("pattern", "verdict", "rank", "regex")
        .agg(F.min_by("token", F.struct(F.coalesce("seen", F.lit(0)), "token")).alias("token"))
    )
    best = F.max(F.struct("rank", F.length("pattern").alias("long"), "verdict", "pattern")).alias("_best")
    decided = tokens.join(index, "token").where("_site rlike regex").groupBy("_site").agg(best)
    return (
        pages.join(decided, "_site", "left")
        .withColumns(
            {
                "pattern": F.col("_best.pattern"),
                "rank": F.col("_best.rank"),
                "verdict": F.coalesce("_best.verdict", F.lit(default)),
            }
        )
        .drop("_site", "_best")
    )
