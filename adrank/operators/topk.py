"""Top-k per group with a total order.

``row_number`` (not ``rank``) so ties never push a group past k; callers
pass an order that ends in a unique key, so results do not depend on input
order. A ``row_number() <= k`` filter lets Spark insert a partial
``WindowGroupLimit`` before the shuffle, so a hot group ships at most k rows
per map task. Only a caller that studies the ties themselves keeps them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(
    df: DataFrame,
    partition_by: Sequence[str | Column],
    order_by: Sequence[str | Column],
    k: int,
    rank_col: str = "rank",
    ties: bool = False,
) -> DataFrame:
    """Keep the first ``k`` rows of each group and number them 1..n.

    With ``ties``, rows equal in ``order_by`` share the number of their first one, and all rows equal to the last one stay.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    number = F.rank() if ties else F.row_number()
    return df.withColumn(rank_col, number.over(w)).where(F.col(rank_col) <= k)


def ordered_list(sort_key: Sequence[Column], value: str, name: str) -> Column:
    """Aggregate expression: the ``value`` column of a group as an array in ``sort_key`` order.

    ``sort_key`` columns are packed into a struct with the value last and the
    collected array is sorted, so the order does not depend on input order.
    """
    packed = F.struct(*[k.alias(f"k{i}") for i, k in enumerate(sort_key)], F.col(value).alias("v"))
    return F.array_sort(F.collect_list(packed)).getField("v").alias(name)
