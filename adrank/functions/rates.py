"""Click-through-rate formulas.

Two formulas exist in the history: the current one, clicks as a share of all ad
events (clicks / (clicks + impressions)), and an earlier one, clicks per
impression (clicks / impressions), which is infinite without impressions.
Both are only applied to products with at least one click.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ctr_share(clicks: str | Column = "clicks", impressions: str | Column = "impressions") -> Column:
    """clicks / (clicks + impressions); null when both are zero."""
    c, i = _col(clicks).cast("double"), _col(impressions).cast("double")
    return F.try_divide(c, c + i)


def ctr_ratio(clicks: str | Column = "clicks", impressions: str | Column = "impressions") -> Column:
    """clicks / impressions, +Infinity when there is no impression."""
    c, i = _col(clicks).cast("double"), _col(impressions).cast("double")
    return F.when(i == 0, F.lit(float("inf"))).otherwise(F.try_divide(c, i))


def ctr(clicks: str | Column = "clicks", impressions: str | Column = "impressions", formula: str = "share") -> Column:
    """The CTR under a named formula: ``'share'`` (default) or ``'ratio'``."""
    if formula == "share":
        return ctr_share(clicks, impressions)
    if formula == "ratio":
        return ctr_ratio(clicks, impressions)
    raise ValueError(f"unknown CTR formula {formula!r}; use 'share' or 'ratio'")
