"""Array expressions that Spark has no function for."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements that are summed one by one.
BLOCK = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with the value computed once: inside a lambda it would be computed for each element."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda a, b: a + b)


def sums_before(values: Column) -> Column:
    """For each element of an array of int the sum of those before it.

    Sums of whole blocks are added first, which keeps long arrays far from quadratic time.
    """

    def of(values: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(values) - 1, F.lit(0)), F.lit(BLOCK))
        blocks = F.transform(starts, lambda at: total(F.slice(values, at + 1, F.lit(BLOCK))))
        return let(blocks, lambda blocks: let(
            F.transform(blocks, lambda _, k: total(F.slice(blocks, F.lit(1), k))),
            lambda before: F.transform(
                values,
                lambda _, i: F.get(before, (i / BLOCK).cast("int"))
                + total(F.slice(values, (i / BLOCK).cast("int") * BLOCK + 1, i % BLOCK)),
            ),
        ))

    return let(values, of)
