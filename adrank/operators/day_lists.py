"""Lists of best products for every day of a span, each from the counts of many days.

The lists of neighbouring days share most of their counts. So these are not spread over the days
that they inform: a task adds up the counts of some products from day to day, and reads every list
off these running totals. The products of a large advertiser are dealt to several tasks, whose best
ones are then ranked together.
"""

from __future__ import annotations

import datetime as dt
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrank.operators.topk import top_k
from adrank.schemas import MODEL_CTR, MODEL_VIEWS

# Python workers receive this code by value, so it runs even where this package is installed only on
# the driver.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Daily counts that a task adds up at a time, about.
ROWS_AT_ONCE = 100_000
_EPOCH = dt.date(1970, 1, 1)


def best(scores: np.ndarray, k: int) -> np.ndarray:
    """Marks the ``k`` highest positive scores of each row; of equal ones the first."""
    if scores.shape[1] <= k:
        return scores > 0
    least = np.partition(scores, -k, axis=1)[:, -k, None]
    above, equal = scores > least, scores == least
    room = k - above.sum(axis=1, keepdims=True)
    return (above | (equal & (np.cumsum(equal, axis=1) <= room))) & (scores > 0)


def running_totals(group: pa.Table, counts: list[str], first: dt.date, days: int) -> tuple[pa.Array, list[np.ndarray]]:
    """The products of a group in binary order, and for each count their totals up to each day.

    Row 0 has the totals up to the day before ``first``, and one row for each of the ``days`` follows.
    """
    text = pa.chunked_array(group["product_id"].chunks, pa.string()).combine_chunks().dictionary_encode()
    order = pc.sort_indices(text.dictionary).to_numpy()
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    row = np.clip(group["day"].cast(pa.int32()).to_numpy().astype(np.int64) - (first - _EPOCH).days + 1, 0, days)
    cell, shape = row * len(order) + place[text.indices.to_numpy()], (days + 1, len(order))
    totals = [np.bincount(cell, group[c].to_numpy(), shape[0] * shape[1]).reshape(shape).cumsum(axis=0) for c in counts]
    return text.dictionary.take(pa.array(order)), totals


def _each_part(daily: DataFrame, run, schema: str) -> DataFrame:
    """``run`` on each advertiser's daily counts, large ones in ``parts`` by product."""
    sizes = daily.groupBy("advertiser_id").agg(F.ceil(F.count(F.lit(1)) / ROWS_AT_ONCE).alias("parts"))
    dealt = daily.join(sizes, "advertiser_id").withColumn("part", F.pmod(F.xxhash64("product_id"), "parts"))
    # A given number of partitions is kept, where adaptive execution would merge them by size into a few tasks.
    tasks = int(daily.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return dealt.repartition(tasks, "advertiser_id", "part").groupBy("advertiser_id", "part").applyInArrow(run, schema)


def _dates(first: dt.date, days: np.ndarray) -> pa.Array:
    """Days after ``first`` as dates; null where negative."""
    return pa.array((days + (first - _EPOCH).days).astype(np.int32), mask=days < 0).cast(pa.date32())


def cumulative_lists(daily: DataFrame, first: dt.date, last: dt.date, k: int) -> DataFrame:
    """Per day ``as_of`` in ``[first, last]`` and advertiser, the ``k`` products with most ``views`` up to that day."""
    days = max((last - first).days + 1, 0)

    def run(group: pa.Table) -> pa.Table:
        products, (views,) = running_totals(group, ["views"], first, days)
        day, product = np.nonzero(best(views[1:], k))
        return pa.table(
            {
                "advertiser_id": pa.repeat(group["advertiser_id"][0], len(day)),
                "product_id": products.take(pa.array(product)),
                "views": views[1:][day, product].astype(np.int64),
                "as_of": _dates(first, day),
            }
        )

    found = _each_part(daily, run, "advertiser_id string, product_id string, views long, as_of date")
    return top_k(found, ["as_of", "advertiser_id"], [F.desc("views"), F.asc("product_id")], k)


def drawn_by_window(daily: DataFrame, first: dt.date, last: dt.date, windows: tuple[int, ...], k: int) -> DataFrame:
    """What lists draw on their day, by model and by the number of past days they are built from (0: all).

    From ``daily`` views, impressions and clicks, both models list ``k`` products of each advertiser
    for every day in ``[first, last]``. Returns the number of ``lists`` and the ``views`` and ``clicks``
    of the products listed, on the day that they are listed for.
    """
    longest, days = max(windows), max((last - first).days + 1, 0)

    def run(group: pa.Table) -> pa.Table:
        start = first - dt.timedelta(days=longest)
        products, totals = running_totals(group, ["views", "impressions", "clicks"], start, longest + days)
        past = [t[longest : longest + days] for t in totals]
        drawn_views, _, drawn_clicks = (t[longest + 1 :] - p for t, p in zip(totals, past))
        found = []
        for window in windows:
            views, shown, clicks = (p - t[longest - window : longest - window + days] if window else p for t, p in zip(totals, past))
            ctr = np.divide(clicks, clicks + shown, out=np.zeros_like(clicks), where=clicks > 0)
            for model, scores in ((MODEL_VIEWS, views), (MODEL_CTR, ctr)):
                listed = best(scores, k)
                if group["parts"][0].as_py() == 1:  # these lists are final: their sums will do
                    day, product, score = np.array([-1]), np.array([-1]), np.zeros(1)
                    sums = [[n.sum()] for n in (listed.any(axis=1), drawn_views[listed], drawn_clicks[listed])]
                else:
                    day, product = np.nonzero(listed)
                    score, sums = scores[listed], [np.ones(len(day)), drawn_views[listed], drawn_clicks[listed]]
                found.append((np.full(len(day), model), np.full(len(day), window), day, product, score, *sums))
        model, window, day, product, score, *sums = map(np.concatenate, zip(*found))
        return pa.table(
            {
                "model": pa.array(model, pa.string()),
                "window_days": window.astype(np.int32),
                "target": _dates(first, day),
                "advertiser_id": pa.repeat(group["advertiser_id"][0], len(day)),
                "product_id": products.take(pa.array(product, mask=product < 0)),
                "score": score,
                **{name: n.astype(np.int64) for name, n in zip(("lists", "views", "clicks"), sums)},
            }
        )

    schema = "model string, window_days int, target date, advertiser_id string, product_id string, score double, lists long, views long, clicks long"
    found = _each_part(daily, run, schema)
    ranked = top_k(found, ["model", "window_days", "target", "advertiser_id"], [F.desc("score"), F.asc("product_id")], k)
    lists = F.sum(F.when(F.col("rank") == 1, F.col("lists")))
    return ranked.groupBy("model", "window_days").agg(lists.alias("lists"), F.sum("views").alias("views"), F.sum("clicks").alias("clicks"))
