"""Near-duplicate embeddings by product quantisation.

A coarse quantiser deals unit vectors to inverted lists, each around one centroid. What a vector
differs from its centroid is coded in small subspaces. A vector looks for others in its own list
and in those whose border is near; there, tables of its products with the code words tell which
codes could belong to a vector that is similar enough, and only those are compared exactly. The
error of each code is known, so the codes lose no pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrank.llm.components import connected_components, smallest_linked
from adrank.llm.tables import staged

#: About how many vectors the quantisers are fitted to.
SAMPLE = 1 << 15
#: Vectors for each inverted list, and lists at most.
PER_LIST, MOST_LISTS = 64, 4096
#: Code words of a subspace, and its dimensions.
CODE_WORDS, SUBSPACE = 16, 4
#: A vector also visits the lists whose border is at most this far. Half the distance of two vectors
#: that are just similar enough (0.16 for a cosine of 0.95) would find every pair in any data; a
#: third of that finds nearly all, as a difference in many dimensions hardly ever points at a border.
REACH = 0.055
#: Vectors of a list that one task takes as a block, and comparisons held at once.
BLOCK, HELD = 1 << 14, 1 << 20


class Quantiser(NamedTuple):
    """``centroids (lists, dimensions)`` and ``words (subspaces, code words, SUBSPACE)``, for unit vectors filled up with zeros."""

    centroids: np.ndarray
    words: np.ndarray


def _units(vectors: pa.ListArray) -> np.ndarray:
    """Rows of length one in double precision, filled up with zeros to whole subspaces."""
    rows = vectors.flatten().to_numpy().reshape(len(vectors), -1).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    return np.pad(rows, ((0, 0), (0, -rows.shape[1] % SUBSPACE)))


def _means(rows: np.ndarray, centres: np.ndarray, passes: int) -> np.ndarray:
    """``centres`` moved to the means of the rows nearest to them, ``passes`` times."""
    for _ in range(passes):
        nearest = (rows @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, rows)
        counts = np.bincount(nearest, minlength=len(centres))[:, None]
        centres = np.where(counts > 0, sums / np.maximum(counts, 1), centres)
    return centres


def _apart(centres: np.ndarray, cosine: float) -> np.ndarray:
    """The centres without those that are as similar to an earlier one as near duplicates are."""
    near = np.triu(centres @ centres.T >= cosine, 1)
    kept = np.ones(len(centres), bool)
    for i in np.flatnonzero(near.any(axis=1)):
        if kept[i]:
            kept[near[i]] = False
    return centres[kept]


def fitted(rows: np.ndarray, lists: int, cosine: float) -> Quantiser:
    """Quantisers for unit vectors like ``rows``.

    A large group of near duplicates gets one list: several would be so close to each other that
    all its members visit them all.
    """
    draw = np.random.default_rng(5)
    centres = _apart(rows[draw.permutation(len(rows))[: 2 * lists]], cosine)[:lists]
    centres = _means(rows, centres, 4)
    lengths = np.linalg.norm(centres, axis=1, keepdims=True)
    centres = _apart(centres[lengths[:, 0] > 0] / lengths[lengths[:, 0] > 0], cosine)
    rest = (rows - centres[(rows @ centres.T).argmax(axis=1)]).reshape(len(rows), -1, SUBSPACE).swapaxes(0, 1)
    first = draw.integers(0, len(rows), CODE_WORDS)
    return Quantiser(centres, np.stack([_means(part, part[first], 8) for part in rest]))


def _coded(rows: np.ndarray, by: Quantiser, reach: float) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """For each unit vector its lists (its own first), its code, and how far the code's vector is off."""
    near = rows @ by.centroids.T
    home = near.argmax(axis=1)
    gaps = np.sqrt(np.maximum(2 - 2 * by.centroids[home] @ by.centroids.T, 1e-12))
    borders = (near[np.arange(len(rows)), home][:, None] - near) / gaps
    visited = borders <= reach
    visited[np.arange(len(rows)), home] = False
    lists = [np.array([h, *np.flatnonzero(v)], np.int32) for h, v in zip(home, visited)]
    rest = (rows - by.centroids[home]).reshape(len(rows), -1, SUBSPACE)
    products = np.einsum("nsd,swd->nsw", rest, by.words) - (by.words**2).sum(axis=2) / 2
    codes = products.argmax(axis=2).astype(np.uint8)
    off = rest - by.words[np.arange(len(by.words)), codes]
    return lists, codes, np.sqrt((off**2).sum(axis=(1, 2)))


def _pairs(seek: dict, kept: dict, centroid: np.ndarray, words: np.ndarray, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions in ``seek`` and ``kept`` of vectors with a cosine of ``cosine`` at least."""
    step = max(1, HELD // max(1, len(kept["rows"])))
    for first in range(0, len(seek["rows"]), step):
        rows = seek["rows"][first : first + step]
        tables = np.einsum("nsd,swd->snw", rows.reshape(len(rows), -1, SUBSPACE), words)
        close = np.repeat((rows @ centroid)[:, None], len(kept["rows"]), axis=1)
        for table, code in zip(tables, kept["codes"].T):
            close += table[:, code]
        a, b = np.nonzero(close >= cosine - kept["off"] - 1e-9)
        for at in range(0, len(a), HELD // 8):
            i, j = a[at : at + HELD // 8], b[at : at + HELD // 8]
            same = np.einsum("nd,nd->n", rows[i], kept["rows"][j]) >= cosine
            yield i[same] + first, j[same]


def _compared(table: pa.Table, key: tuple, by: Quantiser, cosine: float) -> pa.Table:
    """The links within one list, or between two of its blocks: ``(node, links, root)`` for each vector that has any.

    Visitors are compared with the vectors that the list is home to, not with each other. Two
    vectors that visit each other's lists are compared in the first of the two.
    """
    table = table.combine_chunks()
    at, low, high = (k.as_py() for k in key)
    own, n = table["block"].to_numpy(), table["n"].to_numpy()
    lists = table["lists"].chunk(0) if table.num_rows else pa.array([], pa.list_(pa.int32()))
    first = lists.flatten().to_numpy()[lists.offsets.to_numpy()[:-1] - lists.offsets.to_numpy()[0]]
    visits = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy())) * len(by.centroids) + lists.flatten().to_numpy()
    home = first == at
    rows = {
        "rows": _units(table["embedding"].chunk(0)),
        "codes": table["code"].chunk(0).flatten().to_numpy().reshape(len(table), -1),
        "off": table["off"].to_numpy(),
    }
    sides = [(own == low, (own == high) & home)]
    if low != high:
        sides.append(((own == high) & ~home, (own == low) & home))
    links = np.zeros(len(table), np.int64)

    def pairs() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for seek, kept in (tuple(map(np.flatnonzero, side)) for side in sides):
            some = ({k: v[seek] for k, v in rows.items()}, {k: v[kept] for k, v in rows.items()})
            for i, j in _pairs(*some, by.centroids[at], by.words, cosine):
                i, j = seek[i], kept[j]
                once = np.where(home[i], (i < j) | (low != high), (first[i] > at) | ~np.isin(j * len(by.centroids) + first[i], visits))
                i, j = i[once], j[once]
                links[:] += np.bincount(i, n[j], len(links)).astype(np.int64) + np.bincount(j, n[i], len(links)).astype(np.int64)
                yield i, j

    root = smallest_linked(len(table), pairs())
    node, some = table["node"].to_numpy(), np.flatnonzero(links)
    return pa.table({"node": node[some], "links": links[some], "root": node[root[some]]})


def near_vectors(vectors: DataFrame, cosine: float = 0.95, reach: float = REACH) -> DataFrame:
    """``(vec_id, n_links, component_id)`` for every row of ``vectors (vec_id, embedding)``.

    Vectors are linked if their cosine is at least ``cosine``; ``n_links`` counts the other rows a
    row is linked with, and ``component_id`` is the smallest vec_id that it reaches over links,
    itself included. All links found are right; ``reach`` sets how many are found (see REACH).
    Vectors that are null, zero, hold null or non-finite components, or have another length than
    most, are linked with nothing. Equal vectors are compared once, however many there are.
    """
    values = F.col("embedding")
    usable = F.forall(values, lambda v: v.isNotNull() & (F.abs(v) < float("inf"))) & F.exists(values, lambda v: v != 0)
    sizes = vectors.where(usable).groupBy(F.size(values).alias("size")).count()
    common = sizes.orderBy(F.desc("count"), "size").first()
    if common is None:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    usable = F.coalesce(usable & (F.size(values) == common["size"]), F.lit(False))
    key = F.when(usable, F.struct(F.xxhash64(F.lit(1), values).alias("a"), F.xxhash64(F.lit(2), values).alias("b"))).alias("key")
    distinct = (
        vectors.where(usable)
        .groupBy(key)
        .agg(F.any_value("embedding").alias("embedding"), F.count(F.lit(1)).alias("n"), F.min("vec_id").alias("first_id"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    distinct = staged(distinct, "vectors")
    count = distinct.count()
    sample = distinct.where(F.pmod(F.xxhash64("key"), F.lit(-(-count // SAMPLE))) == 0).select("embedding").toArrow()
    by = fitted(_units(sample["embedding"].combine_chunks()), max(1, min(MOST_LISTS, count // PER_LIST)), cosine)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), HELD // MOST_LISTS):
                some = batch.slice(first, HELD // MOST_LISTS)
                lists, codes, off = _coded(_units(some["embedding"]), by, reach)
                new = {"lists": pa.array(lists, pa.list_(pa.int32())), "code": pa.array(list(codes), pa.list_(pa.uint8())), "off": pa.array(off)}
                new["code"] = new["code"].cast(pa.list_(pa.int8()), safe=False)
                yield pa.RecordBatch.from_pydict(dict(zip(some.schema.names, some.columns)) | new)

    kind = vectors.schema["embedding"].dataType.simpleString()
    codes = distinct.select("node", "n", "embedding").mapInArrow(
        coded, f"node long, n long, embedding {kind}, lists array<int>, code array<tinyint>, off double"
    )
    visits = staged(codes, "codes").withColumn("list", F.explode("lists"))
    blocks = visits.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))  # MOST_LISTS rows at most
    dealt = visits.join(F.broadcast(blocks), "list").withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    found = dealt.groupBy("list", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")).applyInArrow(
        lambda key, table: _compared(table, key, by, cosine), "node long, links long, root long"
    )
    found = staged(found, "links")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    known = distinct.select("key", "node", "n", "first_id").join(links, "node", "left").join(roots, "node", "left")
    known = known.withColumn("root", F.coalesce("root", "node"))
    ids = known.groupBy("root").agg(F.min("first_id").alias("component_id"))
    known = known.join(ids, "root").select("key", (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id")
    return vectors.select("vec_id", key).join(known, "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )
