"""The trie of all conversations' beginnings, and what sharing them would save.

Turns are numbered by a dictionary, and the distinct conversations sorted as sequences of numbers.
Each shard, a range of that order, goes into a ternary search tree of its own, from the median
outwards so that the tree is balanced. Conversations that begin alike lie next to each other, so
only the beginnings of a shard's first and last conversation can occur in other shards too. Those
few boundary nodes are merged afterwards; all others are complete where they are found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adrank.llm.tables import staged

#: Turns in one shard; a longer conversation is a shard of its own.
SHARD = 1 << 17
#: Above all ids, until a conversation is known.
NO_ID = 2**63 - 1
#: What a shard tells of a node. Boundary nodes have a ``key`` and lack what hangs on other boundary nodes.
NODE = {
    "path": pa.binary(),
    "key": pa.binary(),
    "parent_key": pa.binary(),
    "conv_id": pa.int64(),
    "parent_conv_id": pa.int64(),
    "depth": pa.int64(),
    "size": pa.int64(),
    "n_convs": pa.int64(),
    "n_children": pa.int64(),
    "n_leaves": pa.int64(),
    "saved": pa.int64(),
    "end_id": pa.int64(),
}
NODE_SCHEMA = ", ".join(f"{name} {'binary' if kind == pa.binary() else 'long'}" for name, kind in NODE.items())


class Trie(NamedTuple):
    """``nodes`` and, for each conversation, the ``ends (conv_id, end_id)`` that tell the node where it ends."""

    nodes: DataFrame
    ends: DataFrame


class _Tree:
    """A ternary search tree; node 0 is the root, and children always come after their parent."""

    def __init__(self) -> None:
        self.turn, self.low, self.high, self.child, self.parent, self.depth = [-1], [0], [0], [0], [0], [0]
        self.size, self.n_convs, self.conv_id, self.end_id = [0], [0], [NO_ID], [None]

    def _new(self, turn: int, size: int, parent: int) -> int:
        for column, value in (
            (self.turn, turn), (self.low, 0), (self.high, 0), (self.child, 0), (self.parent, parent),
            (self.depth, self.depth[parent] + 1), (self.size, size), (self.n_convs, 0), (self.conv_id, NO_ID), (self.end_id, None),
        ):
            column.append(value)
        return len(self.turn) - 1

    def insert(self, turns: list[int], sizes: list[int], n: int, first: int) -> list[int]:
        """Adds a sequence that ``n`` conversations have, ``first`` the smallest; returns its nodes."""
        path = [0]
        for turn, size in zip(turns, sizes):
            parent = path[-1]
            links, at, node = self.child, parent, self.child[parent]
            while node and self.turn[node] != turn:
                links, at = (self.low if turn < self.turn[node] else self.high), node
                node = links[node]
            if not node:
                node = links[at] = self._new(turn, size, parent)
            path.append(node)
        self.n_convs[path[-1]] = n
        self.conv_id[path[-1]] = self.end_id[path[-1]] = first
        return path


def _balanced(size: int) -> Iterator[int]:
    """0 to ``size`` - 1, each range's median before the rest of it."""
    ranges = [(0, size)]
    while ranges:
        low, high = ranges.pop()
        if low < high:
            middle = (low + high) // 2
            yield middle
            ranges += [(low, middle), (middle + 1, high)]


def _keys(turns: list[int]) -> list[bytes]:
    """A key for each beginning of a sequence, the empty one included: equal in all shards."""
    digest = hashlib.blake2b(digest_size=16)
    keys = [digest.digest()]
    for turn in turns:
        digest.update(turn.to_bytes(8, "little"))
        keys.append(digest.copy().digest())
    return keys


def _solved(rows: list[dict]) -> pa.RecordBatch:
    """The nodes of one shard, whose rows are in order."""
    tree, keys, edges = _Tree(), {}, []
    for i in _balanced(len(rows)):
        path = tree.insert(**rows[i])
        if i in (0, len(rows) - 1):
            own = _keys(rows[i]["turns"])
            edges += [(own[-1], node, node not in keys) for node in path]
            keys |= dict(zip(path, own))
    count = len(tree.turn)
    children, leaves, saved = [0] * count, [0] * count, [0] * count
    for node in range(count - 1, -1, -1):
        parent = tree.parent[node]
        if node not in keys:
            leaves[node] += not children[node]
            saved[node] += (tree.n_convs[node] - 1) * tree.size[node]
            children[parent] += 1
            leaves[parent] += leaves[node]
            saved[parent] += saved[node]
        if node:
            tree.n_convs[parent] += tree.n_convs[node]
            tree.conv_id[parent] = min(tree.conv_id[parent], tree.conv_id[node])
    inner = [node for node in range(count) if node not in keys]
    nodes = inner + [node for _, node, _ in edges]
    fresh = [True] * len(inner) + [new for *_, new in edges]
    parents = [tree.parent[node] if node else None for node in nodes]

    def once(values: list) -> list:
        """Values of a boundary node that lies on both edges count on the first one only."""
        return [values[node] if new else 0 for node, new in zip(nodes, fresh)]

    columns = [
        [None] * len(inner) + [path for path, *_ in edges],
        [keys.get(node) for node in nodes],
        [keys.get(parent) for parent in parents],
        [tree.conv_id[node] for node in nodes],
        [None if parent is None else tree.conv_id[parent] for parent in parents],
        [tree.depth[node] for node in nodes],
        [tree.size[node] for node in nodes],
        once(tree.n_convs),
        once(children),
        once(leaves),
        once(saved),
        [tree.end_id[node] for node in nodes],
    ]
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, NODE.values())], list(NODE))


def _shards(most: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cuts sorted rows ``(turns, sizes, n, first)`` into shards of about ``most`` turns and solves each."""
    rows, held = [], 0
    for batch in batches:
        for row in batch.to_pylist():
            rows.append(row)
            held += len(row["turns"])
            if held >= most:
                yield _solved(rows)
                rows, held = [], 0
    if rows:
        yield _solved(rows)


def _merged(found: DataFrame) -> DataFrame:
    """The boundary nodes, complete: ``(key, parent_key, conv_id, depth, n_convs, n_children, n_leaves, saved, end_id)``.

    Each edge of a shard is a path from the root. A node's value is counted on one of the paths that
    pass it, summed towards the root along that path, and the sums of all paths meet in their nodes.
    """
    edges = found.where("key is not null")
    total = {name: F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved")}
    nodes = edges.groupBy("key", "parent_key", "depth", "size").agg(
        *total.values(), F.min("conv_id").alias("conv_id"), F.max("end_id").alias("end_id"), F.min("path").alias("path")
    )
    below = nodes.groupBy(F.col("parent_key").alias("key")).agg(F.count(F.lit(1)).alias("more")).where("key is not null")
    nodes = nodes.join(below, "key", "left").withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0)))
    own = nodes.select(
        "key",
        "path",
        (F.col("n_leaves") + (F.col("n_children") == 0).cast("long")).alias("own_leaves"),
        (F.col("saved") + (F.col("n_convs") - 1) * F.col("size")).alias("own_saved"),
    )
    deeper = Window.partitionBy("path").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    sums = (
        edges.select("path", "key", "depth")
        .join(own, ["path", "key"], "left")
        .select("key", F.sum("own_leaves").over(deeper).alias("leaves"), F.sum("own_saved").over(deeper).alias("saved"))
        .groupBy("key")
        .agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved"))
    )
    return nodes.drop("n_leaves", "saved", "path", "more", "size").join(sums, "key")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, tokens: Column | None = None, shard: int = SHARD) -> Trie:
    """The trie of the conversations in ``turns (conv_id, turn, role, text)``.

    Turns are ordered by number, then role and text, nulls first; a null role or text is empty, and
    repeated rows are turns of their own. ``conversations (conv_id)`` adds conversations that may
    have no turns. Rows without a conv_id belong to none and are left out. ``tokens`` measures a
    turn, by default as characters of ``text``; ``shard`` is the number of turns that one tree holds.

    ``nodes`` has one row for each distinct beginning, the empty one included: the smallest
    ``conv_id`` that begins so and the ``depth``, which name the node; ``parent_conv_id``;
    ``n_convs`` that begin so; ``n_children``; the ``n_leaves`` and ``saved`` tokens of its subtree
    if each beginning were kept once; ``end_id``, the smallest conversation that ends there, or
    null. Without conversations there are no nodes. The numbers of one conversation's turns must
    fit a task, 16 bytes each; their texts are read one by one.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.where("conv_id is not null").select(
        "conv_id",
        F.struct("turn", role.alias("role"), F.sha2(text, 256).alias("text")).alias("at"),
        F.sha2(F.concat(F.sha2(role, 256), F.sha2(text, 256)), 256).alias("said"),
        F.coalesce(tokens if tokens is not None else F.length("text"), F.lit(0)).cast("long").alias("size"),
    )
    rows = staged(rows, "turns")
    number = F.monotonically_increasing_id().alias("number")
    dictionary = staged(rows.select("said").distinct().select("said", number), "dictionary")
    numbered = rows.join(dictionary, "said").groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("at.turn", "at.role", "at.text", "number", "size"))).alias("said")
    )
    if conversations is not None:
        numbered = numbered.join(conversations.where("conv_id is not null").select("conv_id").distinct(), "conv_id", "full")
    none = F.array().cast("array<long>")
    logs = staged(
        numbered.select("conv_id", F.coalesce("said.number", none).alias("turns"), F.coalesce("said.size", none).alias("sizes")),
        "conversations",
    )
    sequences = logs.groupBy("turns").agg(F.any_value("sizes").alias("sizes"), F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("first"))
    sequences = staged(sequences, "sequences")
    ordered = sequences.repartitionByRange("turns").sortWithinPartitions("turns")
    found = staged(ordered.mapInArrow(partial(_shards, shard), NODE_SCHEMA), "shards")
    merged = staged(_merged(found), "boundary")
    above = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved", "end_id"]
    inner = found.where("key is null")
    nodes = (
        inner.where("parent_key is null").select(*columns)
        .unionByName(inner.where("parent_key is not null").join(above, "parent_key").withColumn("parent_conv_id", F.col("above")).select(*columns))
        .unionByName(merged.join(above, "parent_key", "left").withColumnRenamed("above", "parent_conv_id").select(*columns))
    )
    return Trie(nodes, logs.join(sequences.select("turns", "first"), "turns").select("conv_id", F.col("first").alias("end_id")))
