"""Near-duplicate documents by SimHash fingerprints and ball hashing.

Two fingerprints that differ in at most 2r bits have a value in between that differs from each in
at most r. So every fingerprint emits all its variants within r flipped bits, and fingerprints that
emit the same variant are near each other. The variants are not shuffled one by one: a fingerprint
goes to every bucket (the variants' leading bits) that it has variants in, and the bucket's task
emits and compares them. What is shuffled stays near a hundred small rows a fingerprint.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adrank.llm.components import connected_components, smallest_linked
from adrank.llm.tables import located, staged, without

SEED = 42
#: Variants that a bucket has on average at most, and those that a task holds in memory at once.
BUCKET, HELD = 1 << 21, 1 << 19
#: Shingles whose bits are counted at once.
BLOCK = 1 << 14


def simhash(text: str | None, words: int) -> int:
    """64 bits, each set if set in over half of the hashes of the text's word shingles; signed."""
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    line = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    last = ends[words - 1 :].tolist() or [len(line)]
    first = [0, *(ends[: len(last) - 1] + 1).tolist()]
    ones = np.zeros(64, dtype=np.int64)
    for k in range(0, len(last), BLOCK):
        spans = zip(first[k : k + BLOCK], last[k : k + BLOCK])
        hashes = np.array([xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in spans], dtype=np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(last), bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, words: int) -> Column:
    """The SimHash of a text column over shingles of ``words`` words; null and blank texts have 0."""

    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t.as_py(), words) for t in texts], pa.int64())

    return hashed(text)


def _flips(bits: int, most: int) -> np.ndarray:
    """All values of ``bits`` bits with at most ``most`` ones."""
    return np.array([sum(1 << b for b in c) for n in range(most + 1) for c in combinations(range(bits), n)], np.uint64)


def _emitted(prints: np.ndarray, left: np.ndarray, bits: int, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of positions in ``prints`` that emit the same variant and differ in ``max_bits`` bits at most.

    ``left``: bits that each print may still flip among its last ``bits`` bits. If the variants are
    more than a task should hold, they are taken in two halves by their next bit, and so on.
    """
    balls: dict[tuple[int, int], np.ndarray] = {}
    stack = [(np.arange(len(prints)), left, bits)]
    while stack:
        at, left, bits = stack.pop()
        if len(at) < 2:
            continue
        sizes = np.array([math.comb(bits, 0), 1 + bits, 1 + bits + math.comb(bits, 2)] + [
            sum(math.comb(bits, i) for i in range(n + 1)) for n in range(3, left.max() + 1)
        ])
        if sizes[left].sum() > HELD and bits:
            bit = (prints[at] >> np.uint64(bits - 1)) & np.uint64(1)
            for half in (0, 1):
                now = left - (bit != half)
                stack.append((at[now >= 0], now[now >= 0], bits - 1))
            continue
        variants, owners = [], []
        for n in np.unique(left):
            if (bits, n) not in balls:
                balls[bits, n] = _flips(bits, n)
            own = at[left == n]
            tails = prints[own] & np.uint64((1 << bits) - 1)
            variants.append((tails[:, None] ^ balls[bits, n]).ravel())
            owners.append(np.repeat(own, len(balls[bits, n])))
        variants, owners = np.concatenate(variants), np.concatenate(owners)
        ordered = np.sort(variants)
        shared = ordered[1:][ordered[1:] == ordered[:-1]]
        if len(shared):
            seen = np.zeros(1 << 16, bool)
            seen[shared & np.uint64(0xFFFF)] = True
            some = np.flatnonzero(seen[variants & np.uint64(0xFFFF)])
            some = some[np.argsort(variants[some], kind="stable")]
            same = variants[some][1:] == variants[some][:-1]
            a, b = owners[some][:-1][same], owners[some][1:][same]
            near = np.bitwise_count(prints[a] ^ prints[b]) <= max_bits
            yield a[near], b[near]


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints of ``prints (print)`` within ``max_bits`` bits of each other.

    ``prints`` must be distinct and ``max_bits`` even: then both sides of a pair flip half the bits
    at most, and all that emit one variant are within ``max_bits`` of each other, so a chain through
    them replaces their pairs. The distance of each colliding pair is checked before it joins two
    fingerprints; the links returned lead to the smallest of those joined, which can be further off.
    """
    if max_bits % 2 or max_bits < 2:
        raise ValueError("max_bits must be even and positive")
    half = max_bits // 2
    ball = sum(math.comb(64, n) for n in range(half + 1))
    lead = min(32, max(0, math.ceil(math.log2(max(1, prints.count() * ball / BUCKET)))))
    moves = [F.struct(F.lit(int(m)).cast("long").alias("flip"), F.lit(half - int(m).bit_count()).alias("left")) for m in _flips(lead, half)]
    buckets = prints.select("print", F.explode(F.array(*moves)).alias("move")).select(
        "print",
        "move.left",
        (F.shiftrightunsigned("print", 64 - lead) if lead else F.lit(0).cast("long")).bitwiseXOR(F.col("move.flip")).alias("bucket"),
    )

    def linked(rows: pa.Table) -> pa.Table:
        own = rows["print"].to_numpy()
        pairs = _emitted(own.view(np.uint64), rows["left"].to_numpy(), 64 - lead, max_bits)
        root = smallest_linked(len(own), pairs)
        some = np.flatnonzero(root != np.arange(len(own)))
        return pa.table({"a": own[some], "b": own[root[some]]})

    return buckets.groupBy("bucket").applyInArrow(linked, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, words: int = 4, max_bits: int = 4) -> DataFrame:
    """``(doc_id, fingerprint, component_id, group, place)`` for every row of ``docs (doc_id, text)``.

    Documents are linked if their fingerprints differ in at most ``max_bits`` bits; ``component_id``
    is the smallest doc_id that a document reaches over such links, itself included (null if it
    reaches none but null ids), and ``group`` the smallest fingerprint. Texts without words share
    fingerprint 0. Equal fingerprints are compared once, however many documents have them.
    """
    docs, place = located(docs)
    rows = staged(docs.select("doc_id", place.alias("place"), fingerprint(F.col("text"), words).alias("print")), "simhash")
    firsts = rows.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(near_links(firsts.select("print"), max_bits)).withColumnRenamed("node", "print")
    known = firsts.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    ids = known.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return rows.join(known.join(ids, "root"), "print").select(
        "doc_id", F.col("print").alias("fingerprint"), "component_id", F.col("root").alias("group"), "place"
    )


def without_near_duplicates(docs: DataFrame, words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: that with the smallest doc_id, null last."""
    docs, place = located(docs)
    rows = staged(near_duplicates(docs, words, max_bits), "groups")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "place"))
    stay = rows.groupBy("group").agg(first.alias("first")).select("first.place")
    return without(docs, place, rows.select("place").join(stay, "place", "left_anti"))
