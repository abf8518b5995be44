"""Packing tokenised documents into training sequences of a fixed length.

Documents are dealt into random groups. In each, whole stretches of the sequence length stand
alone, and the rest is packed first-fit decreasing: the longest remaining piece goes to the first
sequence with room for it, found by a tournament tree of the sequences' free room. What room is
left is closed by cutting pieces of the emptiest sequences.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How byte_bpe_50k splits a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space on both sides of a blank: only then does a split at the blank change the ids.
INSIDE = re.compile(r"\s (?!\S)")
#: Words whose ids a task remembers.
REMEMBERED = 300_000
#: Bytes of text in a group, on average.
GROUP = 1 << 21
#: Bytes that a document counts besides its text.
ROW = 64
#: Documents that a task encodes before it passes their ids on.
BATCH = 256
#: Room that isn't worth cutting a document for.
LEAST_CUT = 16


class Tokens:
    """Ids of a text as 16-bit integers. Words recur, so their ids are remembered.

    ``added`` are the vocabulary's tokens that stand for themselves, whatever is around them.
    """

    def __init__(self, ranks: str, added: dict[str, int]):
        pairs = (line.split() for line in ranks.splitlines())
        self.coder = tiktoken.Encoding(
            "byte_bpe", pat_str=PATTERN, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens=added
        )
        self.added = list(added)
        self.known: dict[str, bytes] = {}

    def coded(self, text: str) -> bytes:
        return np.array(self.coder.encode(text, allowed_special="all"), dtype="<u2").tobytes()

    def __call__(self, text: str) -> bytes:
        if INSIDE.search(text) or any(token in text for token in self.added):
            return self.coded(text)
        first, *words = text.split(" ")
        known, out = self.known, [self.coded(first)]
        for word in words:
            ids = known.get(word)
            if ids is None:
                ids = self.coded(" " + word)
                if len(known) < REMEMBERED:
                    known[word] = ids
            out.append(ids)
        return b"".join(out)


class Room:
    """Tournament tree over sequences: each node has the most room below it."""

    def __init__(self, sequences: int, length: int):
        self.leaves = 1 << max(0, sequences - 1).bit_length()
        self.most = [length] * (2 * self.leaves)

    def place(self, size: int) -> int:
        """Takes ``size`` from the first sequence that has it; returns the sequence."""
        most, at = self.most, 1
        while at < self.leaves:
            at *= 2
            at += most[at] < size
        most[at] -= size
        found = at - self.leaves
        while at > 1:
            at //= 2
            most[at] = max(most[2 * at], most[2 * at + 1])
        return found


def pack(sizes: list[int], length: int) -> list[list[tuple[int, int, int]]]:
    """Sequences of ``(item, start, end)``; ``sizes`` are at most ``length``.

    Room of under LEAST_CUT tokens stays. The last sequence is cut at powers of two, which need no padding.
    """
    room = Room(len(sizes), length)
    sequences: list[list[tuple[int, int, int]]] = [[] for _ in sizes]
    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        sequences[room.place(sizes[item])].append((item, 0, sizes[item]))
    free = {i: room.most[room.leaves + i] for i, pieces in enumerate(sequences) if pieces}
    open_ = sorted((i for i, f in free.items() if f >= LEAST_CUT), key=free.__getitem__)
    while len(open_) > 1:
        into, out = open_[0], open_[-1]
        item, start, end = sequences[out].pop()
        cut = min(end, start + free[into])
        sequences[into].append((item, start, cut))
        free[into] -= cut - start
        free[out] += cut - start
        if cut < end:
            sequences[out].append((item, cut, end))
        if not sequences[out]:
            open_.pop()
        if free[into] < LEAST_CUT:
            open_.pop(0)
    packed = [pieces for i, pieces in enumerate(sequences) if pieces and i not in open_]
    for i in open_:
        pieces = sequences[i]
        while pieces:
            left = 1 << (sum(b - a for _, a, b in pieces).bit_length() - 1)
            packed.append([])
            while left:
                item, start, end = pieces.pop()
                cut = min(end, start + left)
                packed[-1].append((item, start, cut))
                left -= cut - start
                if cut < end:
                    pieces.append((item, cut, end))
    return packed


def packed_sequences(docs: DataFrame, ranks: str, added: dict[str, int], length: int = 2048, end_id: int = 1) -> DataFrame:
    """The pieces of packed sequences: ``doc_id, start, length, doc_tokens, sequence_id, offset, ids``.

    ``ranks`` is the text of a byte-level vocabulary file (a base64 token and its id a line, ids
    under 65536), ``added`` the ids of the tokens that it has besides. A document is its text's ids
    and then ``end_id``; a null text is empty. ``start`` is the piece's place in its document,
    ``offset`` its place in its sequence, ``ids`` its tokens as unsigned little-endian 32-bit integers. Rows with the same doc_id are documents of their own.
    Sequences of less than ``length`` tokens are to be padded, unless they are as long as a power of two.
    """
    size = docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + ROW)).first()[0]
    groups = max(1, -(-(size or 0) // GROUP))
    vocabulary = docs.sparkSession.sparkContext.broadcast(ranks)

    def tokenised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, end = Tokens(vocabulary.value, added), np.array([end_id], "<u2").tobytes()
        for batch in (b.slice(k, BATCH) for b in batches for k in range(0, b.num_rows, BATCH)):
            rows = []
            for doc_id, text, group in zip(*(batch.column(c) for c in ("doc_id", "text", "group"))):
                ids = tokens(text.as_py() or "") + end
                for start in range(0, len(ids), 2 * length):
                    rows.append((doc_id.as_py(), group.as_py(), start // 2, len(ids) // 2, ids[start : start + 2 * length]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t.type) for c, t in zip(zip(*rows), schema)] if rows else [pa.array([], t.type) for t in schema],
                schema=schema,
            )

    schema = pa.schema(
        [("doc_id", pa.int64()), ("group", pa.int64()), ("start", pa.int64()), ("doc_tokens", pa.int64()), ("ids", pa.binary())]
    )

    def packed(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([(name, "ascending") for name in ("doc_id", "start", "doc_tokens")])
        held = [ids.as_py() for ids in rows["ids"]]
        places, found = [], []
        for number, pieces in enumerate(pack([len(ids) // 2 for ids in held], length)):
            offset = 0
            for item, start, end in pieces:
                places.append((item, start, end - start, number, offset))
                found.append(np.frombuffer(held[item], "<u2")[start:end].astype("<u4").tobytes())
                offset += end - start
        item, start, size, number, offset = np.array(places, np.int64).reshape(-1, 5).T
        own = rows.take(pa.array(item))
        return pa.table(
            {
                "doc_id": own["doc_id"],
                "start": own["start"].to_numpy() + start,
                "length": size,
                "doc_tokens": own["doc_tokens"],
                "sequence_id": own["group"].to_numpy() + groups * number,
                "offset": offset,
                "ids": pa.array(found, pa.binary()),
            }
        )

    dealt = docs.select(
        F.col("doc_id").cast("long"),
        "text",
        F.pmod(F.xxhash64("doc_id", F.monotonically_increasing_id()), F.lit(groups)).alias("group"),
    )
    return (
        dealt.mapInArrow(tokenised, "doc_id long, group long, start long, doc_tokens long, ids binary")
        .groupBy("group")
        .applyInArrow(
            packed,
            "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary",
        )
    )
