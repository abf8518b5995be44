"""Passages that repeat across documents, by MinHash banding of paragraphs.

A paragraph is a line of a text. As passages are also pasted into the middle of lines, a stretch of
a fixed number of words counts as one too. It begins at an anchor: of any WINDOW places in a row, the
one with the smallest hash. That depends on nothing but the words there, so a pasted passage of
STRETCH + WINDOW - 1 words (29) or more has a stretch in common with every other copy, wherever it stands. Stretches are compared for
equality, lines for similarity too. Stretches at the ends of a passage are then extended to its ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adrank.llm.components import connected_components
from adrank.llm.tables import emptied, located, staged

SHINGLE = 5
#: A line has at least so many words. Shorter ones are mostly headings, list marks and signatures.
LINE = 10
#: A stretch has so many words, and of so many places in a row one begins a stretch.
STRETCH, WINDOW = 12, 18
#: 8 bands of 3 hashes find 99.7 % of the pairs of similarity 0.8, and more of the closer ones.
BANDS, ROWS = 8, 3
ALIKE = 0.8
#: Lines that are compared with each other at once.
HELD = 4096
#: Words around a stretch that may belong to its passage: as many lie before the next stretch, also where words repeat.
AROUND = STRETCH + WINDOW
_FACTORS = np.random.default_rng(42).integers(1, 1 << 63, BANDS * ROWS, dtype=np.uint64) | np.uint64(1)


def hashed(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` words, from those of the words."""
    places = len(hashes) - size + 1
    return sum((hashes[k : k + places] * _FACTORS[k] for k in range(size)), np.zeros(places, np.uint64))


def shingles(words: list[bytes]) -> np.ndarray:
    """Distinct hashes of the runs of SHINGLE words; fewer words are one run."""
    return np.unique(runs(hashed(words), min(SHINGLE, len(words))))


def bands(found: np.ndarray, lines: list[tuple[int, int]]) -> list[list[int]]:
    """For each line, given by its first and last run, one key a band: a hash of its smallest runs under the band's permutations."""
    if not lines:
        return []
    mixed = np.append(found ^ (found >> np.uint64(31)), np.uint64(0))  # a line's end may lie behind the last run
    edges = np.array([(a, b + 1) for a, b in lines]).ravel()
    least = np.empty((len(lines), BANDS * ROWS), np.uint64)
    some = max(1, (1 << 18) // len(mixed))  # permutations at once, fewer for long texts
    for k in range(0, BANDS * ROWS, some):
        order = _FACTORS[k : k + some, None] * mixed
        order ^= order >> np.uint64(32)
        least[:, k : k + some] = np.minimum.reduceat(order, edges, axis=1)[:, ::2].T
    return [
        [xxhash.xxh64_intdigest(row.tobytes(), k) - (1 << 63) for k, row in enumerate(line)]
        for line in least.reshape(-1, BANDS, ROWS)
    ]


def word_edges(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a text begin and end, in turn: in bytes, and in code points."""
    data = np.frombuffer(raw, np.uint8)
    black = np.concatenate([[False], ~((data == 32) | ((data >= 9) & (data <= 13))), [False]])
    edges = np.flatnonzero(black[1:] != black[:-1])
    return edges, np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[edges]


def anchors(hashes: np.ndarray) -> np.ndarray:
    """Where stretches begin: the place with the smallest hash of three words, among any WINDOW places in a row."""
    mixed = runs(hashes, 3)[: len(hashes) - STRETCH + 1]
    near = np.lib.stride_tricks.sliding_window_view(mixed, min(WINDOW, len(mixed)))
    return np.unique(near.argmin(axis=1) + np.arange(len(near)))


def paragraphs(text: str) -> Iterator[tuple[int, int, int, list[int] | None]]:
    """``(start, end, id, bands)`` in code points, end exclusive; stretches have no bands. Equal words have equal ids."""
    raw = text.encode()
    words = raw.split()
    if len(words) < LINE:
        return
    hashes = hashed(words)
    edges, points = word_edges(raw)
    starts, ends = points[::2].tolist(), points[1::2].tolist()
    breaks = np.flatnonzero(np.diff(np.cumsum(np.frombuffer(raw, np.uint8) == 10)[edges[::2]])) + 1
    lines = [(a, b) for a, b in zip([0, *breaks.tolist()], [*breaks.tolist(), len(words)]) if b - a >= LINE]
    for (a, b), keys in zip(lines, bands(runs(hashes, SHINGLE), [(a, b - SHINGLE) for a, b in lines])):
        key = xxhash.xxh64_intdigest(b" ".join(words[a:b])) - (1 << 63)
        yield starts[a], ends[b - 1], key, keys
    last = None
    for a in anchors(hashes).tolist() if len(words) >= STRETCH else ():
        key = xxhash.xxh64_intdigest(b" ".join(words[a : a + STRETCH])) - (1 << 63)
        if last is None or key != last[0] or a >= last[1] + STRETCH:  # a repeated word or phrase overlaps itself
            last = key, a
            yield starts[a], ends[a + STRETCH - 1], key, None


def jaccard(a: Column, b: Column) -> Column:
    """Exact similarity of two texts' sets of shingles."""

    @F.arrow_udf("double")
    def of(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(left, right):
            x, y = shingles(x.as_py().encode().split()), shingles(y.as_py().encode().split())
            both = len(np.intersect1d(x, y, assume_unique=True))
            out.append(both / (len(x) + len(y) - both))
        return pa.array(out, pa.float64())

    return of(a, b)


def rare_shingles(lines: DataFrame) -> DataFrame:
    """``lines (id, text, like)`` as ``(key, id, like, found, parts)``, one row for each of a line's rarest shingles.

    So many that two lines of similarity ALIKE have one of them in common, whatever else they share.
    ``found`` are all shingles of the line. Keys whose lines all have the same ``like`` are left out.
    ``parts`` is into how many parts the key's lines are to be dealt.
    """

    @F.arrow_udf("array<long>")
    def found(texts: pa.Array) -> pa.Array:
        return pa.array([shingles(t.as_py().encode().split()).view(np.int64) for t in texts], pa.list_(pa.int64()))

    lines = staged(lines.select("id", "like", found(F.col("text")).alias("found")), "shingles")
    rows = lines.select("id", "like", F.size("found").alias("size"), F.explode("found").alias("key"))
    often = rows.groupBy("key").agg(F.count(F.lit(1)).alias("often"))
    order = Window.partitionBy("id").orderBy("often", "key")
    rows = rows.join(often, "key").withColumn("place", F.row_number().over(order))
    rare = staged(rows.where((F.col("place") <= F.col("size") * (1 - ALIKE) + 1 + 1e-9) & (F.col("often") > 1)).select("key", "id", "like"), "rare")
    mixed = rare.groupBy("key").agg(F.min("like").alias("low"), F.max("like").alias("high"), F.ceil(F.count(F.lit(1)) / HELD).alias("parts"))
    return rare.drop("like").join(mixed.where("low <> high").select("key", "parts"), "key").join(lines, "id")


def linked(ids: np.ndarray, like: np.ndarray, found: list[np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that connect all lines of similarity ALIKE; lines with the same ``like`` are connected already.

    Each line is compared with all that it isn't connected with yet, the smallest component first.
    """
    kind = np.unique(like, return_inverse=True)[1]
    sizes = np.array([len(f) for f in found])
    starts = np.cumsum(sizes) - sizes
    values, codes = np.unique(np.concatenate(found), return_inverse=True)
    left = np.ones(len(ids), bool)
    while np.count_nonzero(often := np.bincount(kind[left])) > 1:
        own = np.where(often > 0, often, len(ids) + 1).argmin()
        at = np.flatnonzero(left & (kind == own))[0]
        has = np.zeros(len(values), np.int64)
        has[codes[starts[at] : starts[at] + sizes[at]]] = 1
        both = np.add.reduceat(has[codes], starts)
        near = np.flatnonzero(left & (kind != own) & (both / (sizes + sizes[at] - both) >= ALIKE))
        kinds, first = np.unique(kind[near], return_index=True)
        yield from ((int(ids[at]), int(ids[k])) for k in near[first])
        kind[np.isin(kind, kinds)] = own
        left[at] = False


def linked_by_key(rows: DataFrame) -> DataFrame:
    """Links ``(a, b)`` among the lines of each key of ``rows``, as given by ``rare_shingles``.

    The lines of a very frequent key are dealt into parts, and any two parts meet in a group of their own.
    """
    part, other = F.pmod(F.xxhash64("id"), "parts"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    rows = rows.select("key", "id", "like", "found", part.alias("part"), other.alias("other"))
    rows = rows.select("key", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "id", "like", "found")

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (
            (row, line)
            for batch in batches
            for row, *line in zip(
                zip(*(batch.column(c).to_pylist() for c in ("key", "low", "high"))),
                batch.column("id").to_pylist(),
                batch.column("like").to_pylist(),
                (f.values.to_numpy() for f in batch.column("found")),
            )
        )
        for _, group in groupby(lines, itemgetter(0)):
            ids, like, found = zip(*(line for _, line in group))
            if pairs := list(linked(np.array(ids), np.array(like), found)):
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*pairs)], names=["a", "b"])

    group = ["key", "low", "high"]
    return rows.repartition(*group).sortWithinPartitions(*group).mapInArrow(links, "a long, b long").distinct()


def _alike(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` whose texts are similar enough."""
    left, right = texts.toDF("a", "text_a"), texts.toDF("b", "text_b")
    return pairs.join(left, "a").join(right, "b").where(jaccard(F.col("text_a"), F.col("text_b")) >= ALIKE).select("a", "b")


def near_lines(docs: DataFrame, place: Column, lines: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that connect all similar lines among ``lines (id, n, at, bands)`` that share a band.

    At first each line is compared with the most frequent one of all its bands, which connects the
    variants of a line however many they are. Bands that still hold lines of several kinds are mostly
    full of lines around one frequent phrase. Their lines meet again by their rarest shingles, where
    each is compared with all that it isn't connected with.
    """
    keys = staged(lines.select("id", "n", F.posexplode("bands").alias("band", "key")), "keys")
    several = keys.groupBy("band", "key").agg(F.count(F.lit(1)).alias("size")).where("size > 1").drop("size")
    shared = staged(keys.join(several.hint("shuffle_hash"), ["band", "key"]), "bands")
    emptied(keys)
    shared = shared.join(shared.groupBy("band", "key").agg(F.max(F.struct("n", "id")).alias("first")), ["band", "key"])
    wanted = lines.join(shared.select("id").distinct(), "id").select("id", "at.*")
    texts = staged(
        docs.select(place.alias("place"), "text")
        .join(wanted, "place")
        .select("id", F.expr("substring(text, start + 1, end - start)").alias("text")),
        "lines",
    )
    best = shared.groupBy("id").agg(F.max("first")["id"].alias("first")).where("id <> first")
    links = staged(_alike(best.toDF("a", "b"), texts), "alike")
    shared = shared.join(links.toDF("id", "like"), "id", "left").withColumn("like", F.coalesce("like", "id"))
    mixed = shared.groupBy("band", "key").agg(F.min("like").alias("low"), F.max("like").alias("high")).where("low <> high")
    mixed = shared.join(mixed, ["band", "key"]).select("id", "like").distinct()
    return links.union(staged(linked_by_key(rare_shingles(mixed.join(texts, "id"))), "linked"))


def shared(text: str, other: str, before: bool) -> tuple[int, int]:
    """How many characters of each text hold the words that both begin with or, if ``before``, end with."""
    if text == other:
        return len(text), len(text)
    raws = text.encode(), other.encode()
    words = [raw.split()[:: -1 if before else 1] for raw in raws]
    same = next((k for k, (x, y) in enumerate(zip(*words)) if x != y), min(map(len, words)))

    def length(raw: bytes, size: int) -> int:
        if before:
            rest = raw.rsplit(None, same)[0] if same < size else b""
            return len(raw[len(rest) :].lstrip().decode())
        rest = raw.split(None, same)[-1] if same < size else b""
        return len(raw[: len(raw) - len(rest)].rstrip().decode())

    return (length(raws[0], len(words[0])), length(raws[1], len(words[1]))) if same else (0, 0)


def with_surroundings(docs: DataFrame, place: Column, stretches: DataFrame) -> DataFrame:
    """``stretches (place, doc_id, start, end, id, keep_id)`` with the text ``before`` and ``after`` each, AROUND words long."""

    def around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, spans in zip(batch.column("text"), batch.column("spans")):
                text, spans = text.as_py(), spans.values
                points = word_edges(text.encode())[1]
                start, end = (spans.field(c).to_numpy() for c in ("start", "end"))
                first, last = np.searchsorted(points[::2], start), np.searchsorted(points[::2], end)
                left = points[::2][np.maximum(0, first - AROUND)]
                right = points[1::2][np.minimum(len(points) // 2, last + AROUND) - 1]
                before = [text[a:b] for a, b in zip(left.tolist(), start.tolist())]
                after = [text[a:b] for a, b in zip(end.tolist(), right.tolist())]
                columns = [spans.field(c) for c in ("doc_id", "start", "end", "id", "keep_id")]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(before, pa.string()), pa.array(after, pa.string())],
                    names=["doc_id", "start", "end", "id", "keep_id", "before", "after"],
                )

    spans = stretches.groupBy("place").agg(F.collect_list(F.struct("doc_id", "start", "end", "id", "keep_id")).alias("spans"))
    rows = docs.select(place.alias("place"), "text").join(spans, "place").select("text", "spans")
    return rows.mapInArrow(around, "doc_id long, start int, end int, id long, keep_id long, before string, after string")


def extended(docs: DataFrame, place: Column, found: DataFrame) -> DataFrame:
    """``found (place, doc_id, start, end, id, keep_id, line)`` with its stretches extended to the ends of their passages.

    A stretch grows by the words around it that the document that keeps the passage has there too, and
    there by those that any other has. Stretches between others of their passage stay as they are.
    """

    @F.arrow_udf("array<struct<left:int,right:int>>")
    def lengths(before: pa.Array, other_before: pa.Array, after: pa.Array, other_after: pa.Array) -> pa.Array:
        out = []
        for a, b, c, d in zip(*(column.to_pylist() for column in (before, other_before, after, other_after))):
            (left, other_left), (right, other_right) = shared(a, b, True), shared(c, d, False)
            out.append([{"left": left, "right": right}, {"left": other_left, "right": other_right}])
        return pa.array(out, pa.list_(pa.struct({"left": pa.int32(), "right": pa.int32()})))

    order = Window.partitionBy("place", "keep_id").orderBy("start", "end")
    inside = (F.lag("end").over(order) >= F.col("start") - 1) & (F.lead("start").over(order) <= F.col("end") + 1)
    ends = found.where("NOT line").select("id", F.coalesce(inside, F.lit(False)).alias("inside")).where("NOT inside")
    ends = staged(ends.select("id").distinct(), "ends")
    some = with_surroundings(docs, place, found.where("NOT line").join(ends, "id", "left_semi"))
    home, around = (F.col("doc_id") == F.col("keep_id")).alias("home"), F.xxhash64("before", "after").alias("around")
    some = staged(some.select("*", home, around), "surroundings")
    texts = some.select("id", "home", "around", "before", "after").distinct()
    kept, others = texts.where("home").drop("home"), texts.where("NOT home").drop("home")
    pairs = kept.toDF("id", "a", "before_a", "after_a").join(others.toDF("id", "b", "before_b", "after_b"), "id")
    pairs = pairs.select("id", "a", "b", lengths("before_a", "before_b", "after_a", "after_b").alias("grown"))
    sides = [F.struct(F.lit(k == 0).alias("home"), F.col(c).alias("around"), F.col("grown")[k].alias("by")) for k, c in enumerate("ab")]
    key = ["id", "home", "around"]
    grown = pairs.select("id", F.explode(F.array(*sides)).alias("side")).select("id", "side.home", "side.around", "side.by.*")
    grown = staged(grown.groupBy(*key).agg(F.max("left").alias("left"), F.max("right").alias("right")), "grown")
    longer = some.join(grown, key, "left")
    longer = longer.select(
        "doc_id",
        (F.col("start") - F.coalesce("left", F.lit(0))).alias("start"),
        (F.col("end") + F.coalesce("right", F.lit(0))).alias("end"),
        "keep_id",
    )
    whole = found.where("line").unionByName(found.where("NOT line").join(ends, "id", "left_anti"))
    return whole.select("doc_id", "start", "end", "keep_id").union(longer)


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Paragraphs of ``docs (doc_id, text)`` that occur in several documents: ``(doc_id, start, end, keep_id, removed)``.

    ``start`` and ``end`` are code points, end exclusive. All paragraphs that are connected by
    similarity are one passage. It stays in ``keep_id``, the smallest doc_id that has it, and is to be
    removed elsewhere. Paragraphs overlap where a line holds stretches. Passages within one document
    only, short texts, nulls and rows without a doc_id have no result.
    """
    docs, place = located(docs.where("doc_id IS NOT NULL"))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), 256):
                part = batch.slice(k, 256)
                rows = [(i, *p) for i, text in enumerate(part.column("text")) for p in paragraphs(text.as_py() or "")]
                row, start, end, key, keys = zip(*rows) if rows else [()] * 5
                row = pa.array(row, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id").take(row),
                        pa.array(start, pa.int32()),
                        pa.array(end, pa.int32()),
                        pa.array(key, pa.int64()),
                        part.column("place").take(row),
                        pa.array(keys, pa.list_(pa.int64())),
                    ],
                    names=["doc_id", "start", "end", "id", "place", "bands"],
                )

    schema = "doc_id long, start int, end int, id long, place struct<file:long,row:long>, bands array<long>"
    rows = staged(docs.select(F.col("doc_id").cast("long"), place.alias("place"), "text").mapInArrow(found, schema), "paragraphs")
    lines = rows.where("bands IS NOT NULL").groupBy("id").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("place", "start", "end")).alias("at"), F.first("bands").alias("bands")
    )
    roots = staged(connected_components(near_lines(docs, place, lines)).withColumnRenamed("node", "id"), "roots")
    owners = rows.groupBy("id").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    several = owners.join(roots.hint("shuffle_hash"), "id", "left").where("low <> high OR root IS NOT NULL")
    several = staged(several.withColumn("root", F.coalesce("root", "id")), "several")
    keep = several.groupBy("root").agg(F.min("low").alias("keep_id"), F.max("high").alias("high")).where("keep_id <> high")
    found = rows.select("place", "doc_id", "start", "end", "id", F.col("bands").isNotNull().alias("line"))
    found = staged(found.join(several.join(keep, "root").select("id", "keep_id").hint("shuffle_hash"), "id"), "repeated")
    emptied(rows)
    return extended(docs, place, found).withColumn("removed", F.col("doc_id") != F.col("keep_id"))
