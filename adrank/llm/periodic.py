"""Stretches of text that repeat one block of words over and over.

A run with a period between n and 2n words is at least 4n words long, so boundaries that lie 3n
words apart can't miss it. For each octave of periods the text is cut into tiles, one around each
boundary, that overlap and grow with the periods; Z-functions that start at the boundary tell how
far each period of the octave holds on either side. A tile sees only part of a long run: the parts
are then shuffled by document and period and stitched together. Texts don't leave the task that
cuts them, but for those with a part of a run in them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adrank.llm.tables import located, staged

#: A run holds its period this often at least, and this many words. The tiles are cut for these values.
REPEATS, SHORTEST = 4, 6
#: Bytes of text whose tiles a task holds at once; a longer text is taken alone.
HELD = 1 << 22
PIECES = "array<struct<period: long, start: long, end: long>>"


def _line(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' words as numbers, each text followed by a number of its own, and where each text starts."""
    words = pc.ascii_split_whitespace(texts)
    sizes = pc.list_value_length(words).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes + 1) - 1
    line = np.empty(int(ends[-1]) + 1, np.int64)
    marks = np.zeros(len(line), bool)
    marks[ends] = True
    line[ends] = -1 - np.arange(len(ends))
    line[~marks] = words.flatten().dictionary_encode().indices.to_numpy()
    return line, ends - sizes


def _common_starts(values: list[int]) -> list[int]:
    """The Z-function: for each place, how many values from there on equal those at the start."""
    size, left, right = len(values), 0, 0
    found = [0] * size
    for i in range(1, size):
        same = min(found[i - left], right - i) if i < right else 0
        while i + same < size and values[same] == values[i + same]:
            same += 1
        found[i] = same
        if i + same > right:
            left, right = i, i + same
    return found


def _around(line: np.ndarray, at: int, unit: int) -> Iterator[tuple[int, int, int]]:
    """``(period, start, end)`` for the periods from ``unit`` to below twice that which hold around ``at``.

    Each word from start to end equals the one a period later. A period that a shorter one explains
    is left out.
    """
    reach = (REPEATS - 1) * unit
    first = max(0, at - reach)
    ahead = _common_starts(line[at : at + reach + 2 * unit].tolist())
    last = min(len(line), at + 2 * unit)
    behind = _common_starts([*line[first:at][::-1].tolist(), -(len(line) + 1), *line[first:last][::-1].tolist()])
    offset = at - first + 1 + last - at
    known = []
    for period in range(1, min(2 * unit, len(ahead), last - at + 1)):
        after, before = ahead[period], behind[offset - period]
        if after + before < min(reach, REPEATS * period):
            continue
        if any(period % p == 0 and before <= b and period + after <= end for p, b, end in known):
            continue
        known.append((period, before, period + after))
        if period >= unit and after + before >= reach:
            yield period, at - before, at + after


def _pieces(line: np.ndarray, longest: int) -> Iterator[tuple[int, int, int]]:
    """``(period, start, end)`` of all tiles; ``longest`` is the number of words of the longest text."""
    codes = line.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    unit = 1
    while REPEATS * unit <= longest:
        # codes[i] stands for the ``unit`` words from i on. A run repeats those next to a boundary.
        step = (REPEATS - 1) * unit
        padded = np.concatenate([codes, np.zeros(2 * unit, np.uint64)])
        later = np.lib.stride_tricks.sliding_window_view(padded, unit)
        at = np.arange(0, len(codes), step)
        near = (later[unit::step][: len(at)] == codes[at, None]).any(axis=1)
        near[1:] |= (later[step::step][: len(at) - 1] == codes[at[1:] - unit, None]).any(axis=1)
        for boundary in at[near].tolist():
            yield from _around(line, boundary, unit)
        codes = codes[:-unit] ^ (codes[unit:] * np.uint64(0xC2B2AE3D27D4EB4F) + (codes[:-unit] >> np.uint64(29)))
        unit *= 2


def _scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows ``(place, text)`` those with a part of a run, and their parts."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False))
        first = 0
        while first < batch.num_rows:
            done = sizes[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(sizes, done + HELD)))
            some = batch.slice(first, last - first)
            first = last
            line, starts = _line(pc.ascii_trim_whitespace(pc.fill_null(some["text"], "")))
            found = np.array(list(_pieces(line, int(np.diff([*starts, len(line)]).max()))), np.int64).reshape(-1, 3)
            if not len(found):
                continue
            owner = np.searchsorted(starts, found[:, 1], side="right") - 1
            order = np.argsort(owner, kind="stable")
            owner, found = owner[order], found[order]
            rows, ends = np.unique(owner, return_index=True)
            local = found - np.stack([np.zeros_like(owner), starts[owner], starts[owner]], axis=1)
            parts = pa.StructArray.from_arrays([pa.array(local[:, i]) for i in range(3)], ["period", "start", "end"])
            lists = pa.ListArray.from_arrays(pa.array([*ends, len(owner)], pa.int32()), parts)
            kept = some.take(pa.array(rows))
            yield pa.RecordBatch.from_arrays([kept["place"], kept["text"], lists], ["place", "text", "parts"])


def collapsed(text: Column, runs: Column) -> Column:
    """The text's words, joined by one space, without those that repeat the first period of one of ``runs``."""

    @F.arrow_udf("string")
    def shortened(texts: pa.Array, runs: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(texts, runs):
            words = np.array((text.as_py() or "").encode().split(), object)
            inside = np.zeros(len(words) + 1, np.int64)
            for run in found.as_py():
                inside[run["start"] + run["period"]] += 1
                inside[run["start"] + run["length"]] -= 1
            out.append(b" ".join(words[np.cumsum(inside)[:-1] == 0]).decode())
        return pa.array(out, pa.string())

    return shortened(text, runs)


def periodic_texts(docs: DataFrame) -> DataFrame:
    """``(place, runs, collapsed)`` for every row of ``docs (text)`` that has a run; ``place`` is that of ``located``.

    A run is a stretch of words with a smallest period q, of at least four times q and six words,
    that no word next to it extends. ``runs`` holds each one's start, period and length in words,
    in that order; ``collapsed`` is the text with one period of each run. Null and blank texts, and
    others without a run, give no row; rows that repeat are judged one by one.
    """
    docs, place = located(docs)
    scanned = docs.select(place.alias("place"), F.col("text").cast("string").alias("text"))
    kind = scanned.schema["place"].dataType.simpleString()
    found = staged(scanned.mapInArrow(_scanned, f"place {kind}, text string, parts {PIECES}"), "periods")
    parts = found.select("place", F.inline("parts"))
    ordered = Window.partitionBy("place", "period").orderBy("start", "end")
    before = F.max("end").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    stretch = F.count_if(F.coalesce(F.col("start") > F.col("before"), F.lit(True))).over(ordered.rowsBetween(Window.unboundedPreceding, 0))
    length = F.max("end") - F.min("start") + F.col("period")
    runs = (
        parts.withColumn("before", before)
        .withColumn("stretch", stretch)
        .groupBy("place", "period", "stretch")
        .agg(F.min("start").alias("start"), length.alias("length"))
        .where(F.col("length") >= F.greatest(F.lit(SHORTEST), REPEATS * F.col("period")))
        .groupBy("place")
        .agg(F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("runs"))
    )
    return found.join(runs, "place").select("place", "runs", collapsed(F.col("text"), F.col("runs")).alias("collapsed"))
