"""Periodic runs against a search of every period, on texts made up for the test."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from adrank.llm import queries
from adrank.llm.periodic import periodic_texts

SCHEMA = "doc_id long, text string, place string, runs int, parts int"


def every_run(words: list[str]) -> list[tuple[int, int, int]]:
    """(start, period, length) of each run, by comparing the words at every distance."""
    known = {}
    codes = np.array([known.setdefault(w, len(known)) for w in words])
    found = {}
    for period in range(1, len(codes) // 4 + 1):
        steps = np.diff(np.concatenate([[0], codes[:-period] == codes[period:], [0]]))
        for start, end in zip(np.flatnonzero(steps == 1).tolist(), np.flatnonzero(steps == -1).tolist()):
            if end - start + period >= max(6, 4 * period):
                found.setdefault((start, end - start + period), period)
    return sorted((start, period, length) for (start, length), period in found.items())


def some_text(seed: int) -> str:
    """Blocks repeated whole and in part, between words that aren't."""
    draw = random.Random(seed)
    words = []
    for _ in range(draw.randint(1, 6)):
        block = [draw.choice("abc") for _ in range(draw.choice([1, 2, 3, 5, 8, 40, 90]))]
        many = block * draw.randint(1, 9)
        words += many[draw.randrange(len(block)) :] + [draw.choice("abcdefgh") for _ in range(draw.randint(0, 20))]
    return draw.choice([" ", "\n", " \t"]).join(words)


@pytest.fixture(scope="module")
def texts():
    odd = [None, "", " \n", "a", "a a a a a", "a a a a a a", "é é é é é é", "x x " * 6, "b " * 30000, "a b c " * 5000 + "d"]
    return odd + [some_text(seed) for seed in range(300)] + [some_text(1)] * 3


def test_runs_and_what_is_left_without_them(spark, texts):
    docs = spark.createDataFrame([(i, t, "x", 1, 1) for i, t in enumerate(texts)], SCHEMA)
    expected = []
    for text in texts:
        words = (text or "").encode().split()
        if runs := every_run(words):
            dropped = {i for start, period, length in runs for i in range(start + period, start + length)}
            expected.append((runs, b" ".join(w for i, w in enumerate(words) if i not in dropped).decode()))
    found = [([(r.start, r.period, r.length) for r in row.runs], row.collapsed) for row in periodic_texts(docs).collect()]
    assert len(expected) > 100 and sorted(found) == sorted(expected)


def test_each_document_is_reported(spark, texts):
    docs = spark.createDataFrame([(None if i == 3 else i, t, "x", 1, 1) for i, t in enumerate(texts[:40])], SCHEMA)
    found = {r.doc_id: r for r in queries.periodic_runs(docs).collect()}
    assert len(found) == 40 and found[0].n_runs == 0 and found[0].start is None
    for i, text in enumerate(texts[:40]):
        if i != 3 and (runs := every_run((text or "").encode().split())):
            start, period, length = min(runs, key=lambda r: (-r[2], r[0], r[1]))
            assert (found[i].n_runs, found[i].start, found[i].length, found[i].period) == (len(runs), start, length, period)
            assert found[i].exponent_milli == 1000 * length // period


def test_no_documents(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert periodic_texts(none).count() == 0 and queries.periodic_runs(none.withColumn("lang", F.lit("x"))).count() == 0
