"""The corpus pipeline, stage by stage, against plain Python on a small corpus made up for the test."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from adrank.llm import simhash

GOOD = "the history of this old town begins with a small market by the river where farmers sold bread and wool".split()
JUNK = ["$$$", "####", "xxqz", "%%%", "||||", "zzkk9", "@@@@", "~~"]


def corpus() -> list[tuple]:
    draw = random.Random(6)

    def some(words: list[str], n: int) -> str:
        return " ".join(draw.choice(words) for _ in range(n))

    rows = [(i, some(GOOD, draw.randint(30, 300)), "en", f"s{i % 3}") for i in range(120)]
    rows += [(200 + i, some(JUNK, draw.randint(30, 300)), "en", "s1") for i in range(60)]
    rows += [(300 + i, rows[i % 5][1].replace(" ", "  " if i % 2 else "\n"), "en", None) for i in range(20)]  # equal but for white space
    long = some(GOOD, 2500)
    return rows + [(400 + i, long + " and" * i, "en", "s2") for i in range(3)]  # nearly equal


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(corpus(), "doc_id long, text string, lang string, source string").write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i < 200)) for i, *_ in corpus() if i < 300]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    return path


def test_each_stage_works_on_what_the_one_before_kept(spark, folder):
    tokenizers = pytest.importorskip("tokenizers")
    texts = {i: t for i, t, *_ in corpus()}
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), []
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.staged(stage(spark, docs, folder), "stage")
        assert docs.columns == columns
        kept.append(Counter(r.doc_id for r in docs.collect()))
        assert all(r.text == texts[r.doc_id] for r in docs.collect())
    good, distinct, apart, mixed = kept
    assert set(good) == {i for i in texts if not 200 <= i < 300}

    groups = defaultdict(list)
    for i in good:
        groups[re.sub(r"\s", "", texts[i])].append((-len(texts[i]), i))
    assert set(distinct) == {min(g)[1] for g in groups.values()}

    prints = {i: simhash.simhash(texts[i], 4) & (1 << 64) - 1 for i in distinct}
    near = {i: {j for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4} for i in prints}
    assert set(apart) == {i for i in prints if i == min(near[i])} and 400 in apart and 401 not in apart

    sources = {i: s for i, _, _, s in corpus()}
    assert set(mixed) <= set(apart) and max(mixed.values()) <= 2
    words = {s: sum(len(texts[i].split()) * n for i, n in mixed.items() if sources[i] == s) for s in set(sources.values())}
    sizes = {s: sum(len(texts[i].split()) for i in apart if sources[i] == s) for s in words}
    assert abs(sum(words.values()) - 1.5 * sum(sizes.values())) < 0.1 * sum(sizes.values())

    coder = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokens = Counter()
    for piece in corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect():
        ids = coder.encode(texts[piece.doc_id], add_special_tokens=False).ids + [1]
        assert np.frombuffer(piece.ids, "<u4").tolist() == ids[piece.start : piece.start + piece.length]
        tokens[piece.doc_id] += piece.length
    assert tokens == {i: n * (len(coder.encode(texts[i], add_special_tokens=False).ids) + 1) for i, n in mixed.items()}


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
