"""Document operators against plain Python on small rows made up for the test, odd ones included."""

import re
import time
import zlib
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from adrank.llm import classifier, exact, mixing, packing, passages, personal, quality_rules, queries, simhash, tables

WORDS = "the quick brown fox jumps over a lazy dog and then runs home through tall green grass".split()
SCHEMA = "doc_id long, text string, source string, place string, row int"


def text(seed: int, words: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, words).tolist())


def rows() -> list[tuple]:
    long = text(1, 3000)
    plain = [(i, text(i, 10 + 7 * i), f"s{i % 3}", "x", i) for i in range(40)]
    odd = [
        (100, None, None, None, None),
        (101, "", "s0", "x", 1),
        (102, " \t\n", None, "x", 1),
        (103, long, "s1", "x", 1),
        (104, long + " ", "s1", "x", 1),
        (105, long.replace("fox", "cat", 1), "é", "x", 1),
        (106, "Tab\there\n\n and   there x \n ", "s2", "x", 1),
        (108, "end <|endoftext|> next\n <|endoftext|>two<|endoftext|>  <|endoftext", "s2", "x", 1),
        (107, "mail a@b.com_c@d.org or +1 (212) 555-0100, 4111 1111 1111 1111, 10.0.0.255 and 1.2.3.999", "s2", "x", 1),
    ]
    return plain + odd


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA)


@pytest.fixture(scope="module")
def repeated(spark):
    """Rows that repeat in full, and rows without an id."""
    return spark.createDataFrame([(1, "a b", "s", "x", 1)] * 3 + [(None, "a  b", None, "x", 1), (None, None, None, None, None)], SCHEMA)


@pytest.mark.parametrize("digest", [None, lambda c: F.substring(F.sha2(c, 256), 1, 1)])
def test_exact_duplicates(docs, digest):
    """Also with digests of 4 bits, which many different texts share."""
    groups = defaultdict(list)
    for i, t, *_ in rows():
        groups[re.sub("[\x20\x09-\x0d]", "", t or "")].append((-len(t or ""), i))
    expected = {i: (min(g)[1], len(g), (n, i) == min(g)) for g in groups.values() for n, i in g}
    found = exact.duplicate_groups(docs, *([digest] if digest else [])).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in found} == expected


def test_one_of_each_text_stays_whole(docs, repeated):
    left = exact.without_duplicates(docs)
    assert left.columns == docs.columns and left.count() == len({re.sub(r"[\x20\x09-\x0d]", "", r[1] or "") for r in rows()})
    assert sorted((r.doc_id, r.text) for r in exact.without_duplicates(repeated).collect() if r.doc_id) == []
    assert exact.without_duplicates(repeated).count() == 2


def test_near_links_connect_what_is_near(spark):
    draw = np.random.default_rng(3)
    centres = draw.integers(0, 1 << 63, 30, dtype=np.uint64)
    near = {int(c) ^ sum(1 << int(b) for b in draw.choice(64, n, replace=False)) for c in centres for n in (0, 1, 2, 3, 4, 5, 6)}
    prints = sorted(np.array(sorted(near), np.uint64).view(np.int64).tolist())

    def components(links):
        root = {p: p for p in prints}

        def find(x):
            while root[x] != x:
                x = root[x]
            return x

        for a, b in links:
            a, b = find(a), find(b)
            root[max(a, b)] = min(a, b)
        return {p: find(p) for p in prints}

    expected = [(a, b) for a, b in combinations(prints, 2) if ((a ^ b) & (1 << 64) - 1).bit_count() <= 4]
    found = simhash.near_links(spark.createDataFrame([(p,) for p in prints], "print long"), 4).collect()
    assert components(found) == components(expected)


def test_colliding_pairs_are_verified():
    """Of fingerprints that emit more variants than the distance allows, only near ones are paired."""
    prints = np.array([0, 0b1, 0b1111, 0b11111, 0b111111111], np.uint64)
    pairs = {(int(a), int(b)) for i, j in simhash._emitted(prints, np.full(5, 3), 12, 4) for a, b in zip(i, j)}
    assert pairs and all((int(prints[a]) ^ int(prints[b])).bit_count() <= 4 for a, b in pairs)


def test_simhash(docs, repeated):
    shingles = ["a b c d", "b c d a", "c d a b", "d a b c", "a b c d"]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    bits = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 2.5)
    assert simhash.simhash("A b  C d\na b c d", 4) & (1 << 64) - 1 == bits
    assert simhash.simhash(None, 4) == simhash.simhash(" ", 4) == 0
    found = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert found[103] == found[104] == found[105] == 103 and found[100] == found[101] == found[102] == 100
    assert simhash.without_near_duplicates(repeated).count() == 2


def test_packing(docs, repeated):
    tokenizers = pytest.importorskip("tokenizers")
    import os

    coder = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = defaultdict(list)
    sequences = defaultdict(list)
    for r in packing.packed_sequences(docs, queries.byte_ranks(), queries.added_tokens(), length=256).collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length
        pieces[r.doc_id].append((r.start, ids))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, t, *_ in rows():
        assert sum((ids for _, ids in sorted(pieces[i])), []) == coder.encode(t or "", add_special_tokens=False).ids + [1]
    sizes = []
    for found in sequences.values():
        at = 0
        for offset, length in sorted(found):
            assert offset == at
            at += length
        sizes.append(at)
    assert max(sizes) <= 256 and all(256 - s < packing.LEAST_CUT or s & (s - 1) == 0 for s in sizes)
    assert packing.packed_sequences(repeated, queries.byte_ranks(), queries.added_tokens()).count() >= 5


def test_mix_reaches_its_targets(spark):
    many = spark.range(3000).select("id", F.concat(F.lit("s"), F.col("id") % 4).alias("source"), (F.col("id") % 97).alias("size"))
    many = many.withColumnRenamed("id", "doc_id")
    taken = mixing.with_copies(many, mixing.source_rates(many, mixing.by_code_point((5, 2, 1))))
    by_source = taken.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")), F.first("target"), F.first("source_size")).collect()
    assert abs(sum(r[2] for r in by_source) - 1.5 * sum(r[3] for r in by_source)) < 1
    for _, words, target, size in by_source:
        assert abs(words - target) <= 100 and target <= 2 * size
    assert taken.agg(F.max("copies")).first()[0] <= 2


def test_mix_of_odd_rows(docs, repeated):
    assert mixing.mixed(docs, mixing.by_code_point((5, 2, 1))).columns == docs.columns
    assert mixing.mixed(repeated, F.lit(1.0)).count() >= 3
    assert mixing.mixed(docs.limit(0), F.lit(1.0)).count() == 0


def test_personal_data(docs):
    found = docs.where("doc_id = 107").select(personal.written(personal.personal_data(F.col("text")))).first()[0]
    line = rows()[-1][1]
    spans = [s.split(":") for s in found.split(",")]
    assert [(k, line[int(a) : int(b)]) for k, a, b in spans] == [
        ("email", "a@b.com"),
        ("email", "_c@d.org"),
        ("ip", "10.0.0.255"),
        ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (212) 555-0100"),
    ]


def checksum(number: str) -> int:
    """The Luhn sum of a string of digits."""
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(number)))


def test_base_kinds_of_personal_data(spark):
    """Random strings of the characters that the patterns turn on, made up for the test, against plain matching."""
    draw = np.random.default_rng(3)
    parts = ["a", "b.c", "@", ".", "-", "_", "+", " ", "(", ")", "1", "4", "0", "255", "256", "10.0.0.1", "@x.org", "+49 30", "é", "\n"]
    cards = ["4111 1111 1111 1111", "4111-1111-1111-1112", "6304000000000000000", "5500005555555559"]
    texts = ["".join(draw.choice(parts + cards[: 2 + i % 3], draw.integers(1, 40))) for i in range(3000)]

    plain = lambda found: re.sub("[^0-9]", "", found)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda f: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda f: all(int(p) <= 255 for p in f.split("."))),
        "card": (r"[0-9]([ -]?[0-9])+", lambda f: 16 <= len(plain(f)) <= 19 and checksum(plain(f)) % 10 == 0),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda f: 8 <= len(plain(f)) <= 15),
    }
    found = spark.createDataFrame([(t,) for t in texts], "text string").select(
        "text", personal.written(personal.of_kinds(personal.personal_data(F.col("text")), list(kinds))).alias("spans")
    )
    seen = Counter()
    for r in found.collect():
        spans = [(k, m) for k, (pattern, valid) in kinds.items() for m in re.finditer(pattern, r.text) if valid(m.group())]
        seen.update(k for k, _ in spans)
        assert r.spans == ",".join(f"{k}:{m.start()}:{m.end()}" for k, m in spans), r.text
    assert min(seen[k] for k in kinds) > 20


def test_checksums_and_context(spark):
    """The account number is the standard's own example."""
    lines = [("GB82 WEST 1234 5698 7654 32",), ("GB82 WEST 1234 5698 7654 33",), ("tel 030 1234 5678",), ("no 030 1234 5678",), (None,)]
    found = spark.createDataFrame(lines, "text string").select(personal.written(personal.personal_data(F.col("text")))).collect()
    assert [r[0].split(":")[0] for r in found] == ["iban", "", "local_phone", "", ""]


def test_secrets(spark):
    """Keys by their form, other random strings only beside words that say what they are. All are made up for the test."""
    code = "0f1e2d3c4b5a69788796a5b4c3d2e1f0"
    lines = {
        f"AKIA{'X7' * 8} in a text": ["access_key"],
        f"ghp_{'a1' * 18}, -----BEGIN RSA PRIVATE KEY-----": ["access_key", "access_key"],
        f"my ghp_{'a1' * 19}": [],
        f'TOKEN = "{code}"': ["secret"],
        f"the commit {code} mends it": [],
        "a password of averyveryveryverylongword": [],
        f"api-key: {'x' * 60_000}": [],
        f"api-key: {'x1' * 30_000}": ["secret"],
    }
    found = spark.createDataFrame([(t,) for t in lines], "text string").select("text", personal.personal_data(F.col("text")).alias("found"))
    assert {r.text: [s.kind for s in r.found] for r in found.collect()} == lines


def test_very_many_spans(spark):
    """More spans than one block of running sums, and long runs that no pattern ends."""
    line = "é 10.0.0.1 " * 700 + "a" * 50_000 + "1" * 50_000
    found = spark.createDataFrame([(line,)], "text string").select(personal.personal_data(F.col("text"))).first()[0]
    assert [(s.start, s.end) for s in found if s.kind == "ip"] == [m.span() for m in re.finditer(r"10\.0\.0\.1", line)]


def test_quality_measures(docs):
    found = docs.select("doc_id", quality_rules.measures(F.col("text")).alias("m")).select("doc_id", "m.*").collect()
    texts = {r[0]: r[1] or "" for r in rows()}
    for r in found:
        words = texts[r.doc_id].encode().split()
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        twice = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
        lines = [line for line in texts[r.doc_id].split("\n") if line.split()]
        assert r == (
            r.doc_id,
            len(words),
            len(b"".join(words).decode()),
            len(re.findall(r"[#*$%&|<>]", texts[r.doc_id])),
            len(lines) - len(set(lines)),
            len(twice),
        )


def test_a_bad_host_takes_its_documents_along(spark):
    good = [(i, "good", text(i, 40)) for i in range(200)]
    bad = [(1000 + i, "bad", text(i, 40) if i % 10 == 0 else "short") for i in range(200)]
    found = quality_rules.judged(spark.createDataFrame(good + bad + [(5000, None, None)], "doc_id long, host string, text string"))
    kept = {r.doc_id: r.kept for r in found.collect()}
    assert all(kept[i] for i, *_ in good) and not any(kept[i] for i, *_ in bad) and not kept[5000]


def test_classifier_on_held_out_texts():
    """Texts with a mark after each word, made up for the test, against plain ones."""
    texts = [text(i, 60) for i in range(200)]
    labels = [i % 2 for i in range(200)]
    texts = [t if y else t.replace(" ", "## ") for t, y in zip(texts, labels)]
    net = classifier.fit(texts[:120], labels[:120], steps=200)
    assert np.mean([(net.score(t) >= 0.5) == y for t, y in zip(texts[120:], labels[120:])]) > 0.95
    assert 0 <= net.score(None) <= 1 and 0 <= classifier.fit([], []).score("a") <= 1


def test_classifier_sees_every_chunk_of_a_long_text():
    """Long texts, made up for the test, of which the bad ones have a single bad place."""
    draw = np.random.default_rng(1)
    texts, labels = [text(i, 6000).split() for i in range(80)], [i % 2 for i in range(80)]
    for words, good in zip(texts, labels):
        if not good:
            words[draw.integers(len(words))] = "#$%&*|<>" * 8
    texts = [" ".join(words) for words in texts]
    net = classifier.fit(texts[:60], labels[:60], steps=80, batch=8, rate=0.02)
    assert len(classifier.chunks(texts[0])) > 100
    assert np.mean([(net.score(t) >= 0.5) == y for t, y in zip(texts[60:], labels[60:])]) > 0.95


def test_classifier_holds_a_bounded_number_of_bytes(spark, monkeypatch):
    """Texts that don't fit are passed over, shorter ones after them are not."""
    learned = []
    monkeypatch.setattr(classifier, "fit", lambda texts, labels: learned.extend(zip(texts, labels)))
    docs = spark.createDataFrame([(i, "é" * (500 if i % 5 == 0 else 5)) for i in range(50)] + [(50, None)], "doc_id long, text string")
    classifier.fitted(docs, docs.select("doc_id", (F.col("doc_id") % 2).alias("label")), most_bytes=900)
    assert Counter(len(t) for t, _ in learned) == {5: 40, 0: 1}
    learned.clear()
    classifier.fitted(docs, docs.select("doc_id", F.lit(1).alias("label")), most=20)
    assert len(learned) == 20


def test_repeated_passages(spark):
    """A passage pasted into the middle of a line, and a line with one other word."""
    draw = np.random.default_rng(9)
    words = [f"w{i}" for i in range(5000)]
    fresh = lambda n: " ".join(draw.choice(words, n).tolist())
    passage, line = fresh(60), fresh(80)
    texts = [f"{fresh(50)} {passage} {fresh(50)}", f"{fresh(30)} {passage} {fresh(20)}", fresh(200)]
    texts += [f"{fresh(9)}\n{line}", f"{' '.join(['other', *line.split()[1:]])}\n{fresh(9)}", None, ""]
    found = passages.repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r.doc_id, r.keep_id) for r in found} == {(0, 0), (1, 0), (3, 3), (4, 3)}
    assert all(texts[r.doc_id][r.start : r.end] in passage for r in found if r.doc_id < 2)


def test_passages_are_covered_to_their_ends(spark):
    """Each copy of a pasted passage, whatever white space it has, and nothing around it."""
    draw = np.random.default_rng(11)
    fresh = lambda n: " ".join(f"é{i}" for i in draw.integers(0, 10**9, n))
    pasted = [fresh(n) for n in (49, 50, 60, 75, 200)] + [" ".join(["again"] * 90)]
    texts = [f"{fresh(40)} {p} {fresh(30)}" for p in pasted] + [f"{fresh(70)}\t{p.replace(' ', '  ')}\n{fresh(60)}" for p in pasted]
    texts += [pasted[2]]
    found = passages.repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for i, text in enumerate(texts):
        covered = {k for r in found if r.doc_id == i for k in range(r.start, r.end)}
        words = [m.group() for m in re.finditer(r"\S+", text) if covered.issuperset(range(*m.span()))]
        assert words == (pasted * 2 + [pasted[2]])[i].split()
        assert {r.keep_id for r in found if r.doc_id == i} == {i % 6 if i < 12 else 2}


@pytest.mark.parametrize("held", [passages.HELD, 3])
def test_similar_lines_meet_whatever_else_they_are_like(spark, monkeypatch, held):
    """B is like A, a frequent line, and like C, which A is not like; many lines end as A does. Also with keys in parts."""
    monkeypatch.setattr(passages, "HELD", held)
    draw = np.random.default_rng(5)
    fresh = lambda n: [f"w{i}" for i in draw.integers(0, 10**6, n)]
    start, closing = fresh(40), fresh(9)
    a, b, c = start + closing, start + closing[:4], start[:-1]
    b, c = b[2:], c[2:]
    lines = [a, b, c] + [fresh(30) + closing for _ in range(20)]
    sets = [passages.shingles(" ".join(x).encode().split()) for x in lines]
    like = lambda x, y: len(np.intersect1d(x, y)) / len(np.union1d(x, y)) >= passages.ALIKE
    assert like(sets[0], sets[1]) and like(sets[1], sets[2]) and not like(sets[0], sets[2])
    # All share a band, and A is the most frequent line of it.
    rows = [(k, " ".join(x), 9 if k == 0 else 1, [7]) for k, x in enumerate(lines)]
    docs = spark.createDataFrame(rows, "id long, text string, n long, bands array<long>")
    at = F.struct(F.col("id").alias("place"), F.lit(0).alias("start"), F.length("text").alias("end")).alias("at")
    found = passages.near_lines(docs, F.col("id"), docs.select("id", "n", at, "bands")).collect()
    assert {frozenset(r) for r in found} == {frozenset((0, 1)), frozenset((1, 2))}


def test_held_out_documents(docs):
    found = docs.select("doc_id", queries.held_out().alias("out")).collect()
    assert {r.doc_id: r.out for r in found} == {r[0]: zlib.crc32(str(r[0]).encode()) % 3 == 1 for r in rows()}


def test_short_repeats_are_found(spark):
    """Lines of 20 words, passages of 30 words inside lines, and pairs of lines that are just similar enough."""
    draw = np.random.default_rng(8)

    def some(n: int) -> list[str]:
        return ["".join(draw.choice(list("abcdefghij"), 6)) for _ in range(n)]

    texts, wanted = [], {"line": [], "passage": [], "similar": []}
    for _ in range(40):
        line, passage, similar = some(20), some(30), some(60)
        changed = similar[:30] + some(1) + similar[31:]  # 51 of 61 shingles in common: similarity 0.84
        for kind, a, b in (("line", line, line), ("passage", passage, passage), ("similar", similar, changed)):
            inside = kind == "passage"
            for words in (a, b):
                around = [" ".join(some(15)), " ".join(some(15))]
                texts.append((" " if inside else "\n").join([around[0], " ".join(words), around[1]]))
            wanted[kind].append((len(texts) - 2, len(texts) - 1))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.keep_id, r.doc_id) for r in passages.repeated_passages(rows).collect() if r.removed}
    assert found <= {pair for pairs in wanted.values() for pair in pairs}
    for kind, pairs in wanted.items():
        assert len(found & set(pairs)) >= 0.9 * len(pairs), kind


def test_staged_rows_leave_no_shuffles_and_can_be_emptied(spark):
    """Also keeps the session's own setting, and rows that were read from elsewhere."""
    def on_disk(root: str, pattern: str) -> int:
        return sum(p.stat().st_size for p in Path(root).rglob(pattern))

    local = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()[0]
    before, setting = on_disk(local, "shuffle_*.data"), spark.conf.get(tables.DROP_SHUFFLES)
    found = tables.staged(spark.range(200_000).select(F.xxhash64("id").alias("id")).repartition(3, "id"), "test")
    folder = found.inputFiles()[0].removeprefix("file:").rsplit("/", 1)[0]
    full = on_disk(folder, "*.parquet")
    assert found.count() == 200_000 and full > 10**6
    assert spark.conf.get(tables.DROP_SHUFFLES) == setting
    for _ in range(50):  # executors drop the files a little later
        if on_disk(local, "shuffle_*.data") <= before + full // 10:
            break
        time.sleep(0.1)
    assert on_disk(local, "shuffle_*.data") <= before + full // 10
    other = spark.read.parquet(folder)
    with pytest.raises(KeyError):
        tables.emptied(other)
    assert other.count() == 200_000
    tables.emptied(found)
    assert on_disk(folder, "*.parquet") < 10_000
