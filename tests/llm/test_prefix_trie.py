"""The trie of conversations against one built from every beginning in plain Python; the turns are made up for the test."""

import hashlib
import random
from collections import defaultdict

import pytest

from adrank.llm import queries
from adrank.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, number int, size int, key int"


def conversations() -> dict[int, list[tuple]]:
    """Turns of each conversation in order; many begin alike, some are equal, one is long."""
    draw = random.Random(4)
    found = {}
    for i in range(300):
        begun = found.get(draw.randrange(i), [])[: draw.randint(0, 5)] if i and draw.random() < 0.8 else []
        found[i] = begun + [(draw.choice(["user", "assistant", None]), draw.choice(["a", "bb", "", None, "ü" * 9])) for _ in range(draw.randint(0, 4))]
    found |= {1000 + i: found[7] for i in range(40)}
    return found | {2000: [("user", str(i % 3)) for i in range(3000)]}


def expected(found: dict[int, list[tuple]]) -> list[tuple]:
    members, ends, inner = defaultdict(set), defaultdict(set), set()
    for i, turns in found.items():
        said = tuple((role or "", text or "") for role, text in turns)
        ends[said].add(i)
        for depth in range(len(said) + 1):
            members[said[:depth]].add(i)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += node not in inner
        saved[node] += (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        if node:
            inner.add(node[:-1])
            children[node[:-1]] += 1
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    return sorted(
        (min(m), len(n), min(members[n[:-1]]) if n else -1, len(m), children[n], leaves[n], saved[n], min(ends.get(n, {-1})))
        for n, m in members.items()
    )


@pytest.fixture(scope="module")
def turns(spark):
    rows = [(i, n - 1 if n else None, *said, 1, 1, 1) for i, turns in conversations().items() for n, said in enumerate(turns)]
    return spark.createDataFrame(random.Random(1).sample(rows, len(rows)) + [(None, 1, "user", "no id", 1, 1, 1)], SCHEMA)


@pytest.mark.parametrize("shard", [1 << 17, 40, 1])
def test_every_beginning_is_a_node(spark, turns, shard):
    """However many trees the conversations are split over."""
    ids = spark.createDataFrame([(i, "x") for i in conversations()] + [(None, "x")], "conv_id long, text string")
    found = prefix_trie(turns, ids, shard=shard).nodes.collect()
    assert sorted(tuple(-1 if v is None else v for v in row) for row in found) == expected(conversations())


def test_conversations_that_end_at_a_node(spark, turns, monkeypatch):
    """Digests are the same when the ids are written in many stretches."""
    monkeypatch.setattr(queries, "IDS", 7)
    talks = {i: t for i, t in conversations().items() if t}
    found = {(r.conv_id, r.depth): r.ends_sha256 for r in queries.shared_beginnings(turns, turns.select("conv_id")).collect()}
    same = sorted(i for i, t in talks.items() if [(r or "", x or "") for r, x in t] == [(r or "", x or "") for r, x in talks[1000]])
    first = min(i for i, t in talks.items() if [(r or "", x or "") for r, x in t[: len(talks[7])]] == [(r or "", x or "") for r, x in talks[7]])
    assert len(same) > 40 and found[first, len(talks[7])] == hashlib.sha256(",".join(map(str, same)).encode()).hexdigest()


def test_no_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    trie = prefix_trie(none)
    assert trie.nodes.count() == 0 and trie.ends.count() == 0
