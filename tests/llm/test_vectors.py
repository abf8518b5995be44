"""Near-duplicate vectors against all pairs, on vectors drawn for the test."""

import numpy as np
import pytest

from adrank.llm import vectors
from adrank.llm.components import smallest_linked

SCHEMA = "vec_id long, embedding array<double>, node int, n int, list int, root int"


def drawn(dimensions: int = 24) -> list[list[float]]:
    """Single vectors, and groups of near copies of very different sizes, lengths and closeness."""
    draw = np.random.default_rng(2)
    rows = [draw.normal(size=(1500, dimensions))]
    for size in [2] * 150 + [3] * 40 + [30, 400]:
        rows.append(draw.normal(size=dimensions) + draw.uniform(0.02, 0.25) * draw.normal(size=(size, dimensions)))
    rows = np.concatenate(rows) * draw.uniform(0.1, 50, (sum(map(len, rows)), 1))
    return np.concatenate([rows, rows[:20], rows[-5:]]).tolist()


def all_pairs(rows: list[list[float]], cosine: float = 0.95) -> tuple[np.ndarray, np.ndarray]:
    units = np.array(rows) / np.linalg.norm(rows, axis=1, keepdims=True)
    a, b = np.nonzero(np.triu(units @ units.T >= cosine, 1))
    return np.bincount(a, minlength=len(rows)) + np.bincount(b, minlength=len(rows)), smallest_linked(len(rows), iter([(a, b)]))


@pytest.mark.parametrize("block", [vectors.BLOCK, 50])
def test_no_pair_is_missed_with_full_reach(spark, monkeypatch, block):
    """Nor counted twice, also when large lists are split into blocks."""
    monkeypatch.setattr(vectors, "BLOCK", block)
    rows = drawn()
    found = {r.vec_id: r for r in vectors.near_vectors(spark.createDataFrame([(i, r, 1, 1, 1, 1) for i, r in enumerate(rows)], SCHEMA), reach=0.16).collect()}
    links, roots = all_pairs(rows)
    assert [found[i].n_links for i in range(len(rows))] == links.tolist()
    assert [found[i].component_id for i in range(len(rows))] == roots.tolist()


def test_recall_with_the_usual_reach(spark):
    rows = drawn()
    found = vectors.near_vectors(spark.createDataFrame([(i, r, 1, 1, 1, 1) for i, r in enumerate(rows)], SCHEMA)).collect()
    links, roots = all_pairs(rows)
    assert all(r.n_links <= links[r.vec_id] for r in found)
    assert sum(r.n_links for r in found) >= 0.97 * links.sum()
    assert np.mean([r.component_id == roots[r.vec_id] for r in found]) >= 0.97


def test_odd_vectors_are_linked_with_nothing(spark):
    one = [1.0, 2.0, 3.0]
    rows = [one, one, [2.0, 4.0, 6.1], None, [], [0.0] * 3, [0.0] * 3, [1.0, None, 3.0], [float("nan"), 2.0, 3.0], [float("inf"), 2.0, 3.0], [1.0, 2.0], [1e-200, 2e-200, 3e-200]]
    table = spark.createDataFrame([(i, r, 1, 1, 1, 1) for i, r in enumerate(rows)] + [(None, one, 1, 1, 1, 1), (5, one, 1, 1, 1, 1)], SCHEMA)
    found = sorted(((r.vec_id if r.vec_id is not None else -1), r.n_links, r.component_id) for r in vectors.near_vectors(table).collect())
    near = {0, 1, 2, 11}
    assert found == sorted([(i, 5 if i in near else 0, 0 if i in near else i) for i in range(len(rows))] + [(-1, 5, 0), (5, 5, 0)])


def test_tables_without_sound_vectors(spark):
    assert vectors.near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    found = vectors.near_vectors(spark.createDataFrame([(7, None, 1, 1, 1, 1)], SCHEMA)).collect()
    assert [tuple(r) for r in found] == [(7, 0, 7)]
