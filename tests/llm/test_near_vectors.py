"""Near-duplicate vectors against comparing all pairs. All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from kestrel.llm import near_vectors
from kestrel.llm.vector_graph import VectorGraph


def clustered(count: int, seed: int) -> np.ndarray:
    """Random directions, some with a few near copies and one with very many."""
    rng = np.random.default_rng(seed)
    points = rng.normal(size=(count, 24))
    points[count // 2:] = points[rng.integers(0, 40, count - count // 2)] + rng.normal(size=(count - count // 2, 24)) * 0.2
    points[-count // 6:] = points[0] + rng.normal(size=(count // 6, 24)) * 0.15
    return points


def test_every_pair_of_shards_links_what_all_pairs_do(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "SHARD_ROWS", 300)
    monkeypatch.setattr(near_vectors, "SHARD_BYTES", 300 * 8 * 24)
    points = clustered(1500, 1)
    points[700:760] = points[3]
    points[800] = 2 * points[3]
    rows = [(10 * i, p.tolist()) for i, p in enumerate(points)]
    odd = [(1, None), (2, [0.0] * 24), (3, [float("nan")] * 24), (4, [None] * 24), (None, points[0].tolist()), (30, points[3].tolist())]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in near_vectors.near_duplicate_vectors(table).collect()}
    assert len(found) == 1505
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.95) & ~np.eye(len(points), dtype=bool)
    group = np.arange(len(points))
    for _ in range(50):
        group = np.minimum(group, np.where(near, group, len(points)).min(axis=1))
    for i, row in enumerate(near):
        assert found[10 * i].n_links == row.sum() and found[10 * i].component_id == 10 * group[i]
        assert found[10 * i].kept == (group[i] == i)
    for lone in (1, 2, 3, 4, None):
        assert (found[lone].n_links, found[lone].component_id, found[lone].kept) == (0, lone, True)
    assert near_vectors.near_duplicate_vectors(table.limit(0)).collect() == []


@pytest.mark.parametrize("count", [1, 2, 17, 3000])
def test_audited_search_finds_the_pairs(count):
    points = clustered(count, count) if count > 20 else np.eye(count, 24) + 0.1
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    graph = VectorGraph(points)
    pairs = sum(len(q) for q, _ in near_vectors.audited_search(graph, points.astype(np.float32), 0.95))
    assert pairs >= 0.995 * (graph.vectors @ graph.vectors.T >= 0.95).sum()


def test_a_graph_that_hides_vectors_is_replaced_by_comparing_all(monkeypatch):
    points = clustered(600, 3)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    graph = VectorGraph(points)
    graph.links[0][:] = len(points)
    pairs = sum(len(q) for q, _ in near_vectors.audited_search(graph, points.astype(np.float32), 0.95))
    assert pairs == (graph.vectors @ graph.vectors.T >= 0.95).sum()
