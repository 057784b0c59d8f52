"""Nearest vectors against all inner products."""

from __future__ import annotations

import os

import numpy as np
import pytest

from hushline.llm import jobs, vector_search


def brute_force(vectors: dict[int, list[int]], queries: dict[int, list[int]], k: int) -> list[tuple]:
    out = []
    for q, weights in queries.items():
        scores = sorted((-sum(a * b for a, b in zip(weights, values)), i) for i, values in vectors.items() if i != q)
        out += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:k])]
    return sorted(out)


def test_embeddings_match_brute_force(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = spark.read.parquet(f"{tables}/embeddings.parquet").collect()
    vectors = {r.vec_id: np.floor(np.array(r.embedding, float) * 64).astype(int).tolist() for r in rows}
    found = sorted(map(tuple, jobs.nearest_vectors(spark, tables).collect()))
    assert found == brute_force(vectors, {i: v for i, v in vectors.items() if i % 20 == 0}, 20)


@pytest.mark.parametrize("scale", [3, 1 << 13, 1 << 26])
def test_blocks_with_copies_and_ties(spark, monkeypatch, scale):
    for name, value in (("FIRST", 16), ("BLOCK", 64), ("TOGETHER", 8), ("VECTORS", 150), ("QUERIES", 20)):
        monkeypatch.setattr(vector_search, name, value)
    random = np.random.default_rng(3)
    values = (random.standard_normal((900, 12)) * scale).astype(int).clip(-(1 << 31) + 1, (1 << 31) - 1)
    values[300:600] = values[0]  # a third of all are the same
    vectors = {i: row[: 12 - i % 3].tolist() for i, row in enumerate(values)}
    odd = [(1000, None), (None, [1, 2]), (1001, [1, None]), (5, vectors[5])]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, values array<int>")
    found = vector_search.nearest(table, table.where("vec_id % 10 = 0"), 7)
    assert sorted(map(tuple, found.collect())) == brute_force(vectors, {i: v for i, v in vectors.items() if i % 10 == 0}, 7)


def test_odd_tables(spark):
    table = spark.createDataFrame([(0, []), (1, [0, 0]), (2, [5])], "vec_id long, values array<int>")
    assert sorted(map(tuple, vector_search.nearest(table, table, 5).collect())) == brute_force({0: [], 1: [0, 0], 2: [5]}, {0: [], 1: [0, 0], 2: [5]}, 5)
    assert vector_search.nearest(table.where("false"), table, 5).count() == 0
    assert vector_search.nearest(table, table.where("false"), 5).count() == 0


def test_a_search_stops_before_the_last_segment():
    random = np.random.default_rng(5)
    values = (random.standard_normal((4000, 64)) * 8).astype(int)
    index = vector_search.Index.of(np.arange(4000), values)
    best = vector_search.Best.none(5, 3)
    vector_search.search(index, np.array([1, 2, 3]), values[1:4], best)
    assert [len(s[0]) for s in index.segments] and all((a >= b - 1e-9).all() for a, b in zip(index.rest, index.rest[1:]))
    index.segments[-1] = None  # a second search with these bars must not need it
    again = vector_search.Best(5, best.scores.copy(), best.ids.copy())
    vector_search.search(vector_search.Index(index.ids + 4000, index.values, index.segments, index.rest), np.array([1, 2, 3]), values[1:4], again)
    scores = np.sort(np.concatenate([values @ values[1:4].T, best.scores.T]), 0)[::-1][:5].T
    assert (again.scores == scores).all()
