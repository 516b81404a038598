"""Whitening and hard negatives against plain matrix computations on small made-up vectors."""

import numpy as np
import pytest

pytest.importorskip("occurlab.llm")

from occurlab.llm import hard_negatives as mining
from occurlab.llm import whitening
from pyspark.sql import functions as F


def some_vectors(n=260, width=6, seed=3):
    rng = np.random.default_rng(seed)
    vectors = rng.integers(-40, 40, (n, width)) * np.arange(1, width + 1)
    vectors[n // 2:n // 2 + n // 3] = vectors[0]  # a third of all rows are copies
    return vectors


def longs(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [int(x) for x in v], "x") for i, v in rows],
                                 "vec_id long, vector array<long>, digest string")


@pytest.mark.parametrize("by_count", [True, False])
def test_whitening_equals_a_plain_computation(spark, by_count):
    x = some_vectors()
    rows = whitening.whiten(longs(spark, [*enumerate(x), (None, None), (7, x[7])]), 4, by_count).collect()
    fitted = np.vstack([x, x[7]]) if by_count else np.unique(x, axis=0)
    n, mean = len(fitted), fitted.mean(axis=0)
    sizes, axes = np.linalg.eigh((fitted - mean).T @ (fitted - mean) / n)
    expected = ((x - mean) @ axes / np.sqrt(sizes))[:, ::-1][:, :4]
    assert len(rows) == len(x) + 1
    for row in rows:
        assert np.allclose(np.abs(row.whitened), np.abs(expected[row.vec_id]), atol=1e-9)
        assert row.deviation == ((n * x[row.vec_id] - fitted.sum(axis=0)) ** 2).sum()
        assert row.n == n and np.allclose(row.explained, sizes[::-1][:4] / sizes.sum())
    assert rows[0].identity_error < 1e-9


def test_whitening_of_odd_rows(spark):
    equal = whitening.whiten(longs(spark, [(1, [5, 5]), (1, [5, 5]), (2, [5, 5])])).collect()
    assert [(r.whitened, r.deviation, r.n) for r in equal] == [([], 0, 3)] * 3
    assert whitening.whiten(longs(spark, [(1, None)])).count() == 0
    assert whitening.whiten(longs(spark, [(1, [])])).count() == 1
    short = {r.vec_id: r for r in whitening.whiten(longs(spark, [(1, [4]), (2, [4, 0]), (3, [4, 6])])).collect()}
    assert short[1].whitened == short[2].whitened and len(short[1].whitened) == 1
    far = whitening.whiten(longs(spark, [(1, [2 ** 52, 0]), (2, [-2 ** 52, 0]), (3, [0, 1])])).collect()
    assert {r.deviation for r in far} == {None, 3 * 3 * 1 - 2 * 3 + 1}


def test_only_usable_vectors_become_whole_numbers(spark):
    nan, inf = float("nan"), float("inf")
    rows = spark.createDataFrame([(v,) for v in (None, [None], [nan], [-inf], [], [0.5, -0.01], [1e30])],
                                 "v array<float>")
    found = [r[0] for r in rows.select(whitening.whole_numbers(F.col("v"), 64, 10)).collect()]
    assert found == [None, None, None, None, [], [42, 9], [2 ** 52 + 10]]
    found = [r[0] for r in rows.select(mining.whole_components(F.col("v"))).collect()]
    assert found[:6] == [None, None, None, None, [], [128.0, -3.0]]


def plain_negatives(ids, labels, x, every, least_percent=80):
    found = []
    for anchor in np.flatnonzero(ids % every == 0):
        scores = x @ x[anchor]
        order = np.lexsort((ids, -scores))
        for own in [i for i in order if labels[i] == labels[anchor] and ids[i] != ids[anchor]][:5]:
            near = [i for i in order if labels[i] != labels[anchor]
                    and least_percent * scores[own] <= 100 * scores[i] <= 100 * scores[own]][:5]
            found += [(ids[anchor], ids[own], rank, ids[i], scores[own], scores[i]) for rank, i in enumerate(near, 1)]
    return sorted(tuple(map(int, row)) for row in found)


@pytest.mark.parametrize("alike", [False, True])
def test_hard_negatives_equal_a_plain_search(spark, monkeypatch, alike):
    monkeypatch.setattr(mining, "TILE_ANCHORS", 7)  # several tiles, and several blocks of them
    monkeypatch.setattr(mining, "BLOCK_BYTES", 1000)
    rng = np.random.default_rng(5)
    centres = rng.integers(-90, 90, (4, 5))
    labels = rng.integers(0, 3, 300)
    x = centres[rng.integers(0, 4, 300)] + rng.integers(-4, 5, (300, 5)) if alike else rng.integers(-99, 99, (300, 5))
    x[100:200] = x[0]
    ids = rng.permutation(1000)[:300]
    rows = spark.createDataFrame(
        [(int(i), int(c), [float(e) for e in v], 0) for i, c, v in zip(ids, labels, x)]
        + [(None, 1, [1.0] * 5, 0), (2000, None, [1.0] * 5, 0), (2010, 1, None, 0)],
        "vec_id long, label int, vector array<double>, anchor int").repartition(3)
    found = sorted(map(tuple, mining.hard_negatives(rows, every=10).collect()))
    assert found == plain_negatives(ids, labels, x, 10)


def test_hard_negatives_of_odd_tables(spark):
    schema = "vec_id long, label string, vector array<double>"
    assert mining.hard_negatives(spark.createDataFrame([], schema)).count() == 0
    lone = [(0, "a", [1.0]), (1, "b", [1.0]), (3, "c", [])]
    assert mining.hard_negatives(spark.createDataFrame(lone, schema)).count() == 0
    twice = [(0, "a", [2.0]), (0, "a", [2.0]), (1, "a", [3.0, 0.0]), (2, "b", [3.0]), (4, "b", [3.0])]
    rows = [tuple(r) for r in mining.hard_negatives(spark.createDataFrame(twice, schema)).collect()]
    assert sorted(rows) == [(0, 1, 1, 2, 6, 6)] * 2 + [(0, 1, 2, 4, 6, 6)] * 2


def test_spanning_tree_is_minimal():
    points = np.random.default_rng(2).normal(size=(40, 3))
    parent, edge, depth = mining.spanning_tree(points)
    gaps = np.linalg.norm(points[:, None] - points[None], axis=2)
    joined, total = {i: {i} for i in range(40)}, 0.0
    for a, b in sorted(((a, b) for a in range(40) for b in range(a)), key=lambda pair: gaps[pair]):
        if joined[a] is not joined[b]:
            total += gaps[a, b]
            joined[a] |= joined[b]
            for node in joined[b]:
                joined[node] = joined[a]
    assert np.isclose(edge.sum(), total)
    assert all(depth[i] == depth[parent[i]] + 1 for i in range(1, 40))
