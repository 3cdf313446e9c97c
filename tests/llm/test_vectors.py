"""Searches, hard negatives and whitening against plain numpy over all rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortstats.llm.cover_tree import CoverTree, distances, highest_products
from cohortstats.llm.hard_negatives import hard_negatives, reaching
from cohortstats.llm.jobs import whitened_components
from cohortstats.llm.whitening import fit_whitening, identity_error, whiten

SCHEMA = "vec_id long, embedding array<float>, label int, note string"
NAN, INF = float("nan"), float("inf")


def _vectors(n: int, size: int = 8, seed: int = 0) -> np.ndarray:
    """Vectors in a few clusters, some of them equal, in steps so coarse that scores tie."""
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((5, size)) * 2
    found = np.round((centres[rng.integers(0, 5, n)] + rng.standard_normal((n, size)) * 0.3) * 4) / 4
    found[n // 3 : n // 2] = found[0]
    return found


def _table(spark, vectors, labels=None):
    rows = [(i, [float(x) for x in v], int(labels[i]) if labels is not None else 0, "x") for i, v in enumerate(vectors)]
    # Rows that take no part: no vector, no id, a null, values that are not finite, and another length.
    odd = [(900, None, 1, "x"), (None, rows[0][1], 1, "x"), (901, [None, *rows[0][1][1:]], 1, "x"), (902, [NAN, *rows[0][1][1:]], 1, "x"), (903, [INF, *rows[0][1][1:]], 1, "x"), (910, [9.0], 1, "x")]
    return spark.createDataFrame([*rows, *odd, *rows[:20]], SCHEMA).repartition(4)


@pytest.mark.parametrize("n", [1, 6, 400])
def test_highest_products_match_a_search_of_all_rows(spark, monkeypatch, n):
    monkeypatch.setattr("cohortstats.llm.cover_tree.PER_PIVOT", 30)
    monkeypatch.setattr("cohortstats.llm.cover_tree.BLOCK", 50)
    x = np.floor(_vectors(n) * 8).astype(int)
    want = set()
    for i in range(0, n, 10):
        order = sorted((j for j in range(n) if j != i), key=lambda j: (-int(x[i] @ x[j]), j))
        want |= {(i, rank + 1, j, int(x[i] @ x[j])) for rank, j in enumerate(order[:7])}
    got = highest_products(_table(spark, _vectors(n)), F.col("vec_id") % 10 == 0, steps=8, k=7).collect()
    assert len(got) == len(want)
    assert {tuple(r) for r in got} == want


def test_searches_of_an_empty_table_find_nothing(spark):
    empty = spark.createDataFrame([(1, None, 1, "x")], SCHEMA)
    assert highest_products(empty, F.lit(True), steps=8).columns == ["query_id", "rank", "vec_id", "score"]
    assert highest_products(empty, F.lit(True), steps=8).count() == 0
    assert hard_negatives(empty, F.lit(True), steps=8).count() == 0


def test_the_tree_drops_pairs_of_leaves_but_none_that_hold_a_result():
    rng = np.random.default_rng(1)
    rows = (rng.standard_normal((6, 4)) * 100)[rng.integers(0, 6, 600)] + rng.standard_normal((600, 4))
    tree = CoverTree(rows[:40])
    assert tree.nets[0] == 1 and tree.nets[-1] == 40 and len(tree.nets) > 2
    apart = distances(rows, tree.pivots)
    leaf, reach = apart.argmin(axis=1), apart.min(axis=1)
    radius, worst = np.full(40, -1.0), np.full(40, np.inf)
    np.maximum.at(radius, leaf, reach)
    scores = rows @ rows.T
    kth = np.sort(scores, axis=1)[:, -5]
    np.minimum.at(worst, leaf, kth)
    left = tree.surviving(radius, radius, worst)
    i, j = np.nonzero(scores >= kth[:, None])
    assert left[leaf[i], leaf[j]].all()
    assert left.mean() < 0.5


def test_threshold_join_finds_every_pair_that_reaches_its_floor():
    rng = np.random.default_rng(2)
    rows, anchors = (rng.integers(-50, 50, (n, 40)) * (rng.random((n, 40)) < 0.4) for n in (300, 20))
    rows[:10] = 0
    for floors in (rng.integers(2000, 20000, 20), np.zeros(20, int), np.full(20, -(2**63)), np.full(20, 10**9)):
        anchor, row, score = reaching(rows, anchors, floors)
        scores = anchors @ rows.T
        want = {(i, j, scores[i, j]) for i, j in np.argwhere(scores >= floors[:, None])}
        assert len(anchor) == len(want)
        assert set(zip(anchor, row, score)) == want


@pytest.mark.parametrize("n", [3, 400])
def test_hard_negatives_match_a_search_of_all_rows(spark, n):
    vectors, labels = _vectors(n, seed=4), np.random.default_rng(5).integers(0, 3, n)
    x, want = np.floor(vectors * 8).astype(int), set()
    for i in range(0, n, 10):
        order = sorted((j for j in range(n) if j != i), key=lambda j: (-int(x[i] @ x[j]), j))
        for p in [j for j in order if labels[j] == labels[i]][:5]:
            top = int(x[i] @ x[p])
            fits = [j for j in order if labels[j] != labels[i] and 30 * top <= 100 * int(x[i] @ x[j]) <= 90 * top]
            want |= {(i, p, rank + 1, j, top, int(x[i] @ x[j])) for rank, j in enumerate(fits[:10])}
    table = _table(spark, vectors, labels).union(spark.createDataFrame([(800, [1.0] * 8, None, "no label")], SCHEMA))
    got = hard_negatives(table, F.col("vec_id") % 10 == 0, steps=8).collect()
    assert len(got) == len(want)
    assert {tuple(r) for r in got} == want


def test_whitening_matches_the_eigenvectors_of_the_covariance(spark):
    rng = np.random.default_rng(6)
    x = np.floor(rng.standard_normal((300, 24)) * np.linspace(9, 3, 24) * 10).astype(int) + 1_000_000
    table = spark.createDataFrame([(i, v.tolist(), "kept") for i, v in enumerate(x)], "vec_id long, vector array<long>, whitened string").repartition(3)
    learned = fit_whitening(table, 4)
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    assert np.allclose(learned.values, values[::-1][:4], rtol=1e-10)
    assert np.allclose(np.abs((learned.components * vectors[:, ::-1][:, :4]).sum(axis=0)), 1, atol=1e-10)
    found = whiten(table, learned)
    assert found.columns == ["vec_id", "whitened"]
    rows = np.array([r.whitened for r in found.orderBy("vec_id").collect()])
    assert np.allclose(rows, centred @ learned.components / np.sqrt(learned.values), atol=1e-9)
    assert identity_error(found, learned) < 1e-10


def test_whitened_components_of_flat_equal_and_missing_vectors(spark):
    schema = "vec_id long, vector array<long>"
    flat = [(i, [i, 2 * i, 5]) for i in range(10)] + [(11, [7])]
    rows = whitened_components(spark.createDataFrame(flat, schema)).collect()
    # All points lie on a line, so there is one component; its values are those of the line, scaled.
    assert {r.component for r in rows} == {1} and len(rows) == 10
    assert all(r.n == 10 and math.isclose(r.explained, 1) and r.identity_error < 1e-9 for r in rows)
    assert {r.vec_id: r.deviation for r in rows} == {i: (10 * i - 45) ** 2 * 5 for i in range(10)}
    assert {round(abs(r.whitened) * math.sqrt(8.25), 9) for r in rows} == {0.5, 1.5, 2.5, 3.5, 4.5}
    for none in ([], [(1, [3, 3]), (2, [3, 3])]):
        assert whitened_components(spark.createDataFrame(none, schema)).count() == 0
