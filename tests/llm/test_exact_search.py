"""Exact search against comparing everything in whole numbers, on vectors made up here."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyframe.llm import exact_neighbours as exact

SCHEMA = "vec_id long, embedding array<double>, score string, part string, length int"


def searched(rows, asks, k):
    use = {i: [math.floor(1024 * x) for x in v] for i, v in rows
           if i is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for i in filter(asks, use):
        near = sorted((-min(max(sum(a * b for a, b in zip(use[i], v)), -2 ** 63), 2 ** 63 - 1), j)
                      for j, v in use.items() if j != i and len(v) == len(use[i]))
        out |= {(i, rank + 1, j, -score) for rank, (score, j) in enumerate(near[:k])}
    return out


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 12))
    rows = [(k, (centres[k % 6] + rng.normal(size=12) * 0.2 * (k % 4)).tolist()) for k in range(400)]
    rows += [(400 + k, rows[5][1]) for k in range(60)] + [(460 + k, [0.0] * 12) for k in range(4)]
    rows += [(470, None), (471, []), (472, [None] * 12), (473, [math.nan] * 12), (474, [math.inf] + [0.0] * 11), (None, [1.0] * 12)]
    return rows + [(480, [1.0, 2.0]), (485, [0.5, -2.0]), (490, [3.0]), (495, [9e15] * 12), (500, [-9e15] * 12)]


@pytest.mark.parametrize("sample, pivots, block, batch", [(2000, 64, 16_384, 8_192), (30, 3, 50, 20), (1, 0, 100, 7)])
def test_search_matches_comparing_everything(spark, rows, monkeypatch, sample, pivots, block, batch):
    for name, value in (("SAMPLE", sample), ("PIVOTS", pivots), ("BLOCK_VECTORS", block), ("BLOCK_QUERIES", batch)):
        monkeypatch.setattr(exact, name, value)
    frame = spark.createDataFrame([(*r, "x", "y", 1) for r in rows], SCHEMA)
    found = {tuple(r) for r in exact.exact_neighbours(frame, F.col("vec_id") % 5 == 0, k=7).collect()}
    assert found == searched(rows, lambda i: i % 5 == 0, 7)


def test_pivots_spare_most_comparisons():
    """In clusters, a query compares little more than its own."""
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(50, 32)) * 1000
    vectors = np.floor(centres[np.arange(5000) % 50] + rng.normal(size=(5000, 32)) * 100)
    pivots = exact.far_apart(vectors[:1000], 64)
    table = exact.pivot_table(vectors, pivots)
    near, score, compared = exact.best_scores(np.arange(5000), vectors, (vectors ** 2).sum(axis=1), table, 0, vectors[0], table[:, 0], -2 ** 63, 10)
    assert sorted(near) == sorted(np.argsort(-(vectors[1:] @ vectors[0]), kind="stable")[:10] + 1) and compared < 1000


def test_no_vectors_give_no_rows(spark):
    assert exact.exact_neighbours(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []
