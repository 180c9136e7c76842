"""Hard negatives against brute force, and what the tree leaves out."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from partsflow.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>"


def brute(rows, step, window=(50, 95)):
    ids, labels, x = (np.array([r[i] for r in rows]) for i in range(3))
    x = np.floor(256 * x.astype(np.float32).astype(float)).astype(int)
    out = []
    for i in np.flatnonzero(ids % step == 0):
        score = x @ x[i]
        order = np.lexsort((ids, -score))
        for p in [j for j in order if labels[j] == labels[i] and j != i][:5]:
            fits = [j for j in order if labels[j] != labels[i] and window[0] * score[p] <= 100 * score[j] <= window[1] * score[p]][:3]
            out += [(ids[i], ids[p], k + 1, ids[j], score[p], score[j]) for k, j in enumerate(fits)]
    return sorted(tuple(map(int, r)) for r in out)


@pytest.fixture(scope="module")
def rows():
    """Clusters of made-up vectors, a fifth of all rows equal."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 8))
    x = centres[rng.integers(0, 12, 1500)] + 0.2 * rng.normal(size=(1500, 8))
    x[::5] = x[0]
    return [(i, int(rng.integers(0, 4)), v.tolist()) for i, v in enumerate(x)]


def test_results_match_brute_force(spark, rows, monkeypatch):
    monkeypatch.setattr(hard_negatives, "WAVE", 40)
    df = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA + ", leaf string")
    got = hard_negatives.mine(df, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == brute(rows, 10)


def test_tree_leaves_out_only_what_cannot_match(rows):
    x = np.floor(256 * np.array([r[2] for r in rows]))
    tree = hard_negatives.Tree(x)
    leaf = tree.place(x)
    anchors = x[:50]
    least = np.sort(anchors @ x.T, 1)[:, -20]
    open_ = tree.reachable(anchors, least, np.full(50, np.inf))
    matching = anchors @ x.T >= least[:, None]
    assert all(open_[i, leaf[j]] for i, j in zip(*np.nonzero(matching)))
    assert open_.mean() < 0.6


def test_odd_rows(spark):
    rows = [(0, 1, [1.0, 0.0]), (1, 1, [0.9, 0.1]), (2, 2, [0.8]), (2, 3, [0.8, 0.5]), (3, None, [0.8, 0.0]), (4, 2, None), (5, 2, [0.8, None]),
            (6, 2, [float("nan"), 0.0]), (7, 2, [float("inf"), 0.0]), (None, 2, [0.8, 0.0]), (8, 2, []), (0, 1, [1.0, 0.0])]
    got = hard_negatives.mine(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0)
    assert [tuple(r) for r in got.collect()] == [(0, 1, 1, 2, 230 * 256, 204 * 256)]


def test_empty_table(spark):
    assert hard_negatives.mine(spark.createDataFrame([], SCHEMA), F.col("vec_id") == 0).collect() == []
