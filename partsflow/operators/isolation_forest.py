"""Isolation forest (Liu, Ting and Zhou, 2008) built and applied with Spark.

* Sampling: tree ``t`` draws ``m = min(256, n)`` rows: each row gets a hash of
  its key and ``t``; rows under a threshold of about three times ``m / n`` are
  candidates, and the ``m`` smallest hashes win.  Only the chosen
  ``(row, tree)`` pairs are ever materialised, about ``3 m`` per tree,
  whatever ``n`` is.
* Building: one group per tree (``groupBy(tree).applyInPandas``).  Each node
  splits a random non-constant feature at a uniform point between its node
  minimum and maximum, down to depth ``ceil(log2 m)``.
* The forest is a small table of nodes (at most ``100 * (2 m - 1)`` rows); it is
  saved, and scoring broadcasts it to a vectorised ``mapInPandas`` pass.
* ``score = 2 ** (-mean path / c(m))``; the decision value is ``-score`` minus
  its ``contamination`` quantile over the training rows, so negative values
  are anomalies and about ``contamination`` of the rows are flagged.

Isolation splits are uniform between the node's own bounds, so a per-feature
linear standardisation changes no tree decision; features are used as given.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

EULER_GAMMA = 0.5772156649015329

NODE_SCHEMA = ("tree int, node int, feature int, threshold double, left int, right int, "
               "size int, depth int")


def average_path_length(n) -> np.ndarray:
    """``c(n)``: mean path length of an unsuccessful search in a binary search tree of ``n`` keys."""
    n = np.asarray(n, dtype=float)
    out = np.zeros_like(n)
    out[n == 2] = 1.0
    big = n > 2
    out[big] = 2.0 * (np.log(n[big] - 1.0) + EULER_GAMMA) - 2.0 * (n[big] - 1.0) / n[big]
    return out


def build_tree(tree_id: int, x: np.ndarray, seed: int = 42) -> list[tuple]:
    """Nodes ``(tree, node, feature, threshold, left, right, size, depth)``; leaves have feature -1."""
    rng = np.random.default_rng([seed, tree_id])
    limit = int(math.ceil(math.log2(max(len(x), 2))))
    nodes: list[list] = []
    stack = [(np.arange(len(x)), 0, 0)]
    nodes.append(None)
    while stack:
        rows, depth, node_id = stack.pop()
        part = x[rows]
        lo, hi = (part.min(axis=0), part.max(axis=0)) if len(rows) else (None, None)
        varying = np.nonzero(hi > lo)[0] if len(rows) > 1 else np.array([], dtype=int)
        if depth >= limit or len(rows) <= 1 or len(varying) == 0:
            nodes[node_id] = [tree_id, node_id, -1, 0.0, -1, -1, len(rows), depth]
            continue
        feature = int(rng.choice(varying))
        threshold = float(rng.uniform(lo[feature], hi[feature]))
        go_left = part[:, feature] < threshold
        left_id, right_id = len(nodes), len(nodes) + 1
        nodes.extend([None, None])
        nodes[node_id] = [tree_id, node_id, feature, threshold, left_id, right_id, len(rows), depth]
        stack.append((rows[go_left], depth + 1, left_id))
        stack.append((rows[~go_left], depth + 1, right_id))
    return [tuple(n) for n in nodes]


def build_groups(features: list[str], seed: int = 42):
    """``applyInPandas`` function: one tree's sampled rows to its node rows."""
    def build(pdf: pd.DataFrame) -> pd.DataFrame:
        tree_id = int(pdf["tree"].iloc[0])
        x = pdf[features].to_numpy(dtype=float)
        return pd.DataFrame(build_tree(tree_id, x, seed),
                            columns=[c.split()[0] for c in NODE_SCHEMA.split(", ")])
    return build


class Forest:
    """The node table as dense arrays, indexed by ``(tree, node)``."""

    def __init__(self, nodes: pd.DataFrame, sample_size: int):
        nodes = nodes.sort_values(["tree", "node"])
        self.trees = sorted(nodes["tree"].unique())
        width = int(nodes["node"].max()) + 1
        shape = (len(self.trees), width)
        self.feature = np.full(shape, -1, dtype=np.int64)
        self.threshold = np.zeros(shape)
        self.left = np.zeros(shape, dtype=np.int64)
        self.right = np.zeros(shape, dtype=np.int64)
        self.leaf_path = np.zeros(shape)
        pos = {t: i for i, t in enumerate(self.trees)}
        ti = nodes["tree"].map(pos).to_numpy()
        ni = nodes["node"].to_numpy()
        self.feature[ti, ni] = nodes["feature"].to_numpy()
        self.threshold[ti, ni] = nodes["threshold"].to_numpy()
        self.left[ti, ni] = nodes["left"].to_numpy()
        self.right[ti, ni] = nodes["right"].to_numpy()
        self.leaf_path[ti, ni] = nodes["depth"].to_numpy() + average_path_length(nodes["size"].to_numpy())
        self.max_depth = int(nodes["depth"].max())
        self.norm = float(average_path_length([sample_size])[0]) or 1.0

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Anomaly score ``2 ** (-mean path / c(m))`` per row (higher is more isolated)."""
        total = np.zeros(len(x))
        rows = np.arange(len(x))
        for t in range(len(self.trees)):
            node = np.zeros(len(x), dtype=np.int64)
            for _ in range(self.max_depth + 1):
                feat = self.feature[t, node]
                inner = feat >= 0
                if not inner.any():
                    break
                value = x[rows, np.where(inner, feat, 0)]
                nxt = np.where(value < self.threshold[t, node], self.left[t, node], self.right[t, node])
                node = np.where(inner, nxt, node)
            total += self.leaf_path[t, node]
        return np.power(2.0, -(total / len(self.trees)) / self.norm)


def score_batches(forest: Forest, features: list[str], keys: list[str]):
    """``mapInPandas`` function: rows to ``keys`` plus ``raw_score`` (the forest's ``-score``)."""
    def run(batches):
        for pdf in batches:
            x = pdf[features].to_numpy(dtype=float)
            out = pdf[keys].copy()
            out["raw_score"] = -forest.scores(x)
            yield out
    return run
