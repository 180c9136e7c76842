"""Hard negatives for embedding training, found exactly with a multiway hyperplane tree.

Every inner node of the tree has split points; a vector belongs to the nearest one.  For each split point and each sibling
subtree the node keeps the least and the greatest distance between them (Brin, "Near neighbor search in large metric
spaces").  A search window on inner products is an annulus around the anchor.  A subtree is left out where the annulus can't
meet one of its ranges; what remains is compared exactly, leaf by leaf.

The split points come from a sample of ``SAMPLE`` rows, so the tree has the same size for every table.  Ranges and leaves
cover all rows, and the results don't depend on the sample.  Rows are written once, sorted by leaf; a leaf of any size is
spread over many partitions.  Anchors pass over them in waves of ``WAVE``, the most that is held in memory or sent to the
driver at once.  Each wave is written before the next one starts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partsflow.session import stage, work_folder

SAMPLE = 4096
FANOUT = 16
#: Sampled rows below which a node isn't split further.
LEAF = 64
WAVE = 16384
#: Rows and anchors compared at once.
BLOCK = 1024

HITS = "anchor_id long, positive_id long, positive_score double, vec_id long, score double"


@dataclass
class Node:
    """Split points and the node or leaf number below each.

    ``least`` and ``most`` are the distances from each point (rows) to the vectors below each point (columns).  Their last
    row has the distances from the origin, which are the lengths of the vectors.
    """
    number: int
    points: np.ndarray
    below: list[Node | int]
    least: np.ndarray
    most: np.ndarray

    def distances(self, rows: np.ndarray) -> np.ndarray:
        """From each row to each split point and to the origin."""
        marks = np.vstack([self.points, np.zeros(self.points.shape[1])])
        return np.sqrt(np.maximum((rows * rows).sum(1)[:, None] + (marks * marks).sum(1) - 2 * (rows @ marks.T), 0))


class Tree:
    """A multiway hyperplane tree over the distinct rows of a sample."""

    def __init__(self, sample: np.ndarray):
        self.nodes: list[Node] = []
        self.leaves = 0
        self.root = self._split(np.unique(sample, axis=0))

    def _split(self, rows: np.ndarray) -> Node | int:
        if len(rows) <= LEAF:
            self.leaves += 1
            return self.leaves - 1
        # Points far apart: each one is the row farthest from those before it.
        chosen, nearest = [], np.full(len(rows), np.inf)
        while len(chosen) < FANOUT:
            chosen.append(int(nearest.argmax()))
            nearest = np.minimum(nearest, ((rows - rows[chosen[-1]]) ** 2).sum(1))
        node = Node(len(self.nodes), rows[chosen], [], np.full((FANOUT + 1, FANOUT), np.inf), np.full((FANOUT + 1, FANOUT), -np.inf))
        self.nodes.append(node)
        own = node.distances(rows)[:, :-1].argmin(1)
        node.below = [self._split(rows[own == i]) for i in range(FANOUT)]
        return node

    def place(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of each row; the ranges of the nodes on the way grow to cover it."""
        leaf = np.zeros(len(rows), np.int32)

        def go(node: Node | int, at: np.ndarray) -> None:
            if isinstance(node, int):
                leaf[at] = node
                return
            far = node.distances(rows[at])
            own = far[:, :-1].argmin(1)
            for i in np.unique(own):
                node.least[:, i] = np.minimum(node.least[:, i], far[own == i].min(0))
                node.most[:, i] = np.maximum(node.most[:, i], far[own == i].max(0))
                go(node.below[i], at[own == i])

        go(self.root, np.arange(len(rows)))
        return leaf

    def reachable(self, anchors: np.ndarray, least: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Which leaves (columns) may hold a row whose inner product with an anchor (rows) lies from ``least`` to ``most``."""
        found = np.zeros((len(anchors), self.leaves), bool)
        squares = (anchors * anchors).sum(1)

        def go(node: Node | int, at: np.ndarray) -> None:
            if isinstance(node, int):
                found[at, node] = True
                return
            far = node.distances(anchors[at])
            slack = 1e-6 * (1 + far.max(initial=0))
            for i in np.flatnonzero(node.least[-1] <= node.most[-1]):
                near, wide = node.least[:, i], node.most[:, i]
                # The window as an annulus: |x - a|^2 = |x|^2 + |a|^2 - 2 <x, a>.
                inner = np.sqrt(np.maximum(near[-1] ** 2 + squares[at] - 2 * most[at], 0))[:, None] - slack
                outer = np.sqrt(np.maximum(wide[-1] ** 2 + squares[at] - 2 * least[at], 0))[:, None] + slack
                go(node.below[i], at[((far - outer <= wide) & (far + outer >= near) & (far + wide >= inner)).all(1)])

        go(self.root, np.arange(len(anchors)))
        return found


def matrix(vectors: pa.Array, width: int, scale: float) -> np.ndarray:
    """Each component times ``scale``, rounded down; shorter vectors end in zeros."""
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    out = np.zeros((len(lengths), width))
    out[np.arange(width) < lengths[:, None]] = np.floor(scale * pc.list_flatten(vectors).to_numpy(zero_copy_only=False).astype(float))
    return out


@dataclass
class Search:
    """Anchors, one or more windows for each, and the best rows found so far in every window.

    A window takes rows from ``least`` to ``most``, of the anchor's label (``same``) or of others, and keeps the ``limit``
    highest, ties by smaller id.  ``owner`` is the anchor of each window, in ascending order.
    """
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    owner: np.ndarray
    least: np.ndarray
    most: np.ndarray
    same: bool
    limit: int

    def best(self, blocks: Iterator[tuple]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``window, id, score`` of the best rows; ``blocks`` has ids, labels, vectors and the anchors to compare them with."""
        found = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        floor = self.least.copy()
        for ids, labels, vectors, anchors in blocks:
            for start in range(0, len(anchors), BLOCK):
                some = anchors[start:start + BLOCK]
                # Sums of whole numbers are exact as long as the lengths bound them.
                longest = max((m * m).sum(1).max(initial=0) for m in (vectors, self.vectors[some]))
                kind = np.float32 if longest < 1 << 24 else np.float64
                scores = self.vectors[some].astype(kind) @ vectors.astype(kind).T
                allowed = ((self.labels[some][:, None] == labels) == self.same) & (self.ids[some][:, None] != ids)
                scores[~allowed] = np.nan
                first, last = np.searchsorted(self.owner, some), np.searchsorted(self.owner, some, "right")
                new = []
                for k in range((last - first).max(initial=0)):
                    rows = np.flatnonzero(first + k < last)
                    window = first[rows] + k
                    part = scores if len(rows) == len(some) else scores[rows]
                    at, row = np.nonzero((part >= floor[window][:, None]) & (part <= self.most[window][:, None]))
                    new.append((window[at], ids[row], part[at, row].astype(float)))
                if sum(len(n[0]) for n in new):
                    window, vec, score = (np.concatenate(c) for c in zip(found, *new, strict=True))
                    order = np.lexsort((vec, -score, window))
                    window, vec, score = window[order], vec[order], score[order]
                    nth = np.arange(len(window)) - np.searchsorted(window, window)
                    found = tuple(c[nth < self.limit] for c in (window, vec, score))
                    full = nth == self.limit - 1
                    floor[window[full]] = score[full]
        return found


def hits(leaves: DataFrame, tree: Tree, search: Search, positives: tuple[np.ndarray, np.ndarray], width: int, scale: float) -> DataFrame:
    """The best rows of every window over the whole table, numbered by ``rank``; ``positives`` has each window's id and score."""
    least, most = np.full(len(search.ids), np.inf), np.full(len(search.ids), -np.inf)
    np.minimum.at(least, search.owner, search.least)
    np.maximum.at(most, search.owner, search.most)
    reach = tree.reachable(search.vectors, least, most) & (least <= most)[:, None]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def blocks() -> Iterator[tuple]:
            for batch in batches:
                leaf = batch.column("leaf").to_numpy()
                edges = np.flatnonzero(np.diff(leaf, prepend=-1, append=-1))
                for a, b in zip(edges[:-1], edges[1:], strict=True):
                    anchors = np.flatnonzero(reach[:, leaf[a]])
                    for start in range(a, b if len(anchors) else a, BLOCK):
                        part = batch.slice(start, min(BLOCK, b - start))
                        yield part.column("vec_id").to_numpy(), part.column("label").to_numpy(), matrix(part.column("embedding"), width, scale), anchors

        window, vec, score = search.best(blocks())
        if len(window):
            yield pa.RecordBatch.from_arrays(
                [pa.array(c) for c in (search.ids[search.owner[window]], positives[0][window], positives[1][window], vec, score)],
                names=[c.split()[0] for c in HITS.split(", ")])

    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.col("score").desc(), "vec_id")
    return leaves.mapInArrow(run, HITS).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= search.limit)


def build(rows: DataFrame, scale: float) -> tuple[DataFrame, Tree, int]:
    """All usable rows sorted by leaf, the tree with its ranges, and the number of components."""
    spark = rows.sparkSession
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding").filter(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
    usable = stage(spark, usable.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*"), "vectors")
    width = usable.agg(F.max(F.size("embedding"))).first()[0] or 0
    tree = Tree(matrix(usable.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("embedding").toArrow()["embedding"].combine_chunks(), width, scale))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("leaf", pa.array(tree.place(matrix(batch.column("embedding"), width, scale))))

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tree.place(matrix(batch.column("embedding"), width, scale))
        for node in tree.nodes:
            point, below = np.nonzero(node.least <= node.most)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(point), node.number)), pa.array(point), pa.array(below), pa.array(node.least[point, below]), pa.array(node.most[point, below])],
                names=["node", "point", "below", "least", "most"])

    found = usable.mapInArrow(ranges, "node long, point long, below long, least double, most double")
    for r in found.groupBy("node", "point", "below").agg(F.min("least").alias("least"), F.max("most").alias("most")).collect():
        node = tree.nodes[r["node"]]
        node.least[r["point"], r["below"]], node.most[r["point"], r["below"]] = r["least"], r["most"]
    placed = stage(spark, usable.mapInArrow(place, "vec_id long, label long, embedding " + usable.schema["embedding"].dataType.simpleString() + ", leaf int"), "placed")
    return stage(spark, placed.repartitionByRange("leaf", F.xxhash64("vec_id")).sortWithinPartitions("leaf"), "leaves"), tree, width


def mine(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95), scale: float = 256.0) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``rows`` has ``vec_id``, ``label`` and ``embedding``; other columns are left out.  ``anchors`` is a condition on
    ``vec_id``.  Scores are inner products of components times ``scale``, rounded down; higher ones come first, ties by
    smaller id.  An anchor's positives are its first ``positives`` other rows of the same label.  For each of them, its first
    ``negatives`` rows of other labels count whose score lies in ``window``, in percent of the positive's score.

    Rows with a null id or label, or a null, infinite or missing component, take no part.  Of rows that share an id, the one
    with the smallest label and vector counts.  Missing components at the end of shorter vectors count as zero.
    """
    spark = rows.sparkSession
    leaves, tree, width = build(rows, scale)
    wanted = leaves.filter(anchors)
    waves = -(-wanted.count() // WAVE)
    sampled = leaves.orderBy(F.xxhash64("vec_id")).limit(SAMPLE // 2).toArrow().combine_chunks()
    known = (sampled["vec_id"].to_numpy(), sampled["label"].to_numpy(), matrix(sampled["embedding"].combine_chunks(), width, scale))

    def raised(search: Search) -> Search:
        """The same search with windows that begin at the worst row kept from the sample, which is among all rows."""
        found, _, score = search.best(iter([(*known, np.arange(len(search.ids)))]))
        full = np.flatnonzero(np.bincount(found, minlength=len(search.least)) == search.limit)
        search.least[full] = score[np.searchsorted(found, full, "right") - 1]
        return search

    path = work_folder(spark, "hard-negatives")
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    spark.createDataFrame([], schema).write.parquet(path)
    for wave in range(waves):
        part = wanted.filter(F.pmod(F.xxhash64("vec_id"), F.lit(waves)) == wave).orderBy("vec_id").toArrow().combine_chunks()
        ids, labels = part["vec_id"].to_numpy(), part["label"].to_numpy()
        vectors, n = matrix(part["embedding"].combine_chunks(), width, scale), len(ids)
        search = raised(Search(ids, labels, vectors, np.arange(n), np.full(n, -np.inf), np.full(n, np.inf), True, positives))
        near = hits(leaves, tree, search, (np.zeros(n, np.int64), np.zeros(n)), width, scale).orderBy("anchor_id", "rank").toArrow()
        score = near["score"].to_numpy()
        windows = [np.ceil(window[0] * score / 100), np.floor(window[1] * score / 100)]
        search = raised(Search(ids, labels, vectors, np.searchsorted(ids, near["anchor_id"].to_numpy()), *windows, False, negatives))
        found = hits(leaves, tree, search, (near["vec_id"].to_numpy(), score), width, scale)
        found.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), F.col("positive_score").cast("long").alias("positive_score"),
                     F.col("score").cast("long").alias("negative_score")).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)
