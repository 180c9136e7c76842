"""Quality classifier learned from trusted good documents and unlabelled ones.

Only positive examples are trusted; the rest of the corpus is a mixture of good and bad.  The classifier minimises the
non-negative risk estimate of Kiryo et al. (2017), "Positive-unlabeled learning with non-negative risk estimator": the
loss on bad documents is that on unlabelled ones less the share that good ones contribute, and never below zero.

A text is described by how often each kind of character follows each other kind, and by how much it repeats itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partsflow.llm.texts import NON_BLANK, buffers, distinct_sorted, held_out, shingles, slices, table, words

#: Bounds of the sample that the classifier is fitted on.
TRUSTED_ROWS, UNLABELLED_ROWS = 4_000, 8_000
THRESHOLD = 0.7
#: Kinds of bytes: 0 other control and non-ASCII punctuation is not told apart; one kind for each common mark.
_KINDS = np.zeros(256, np.int64)
_KINDS[97:123], _KINDS[65:91], _KINDS[48:58], _KINDS[128:] = 1, 2, 3, 4
for _kind, _marks in enumerate((b" \t", b"\n\r", b".", b",;:", b"!?", b"'\"()-", b"#$%&*", b"|<>[]{}\\/", b"=_+~^`@"), start=5):
    _KINDS[list(_marks)] = _kind
N_KINDS = 14
N_FEATURES = N_KINDS * N_KINDS + 5


def features(texts: pa.Array) -> np.ndarray:
    """One row per text; null and empty texts give a row of zeros."""
    data, offsets = buffers(texts)
    n, sizes = len(texts), np.diff(offsets)
    out = np.zeros((n, N_FEATURES), np.float32)
    if not len(data):
        return out
    kinds, owner = _KINDS[data], np.repeat(np.arange(n), sizes)
    inner = owner[1:] == owner[:-1]
    pairs = (owner[1:] * N_KINDS * N_KINDS + kinds[:-1] * N_KINDS + kinds[1:])[inner]
    counts = np.bincount(pairs, minlength=n * N_KINDS * N_KINDS).reshape(n, -1)
    out[:, :N_KINDS * N_KINDS] = np.sqrt(counts / np.maximum(sizes, 1)[:, None])
    hashes, spans = words(texts, NON_BLANK)
    n_words = np.diff(spans)
    some = np.maximum(n_words, 1)
    for k, size in enumerate((1, 3)):
        runs, at = shingles(hashes, spans, size)
        out[:, N_KINDS * N_KINDS + k] = np.diff(distinct_sorted(runs, at)[1]) / np.maximum(np.diff(at), 1)
    out[:, -3] = np.log1p(n_words) / 10
    out[:, -2] = np.minimum(sizes / some, 50) / 10
    out[:, -1] = n_words > 0
    return out


class Classifier:
    """A network with one hidden layer, fitted by Adam on the non-negative positive-unlabelled risk."""

    def __init__(self, hidden: int = 16, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.mean, self.scale = np.zeros(N_FEATURES), np.ones(N_FEATURES)
        self.params = [rng.normal(0, 0.1, (N_FEATURES, hidden)), np.zeros(hidden), rng.normal(0, 0.1, hidden), np.zeros(1)]

    def fit(self, trusted: np.ndarray, unlabelled: np.ndarray, prior: float, epochs: int = 40, rate: float = 0.003) -> None:
        both = np.vstack([trusted, unlabelled]).astype(float)
        self.mean, self.scale = both.mean(0), both.std(0) + 0.02
        good, rest = (np.clip((x - self.mean) / self.scale, -8, 8) for x in (trusted, unlabelled))
        rng = np.random.default_rng(3)
        first, second, step = [np.zeros_like(p) for p in self.params], [np.zeros_like(p) for p in self.params], 0
        parts = max(1, len(rest) // 256)
        for _ in range(epochs):
            for g, u in zip(np.array_split(rng.permutation(len(good)), parts), np.array_split(rng.permutation(len(rest)), parts), strict=True):
                if not len(g) or not len(u):
                    continue
                x = np.vstack([good[g], rest[u]])
                hidden = np.maximum(x @ self.params[0] + self.params[1], 0)
                chance = 1 / (1 + np.exp(-np.clip(hidden @ self.params[2] + self.params[3], -30, 30)))
                as_bad = -np.log(np.maximum(1 - chance, 1e-12))
                bad_risk = as_bad[len(g):].mean() - prior * as_bad[:len(g)].mean()
                slope = np.concatenate([np.full(len(g), -prior / len(g)), np.full(len(u), 1 / len(u))]) * chance
                if bad_risk < 0:
                    slope = -slope
                else:
                    slope[:len(g)] += prior * (chance[:len(g)] - 1) / len(g)
                back = slope[:, None] * self.params[2] * (hidden > 0)
                grads = [x.T @ back + 1e-4 * self.params[0], back.sum(0), hidden.T @ slope, slope.sum(keepdims=True)]
                step += 1
                for p, d, m, v in zip(self.params, grads, first, second, strict=True):
                    m += 0.1 * (d - m)
                    v += 0.001 * (d * d - v)
                    p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)

    def predict(self, x: np.ndarray) -> np.ndarray:
        x = np.clip((x - self.mean) / self.scale, -8, 8)
        return 1 / (1 + np.exp(-np.clip(np.maximum(x @ self.params[0] + self.params[1], 0) @ self.params[2] + self.params[3], -30, 30)))


def described(docs: DataFrame) -> np.ndarray:
    """Features of a bounded sample, gathered on the driver."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(list(features(part.column("text"))), pa.list_(pa.float32()))], names=["id", "x"])

    rows = docs.select(F.xxhash64("doc_id", "text").alias("id"), "text").mapInArrow(run, "id long, x array<float>").toPandas()
    return np.array(rows.sort_values("id")["x"].tolist(), np.float32).reshape(-1, N_FEATURES)


def train(docs: DataFrame, labels: DataFrame) -> Classifier:
    """Fit on ``docs`` (``doc_id``, ``text``) and their ``labels`` (``doc_id``, ``quality``).

    The class prior is the share of good ones among the labelled documents.  At most ``TRUSTED_ROWS`` trusted documents
    and about ``UNLABELLED_ROWS`` of the corpus, chosen by a hash of their id, are used.
    """
    known = docs.select("doc_id").join(labels.filter("quality is not null").select("doc_id", "quality"), "doc_id")
    prior = known.agg(F.avg("quality")).first()[0]
    network = Classifier()
    if prior is None:
        return network
    chosen = known.filter("quality = 1").select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRUSTED_ROWS)
    trusted = docs.join(F.broadcast(chosen), "doc_id")
    share = int(min(1.0, UNLABELLED_ROWS / max(1, docs.count())) * 1_000_000)
    unlabelled = docs.filter(F.pmod(F.xxhash64("doc_id", F.lit("unlabelled")), F.lit(1_000_000)) < share)
    network.fit(described(trusted), described(unlabelled), min(max(prior, 0.05), 0.95))
    return network


def score(docs: DataFrame, network: Classifier) -> DataFrame:
    """``doc_id, score`` for every row, from its whole text; null and empty texts are scored like any other."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(network.predict(features(part.column("text"))))], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; labels of held-out documents are never seen in training."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    network = train(docs.filter(~held_out(F.col("doc_id"))), table(spark, root, "labels"))
    scored = score(docs, network)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
