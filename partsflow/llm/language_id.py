"""Language identification with a small convolutional network over bytes, trained and applied in NumPy.

A text is cut into windows of ``WINDOW`` bytes that cover it entirely.  Filters of several widths slide over a window's
bytes, the strongest response of each filter is kept (max pooling), and a softmax layer turns these responses into
language probabilities.  A document's probabilities are the mean over its windows, weighted by their length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from partsflow.llm.texts import buffers, held_out, slices, table

WINDOW = 512
WIDTHS = (2, 4, 6)
FILTERS = 8
#: The network is fitted on about this many labelled documents of each language, chosen by a hash of their id.
ROWS_PER_LANGUAGE = 400
UNDETERMINED = "und"


class ByteNetwork:
    """Filters are held as one table per byte of their width: response = sum of table[k][filter, byte k] over the width."""

    def __init__(self, languages: list[str], seed: int = 7):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.tables = [rng.normal(0, 0.1, (w, FILTERS, 256)).astype(np.float32) for w in WIDTHS]
        for t in self.tables:
            t[:, :, 0] = 0
        self.dense = rng.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32)
        self.bias = np.zeros(len(languages), np.float32)

    def fit(self, windows: np.ndarray, target: np.ndarray, epochs: int = 4, batch: int = 64, rate: float = 0.01) -> None:
        """Adam on the cross-entropy; through max pooling, gradients reach only the strongest position of a filter."""
        rng = np.random.default_rng(11)
        params = [*self.tables, self.dense, self.bias]
        first, second, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
        for _ in range(epochs):
            for rows in np.array_split(rng.permutation(len(windows)), max(1, len(windows) // batch)):
                x, y = windows[rows].astype(np.intp), target[rows]
                pooled, best = [], []
                for w, t in zip(WIDTHS, self.tables, strict=True):
                    n = x.shape[1] - w + 1
                    r = sum(t[k].take(x[:, k:k + n], axis=1) for k in range(w))
                    best.append(r.argmax(2).T)
                    pooled.append(r.max(2).T)
                features = np.maximum(np.hstack(pooled), 0)
                error = softmax(features @ self.dense + self.bias)
                error[np.arange(len(y)), y] -= 1
                error /= len(y)
                back = (error @ self.dense.T) * (features > 0)
                grads = []
                for i, (w, t) in enumerate(zip(WIDTHS, self.tables, strict=True)):
                    g, b = np.zeros_like(t), back[:, i * FILTERS:(i + 1) * FILTERS]
                    for k in range(w):
                        np.add.at(g[k], (np.arange(FILTERS)[None], np.take_along_axis(x, best[i] + k, 1)), b)
                    g[:, :, 0] = 0
                    grads.append(g)
                grads += [features.T @ error, error.sum(0)]
                step += 1
                for p, g, m, v in zip(params, grads, first, second, strict=True):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)

    def paired(self) -> list[np.ndarray]:
        """Tables over two bytes at once, which halve the lookups of a prediction."""
        return [(t[k][:, :, None] + t[k + 1][:, None]).reshape(FILTERS, 65536) for t in self.tables for k in range(0, len(t), 2)]

    def predict(self, windows: np.ndarray, paired: list[np.ndarray]) -> np.ndarray:
        """Probabilities of each language for each window."""
        out = np.empty((len(windows), len(self.languages)), np.float32)
        for a in range(0, len(windows), 32):
            x = windows[a:a + 32].astype(np.intp)
            pairs = x[:, :-1] * 256 + x[:, 1:]
            pooled, used = np.empty((len(x), FILTERS * len(WIDTHS)), np.float32), 0
            for i, w in enumerate(WIDTHS):
                n = x.shape[1] - w + 1
                at = [np.ascontiguousarray(pairs[:, 2 * k:2 * k + n]) for k in range(w // 2)]
                for f in range(FILTERS):
                    total = paired[used][f].take(at[0], mode="clip")
                    for k in range(1, w // 2):
                        total += paired[used + k][f].take(at[k], mode="clip")
                    pooled[:, i * FILTERS + f] = total.max(1)
                used += w // 2
            out[a:a + 32] = softmax(np.maximum(pooled, 0) @ self.dense + self.bias)
        return out


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def cut_windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows that together cover every byte, zero-padded at the end of a text; their text and their length."""
    sizes = np.diff(offsets)
    per_text = -(-sizes // WINDOW)
    owner = np.repeat(np.arange(len(sizes)), per_text)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    start = offsets[:-1][owner] + nth * WINDOW
    length = np.minimum(offsets[1:][owner] - start, WINDOW)
    padded = np.append(data, np.zeros(WINDOW, np.uint8))
    windows = padded[start[:, None] + np.arange(WINDOW)]
    windows[np.arange(WINDOW) >= length[:, None]] = 0
    return windows, owner, length


def train(labelled: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE) -> ByteNetwork:
    """Fit a network on labelled rows (``doc_id``, ``text``, ``lang``).

    The sample is bounded: about ``rows_per_language`` documents of each language, and up to four stretches of
    ``WINDOW`` characters from each of them.
    """
    labelled = labelled.filter(F.col("lang").isNotNull() & (F.length("text") > 0))
    counts = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(counts)
    if not languages:
        return ByteNetwork([UNDETERMINED])
    share = F.coalesce(*[F.when(F.col("lang") == k, min(1.0, rows_per_language / n)) for k, n in counts.items()])
    chosen = labelled.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    spare = F.greatest(F.length("text") - WINDOW, F.lit(0)) + 1
    cuts = F.array_distinct(F.array(*[F.pmod(F.xxhash64("doc_id", F.lit(i)), spare).cast("int") for i in range(4)]))
    sample = chosen.select("lang", F.explode(F.transform(cuts, lambda at: F.col("text").substr(at + 1, F.lit(WINDOW)))).alias("part"))
    rows = sorted((r["lang"], r["part"]) for r in sample.collect())
    windows = np.zeros((len(rows), WINDOW), np.uint8)
    for i, (_, part) in enumerate(rows):
        raw = np.frombuffer(part.encode()[:WINDOW], np.uint8)
        windows[i, :len(raw)] = raw
    network = ByteNetwork(languages)
    network.fit(windows, np.array([languages.index(k) for k, _ in rows]))
    return network


def identify(docs: DataFrame, network: ByteNetwork, keep: list[str]) -> DataFrame:
    """Columns ``keep`` of every row with ``lang_pred`` and ``score``, its probability.

    ``keep`` must not name ``lang_pred``, ``score`` or ``has_letter``.  The whole text counts.  A text that is null or holds no letter gets ``und`` and score 0.  Rows are never dropped.
    """
    source = docs.select(*dict.fromkeys([*keep, "text"]), F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter"))
    languages = np.array([*network.languages, UNDETERMINED], dtype=object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paired = network.paired()
        for batch in batches:
            for part in slices(batch):
                windows, owner, length = cut_windows(*buffers(part.column("text")))
                totals = np.zeros((part.num_rows, len(network.languages)))
                if len(windows):
                    np.add.at(totals, owner, network.predict(windows, paired) * length[:, None])
                totals /= np.maximum(np.bincount(owner, length, part.num_rows), 1)[:, None]
                letter = part.column("has_letter").to_numpy(zero_copy_only=False)
                best = np.where(letter, totals.argmax(1), len(languages) - 1)
                score = np.where(letter, np.clip(totals.max(1), 0, 1), 0.0)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in keep), pa.array(languages[best], pa.string()), pa.array(score)],
                    names=[*keep, "lang_pred", "score"])

    schema = StructType([*(docs.schema[c] for c in keep), StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return source.mapInArrow(run, schema)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; the network learns only from documents that are not held out."""
    docs = table(spark, root, "documents")
    network = train(docs.filter(~held_out(F.col("doc_id"))))
    found = identify(docs, network, ["doc_id"])
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
