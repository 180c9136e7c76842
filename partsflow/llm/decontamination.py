"""Finding copies of benchmark items in training documents, edited and paraphrased ones included.

Runs of ``SEED`` words lead from documents to items; every run of an item counts, however many documents have it.  The
words around them are then aligned with the item (Smith and Waterman, 1981), and the alignment score over the item's
length tells a copy from a chance match.  Punctuation and letter case do not count.

Documents are scanned once where they lie and never shuffled; only the passages around seeds are, and each distinct
passage is aligned once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partsflow.llm.texts import ALPHANUMERIC, bitmap, flagged, shingles, slices, table, words
from partsflow.session import stage

SEED = 3
#: Seeds further apart than this many times the longest item's length go to separate, overlapping passages.
PASSAGE_ITEMS = 8
#: Share of the best possible alignment score from which a passage counts as a copy of the item.
LEAST_SCORE = 0.5


def _seeds(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    hashes, counts = words(texts, ALPHANUMERIC)
    return hashes, counts, *shingles(hashes, counts, SEED)


def align(passages: list[np.ndarray], items: list[np.ndarray]) -> np.ndarray:
    """Smith-Waterman scores of passages against items, pair by pair: 1 for a match, -1 for a changed, added or lost word."""
    out = np.zeros(len(passages), np.int32)
    order = sorted(range(len(passages)), key=lambda i: (len(passages[i]), len(items[i])))
    while order:
        width = len(passages[order[-1]]) + 1
        some, order = order[-max(1, 50_000 // width):], order[:-max(1, 50_000 // width)]
        a = np.zeros((len(some), width), np.int64)
        b = np.ones((len(some), max(len(items[i]) for i in some)), np.int64)
        for row, i in enumerate(some):
            a[row, 1:len(passages[i]) + 1] = passages[i]
            b[row, :len(items[i])] = items[i]
        place = np.arange(width, dtype=np.int32)
        score, best = np.zeros((len(some), width), np.int32), np.zeros(len(some), np.int32)
        for k in range(b.shape[1]):
            step = np.maximum(score - 1, 0)
            step[:, 1:] = np.maximum(step[:, 1:], score[:, :-1] + np.where(a[:, 1:] == b[:, k:k + 1], 1, -1))
            score = np.maximum.accumulate(step + place, axis=1) - place
            best = np.maximum(best, score.max(1))
        out[some] = best
    return out


def may_match(passage: np.ndarray, item: np.ndarray, least: float) -> bool:
    """Whether enough words of the item lie close together for a score of ``least`` times its length.

    Each match adds 1 and each further word takes 1, so such an alignment covers at most ``(2 - least)`` times the
    item's length and has at least ``least`` times as many of its words.
    """
    known = np.append(0, np.cumsum(np.isin(passage, item)))
    width = min(int(np.ceil((2 - least) * len(item))), len(passage))
    return bool((known[width:] - known[:len(known) - width]).max() >= least * len(item))


def copies(docs: DataFrame, benchmark: DataFrame, least: float = LEAST_SCORE) -> DataFrame:
    """Copied benchmark items: ``doc_id, text_key, item_id, score``, one row per text and item.

    ``text_key`` is ``xxhash64(text)``, which also names documents whose id is null or repeated.  ``score`` is 1 for an
    unchanged copy.  Null and empty texts, on either side, match nothing.  Texts are searched whole.
    """
    spark = docs.sparkSession
    doc_type, item_type = docs.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()

    def read_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, counts, seeds, offsets = _seeds(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("item_id"), *(pa.ListArray.from_arrays(pa.array(o, pa.int32()), pa.array(v.view(np.int64))) for v, o in ((hashes, counts), (seeds, offsets)))],
                names=["item_id", "words", "seeds"])

    items = stage(spark, benchmark.select("item_id", "text").mapInArrow(read_items, f"item_id {item_type}, words array<long>, seeds array<long>"), "items")
    of_item = items.select("item_id", F.explode(F.array_distinct("seeds")).alias("seed")).distinct()
    chosen, reach = bitmap(of_item, "seed"), items.agg(F.max(F.size("words"))).first()[0] or 0

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                hashes, counts, seeds, offsets = _seeds(part.column("text"))
                at = np.flatnonzero(flagged(chosen, seeds))
                if not len(at):
                    continue
                owner = np.searchsorted(offsets, at, side="right") - 1
                word = at - offsets[owner] + counts[owner]
                block = (word - counts[owner]) // max(PASSAGE_ITEMS * reach, 1)
                first = np.flatnonzero(np.append(True, (np.diff(owner) != 0) | (np.diff(word) > reach) | (np.diff(block) != 0)))
                last = np.append(first[1:], len(at)) - 1
                start = np.maximum(word[first] - reach, counts[owner[first]])
                stop = np.minimum(word[last] + SEED + reach, counts[owner[first] + 1])
                rows = pa.array(owner[first])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(rows), part.column("text_key").take(rows),
                     pa.array([hashes[a:b].view(np.int64) for a, b in zip(start, stop, strict=True)], pa.list_(pa.int64())),
                     pa.array([np.unique(seeds[at[a:b + 1]]).view(np.int64) for a, b in zip(first, last, strict=True)], pa.list_(pa.int64()))],
                    names=["doc_id", "text_key", "passage", "seeds"])

    source = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    cuts = source.mapInArrow(cut, f"doc_id {doc_type}, text_key long, passage array<long>, seeds array<long>")
    passages = stage(spark, cuts.withColumn("passage_key", F.xxhash64("passage")), "passages")
    pairs = passages.select("passage_key", F.explode("seeds").alias("seed")).distinct().join(of_item, "seed").select("passage_key", "item_id").distinct()
    texts = passages.select("passage_key", "passage").dropDuplicates(["passage_key"])
    ready = pairs.join(texts, "passage_key").join(items.select("item_id", "words"), "item_id")

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame = frame[np.array([may_match(p, w, least) for p, w in zip(frame["passage"], frame["words"], strict=True)], bool)]
            got = align(frame["passage"].tolist(), frame["words"].tolist()) / np.maximum(frame["words"].str.len(), 1)
            yield frame[["passage_key", "item_id"]].assign(score=got)[got >= least]

    scored = ready.select("passage_key", "item_id", "passage", "words").mapInPandas(score, f"passage_key long, item_id {item_type}, score double")
    return passages.select("doc_id", "text_key", "passage_key").join(scored, "passage_key").groupBy("doc_id", "text_key", "item_id").agg(F.max("score").alias("score"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain a copy of a benchmark item, with the item and the alignment score."""
    return copies(table(spark, root, "documents"), table(spark, root, "benchmark")).select("doc_id", "item_id", "score")
