"""Packing of tokenised documents into fixed-length training sequences by vector best fit.

A sequence has three capacities: tokens, documents, and attention cost (the sum of squared piece lengths, which is what
attention within documents costs).  Pieces are placed longest first, each into the open sequence that it fits under
every capacity and that it leaves fullest, or whose remaining capacities match the piece's needs best.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partsflow.llm.texts import slices, spans, hash_spans, table

#: How the byte-level vocabulary splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_DOCUMENT = 2
#: Token bytes gathered in a task before a round of packing, and the fill at which a sequence is closed before the last.
BLOCK_BYTES = 32 << 20
CLOSED_AT = 0.97

NOT_SPACE = np.arange(256) != 32
#: Blanks other than single spaces between words; such texts are tokenised in one go.
UNEVEN = r"^ | $| [ \t-\r]|[\t-\r] |[\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


@dataclass(frozen=True)
class Capacity:
    """Limits of one sequence; ``weights`` weigh tokens, documents and attention cost when sequences are compared."""

    tokens: int = 1024
    documents: int = 1024
    attention: int = 1024 * 1024
    weights: tuple[float, float, float] = (1.0, 0.05, 0.05)
    #: "norm": least weighted norm of what stays free; "dot": greatest weighted dot product of needs and free capacity.
    rule: str = "norm"


class Tokens:
    """Byte-pair tokenisation of whole text columns that merges every distinct word only once.

    A space before a word always starts a token, so where words are parted by single spaces, each word has the same
    ids in any text.  Words are told apart by 64-bit hashes; their ids are remembered while a task runs.
    """

    def __init__(self, folder: str, remembered: int = 250_000):
        import tiktoken

        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.opens = np.zeros(max(ranks.values()) + 1, bool)
        self.opens[[i for token, i in ranks.items() if token[:1] == b" "]] = True
        self.remembered = remembered
        self.forget()

    def forget(self) -> None:
        self.known, self.at, self.size = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def whole(self, text: str) -> np.ndarray:
        return np.array(self.encoding.encode_ordinary(text), np.uint32)

    def _learn(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, keys: np.ndarray) -> None:
        """Tokenise new words, each after a space, in one call; ``keys`` are their hashes in ascending order."""
        lengths = ends - starts + 1
        first = np.cumsum(lengths) - lengths
        joined = data[np.repeat(starts - 1 - first, lengths) + np.arange(lengths.sum())]
        joined[first] = 32
        ids = self.whole(joined.tobytes().decode())
        at = np.flatnonzero(self.opens[ids])
        size = np.diff(np.append(at, len(ids)))
        where = np.searchsorted(self.known, keys)
        self.known = np.insert(self.known, where, keys)
        self.at, self.size = np.insert(self.at, where, at + len(self.ids)), np.insert(self.size, where, size)
        self.ids = np.append(self.ids, ids)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Token ids of each text; null counts as empty."""
        if len(self.known) > self.remembered:
            self.forget()
        texts = pc.fill_null(texts, "")
        uneven = pc.match_substring_regex(texts, UNEVEN).to_numpy(zero_copy_only=False)
        data, starts, ends, counts = spans(pc.if_else(uneven, "", texts), NOT_SPACE)
        later = np.ones(len(starts), bool)
        later[counts[:-1][np.diff(counts) > 0]] = False
        keys, sample, inverse = np.unique(hash_spans(data, starts[later], ends[later]), return_index=True, return_inverse=True)
        new = ~np.isin(keys, self.known, assume_unique=True)
        if new.any():
            chosen = np.flatnonzero(later)[sample[new]]
            self._learn(data, starts[chosen], ends[chosen], keys[new])
        found = np.searchsorted(self.known, keys)[inverse]
        size = self.size[found]
        stop = np.cumsum(size)
        rest = self.ids[np.repeat(self.at[found] - stop + size, size) + np.arange(stop[-1] if len(stop) else 0)]
        bounds = np.append(0, stop)[np.append(0, np.cumsum(later))[counts]]
        out = []
        for i, (a, b, first) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), counts[:-1].tolist(), strict=True)):
            if uneven[i]:
                out.append(self.whole(texts[i].as_py()))
            elif counts[i + 1] > first:
                out.append(np.append(self.whole(data[starts[first]:ends[first]].tobytes().decode()), rest[a:b]))
            else:
                out.append(rest[:0])
        return out


def best_fit(lengths: np.ndarray, capacity: Capacity) -> np.ndarray:
    """The bin of each piece; pieces are placed longest first, ties in the given order."""
    limits = np.array([capacity.tokens, capacity.documents, capacity.attention], float)
    weights = np.array(capacity.weights) / limits ** 2
    free = np.empty((3, len(lengths)))
    names = np.empty(len(lengths), np.int64)
    bins, n, made = np.empty(len(lengths), np.int64), 0, 0
    order = np.argsort(-lengths, kind="stable")
    for step, i in enumerate(order.tolist()):
        size = float(lengths[i])
        need = np.array([size, 1.0, size * size])
        if step % 256 == 0 and n:
            usable = np.flatnonzero((free[0, :n] > 0) & (free[1, :n] > 0))
            free[:, :len(usable)], names[:len(usable)], n = free[:, usable], names[usable], len(usable)
        fits = np.flatnonzero((free[0, :n] >= need[0]) & (free[1, :n] >= 1) & (free[2, :n] >= need[2]))
        if len(fits):
            if capacity.rule == "dot":
                at = fits[np.argmax((weights * need) @ free[:, fits])]
            else:
                at = fits[np.argmin(weights @ (free[:, fits] - need[:, None]) ** 2)]
        else:
            at, names[n] = n, made
            free[:, n] = limits
            n, made = n + 1, made + 1
        free[:, at] -= need
        bins[i] = names[at]
    return bins


def pack(docs: DataFrame, tokenizer_dir: str, capacity: Capacity = Capacity()) -> DataFrame:
    """Pieces of all documents (``doc_id``, ``text``) with their place in a training sequence.

    Every document's token ids are followed by an end-of-document id.  Only documents longer than a sequence are cut:
    all pieces but the first then fill a sequence.  Each partition packs its own documents, so nothing is shuffled, and
    a repeated task gives the same sequences.  Null texts count as empty; repeated rows are packed each on their own.

    Returns ``doc_id, piece, start, length, ids`` (little-endian 32-bit token ids), ``sequence_id, offset``.
    """
    size, end = capacity.tokens, np.array([END_OF_DOCUMENT], "<u4").tobytes()
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def place(held: list[tuple], made: int, last: bool) -> tuple[pa.RecordBatch, list[tuple], int]:
        lengths = np.array([len(h[3]) // 4 for h in held])
        bins = best_fit(lengths, capacity)
        fill = np.bincount(bins, lengths)
        closed = np.flatnonzero((fill >= CLOSED_AT * size) | last)
        number = np.full(len(fill), -1)
        number[closed] = made + np.arange(len(closed))
        order = np.argsort(bins, kind="stable")
        ends = np.cumsum(lengths[order])
        offset = np.empty(len(held), np.int64)
        first = np.searchsorted(bins[order], np.arange(len(fill)))
        offset[order] = ends - lengths[order] - (ends[first] - lengths[order][first])[bins[order]]
        done = np.flatnonzero(number[bins] >= 0)
        ids, piece, start, tokens = zip(*[held[i] for i in done], strict=True) if len(done) else ((), (), (), ())
        batch = pa.RecordBatch.from_arrays(
            [pa.array(ids, type=arrow_id), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(lengths[done], pa.int64()),
             pa.array(tokens, pa.binary()), pa.array(number[bins[done]], pa.int64()), pa.array(offset[done], pa.int64())],
            names=["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"])
        return batch, [held[i] for i in np.flatnonzero(number[bins] < 0)], made + len(closed)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, held, waiting = Tokens(tokenizer_dir), [], 0
        made = TaskContext.get().partitionId() << 40
        for batch in batches:
            for part in slices(batch, limit=2 << 20):
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), tokens.encode(part.column("text")), strict=True):
                    ids = ids.astype("<u4").tobytes() + end
                    cuts = [0, *range((len(ids) // 4 - 1) % size + 1, len(ids) // 4 + 1, size)]
                    held += [(doc_id, k, a, ids[4 * a:4 * b]) for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True))]
                    waiting += len(ids)
                if waiting >= BLOCK_BYTES:
                    packed, held, made = place(held, made, last=False)
                    waiting = sum(len(h[3]) for h in held)
                    yield packed
        if held:
            yield place(held, made, last=True)[0]

    from pyspark.sql.pandas.types import to_arrow_type

    arrow_id = to_arrow_type(docs.schema["doc_id"].dataType)
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, piece int, start long, length long, ids binary, sequence_id long, offset long")


def packed_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its token ids."""
    pieces = pack(table(spark, root, "documents"), tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
