"""Vectorised word and shingle hashing of whole Arrow text columns, and small helpers shared by the text operators.

Texts are handled as one UTF-8 byte buffer per slice of a batch: words are found with lookup tables and hashed with
NumPy, so no Python code runs per word or per character.  Slices are bounded by bytes, not by rows; a single text that
is longer than the bound forms a slice of its own and is still processed whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes of text handled at once in a Python worker.
SLICE_BYTES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Words are runs of anything but blanks: space, tab, line feed, vertical tab, form feed, carriage return.
NON_BLANK = np.ones(256, dtype=bool)
NON_BLANK[[32, 9, 10, 11, 12, 13]] = False
#: Words are runs of ASCII letters, digits and all non-ASCII bytes; punctuation separates.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True

#: Size of the bitmaps that filter rows before a join: 2 MB.
BITS = 24

_BASE = np.uint64(0x9E3779B97F4A7C15)


def lowered(data: np.ndarray) -> np.ndarray:
    """Bytes with A-Z lower-cased."""
    return _LOWER[data]


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of the folder ``root``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents that models never learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def bitmap(rows: DataFrame, column: str) -> np.ndarray:
    """One flag for each value of the low ``BITS`` bits of a column of hashes.

    Its size is fixed.  It only spares rows a shuffle: where it is full, or two hashes share a flag, the join that
    follows still decides.
    """
    low = F.pmod(F.col(column), F.lit(1 << BITS))
    packed = rows.select(F.shiftright(low, 5).cast("int").alias("at"), F.pmod(low, F.lit(32)).cast("int").alias("bit")).groupBy("at").agg(
        F.bit_or(F.expr("shiftleft(1L, bit)")).alias("flags")).toPandas()
    flags = np.zeros(1 << (BITS - 5), "<u4")
    flags[packed["at"].to_numpy(int)] = packed["flags"].to_numpy(np.int64)
    return flags


def flagged(flags: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes have their flag set in a ``bitmap``."""
    low = hashes.view(np.uint64) & np.uint64((1 << BITS) - 1)
    return (flags[(low >> np.uint64(5)).astype(np.int64)] >> (low & np.uint64(31)).astype(np.uint32)) & np.uint32(1) > 0


def where_flagged(rows: DataFrame, key: str, flags: np.ndarray, wanted: bool) -> DataFrame:
    """Rows whose hash ``key`` has its flag set in a ``bitmap``, or those whose hash has not, without a shuffle."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(flagged(flags, batch.column(key).to_numpy(zero_copy_only=False)) == wanted))

    return rows.mapInArrow(run, rows.schema)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the finaliser of the splitmix64 generator)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the offsets between them; null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.zeros(0, np.uint8) if data is None else np.frombuffer(data, dtype=np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of a batch whose texts together hold about ``limit`` bytes, without copying."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes) // limit
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        if b > a:
            yield batch.slice(a, b - a)


def spans(texts: pa.Array, solid: np.ndarray = NON_BLANK) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all texts, where each word starts and ends in them, and the offsets of each text's words."""
    data, offsets = buffers(texts)
    if not len(data):
        return data, np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(texts) + 1, np.int64)
    inside = np.concatenate(([False], solid[data], [False]))
    change = inside[1:] != inside[:-1]
    starts, ends = change & inside[1:], change & inside[:-1]
    edges = offsets[1:-1]
    joined = edges[inside[edges] & inside[edges + 1]]
    starts[joined] = ends[joined] = True
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    return data, starts, ends, np.searchsorted(starts, offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the bytes from each start to its end."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(first[-1] + lengths[-1], dtype=np.int64) - np.repeat(first, lengths)
    packed = data[place + np.repeat(starts, lengths)].astype(np.uint64)
    packed += np.uint64(1)
    packed *= np.cumprod(np.full(int(lengths.max()), _BASE, dtype=np.uint64))[place]
    return mix(np.add.reduceat(packed, first))


def words(texts: pa.Array, solid: np.ndarray = NON_BLANK) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, A-Z lower-cased, and the offsets of each text's words."""
    data, starts, ends, counts = spans(texts, solid)
    return hash_spans(_LOWER[data], starts, ends), counts


def shingles(hashes: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words inside one text, in order, and each text's offsets among them.

    A text with fewer words, but at least one, has a single run: all of its words.
    """
    n = np.diff(counts)
    runs = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    offsets = np.concatenate(([0], np.cumsum(runs)))
    first = np.repeat(counts[:-1] - offsets[:-1], runs) + np.arange(offsets[-1])
    last = np.repeat(counts[1:], runs)
    padded = np.append(hashes, np.zeros(size, np.uint64))
    out = np.zeros(len(first), np.uint64)
    for k in range(size):
        out = mix(out * _BASE + np.where(first + k < last, padded[first + k], np.uint64(k + 1)))
    return out, offsets


def distinct_sorted(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct values in ascending order."""
    values = values.copy()
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        values[a:b].sort()
    keep = np.ones(len(values), bool)
    keep[1:] = values[1:] != values[:-1]
    keep[offsets[:-1][offsets[:-1] < len(values)]] = True
    return values[keep], np.concatenate(([0], np.cumsum(keep)))[offsets]
