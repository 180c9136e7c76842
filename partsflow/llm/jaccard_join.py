"""Exact Jaccard similarity join of documents on their word shingles, with signature trees.

Documents with equal shingle sets share one *print*, a 64-bit hash of the set; everything below works on prints.

1. Blocking without loss.  If every set is put in the same order and cut after the number of shingles in which it may
   differ, plus one, then any two linked sets share a shingle of these first ones.  The order is from rare to common,
   so passages that very many documents quote come last and hardly ever bring two of them together.  Sets that
   share a first shingle form a group.
2. Signature trees over groups.  Each set has a bitmap and a size.  They are the leaves of a tree whose nodes hold the OR of
   their bitmaps and the range of their sizes.  The tree is traversed against itself, and pairs of nodes that cannot overlap
   enough are skipped.  Sets that remain are put in the same cluster: documents that only quote the same passage part here,
   before any text has been moved.
3. Signature trees over clusters, with the whole sets: pairs that remain are compared exactly, unless other links already
   join them.
4. Links between sets give the components.

Groups and clusters are cut into bands of set size, as linked sets are of similar size.  Bands with many shingles are cut into
chunks and every two chunks are joined on their own, so no task holds a whole group.  Exact copies, however many, are a single set.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partsflow.llm.components import components
from partsflow.llm.texts import bitmap, distinct_sorted, flagged, mix, shingles, slices, table, where_flagged, words
from partsflow.session import small_batches, stage

#: Shingles of a chunk; a call compares two chunks of a large cluster, or several small clusters of this size together.
CHUNK = 1_000_000
LEAF, FAN = 16, 8
#: Size of the table of shingle frequencies: 16 MB.
SLOTS = 24


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    return distinct_sorted(*shingles(*words(texts), size))


def set_prints(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash of each set, whatever the order of its members; 0 for empty sets."""
    total = np.append(np.uint64(0), np.cumsum(values, dtype=np.uint64))
    sizes = np.diff(offsets)
    return np.where(sizes > 0, mix(total[offsets[1:]] - total[offsets[:-1]] + mix(sizes)), np.uint64(0)).view(np.int64)


def shingle_frequency(texts: DataFrame, size: int) -> np.ndarray:
    """How common shingles are in all texts, on a logarithmic scale from 0 to 255, at the low ``SLOTS`` bits of their hash.

    The table has a fixed size, so shingles share places.  It only sets the order in which ``first_shingles`` takes them,
    and any order loses no link.
    """
    width = 1 << 16

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Two bytes a place are enough: what is as common as that comes last anyway.
        counts = np.zeros(1 << SLOTS, np.uint16)
        for batch in batches:
            for part in slices(batch):
                values, _ = shingle_sets(part.column("text"), size)
                place, n = np.unique((values & np.uint64(len(counts) - 1)).astype(np.int32), return_counts=True)
                counts[place] = np.minimum(counts[place] + n, 65535)
        for i, block in enumerate(counts.reshape(-1, width)):
            if block.any():
                yield pa.RecordBatch.from_arrays([pa.array([i], pa.int32()), pa.array([pa.compress(block, "zstd", asbytes=True)])], names=["block", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, packed in zip(batch.column("block").to_pylist(), batch.column("counts"), strict=True):
                counts = np.frombuffer(pa.decompress(packed.as_buffer(), 2 * width, "zstd"), np.uint16)
                totals[i] = totals.get(i, 0) + counts.astype(np.uint64)
        for i, total in totals.items():
            scaled = np.minimum(6 * np.log2(1 + total), 255).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([pa.array([i], pa.int32()), pa.array([scaled.tobytes()])], names=["block", "counts"])

    schema = "block int, counts binary"
    frequency = np.zeros(((1 << SLOTS) // width, width), np.uint8)
    for block, scaled in texts.select("text").mapInArrow(count, schema).repartition("block").mapInArrow(add, schema).collect():
        frequency[block] = np.frombuffer(scaled, np.uint8)
    return frequency.reshape(-1)


def first_shingles(values: np.ndarray, offsets: np.ndarray, frequency: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The rarest shingles of each set, so many that sets as similar as ``percent`` share one, and the set each belongs to."""
    common = frequency[(values & np.uint64(len(frequency) - 1)).astype(np.int64)].astype(np.uint64)
    ranked, offsets = distinct_sorted((common << np.uint64(56)) | (values >> np.uint64(8)), offsets)
    sizes = np.diff(offsets)
    wanted = sizes + percent * -sizes // 100 + 1
    owner = np.repeat(np.arange(len(sizes)), sizes)
    first = np.arange(len(ranked)) - offsets[owner] < wanted[owner]
    return ranked[first], owner[first]


def signature(members: np.ndarray) -> tuple[np.ndarray, int]:
    """A set's bitmap, as bytes, and the most members that share a bit; larger sets have longer bitmaps."""
    bits = min(max(256, 1 << int(2 * len(members)).bit_length()), 1 << 14)
    counts = np.bincount((members & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits(counts > 0, bitorder="little"), int(counts.max())


def signature_links(maps: list[np.ndarray], loads: np.ndarray, sizes: np.ndarray, percent: int, same: Callable[[int, int], bool]) -> np.ndarray:
    """For each set the position of one set of its component, by traversing a signature tree against itself.

    Pairs of sets that their signatures allow are linked if ``same`` says so; it isn't asked about sets that are joined already.
    """
    n = len(maps)
    order = np.argsort(sizes, kind="stable")
    width = min(map(len, maps))
    # A bitmap folded in half is the bitmap that the set would have at half the length.
    flags = np.stack([np.bitwise_or.reduce(maps[i].reshape(-1, width)) for i in order]).view(np.uint64)
    sizes, load = sizes[order], np.array([loads[i] * (len(maps[i]) // width) for i in order])
    levels = [(flags, sizes, sizes, load)]
    for fan in (LEAF, *[FAN] * 20):
        below = levels[-1]
        at = np.arange(0, len(below[0]), fan)
        levels.append((np.bitwise_or.reduceat(below[0], at), np.minimum.reduceat(below[1], at), np.maximum.reduceat(below[2], at), np.maximum.reduceat(below[3], at)))
        if len(at) == 1:
            break
    root = np.arange(n)

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    def compare(a: slice, b: slice) -> None:
        if len({find(i) for s in (a, b) for i in range(s.start, s.stop)}) == 1:
            return
        need = percent * (sizes[a, None] + sizes[None, b]) / (100 + percent)
        only_a = np.bitwise_count(flags[a, None] & ~flags[None, b]).sum(2, dtype=np.int64)
        only_b = np.bitwise_count(~flags[a, None] & flags[None, b]).sum(2, dtype=np.int64)
        most = np.minimum(sizes[a, None] - only_a, sizes[None, b] - only_b)
        for i, j in np.argwhere(most >= need).tolist():
            i, j = i + a.start, j + b.start
            if i < j and (x := find(i)) != (y := find(j)) and same(order[i], order[j]):
                root[max(x, y)] = min(x, y)

    todo = [(len(levels) - 1, 0, 0)]
    while todo:
        level, i, j = todo.pop()
        ors, low, high, most_in_bit = levels[level]
        overlap = int(np.bitwise_count(ors[i] & ors[j]).sum()) * min(most_in_bit[i], most_in_bit[j])
        if i != j and (100 * high[i] < percent * low[j] or 100 * min(overlap, high[i]) < percent * low[j]):
            continue
        if level == 1:
            compare(slice(i * LEAF, min(n, i * LEAF + LEAF)), slice(j * LEAF, min(n, j * LEAF + LEAF)))
        else:
            below = len(levels[level - 1][0])
            todo += [(level - 1, p, q) for p in range(i * FAN, min(below, i * FAN + FAN)) for q in range(j * FAN, min(below, j * FAN + FAN)) if p <= q]
    out = np.empty(n, np.int64)
    out[order] = order[[find(i) for i in range(n)]]
    return out


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the position of one set of its component; links are exact."""
    def same(i: int, j: int) -> bool:
        both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
        return 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both)

    maps, loads = zip(*map(signature, sets), strict=True)
    return signature_links(list(maps), np.array(loads), np.array([len(s) for s in sets]), percent, same)


def units_of_work(banded: DataFrame) -> DataFrame:
    """``node, unit, call`` from ``node, root, n_shingles, band``: a unit joins two chunks of a cluster's band.

    Every two sets of a band meet in a unit.  Units of bands that are cut get a call each; the others share calls that
    hold about ``CHUNK`` shingles.  So a call's size does not depend on that of the cluster.
    """
    sizes = banded.groupBy("root", "band").agg(F.sum("n_shingles").alias("total"), F.count("*").alias("n")).filter("n > 1")
    sizes = sizes.withColumn("chunks", F.ceil(F.col("total") / CHUNK).cast("int"))
    shared_calls = (sizes.filter("chunks = 1").agg(F.sum("total")).first()[0] or 0) // CHUNK + 1
    members = banded.join(sizes, ["root", "band"]).withColumn("chunk", F.pmod(F.xxhash64("node"), F.col("chunks")).cast("int"))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    members = members.withColumn("unit", F.xxhash64("root", "band", F.least("chunk", "other"), F.greatest("chunk", "other")))
    return members.select("node", "unit", F.when(F.col("chunks") > 1, F.col("unit")).otherwise(F.pmod("unit", F.lit(shared_calls))).alias("call"))


def similar_documents(docs: DataFrame, percent: int = 80, size: int = 5) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``doc_id, text_key, n_shingles, component_id``.

    Two documents are linked if ``100 * shared >= percent * all`` of their distinct shingles of ``size`` words.  A text
    with fewer words is one shingle; one without words, or null, is linked with nothing.  ``component_id`` is the
    smallest ``doc_id`` that links lead to; ``text_key`` is ``xxhash64(text)``.  Rows that share an id are compared like any other rows.
    """
    if not 0 < percent < 100:
        raise ValueError("percent must lie between 0 and 100")
    spark, texts = docs.sparkSession, docs.select("doc_id", "text")
    small_batches(spark)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    frequency = shingle_frequency(texts, size)

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                values, offsets = shingle_sets(part.column("text"), size)
                sizes = np.diff(offsets)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("text_key"), pa.array(sizes), pa.array(set_prints(values, offsets), mask=sizes == 0)],
                    names=["doc_id", "text_key", "n_shingles", "print"])

    def keys(wanted: np.ndarray | None = None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        """First shingles and prints of all sets; with a bitmap ``wanted``, only the shingles that it has."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch):
                    values, offsets = shingle_sets(part.column("text"), size)
                    node = set_prints(values, offsets)
                    hashes, owner = first_shingles(values, offsets, frequency, percent)
                    # Exact copies within a part count once.
                    lead = np.zeros(len(node), bool)
                    lead[np.unique(node, return_index=True)[1]] = True
                    keep = lead[owner] if wanted is None else lead[owner] & flagged(wanted, hashes)
                    yield pa.RecordBatch.from_arrays([pa.array(hashes[keep].view(np.int64)), pa.array(node[owner[keep]])], names=["key", "node"])

        return run

    def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                values, offsets = shingle_sets(part.column("text"), size)
                node = set_prints(values, offsets)
                _, first = np.unique(node, return_index=True)
                first = first[(node[first] != 0) & flagged(gathered, node[first])]
                made = [signature(values[offsets[i]:offsets[i + 1]]) for i in first]
                yield pa.RecordBatch.from_arrays([pa.array(node[first]), pa.array([m.tobytes() for m, _ in made], pa.binary()), pa.array([n for _, n in made], pa.int64())],
                                                 names=["node", "bits", "load"])

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = set_prints(*shingle_sets(part.column("text"), size))
                _, first = np.unique(found, return_index=True)
                first = pa.array(np.sort(first[(found[first] != 0) & flagged(grouped, found[first])]))
                yield pa.RecordBatch.from_arrays([pa.array(found).take(first), part.column("text").take(first)], names=["node", "text"])

    def per_unit(group: pd.DataFrame, join: Callable[[pd.DataFrame], np.ndarray]) -> pd.DataFrame:
        out = []
        for _, unit in group.drop_duplicates(["unit", "node"]).groupby("unit"):
            root, node = join(unit), unit["node"].to_numpy()
            out.append(pd.DataFrame({"a": node, "b": node[root]})[root != np.arange(len(root))])
        return pd.concat(out)

    def alike(group: pd.DataFrame) -> pd.DataFrame:
        return per_unit(group, lambda unit: signature_links(
            [np.frombuffer(b, np.uint8) for b in unit["bits"]], unit["load"].to_numpy(), unit["n_shingles"].to_numpy(), percent, lambda i, j: True))

    def verify(group: pd.DataFrame) -> pd.DataFrame:
        def join(unit: pd.DataFrame) -> np.ndarray:
            values, offsets = shingle_sets(pa.array(unit["text"], pa.string()), size)
            return linked([values[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True)], percent)

        return per_unit(group, join)

    def banded(members: DataFrame) -> DataFrame:
        """``node, root, n_shingles, band``: linked sets lie in the same or in neighbouring bands of size, and each unit has two."""
        band = F.floor(F.log("n_shingles") / (1.001 * math.log(100 / percent)))
        return members.join(sizes, "node").select("node", "root", "n_shingles", F.explode(F.array(band, band + 1)).alias("band"))

    all_prints = stage(spark, texts.withColumn("text_key", F.xxhash64("text")).mapInArrow(prints, f"doc_id {id_type}, text_key long, n_shingles long, print long"), "prints")
    sizes = all_prints.filter("print is not null").select(F.col("print").alias("node"), "n_shingles").distinct()
    # A group is named by its first and last set.  Groups with the same name become one, which only adds pairs to look at.
    first = texts.mapInArrow(keys(), "key long, node long")
    shared = stage(spark, first.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")).filter("low < high"), "shared-keys")
    some = texts.mapInArrow(keys(bitmap(shared, "key")), "key long, node long")
    groups = stage(spark, some.join(shared, "key").select(F.xxhash64("low", "high").alias("root"), "node").distinct(), "groups")
    gathered = bitmap(groups, "node")
    signed = texts.mapInArrow(signatures, "node long, bits binary, load long").dropDuplicates(["node"])
    units = units_of_work(stage(spark, banded(groups), "members"))
    near = signed.join(units.join(sizes, "node"), "node").groupBy("call").applyInPandas(alike, "a long, b long")
    clusters = stage(spark, components(spark, near), "clusters")
    grouped = bitmap(clusters, "node")
    # One text stands for all its copies before they meet in a unit.
    unique = texts.mapInArrow(named, "node long, text string").groupBy("node").agg(F.first("text").alias("text"))
    links = unique.join(units_of_work(stage(spark, banded(clusters), "members")), "node").groupBy("call").applyInPandas(verify, "a long, b long")
    roots = components(spark, links)
    joined = all_prints.join(roots.withColumnRenamed("node", "print"), "print", "left").withColumn("root", F.coalesce("root", "print"))
    smallest = joined.filter("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return joined.join(smallest, "root", "left").select(
        "doc_id", "text_key", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def without_near_copies(docs: DataFrame, percent: int = 80, size: int = 5) -> DataFrame:
    """The rows of ``docs`` with one document of each group of similar ones: that with the smallest ``doc_id``.

    Documents without words are no one's copies and stay.  Rows that repeat an id and its text are one document.
    """
    found = stage(docs.sparkSession, similar_documents(docs, percent, size), "similar")
    copy = (F.col("n_shingles") > 0) & ~F.col("doc_id").eqNullSafe(F.col("component_id"))
    grouped = found.groupBy("component_id").agg(F.count("*").alias("n")).filter("n > 1")
    flags = bitmap(found.join(grouped, found["component_id"].eqNullSafe(grouped["component_id"]), "left_semi"), "text_key")
    key = "key" + "_" * max(map(len, docs.columns))
    keyed = docs.withColumn(key, F.xxhash64("text"))
    keys = found.filter(~copy).select(F.col("doc_id").alias("kept_id"), F.col("text_key").alias("kept_key")).distinct()
    # Only documents that may have a copy are shuffled.
    some = where_flagged(keyed, key, flags, wanted=True)
    some = some.join(keys, some["doc_id"].eqNullSafe(keys["kept_id"]) & (some[key] == keys["kept_key"]), "left_semi")
    return where_flagged(keyed, key, flags, wanted=False).union(some.dropDuplicates(["doc_id", key])).drop(key)


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 90% of their three-word shingles."""
    return similar_documents(table(spark, root, "documents"), percent=90, size=3).drop("text_key")
