"""Main text of web pages, from markup and from a suffix array over each host's pages.

Markup decides most text: elements such as ``nav`` or ``form``, and names such as ``sidebar`` or ``comments``, are not
part of the article; what ``article`` or ``main`` encloses is.  For text that markup leaves open, the pages of a host are
concatenated as one stream of words, and its suffixes are sorted by their first ``RUN`` words.  Neighbours that agree but
stem from distinct pages show what the site repeats; open blocks that such runs cover are boilerplate.

Large hosts are sorted in parts, and the parts are told which of their runs stand in others, so a host's size changes no
result.  Winnowing (Schleimer et al., 2003) keeps that exchange small: it selects sequences of ``ANCHOR`` words, one in every
run at least, the same ones wherever the run stands.  Only runs whose own one is found in several parts are compared.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partsflow.llm.texts import BITS, bitmap, flagged, mix, shingles, table, words
from partsflow.session import small_batches

#: Words of the shortest repeated run, and the share of a block's words that runs must cover to remove it.
RUN, COVERED = 8, 0.8
#: Words of the sequences that tell which runs may stand in several parts of a host, and how many of them a run has.
ANCHOR = 4
RUN_ANCHORS = RUN - ANCHOR + 1
#: Neighbours of which winnowing selects one unless told otherwise.
WINDOW = 48
#: Groups, by the high bits of their hash, that the selected sequences are counted in.
SLOT_BITS = 10
#: Pages whose suffixes are sorted together; larger hosts are split by a hash of the page, and the parts compared.
HOST_PAGES, CALL_PAGES = 500, 500
#: Pages are counted per group of hosts, not per host, so that the counts have a fixed size.
HOST_GROUPS = 1 << 14
#: Compression levels of texts that are shuffled, and of those that the same task reads again.
TIGHT, QUICK = 6, 1

_TOKEN = re.compile(r"<!--.*?(?:-->|$)|<(script|style|noscript|template|textarea|iframe|svg)\b[^>]*>.*?(?:</\1\s*>|$)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)>|<[!?][^>]*>", re.S | re.I)
_ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
#: Class names that say what an element has or how it looks, or that name a part of the article itself.
_HARMLESS = re.compile(r"^(?:has|with|without|no|is|overflow|col|row)[-_]|(?:article|post|entry|story|content)[-_]?(?:header|title|heading)|^(?:header|title)[-_](?:article|post|entry)", re.I)
#: Elements and parts of class, id and role names that mark text outside the article.
_OUTSIDE = frozenset("nav header footer aside form button select dialog menu head title".split())
_MARKS = frozenset("ad ads advert advertisement banner sponsored promo cookie cookies consent notice notices alert popup modal newsletter subscribe signup "
                   "sidebar widget menu nav navbar navigation breadcrumb breadcrumbs pagination pager header footer masthead comment comments respond "
                   "disqus share sharing social related recommended toolbar search login".split())
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())


def _marked(name: str, attributes: str, in_article: bool) -> bool:
    """Whether a tag opens something outside the article: by its name, by being hidden, or by its class, id, role or label."""
    if name in _OUTSIDE:
        return not (in_article and name == "header")
    if not attributes or name in ("html", "body", "article", "main"):
        return False
    for m in _ATTRIBUTE.finditer(attributes):
        key, value = m[1].lower(), (m[2] or m[3] or m[4] or "").lower()
        if key == "hidden" and value != "false" or key == "style" and re.search(r"display\s*:\s*none", value):
            return True
        if key in ("class", "id", "role", "aria-label"):
            names = [n for n in value.split() if not _HARMLESS.search(n)]
            if _MARKS.intersection(re.split(r"[^a-z]+", " ".join(names))):
                return True
    return False


def blocks(page: str) -> tuple[list[str], bool]:
    """Texts of the page's blocks outside marked elements, and whether ``article`` or ``main`` encloses them.

    If a page has such an element, only what it encloses is returned.
    """
    article, body, text, at = [], [], [], 0
    skipped, depth, inside = "", 0, 0

    def close() -> None:
        joined = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if joined:
            (article if inside else body).append(joined)

    for m in _TOKEN.finditer(page):
        if not skipped:
            text.append(page[at:m.start()])
        at, name = m.end(), (m[3] or "").lower()
        if not name:
            continue
        if skipped:
            if name == skipped:
                depth += -1 if m[2] else 1
            if depth == 0 or skipped in ("p", "li") and name not in _INLINE:
                skipped = ""
            if skipped or m[2]:
                continue
        if name in _INLINE:
            if name == "br":
                text.append(" ")
            if m[2] or name in _VOID or not _marked(name, m[4], inside > 0):
                continue
        else:
            close()
        if m[2]:
            inside -= name in ("article", "main") and inside > 0
        elif name not in _VOID and _marked(name, m[4], inside > 0):
            skipped, depth = name, 1
        else:
            inside += name in ("article", "main")
    if not skipped:
        text.append(page[at:])
    close()
    return (article, True) if article else (body, False)


def run_words(starts: np.ndarray, n: int) -> np.ndarray:
    """Flags of ``n`` words: those inside the runs that begin at ``starts``."""
    marks = np.zeros(n + 1, np.int64)
    np.add.at(marks, starts, 1)
    np.add.at(marks, starts + RUN, -1)
    return np.cumsum(marks)[:n] > 0


def page_runs(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first word and page of every run of ``RUN`` words inside a page; ``counts`` has the pages' offsets."""
    runs, offsets = shingles(hashes, counts, RUN)
    page = np.repeat(np.arange(len(counts) - 1), np.diff(offsets))
    whole = np.diff(counts)[page] >= RUN
    return runs[whole], (np.arange(len(runs)) - offsets[page] + counts[page])[whole], page[whole]


def winnowed(runs: np.ndarray, page: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """Positions of the runs that are the least of ``window`` neighbours on their page; all of them on shorter pages."""
    if not len(runs):
        return np.zeros(0, np.int64)
    short = np.bincount(page)[page] < window
    if len(runs) < window:
        return np.flatnonzero(short)
    windows = np.lib.stride_tricks.sliding_window_view(runs, window)
    least = windows.argmin(1) + np.arange(len(windows))
    return np.union1d(np.flatnonzero(short), least[page[:len(windows)] == page[window - 1:]])


def packed(blocks: list[str], level: int = TIGHT) -> bytes:
    """A page's blocks, which have no line feeds, compressed: most of what is shuffled is text."""
    return pa.Codec("zstd", compression_level=level).compress("\n".join(blocks).encode(), asbytes=True)


def unpacked(page: bytes) -> list[str]:
    """The blocks of a ``packed`` page."""
    text = pa.CompressedInputStream(pa.BufferReader(page), "zstd").read().decode()
    return text.split("\n") if text else []


def site_keys(hashes: np.ndarray, site: np.ndarray) -> np.ndarray:
    """Hashes that are the same on one host only."""
    return mix(hashes + mix(site.view(np.uint64)))


def repeated(hashes: np.ndarray, page: np.ndarray) -> np.ndarray:
    """Flags of the words inside runs of ``RUN`` words that stand on two or more distinct pages of the stream."""
    n = len(hashes)
    covered = np.zeros(n, bool)
    if n < RUN:
        return covered
    _, rank = np.unique(hashes, return_inverse=True)
    length = 1
    while length < RUN:  # prefix doubling: rank suffixes by twice as many words, RUN at most
        step = min(length, RUN - length)
        later = np.append(rank[step:], np.zeros(step, rank.dtype))
        _, rank = np.unique(rank * np.int64(n + 1) + later, return_inverse=True)
        length += step
    whole = np.flatnonzero(page[:n - RUN + 1] == page[RUN - 1:])
    suffixes = whole[np.lexsort((page[whole], rank[whole]))]
    if not len(suffixes):
        return covered
    first = np.flatnonzero(np.append(True, np.diff(rank[suffixes]) != 0))
    last = np.append(first[1:], len(suffixes)) - 1
    shared = np.repeat(page[suffixes[first]] != page[suffixes[last]], last - first + 1)
    return run_words(suffixes[shared], n)


def main_texts(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars, repeated_share`` for every row of ``pages`` (``page_id``, ``url``, ``html``).

    Blocks are joined by blank lines; character references are decoded and white space inside a block is one space.
    A page without text, or with null html, has an empty text.  ``repeated_share`` is the share of the text's words in
    runs that other pages of the host repeat.  Text that an article encloses is kept even where other pages repeat it.
    """
    small_batches(pages.sparkSession)
    ids = f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string"

    def parse(level: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for k in range(0, batch.num_rows, 500):
                    part = batch.slice(k, 500)
                    found = [blocks(x.as_py() or "") for x in part.column("html")]
                    yield pa.RecordBatch.from_arrays(
                        [part.column("page_id"), part.column("url"), pa.array([packed(f[0], level) for f in found], pa.binary()), pa.array([f[1] for f in found])],
                        names=["page_id", "url", "blocks", "enclosed"])
        return run

    def host_words(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Hashes of a batch's words, the pages' offsets, and each page's host and part."""
        texts = pa.array([unpacked(x) for x in batch.column("blocks").to_pylist()], pa.list_(pa.string()))
        hashes, offsets = words(texts.flatten())
        ends = np.append(0, np.cumsum(texts.value_lengths().to_numpy(zero_copy_only=False))).astype(np.int64)
        return hashes, offsets[ends], *(batch.column(c).to_numpy(zero_copy_only=False) for c in ("site", "call"))

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, counts, site, call = host_words(batch)
            grams, offsets = shingles(hashes, counts, ANCHOR)
            page = np.repeat(np.arange(len(site)), np.diff(offsets))
            chosen = winnowed(grams, page, RUN_ANCHORS)
            key, page = site_keys(grams[chosen], site[page[chosen]]), page[chosen]
            _, first = np.unique(mix(key + mix(call[page].astype(np.uint64))), return_index=True)
            # Two copies tell that several parts, or batches, have it.
            key, n = np.unique(key[first], return_counts=True)
            key = np.repeat(key, np.minimum(n, 2))
            slots, at = np.unique(key >> np.uint64(64 - SLOT_BITS), return_index=True)
            low = pa.py_buffer(key.astype("<u4"))
            prints = pa.Array.from_buffers(pa.binary(), len(slots), [None, pa.py_buffer((4 * np.append(at, len(key))).astype(np.int32)), low])
            yield pa.RecordBatch.from_arrays([pa.array(slots.astype(np.int32)), prints], names=["slot", "prints"])

    def found_again(frame: pd.DataFrame) -> pd.DataFrame:
        prints, n = np.unique(np.frombuffer(b"".join(frame["prints"]), "<u4"), return_counts=True)
        return pd.DataFrame({"key": prints[n > 1].astype(np.int64)})

    def shared_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, counts, site, call = host_words(batch)
            runs, starts, page = page_runs(hashes, counts)
            if len(runs):
                grams, offsets = shingles(hashes, counts, ANCHOR)
                least = np.lib.stride_tricks.sliding_window_view(grams, RUN_ANCHORS).min(1)[starts - counts[page] + offsets[page]]
                maybe = flagged(present, site_keys(least, site[page]))
                runs, page = runs[maybe], page[maybe]
            key = site_keys(runs, site[page])
            _, first = np.unique(mix(key + mix(call[page].astype(np.uint64))), return_index=True)
            yield pa.RecordBatch.from_arrays([pa.array(key[first].view(np.int64)), pa.array(call[page[first]])], names=["key", "call"])

    def clean(frame: pd.DataFrame, elsewhere: pd.DataFrame) -> pd.DataFrame:
        out, known = [], elsewhere["key"].to_numpy(np.int64).view(np.uint64)
        for site, pages in frame.groupby("site"):
            texts = [unpacked(b) for b in pages["blocks"]]
            n_blocks = np.array([len(t) for t in texts])
            hashes, offsets = words(pa.array([b for t in texts for b in t], pa.string()))
            owner = np.repeat(np.arange(len(texts)), n_blocks)
            flags = repeated(hashes, np.repeat(owner, np.diff(offsets)))
            if len(known):
                runs, starts, _ = page_runs(hashes, offsets[np.append(0, np.cumsum(n_blocks))])
                flags |= run_words(starts[np.isin(site_keys(runs, np.array([site], np.int64)), known)], len(hashes))
            covered = np.append(0, np.cumsum(flags))
            inside, size = covered[offsets[1:]] - covered[offsets[:-1]], np.diff(offsets)
            keep = pages["enclosed"].to_numpy(bool)[owner] | (inside < COVERED * size) if len(owner) else np.zeros(0, bool)
            at = np.append(0, np.cumsum(n_blocks))
            text = ["\n\n".join([b for b, k in zip(t, keep[a:a + len(t)], strict=True) if k]) for t, a in zip(texts, at, strict=False)]
            shared, every = (np.bincount(owner, x * keep, len(texts)) for x in (inside, size))
            out.append(pages[["page_id", "url"]].assign(text=text, n_chars=[len(t) for t in text], repeated_share=shared / np.maximum(every, 1)))
        return pd.concat(out) if out else pd.DataFrame(columns=["page_id", "url", "text", "n_chars", "repeated_share"])

    host = F.lower(F.coalesce(F.regexp_extract("url", r"://([^/?#]*)", 1), F.lit("")))
    group = F.pmod(F.xxhash64(host), F.lit(HOST_GROUPS)).cast("int")
    sizes = {r["g"]: r["count"] for r in pages.groupBy(group.alias("g")).count().collect()}
    largest = max(sizes.values(), default=0)
    calls = max(sum(sizes.values()) // CALL_PAGES + 1, -(-largest // HOST_PAGES))
    parts = F.get(F.split(F.lit(",".join(str(-(-sizes.get(g, 0) // HOST_PAGES)) for g in range(HOST_GROUPS))), ",").cast("array<int>"), group)
    # A host's parts are at most as many as the calls, and each goes to another one.
    part = F.pmod(F.xxhash64("page_id", "url"), parts)

    def placed(level: int) -> DataFrame:
        parsed = pages.select("page_id", "url", "html").mapInArrow(parse(level), f"{ids}, blocks binary, enclosed boolean")
        return parsed.select("*", F.xxhash64(host).alias("site"), parts.alias("parts")).withColumn(
            "call", F.pmod(F.pmod("site", F.lit(calls)) + part, F.lit(calls)).cast("int"))

    divided = placed(QUICK).filter("parts > 1").select("site", "call", "blocks")
    present = np.zeros(1 << (BITS - 5), "<u4")
    if largest > HOST_PAGES:
        present = bitmap(divided.mapInArrow(anchors, "slot int, prints binary").groupBy("slot").applyInPandas(found_again, "key long"), "key")
    found = divided.mapInArrow(shared_runs, "key long, call int")
    # A part of a host stands once for each of its runs, however many of its pages have them.  Runs are shuffled as they are:
    # few are found twice in a task, and sets of one call each would take more room.
    shared = found.repartition("key").groupBy("key").agg(F.collect_set("call").alias("calls")).filter(F.size("calls") > 1)
    elsewhere = shared.select("key", F.explode("calls").alias("call"))
    return placed(TIGHT).select("call", "site", "page_id", "url", "blocks", "enclosed").groupBy("call").cogroup(elsewhere.groupBy("call")).applyInPandas(
        clean, f"{ids}, text string, n_chars long, repeated_share double")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    return main_texts(table(spark, root, "pages"))
