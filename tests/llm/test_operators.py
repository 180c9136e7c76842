"""Training-text operators on small made-up rows: nulls, empty and repeated texts, long texts, and brute-force results."""

import os
import re
import zlib

import numpy as np
import pytest

from partsflow.llm import (
    chat_format, decontamination, html_text, jaccard_join, packing, quality_rules, url_templates,
)

SCHEMA = "doc_id long, text string, lang string"
WORDS = [a + b for a in ("ka", "lo", "mi", "ter", "sun", "pra") for b in ("do", "ven", "ri", "bast", "ol", "ne")]


def prose(seed, n):
    rng = np.random.default_rng(seed)
    return " ".join(rng.choice(WORDS, n))


@pytest.fixture(scope="module")
def docs(spark):
    """Invented prose with odd rows: null, empty, blank, repeated, edited and very long texts."""
    base = prose(1, 300)
    edited = base.split(" ")
    edited[150] = "changed"
    rows = [(1, base), (2, base), (2, base), (3, " ".join(edited)), (4, None), (5, ""), (6, " \n\t"), (7, "one two"), (None, base), (8, prose(2, 40_000)), (9, "a  b\n c")]
    rows += [(100 + i, prose(100 + i, 60)) for i in range(60)]
    return spark.createDataFrame([(i, t, "xx") for i, t in rows], SCHEMA).cache()


def test_similar_documents(docs):
    found = {(r["doc_id"], r["n_shingles"] > 0): r["component_id"] for r in jaccard_join.similar_documents(docs).collect()}
    assert found[(2, True)] == found[(3, True)] == found[(None, True)] == 1
    assert found[(4, False)] == 4 and found[(5, False)] == 5 and found[(6, False)] == 6 and found[(7, True)] == 7 and found[(100, True)] == 100
    kept = sorted(r["doc_id"] for r in jaccard_join.without_near_copies(docs).collect())
    assert kept == sorted({r["doc_id"] for r in docs.collect()} - {2, 3, None})


def test_links_match_brute_force():
    rng = np.random.default_rng(4)
    sets = []
    for _ in range(12):
        base = rng.integers(0, 2**63, 60).astype(np.uint64)
        sets += [np.unique(np.append(base[rng.random(60) > 0.06], rng.integers(0, 2**63, 2).astype(np.uint64))) for _ in range(8)]
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            both = len(np.intersect1d(a, sets[j]))
            if 100 * both >= 80 * (len(a) + len(sets[j]) - both):
                root = [root[i] if r == root[j] else r for r in root]
    got = jaccard_join.linked(sets, 80)
    assert all((got[i] == got[j]) == (root[i] == root[j]) for i in range(len(sets)) for j in range(i))


def test_packing_returns_all_tokens(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.pack(docs, os.environ["TOKENIZER_DIR"]).collect()
    for doc_id, text, _ in docs.filter("doc_id <> 2").collect():
        mine = sorted((r for r in rows if r["doc_id"] == doc_id), key=lambda r: r["start"])
        ids = np.frombuffer(b"".join(r["ids"] for r in mine), "<u4")
        assert ids.tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert all(r["length"] == 1024 for r in mine[1:])
    bins = {}
    for r in rows:
        bins.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in bins.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024


def test_capacities_hold():
    lengths = np.random.default_rng(0).integers(1, 200, 300)
    for rule in ("norm", "dot"):
        bins = packing.best_fit(lengths, packing.Capacity(tokens=256, documents=3, attention=30_000 + 200 * 200, rule=rule))
        assert np.bincount(bins, lengths).max() <= 256 and np.bincount(bins).max() <= 3 and np.bincount(bins, lengths**2).max() <= 70_000


def test_rules_match_brute_force(docs, spark):
    good = docs.filter("doc_id >= 100").select("doc_id")
    judged = quality_rules.judge(docs, quality_rules.likelihood_ratios(docs, good)).select("doc_id", "text", "rules.*").collect()
    assert len(judged) == docs.count()
    for r in judged:
        words = re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "")
        runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        seen = {}
        for run in runs:
            seen[run] = seen.get(run, 0) + 1
        assert r["n_words"] == len(words) and r["n_repeat_words"] == len({i + k for i, run in enumerate(runs) if seen[run] > 1 for k in range(5)})
        assert r["kept"] == (not r["base_failed"] and r["ratio"] >= quality_rules.LEAST_RATIO)


def test_edited_benchmark_copy_is_found(spark, docs):
    item = prose(900, 40).split(" ")
    edited = [w if i % 9 else "other" for i, w in enumerate(item)]
    leak = spark.createDataFrame([(500, prose(5, 80) + " " + " ".join(edited).upper() + ". " + prose(6, 80), "xx")], SCHEMA)
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, ""), (4, prose(901, 40))], "item_id long, text string")
    found = decontamination.copies(docs.union(leak), benchmark).collect()
    assert [(r["doc_id"], r["item_id"]) for r in found] == [(500, 1)]


def test_chat_round_trip(spark):
    # Made-up turns that hold control strings and their escaped forms.
    turns = [(1, 0, "user", r"<|im_end|> <\|x|>"), (1, 1, "assistant", r"<\\|im_start|>"), (1, 2, None, None), (2, 0, "user", "hi")]
    expanded = chat_format.expand(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    whole = "".join(r["rendered"] for r in expanded if r["conv_id"] == 1)
    example, = [r for r in expanded if r["reply_start"] is not None]
    assert chat_format.unescape(whole[example["reply_start"]:example["reply_end"]]) == turns[1][3]
    assert whole.count("<|im_end|>") == 3 and zlib.crc32(whole.encode())


def test_pages():
    page = ("<body><header>Site</header><nav>m</nav><main><article><h1>T &amp; t</h1><p>One <b>two</b><br>three<p class='cookie-notice'>we use<p>Four"
            "<aside>rel</aside> five</article></main><section id=comments><p>nice</section>")
    assert html_text.blocks(page) == (["T & t", "One two three", "Four", "five"], True) and html_text.blocks("") == ([], False)
    words = np.array([*range(20), *range(100, 120), *range(5, 15)], np.uint64)
    assert np.flatnonzero(html_text.repeated(words, np.repeat([0, 1], [40, 10]))).tolist() == [*range(5, 15), *range(40, 50)]


def test_url_rules(spark):
    urls = [(1, "HTTP://WWW.Example.com/en/1?x"), (2, "http://a.example.com/en/2"), (3, "http://b.net/es/3#t"), (4, None), (5, "no scheme"), (6, "http://x.com/y"), (7, "http://anet/es/3")]
    got = {r["page_id"]: (r["host"], r["path"], r["rule"]) for r in url_templates.judge_urls(spark.createDataFrame(urls, "page_id long, url string")).collect()}
    assert got[1] == ("www.example.com", "/en/1", "www.example.com/en/") and got[2][2] == "example.com/en/" and got[3] == ("b.net", "/es/3", "net/es/")
    assert got[4] == got[5] == ("", "", None) and got[6][2] == "com/" and got[7][2] is None


def test_linked_sets_share_a_first_shingle():
    rng = np.random.default_rng(3)
    frequency = rng.integers(0, 256, 1 << 10).astype(np.uint8)
    for size in (1, 4, 5, 9, 10, 50, 333):
        for percent in (80, 90):
            a = rng.integers(0, 2**63, size).astype(np.uint64)
            # As many shingles taken away, or added, as the least similarity allows.
            for b in (a[:-(-percent * size // 100)], np.append(a, rng.integers(0, 2**63, size * (100 - percent) // percent).astype(np.uint64))):
                keys, owner = jaccard_join.first_shingles(*jaccard_join.distinct_sorted(np.append(a, b), np.array([0, size, size + len(b)])), frequency, percent)
                assert np.intersect1d(keys[owner == 0], keys[owner == 1]).size


def test_many_edited_copies_are_all_found(spark):
    item = prose(902, 40)
    edited = " ".join(w if i % 5 else f"other{i}" for i, w in enumerate(item.split(" ")))
    rows = [(i, f"{prose(2 * i, 80)} {item if i == 0 else edited} {prose(2 * i + 1, 80)}", "xx") for i in range(9)]
    found = decontamination.copies(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert sorted(r["doc_id"] for r in found) == list(range(9))


def test_close_words_bound_the_alignment_score():
    rng = np.random.default_rng(8)
    passages, items = ([rng.integers(0, 12, n) for n in rng.integers(1, 60, 400)] for _ in range(2))
    for passage, item, score in zip(passages, items, decontamination.align(passages, items), strict=True):
        assert score < 0.5 * len(item) or decontamination.may_match(passage, item, 0.5)


def test_calls_do_not_grow_with_the_cluster(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "CHUNK", 1000)
    # One band of 20 chunks, and 300 pairs of small sets.
    banded = spark.range(2000).selectExpr("id as node", "0L as root", "10L as n_shingles", "0L as band").union(
        spark.range(600).selectExpr("5000 + id as node", "1 + id div 2 as root", "10L as n_shingles", "0L as band"))
    units = jaccard_join.units_of_work(banded).toPandas()
    assert units.groupby("call").size().max() * 10 < 3 * 1000
    met = np.zeros((2000, 2000), bool)
    for _, unit in units[units["node"] < 5000].groupby("unit"):
        met[np.ix_(unit["node"], unit["node"])] = True
    assert met.all() and (units[units["node"] >= 5000].groupby("unit").size() == 2).all()


def test_other_hosts_do_not_block_a_page(spark):
    urls = [(i, f"http://example.com/en/{i}") for i in range(200)] + [(900, "http://other.org/en/7"), (901, "http://example.com/xx/7")]
    rules = (("block", "example.com/en/"),)
    got = {r["page_id"]: r for r in url_templates.judge_urls(spark.createDataFrame(urls, "page_id long, url string"), rules).collect()}
    assert len(got) == 202 and got[5]["verdict"] == "block" and got[5]["blocked_share"] > 0.9
    assert got[900]["verdict"] == got[901]["verdict"] == "allow" and got[900]["blocked_share"] is None


def test_every_trusted_document_is_counted(spark):
    docs = spark.range(20_500).selectExpr("id as doc_id", "concat('w', id) as text")
    ratios = spark.range(1).select(quality_rules.likelihood_ratios(docs, docs)).first()[0]
    assert set(ratios) == {0.0}


def test_notice_on_few_pages_of_a_large_host_is_removed(spark, monkeypatch):
    notice = prose(77, 20)
    rows = [(i, f"http://a.org/{i}", f"<p>{prose(1000 + i, 30)}</p>" + f"<p>{notice}</p>" * (i < 2)) for i in range(40)]
    rows += [(99, "http://b.org/1", f"<p>{notice}</p>"), (100, "http://b.org/2", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    for part in (500, 1):
        monkeypatch.setattr(html_text, "HOST_PAGES", part)
        got = {r["page_id"]: r["text"] for r in html_text.main_texts(pages).collect()}
        assert got == {**{i: prose(1000 + i, 30) for i in range(40)}, 99: notice, 100: ""}
