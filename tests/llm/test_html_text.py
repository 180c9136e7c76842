"""Main text of ordinary pages, and what only the repeats of a site reveal.  All pages are made up for the test."""

import numpy as np
import pytest

from partsflow.llm import html_text

STORY = "The quick brown fox jumped over a lazy dog on that day."


@pytest.mark.parametrize("page", [
    f'<div class="has-sidebar"><article><p>{STORY}</p></article></div>',
    f'<div class="overflow-hidden"><main><p>{STORY}</p></main></div>',
    f"<article><p title=don't>{STORY}</p></article><p>It's outside</p>",
    f'<article><h1 class="article-header">{STORY}</h1></article>',
    f'<article><a href="/hidden-gems">{STORY}</a></article>',
    f'<article><p data-x="a > b">{STORY}</p><p hidden>no</p><div style="color:red; display: none">no</div></article>',
    f'<div class="post-title"><span class="no-ads">{STORY}</span></div><div class="site-header">menu</div><div class="top ads">buy</div>',
])
def test_ordinary_pages_keep_their_article(page):
    assert html_text.blocks(page)[0] == [STORY]


def test_unclosed_tag_takes_no_time():
    html_text.blocks("<p " + 'a="b" ' * 5000)


def prose(seed, n):
    return " ".join(f"w{x}" for x in np.random.default_rng(seed).integers(0, 5000, n))


def test_only_repeats_tell_the_notice_from_the_text(spark, monkeypatch):
    """No markup names the notice; it goes where other pages of the host have it, in whichever part of the host they are."""
    notice, short = prose(1, 40), "Call us now on this number, friends and neighbours"
    pages = [(i, f"https://one.example/{i}", f"<div>{notice}</div><div>{prose(100 + i, 60)}</div><div>{short}</div>") for i in range(12)]
    pages += [(99, "https://two.example/1", f"<div>{notice}</div>"), (100, None, None)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    want = {i: prose(100 + i, 60) for i in range(12)} | {99: notice, 100: ""}
    for part in (500, 1):
        monkeypatch.setattr(html_text, "HOST_PAGES", part)
        assert {r["page_id"]: r["text"] for r in html_text.main_texts(df).collect()} == want


def test_results_do_not_depend_on_how_a_host_is_divided(spark, monkeypatch):
    """Pages share passages of 8 to 30 words inside longer blocks; one suffix array and many parts find the same ones."""
    pages = []
    for i in range(24):
        shared = prose(i % 8, 8 + 3 * (i % 8))
        pages.append((i, f"https://one.example/{i}", f"<div>{prose(200 + i, 2)} {shared} {prose(300 + i, i % 5)}</div><div>{prose(100 + i, 60)}</div>"))
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    results = []
    for part in (500, 5, 1):
        monkeypatch.setattr(html_text, "HOST_PAGES", part)
        results.append(sorted(html_text.main_texts(df).collect()))
    assert results[0] == results[1] == results[2]
    assert sum(prose(200 + i, 2) in r["text"] for i, r in enumerate(results[0])) not in (0, 24)


def test_winnowing_picks_the_same_runs_of_a_shared_passage():
    rng = np.random.default_rng(2)
    shared = rng.integers(0, 2**63, 60).astype(np.uint64)
    pages = [np.concatenate([rng.integers(0, 2**63, n).astype(np.uint64), shared, rng.integers(0, 2**63, 9).astype(np.uint64)]) for n in (5, 33)]
    chosen = html_text.winnowed(np.concatenate(pages), np.repeat([0, 1], [len(p) for p in pages]))
    every = np.concatenate(pages)
    picked = [set(every[chosen[(chosen < len(pages[0])) == first]].tolist()) & set(shared.tolist()) for first in (True, False)]
    assert len(picked[0] & picked[1]) >= 60 // html_text.WINDOW and len(chosen) < len(every) / 4


def test_shuffled_pages_take_less_room_and_stay_whole():
    page = [" ".join(f"word{w}" for w in np.random.default_rng(k).integers(0, 500, 60)) for k in range(5)]
    tight, quick = html_text.packed(page), html_text.packed(page, html_text.QUICK)
    assert len(tight) < len(quick)
    assert html_text.unpacked(tight) == html_text.unpacked(quick) == page
