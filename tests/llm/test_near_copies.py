"""The whole near-copy join against brute force, on made-up texts with edited copies, shared passages and odd rows."""

import re

import numpy as np
import pytest

from partsflow.llm import jaccard_join


def brute(rows, percent, size):
    """``doc_id -> component`` by comparing all pairs."""
    sets = {}
    for doc, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        sets[doc] = {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())
    root = {d: d for d in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {d: low if r == high else r for d, r in root.items()}
    return {d: (len(sets[d]), root[d]) for d in sets}


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(11)

    def prose(n):
        return [f"w{x}" for x in rng.integers(0, 3000, n)]

    passage, rows = prose(60), []
    for group in range(12):
        base = prose(int(rng.integers(20, 400)))
        for _ in range(int(rng.integers(1, 9))):
            copy = list(base)
            for at in rng.integers(0, len(copy), len(copy) // 60):
                copy[at] = f"edit{rng.integers(0, 50)}"
            rows.append(" ".join(copy).upper() if rng.random() < 0.2 else " ".join(copy))
    # Unrelated texts that quote one passage, a few words, nothing at all, and one long text with its near copy.
    rows += [" ".join(prose(30) + passage + prose(30)) for _ in range(40)] + ["one", "One", "one two", "", " \n", None]
    long = prose(9000)
    rows += [" ".join(long), " ".join(long + ["end"])]
    return list(enumerate(rows))


@pytest.mark.parametrize("percent,size", [(80, 5), (90, 3)])
def test_components_match_brute_force(spark, rows, percent, size, monkeypatch):
    monkeypatch.setattr(jaccard_join, "CHUNK", 3000)
    found = jaccard_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), percent, size)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found.collect()} == brute(rows, percent, size)


def test_signatures_never_part_linked_sets():
    rng = np.random.default_rng(12)
    for size in (3, 70, 260, 5000):
        base = np.unique(rng.integers(0, 2**63, size).astype(np.uint64))
        sets = [base, base[: -(-9 * len(base) // 10)], np.unique(np.append(base, rng.integers(0, 2**63, len(base) // 9).astype(np.uint64)))]
        sets += [np.unique(rng.integers(0, 2**63, size).astype(np.uint64)) for _ in range(20)]
        maps, loads = zip(*map(jaccard_join.signature, sets), strict=True)
        root = jaccard_join.signature_links(list(maps), np.array(loads), np.array(list(map(len, sets))), 90, lambda i, j: True)
        assert root[0] == root[1] == root[2]
        assert size < 70 or len(set(root.tolist())) == 21
