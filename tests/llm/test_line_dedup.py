"""Removal of shared lines against a plain version, and odd rows."""

import pytest

from partsflow.llm import line_dedup
from tests.oracle import assert_same

NOTICE = "This notice stands in very many of the made-up documents"
BLANKS = " \t\n\x0b\f\r"


def plain(rows, least_chars=40, least_documents=5):
    """Expected ``(n_lines, n_dropped, text)`` of every row, in order."""
    def key(line):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(BLANKS))

    holders = {}
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(-1 if doc is None else doc)
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < least_chars or len(holders[key(x)]) < least_documents or max(holders[key(x)]) == (-1 if doc is None else doc)]
        out.append((len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


@pytest.fixture(scope="module")
def rows():
    shared = [f"{word} is a line that some of the made-up documents share" for word in ("One", "Two", "Ünlike", "Four")]
    rows = [(i, "\n".join([f"Line of its own {i}", NOTICE, *shared[: i % 5], "", NOTICE.upper() + " \t", "end"])) for i in range(40)]
    rows += [(None, NOTICE), (50, None), (51, ""), (52, "\n\n"), (53, "\n".join([NOTICE] * 300 + ["tail"])), (54, NOTICE + "\ntail"), (54, "other text\n" + NOTICE), (54, NOTICE + "\ntail")]
    return rows


def test_lines_match_a_plain_version(spark, rows):
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], "doc_id long, text string, position string, line_dedup string")
    found = line_dedup.without_repeated_lines(docs)
    assert found.columns == ["doc_id", "text", "position", "line_dedup"]
    got = [(r["doc_id"], r["text"], *r["line_dedup"]) for r in found.collect()]
    want = [(*r, *p) for r, p in zip(rows, plain(rows), strict=True)]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_common_lines_change_no_result(spark, rows, monkeypatch):
    many = rows + [(1000 + i, f"{NOTICE}\nnumber {i}") for i in range(2000)]
    docs = spark.createDataFrame(many, "doc_id long, text string")
    keys = line_dedup.line_keys(docs, 40)
    assert line_dedup.common_lines(keys).count() == 1
    got = [(r["doc_id"], r["text"], *r["line_dedup"]) for r in line_dedup.without_repeated_lines(docs).collect()]
    assert sorted(got, key=repr) == sorted([(*r, *p) for r, p in zip(many, plain(many), strict=True)], key=repr)


def test_empty_table(spark):
    assert line_dedup.without_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_query_matches_sql(spark, request, scale):
    root = request.getfixturevalue(scale)
    assert_same(line_dedup.document_lines(spark, root), root, line_dedup.DOCUMENT_LINES_SQL)
