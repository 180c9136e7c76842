"""Rule-based quality decisions for every document, with DataFrame functions only.

Plain counts (repeated lines, repeated five-word windows, symbols) reject the obvious cases.  The rest is decided by a
hashed n-gram log-likelihood ratio: hashes of words and word pairs are counted in trusted documents and in the whole corpus,
and a document is kept if its n-grams are on average likely enough under the trusted counts.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partsflow.llm.texts import table

#: Hash buckets of the two n-gram distributions, and the pseudo-count of each bucket.
BUCKETS = 1 << 14
SMOOTHING = 1.0
#: Size of the bitmap of trusted ids: 512 KB.
BITS = 1 << 22
#: Documents below this mean log-likelihood ratio per n-gram are rejected.
LEAST_RATIO = -0.1
WINDOW = 5
BLANKS = " \t\n\x0b\f\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body refers to it."""
    return F.transform(F.array(value), body)[0]


def split_words(text: Column) -> Column:
    """Words between blanks; an empty array for null, empty and blank texts."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def word_hashes(words: Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def pair_hashes(hashes: Column) -> Column:
    """Hash of every word with its right neighbour; the last one stands alone."""
    return F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + 1)))


def window_hashes(pairs: Column) -> Column:
    """Hash of every full run of ``WINDOW`` (five) words, from the hashes of their pairs."""
    full = F.slice(pairs, 1, F.greatest(F.size(pairs) - WINDOW + 1, F.lit(0)))
    return F.transform(full, lambda x, i: F.xxhash64(x, F.get(pairs, i + 2), F.get(pairs, i + 3)))


def repeated_words(windows: Column) -> Column:
    """Number of words inside windows that occur at least twice in the text, the first time included.

    ``windows`` has the hash of each full window of ``WINDOW`` words, in order.
    """
    def covered(windows: Column) -> Column:
        numbered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = let(numbered, lambda s: F.transform(
            F.filter(s, lambda x, j: F.coalesce(F.get(s, j - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(F.get(s, j + 1)["h"] == x["h"], F.lit(False))),
            lambda x: x["i"]))
        return let(F.sort_array(again), lambda p: F.aggregate(
            F.transform(p, lambda at, j: F.least(F.lit(WINDOW), F.coalesce(F.get(p, j + 1) - at, F.lit(WINDOW)))),
            F.lit(0), lambda total, n: total + n))

    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(covered(windows))


def trusted_documents(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose ``doc_id`` is in ``trusted``.

    A bitmap of the trusted ids, of fixed size, first leaves out most other documents where they lie.  So the join moves
    little more than the texts that it returns; it decides where two ids share a bit.
    """
    chosen = trusted.select("doc_id").filter(F.col("doc_id").isNotNull()).distinct()

    def place(doc_id: Column) -> Column:
        return F.pmod(F.xxhash64(doc_id), F.lit(BITS))

    flags = chosen.groupBy(F.shiftright(place(F.col("doc_id")), 6).alias("at")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(xxhash64(doc_id), {BITS}) & 63 AS int))")).alias("bits")).collect()
    words = dict.fromkeys(range(BITS // 64), 0) | {r["at"]: r["bits"] for r in flags}
    bitmap = F.split(F.lit(",".join(map(str, words.values()))), ",").cast("array<long>")
    here = place(F.col("doc_id"))
    flagged = F.getbit(F.get(bitmap, F.shiftright(here, 6).cast("int")), here.bitwiseAND(F.lit(63)).cast("int")) == 1
    return docs.filter(flagged).join(chosen.hint("merge"), "doc_id")


def likelihood_ratios(docs: DataFrame, trusted: DataFrame) -> Column:
    """Log-likelihood ratio of each bucket, target over corpus, as a constant array.

    All documents are counted where they lie, and all trusted ones once more for the target; only the count per bucket, a
    fixed number of rows, reaches the driver.
    """
    def counts(rows: DataFrame) -> list[int]:
        grams = rows.select(F.explode(let(word_hashes(split_words(F.col("text"))), lambda h: F.concat(h, pair_hashes(h)))).alias("gram"))
        found = {r["bucket"]: r["count"] for r in grams.groupBy(F.pmod("gram", F.lit(BUCKETS)).alias("bucket")).count().collect()}
        return [found.get(b, 0) for b in range(BUCKETS)]

    corpus, target = counts(docs.select("text")), counts(trusted_documents(docs.select("doc_id", "text"), trusted))
    all_corpus, all_target = sum(corpus) + SMOOTHING * BUCKETS, sum(target) + SMOOTHING * BUCKETS
    ratios = [math.log((t + SMOOTHING) / all_target) - math.log((c + SMOOTHING) / all_corpus) for t, c in zip(target, corpus, strict=True)]
    return F.split(F.lit(",".join(f"{r:.5f}" for r in ratios)), ",").cast("array<float>")


def judge(docs: DataFrame, ratios: Column, least: float = LEAST_RATIO, into: str = "rules") -> DataFrame:
    """All rows and columns of ``docs`` plus a struct column ``into`` with the counts, the ratio and the decision.

    Null, empty and blank texts have no words and fail the plain counts.
    """
    text = F.coalesce(F.col("text"), F.lit(""))

    def counts(words: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

        def likelihood(grams: Column) -> Column:
            return F.aggregate(grams, F.lit(0.0), lambda total, h: total + F.get(ratios, F.pmod(h, F.lit(BUCKETS)).cast("int")))

        return let(word_hashes(words), lambda hashes: let(pair_hashes(hashes), lambda pairs: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            let(window_hashes(pairs), repeated_words).cast("long").alias("n_repeat_words"),
            ((likelihood(hashes) + likelihood(pairs)) / F.greatest(2 * F.size(words), F.lit(1))).alias("ratio"))))

    def decided(found: Column) -> Column:
        n, repeated = found["n_words"], found["n_repeat_words"]
        failed = (n < 10) | (100 * repeated > 20 * n)
        return found.withField("base_failed", failed).withField("kept", ~failed & (found["ratio"] >= least))

    # A generated column is computed once; a filter on a plain one would be pushed down and compute it again.
    return docs.drop(into).select("*", F.explode(F.array(let(let(split_words(F.col("text")), counts), decided))).alias(into))


def document_rules(spark: SparkSession, root: str) -> DataFrame:
    """Counts and keep-or-reject decision of every document; documents labelled good are the trusted ones."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    ratios = likelihood_ratios(docs, table(spark, root, "labels").filter("quality = 1"))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "ratio"]
    return judge(docs, ratios).select("doc_id", *[F.col(f"rules.{n}") for n in names])
