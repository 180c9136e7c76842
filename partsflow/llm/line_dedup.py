"""Removal of lines that many documents share, with DataFrame functions only.

Texts never leave their place to find the repeats.  Each line long enough to count becomes a hash; hashes are partitioned by
range and sorted by document, latest first, and by position.  One pass over each run keeps the first document's lines and
marks the others.  The marks come back as a sparse bitmap for each document: blocks of 64 lines, full blocks left out.

One line can stand in a third of all documents.  Such lines are few, whatever the corpus: they are found first, counted by
aggregates that combine before the shuffle, and marked where the documents lie, so no sorted run is longer than the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partsflow.llm.texts import table
from partsflow.session import stage

BLANKS = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A line is common if more than one document in ``COMMON_SHARE`` has it; at most that many lines a document can be.
COMMON_SHARE = 1000
#: Documents looked at to find the common lines: one in ``PROBE``.  It decides where a line is counted, never what is removed.
PROBE = 16

DOCUMENT = ["doc_id", "version"]
LINE = ["line_hash", "line_check"]


def lines_of(text: Column) -> Column:
    """Lines between line feeds; null and empty texts have one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_keys(docs: DataFrame, least_chars: int) -> DataFrame:
    """``doc_id, version, position, line_hash, line_check`` of every line that has ``least_chars`` characters or more.

    Lines are compared without blanks at their ends, A-Z lower-cased.  ``version`` tells rows apart that share a
    ``doc_id`` but not the text.  The two hashes have 96 bits together.
    """
    rows = docs.select("doc_id", F.xxhash64("text").alias("version"), F.posexplode(lines_of(F.col("text"))).alias("position", "line"))
    stripped = rows.select(*DOCUMENT, "position", F.btrim("line", F.lit(BLANKS)).alias("line")).filter(F.char_length("line") >= least_chars)
    key = F.translate("line", UPPER, LOWER)
    return stripped.select(*DOCUMENT, "position", F.xxhash64(key).alias("line_hash"), F.hash(key).alias("line_check"))


def common_lines(keys: DataFrame) -> DataFrame:
    """Lines that very many documents have, from one document in ``PROBE``: a few thousand rows at most."""
    probed = keys.filter(F.pmod(F.xxhash64(*DOCUMENT), F.lit(PROBE)) == 0).select(*DOCUMENT, *LINE)
    documents = probed.agg(F.approx_count_distinct(F.xxhash64(*DOCUMENT))).scalar()
    return (probed.groupBy(*LINE).agg(F.count("*").alias("n")).filter(F.col("n") * COMMON_SHARE > documents).filter("n >= 64")
            .orderBy(F.col("n").desc(), *LINE).limit(10 * COMMON_SHARE).select(*LINE))


def repeated_lines(docs: DataFrame, least_chars: int = 40, least_documents: int = 5) -> DataFrame:
    """``doc_id, version, position`` of every line to remove.

    A line of ``least_chars`` characters or more that stands in ``least_documents`` documents or more stays in the document
    with the largest ``doc_id`` only; there, all its occurrences stay.  Rows that share a ``doc_id`` count as one document.
    A null ``doc_id`` counts as the smallest.
    """
    spark = docs.sparkSession
    keys = stage(spark, line_keys(docs, least_chars), "line-keys")
    common = stage(spark, common_lines(keys), "common-lines")

    found = keys.join(F.broadcast(common), LINE)
    totals = found.select(*LINE, "doc_id").distinct().groupBy(*LINE).agg(F.count("*").alias("documents"), F.max("doc_id").alias("keeper"))
    shared = found.join(F.broadcast(totals.filter(F.col("documents") >= least_documents)), LINE)
    everywhere = shared.filter(~F.col("doc_id").eqNullSafe(F.col("keeper")))

    run = Window.partitionBy(*LINE).orderBy(F.col("doc_id").desc_nulls_last())
    streamed = (keys.join(F.broadcast(common), LINE, "left_anti").repartitionByRange(*LINE)
                .withColumn("nth", F.dense_rank().over(run))
                .withColumn("documents", F.max("nth").over(Window.partitionBy(*LINE))))
    return streamed.filter((F.col("nth") > 1) & (F.col("documents") >= least_documents)).select(*DOCUMENT, "position").union(
        everywhere.select(*DOCUMENT, "position"))


def removal_bitmaps(removed: DataFrame) -> DataFrame:
    """``doc_id, version, removed``: per document a map from blocks of 64 lines to the bits of its removed lines."""
    blocks = removed.groupBy(*DOCUMENT, F.shiftright("position", 6).alias("block")).agg(
        F.bit_or(F.expr("shiftleft(1L, position & 63)")).alias("bits"))
    return blocks.groupBy(*DOCUMENT).agg(F.map_from_entries(F.collect_list(F.struct("block", "bits"))).alias("removed"))


def is_removed(removed: Column, position: Column) -> Column:
    """Whether a document's bitmap marks the line at ``position``; a null bitmap marks none."""
    bits = F.coalesce(F.try_element_at(removed, F.shiftright(position, 6)), F.lit(0).cast("long"))
    return F.getbit(bits, position.bitwiseAND(F.lit(63))) == 1


def without_repeated_lines(docs: DataFrame, least_chars: int = 40, least_documents: int = 5, into: str = "line_dedup") -> DataFrame:
    """All rows and columns of ``docs`` plus a struct column ``into``: ``n_lines, n_dropped, text``, the text as it stays.

    A null text becomes an empty one; a column that already has the name ``into`` is replaced.
    """
    bitmaps = removal_bitmaps(repeated_lines(docs, least_chars, least_documents)).select(
        F.col("doc_id").alias("_doc_id"), F.col("version").alias("_version"), F.col("removed").alias("_removed"))
    joined = docs.drop(into).join(bitmaps, F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.xxhash64("text") == F.col("_version")), "left")
    lines = lines_of(F.col("text"))
    kept = F.when(F.col("_removed").isNull(), lines).otherwise(F.filter(lines, lambda line, i: ~is_removed(F.col("_removed"), i)))
    result = F.transform(F.array(kept), lambda k: F.struct(
        F.size(lines).cast("long").alias("n_lines"), (F.size(lines) - F.size(k)).cast("long").alias("n_dropped"), F.array_join(k, "\n").alias("text")))[0]
    return joined.withColumn(into, result).drop("_doc_id", "_version", "_removed")


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """Line counts and a checksum of the remaining text for every document."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    found = without_repeated_lines(docs)
    return found.select("doc_id", "line_dedup.n_lines", "line_dedup.n_dropped", F.sha2(F.col("line_dedup.text").cast("binary"), 256).alias("kept_sha256"))


#: The same result, for tests and for reading.
DOCUMENT_LINES_SQL = r"""
WITH lines AS (SELECT doc_id, generate_subscripts(l, 1) AS place, unnest(l) AS line
               FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS l FROM documents)),
keys AS (SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                             'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key FROM lines),
shared AS (SELECT key, max(doc_id) AS keeper FROM keys WHERE length(key) >= 40 GROUP BY key HAVING count(DISTINCT doc_id) >= 5)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (WHERE doc_id <> keeper) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (WHERE keeper IS NULL OR doc_id = keeper), '')) AS kept_sha256
FROM keys LEFT JOIN shared USING (key) GROUP BY doc_id"""
