"""Document-level queries: line counts, derivation links, timestamps, statuses and formats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partsflow.functions.scalar import (
    NULL_TEXT, document_timestamp, format_count, format_day, format_money, format_percent,
)
from partsflow.operators.documents import by_document, current_documents
from partsflow.plans.common import CURRENT_DOCUMENTS_CTE, load_current_documents, load_items
from partsflow.sources.tables import read_table


def document_item_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per current document: distinct lines, distinct products and total quantity (zero-safe)."""
    items = load_items(spark, root)
    items, headers = by_document(items.count(), items, read_table(spark, root, "doc_header").select("nunota", "tipmov", "dhalter"))
    docs = current_documents(headers).select("nunota", "tipmov")
    lines = items.distinct()
    counts = lines.groupBy("nunota").agg(F.count(F.lit(1)).alias("n_lines"),
                                         F.count_distinct("codprod").alias("n_products"),
                                         F.sum("qtdneg").cast("decimal(38,4)").alias("quantity"))
    return docs.join(counts, "nunota", "left").select(
        "nunota", "tipmov", F.coalesce("n_lines", F.lit(0).cast("bigint")).alias("n_lines"),
        F.coalesce("n_products", F.lit(0).cast("bigint")).alias("n_products"), "quantity")


DOCUMENT_ITEM_COUNTS_SQL = "WITH " + CURRENT_DOCUMENTS_CTE + """,
c AS (SELECT nunota, count(*) AS n_lines, count(DISTINCT codprod) AS n_products,
             sum(qtdneg)::DECIMAL(38,4) AS quantity FROM items GROUP BY nunota)
SELECT h.nunota, h.tipmov, coalesce(c.n_lines, 0) AS n_lines, coalesce(c.n_products, 0) AS n_products, c.quantity
FROM cur h LEFT JOIN c USING (nunota)"""


def derived_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents whose standard or custom origin link names a current document."""
    docs = load_current_documents(spark, root)
    links = docs.select("nunota", "tipmov", F.explode(F.array(
        F.struct(F.col("nunotaorig").alias("origin"), F.lit("standard").alias("via")),
        F.struct(F.col("ad_nunotaorig").alias("origin"), F.lit("custom").alias("via")))).alias("link")) \
        .select("nunota", "tipmov", "link.origin", "link.via").filter(F.col("origin").isNotNull())
    per_pair = links.groupBy("origin", "nunota", "tipmov").agg(F.collect_set("via").alias("vias"))
    out = per_pair.join(docs.select(F.col("nunota").alias("origin")), "origin", "left_semi")
    return out.select("origin", "nunota", "tipmov",
                      F.when(F.size("vias") > 1, F.lit("both")).otherwise(F.col("vias")[0]).alias("via"))


DERIVED_DOCUMENTS_SQL = "WITH " + CURRENT_DOCUMENTS_CTE + """,
l AS (SELECT nunotaorig AS origin, nunota, tipmov, 'standard' AS via FROM cur WHERE nunotaorig IS NOT NULL
      UNION ALL SELECT ad_nunotaorig, nunota, tipmov, 'custom' FROM cur WHERE ad_nunotaorig IS NOT NULL)
SELECT origin, nunota, tipmov, CASE WHEN count(DISTINCT via) > 1 THEN 'both' ELSE min(via) END AS via
FROM l WHERE origin IN (SELECT nunota FROM cur) GROUP BY origin, nunota, tipmov"""


def document_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Business date plus packed time of day as one timestamp per current document."""
    docs = load_current_documents(spark, root)
    return docs.select("nunota", document_timestamp(F.col("dtneg"), F.col("hrmov")).alias("moved_at"))


DOCUMENT_TIMESTAMPS_SQL = "WITH " + CURRENT_DOCUMENTS_CTE + """
SELECT nunota, dtneg::DATE::TIMESTAMP + to_seconds((coalesce(hrmov, 0) // 10000) * 3600
       + ((coalesce(hrmov, 0) // 100) % 100) * 60 + coalesce(hrmov, 0) % 100) AS moved_at FROM cur"""


def status_value_distribution(spark: SparkSession, root: str, columns=("statusnota", "tipmov")) -> DataFrame:
    """Count and share of each value of the given header columns, with first and last day seen."""
    docs = load_current_documents(spark, root)
    stacked = docs.select(F.to_date("dtneg").alias("day"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]))
        .alias("cv")).select("cv.column_name", "cv.value", "day").filter(F.col("value").isNotNull())
    per_value = stacked.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n"), F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    per_column = stacked.groupBy("column_name").agg(F.count(F.lit(1)).alias("_total"))
    return per_value.join(per_column, "column_name").select(
        "column_name", "value", "n",
        F.round(F.col("n") * F.lit(100).cast("decimal(20,0)") / F.col("_total"), 2).cast("double").alias("pct"),
        "first_day", "last_day")


STATUS_VALUE_DISTRIBUTION_SQL = "WITH " + CURRENT_DOCUMENTS_CTE + """,
s AS (SELECT 'statusnota' AS column_name, statusnota AS value, dtneg::DATE AS day FROM cur WHERE statusnota IS NOT NULL
      UNION ALL SELECT 'tipmov', tipmov, dtneg::DATE FROM cur WHERE tipmov IS NOT NULL)
SELECT column_name, value, count(*) AS n,
       round(100 * count(*)::DECIMAL(38,10) / sum(count(*)) OVER (PARTITION BY column_name), 2)::DOUBLE AS pct,
       min(day) AS first_day, max(day) AS last_day
FROM s GROUP BY column_name, value"""


def document_wms_status(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse status code of each received document, from its latest receipt."""
    receipts = read_table(spark, root, "receiving")
    latest = receipts.groupBy("nunota").agg(F.max_by(F.struct(*[c for c in receipts.columns if c != "nunota"]),
                                                      "nurecebimento").alias("r")).select("nunota", "r.*")
    stocked_docks = (read_table(spark, root, "wms_stock")
                     .filter(F.coalesce("entrpend", F.lit(0)) + F.coalesce("estoque", F.lit(0)) > 0)
                     .select(F.col("codend").alias("codenddoca")).distinct()
                     .withColumn("_dock_has_stock", F.lit(True)))
    r = latest.join(stocked_docks, "codenddoca", "left")
    partial = (F.col("usaconfparcial") == "S") & (F.col("conffinal") == "N")
    s = F.col("situacao")
    code = (F.when(s == 0, 3).when(s == 1, 4)
             .when(s == 2, F.when(F.col("statusconf") == 2, 5).when(F.col("statusconf") == 3, 6).otherwise(12))
             .when(s == 3, F.when(partial, 13).otherwise(14))
             .when(s == 4, 15)
             .when(s == 5, F.when(partial | F.coalesce("_dock_has_stock", F.lit(False)), 18).otherwise(19))
             .when(s == 6, 16).otherwise(-1))
    return r.select("nunota", "nurecebimento", "situacao", code.cast("int").alias("cod_situacao"))


DOCUMENT_WMS_STATUS_SQL = """
WITH l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY nunota ORDER BY nurecebimento DESC) AS rn
                          FROM receiving) WHERE rn = 1),
d AS (SELECT DISTINCT codend FROM wms_stock WHERE coalesce(entrpend, 0) + coalesce(estoque, 0) > 0)
SELECT nunota, nurecebimento, situacao,
  (CASE situacao WHEN 0 THEN 3 WHEN 1 THEN 4
     WHEN 2 THEN CASE statusconf WHEN 2 THEN 5 WHEN 3 THEN 6 ELSE 12 END
     WHEN 3 THEN CASE WHEN usaconfparcial = 'S' AND conffinal = 'N' THEN 13 ELSE 14 END
     WHEN 4 THEN 15
     WHEN 5 THEN CASE WHEN (usaconfparcial = 'S' AND conffinal = 'N') OR codenddoca IN (SELECT codend FROM d)
                      THEN 18 ELSE 19 END
     WHEN 6 THEN 16 ELSE -1 END)::INT AS cod_situacao
FROM l"""


def brazilian_formatting(spark: SparkSession, root: str) -> DataFrame:
    """Money, count, discount percentage and date of each current document in Brazilian style."""
    docs = load_current_documents(spark, root)
    pct = F.when(F.col("vlrnota") == 0, F.lit(None)).otherwise(
        F.try_divide(F.col("vlrdesctot") * 100, F.col("vlrnota")))
    return docs.select("nunota", format_money(F.col("vlrnota")).alias("money"),
                       format_count(F.col("numnota")).alias("count"),
                       F.when(pct.isNull(), F.lit(NULL_TEXT)).otherwise(format_percent(pct)).alias("pct"),
                       format_day(F.col("dtneg")).alias("day"))
