"""Supplier quotations: outcomes, criteria weights, offers and purchase candidates.

``quotation_offer`` has one row per supplier offer with the quotation's header
fields repeated on each row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partsflow.operators.documents import CANCELLED, PURCHASE_ORDER
from partsflow.operators.filters import months_before
from partsflow.plans.common import CURRENT_DOCUMENTS_CTE, load_current_documents, load_items
from partsflow.sources.tables import read_table

AS_OF = dt.date(2026, 2, 1)
WEIGHTS = ("pesopreco", "pesoprazo", "pesocondpag", "pesoqualidade", "pesoconfiab", "pesoentrega")


def quotation_outcomes(spark: SparkSession, root: str, reasons: int = 10) -> DataFrame:
    """Offer counts by status and best flag, purchased best offers, quotations by status, top reasons."""
    offers = read_table(spark, root, "quotation_offer").distinct()
    by_status = offers.groupBy(F.concat_ws("/", "statusprodcot", "melhor").alias("label")) \
                      .agg(F.count(F.lit(1)).alias("n")).withColumn("section", F.lit("offer"))
    purchased = (offers.filter((F.col("melhor") == "S") & F.col("nunotacpa").isNotNull())
                 .agg(F.count(F.lit(1)).alias("n"))
                 .select(F.lit("best_purchased").alias("section"), F.lit("S").alias("label"), "n"))
    quotes = offers.groupBy("numcotacao").agg(F.max("situacao").alias("situacao"),
                                              F.max("dhinic").alias("dhinic"), F.max("dhfinal").alias("dhfinal"))
    complete = F.when(F.col("dhinic").isNotNull() & F.col("dhfinal").isNotNull(), F.lit("complete")) \
                .otherwise(F.lit("incomplete"))
    by_quote = quotes.groupBy(F.concat_ws("/", "situacao", complete).alias("label")) \
                     .agg(F.count(F.lit(1)).alias("n")).withColumn("section", F.lit("quotation"))
    reason_counts = (offers.filter(F.col("motivocanc").isNotNull())
                     .groupBy(F.trim("motivocanc").alias("label")).agg(F.count(F.lit(1)).alias("n"))
                     .orderBy(F.col("n").desc(), "label").limit(reasons)
                     .withColumn("section", F.lit("reason")))
    cols = ["section", "label", "n"]
    return (by_status.select(cols).unionByName(purchased.select(cols)).unionByName(by_quote.select(cols))
            .unionByName(reason_counts.select(cols)))


QUOTATION_OUTCOMES_SQL = """
WITH o AS (SELECT DISTINCT * FROM quotation_offer),
q AS (SELECT numcotacao, max(situacao) AS situacao, max(dhinic) AS dhinic, max(dhfinal) AS dhfinal FROM o GROUP BY 1)
SELECT 'offer' AS section, statusprodcot || '/' || melhor AS label, count(*) AS n FROM o GROUP BY 2
UNION ALL SELECT 'best_purchased', 'S', count(*) FROM o WHERE melhor = 'S' AND nunotacpa IS NOT NULL
UNION ALL SELECT 'quotation', situacao || '/' || CASE WHEN dhinic IS NOT NULL AND dhfinal IS NOT NULL THEN 'complete'
                 ELSE 'incomplete' END, count(*) FROM q GROUP BY 2
UNION ALL SELECT * FROM (SELECT 'reason', trim(motivocanc), count(*) AS n FROM o WHERE motivocanc IS NOT NULL
                         GROUP BY 2 ORDER BY n DESC, 2 LIMIT 10)"""


def quotation_criteria_weights(spark: SparkSession, root: str) -> DataFrame:
    """Mean of the six criteria weights over finished quotations (null as 0, 2 decimals)."""
    finished = (read_table(spark, root, "quotation_offer").filter(F.col("situacao") == "F")
                .groupBy("numcotacao").agg(*[F.max(w).alias(w) for w in WEIGHTS]))
    return finished.agg(F.count(F.lit(1)).alias("quotations"),
                        *[F.round(F.avg(F.coalesce(F.col(w), F.lit(0.0))).cast("decimal(38,10)"), 2)
                          .cast("double").alias(w) for w in WEIGHTS])


QUOTATION_CRITERIA_WEIGHTS_SQL = """
WITH f AS (SELECT numcotacao, """ + ", ".join(f"max({w}) AS {w}" for w in WEIGHTS) + """
           FROM quotation_offer WHERE situacao = 'F' GROUP BY numcotacao)
SELECT count(*) AS quotations, """ + ", ".join(
    f"round(avg(coalesce({w}, 0))::DECIMAL(38,10), 2)::DOUBLE AS {w}" for w in WEIGHTS) + " FROM f"


def quotation_offers_by_product(spark: SparkSession, root: str, as_of: dt.date = AS_OF,
                                products: list[int] | None = None, months: int = 3,
                                latest: int = 5) -> DataFrame:
    """Offers for given products, or offers of the latest quotations of recent months."""
    offers = read_table(spark, root, "quotation_offer").distinct()
    if products:
        chosen = offers.filter(F.col("codprod").isin([int(p) for p in products]))
    else:
        since = months_before(as_of, months)
        recent = (offers.groupBy("numcotacao").agg(F.max("dtcotacao").alias("_dt"))
                  .filter(F.col("_dt") >= F.lit(since))
                  .orderBy(F.col("_dt").desc(), F.col("numcotacao").desc()).limit(latest))
        chosen = offers.join(recent.select("numcotacao"), "numcotacao", "left_semi")
    return (chosen.select("numcotacao", "codprod", "codparc", "preco", "melhor", "statusprodcot",
                          "codusuresp", "dtcotacao")
            .orderBy("codprod", F.col("preco").asc_nulls_last(), "codparc"))


QUOTATION_OFFERS_BY_PRODUCT_SQL = """
WITH o AS (SELECT DISTINCT * FROM quotation_offer),
r AS (SELECT numcotacao FROM (SELECT numcotacao, max(dtcotacao) AS d FROM o GROUP BY 1)
      WHERE d >= DATE '2025-11-01' ORDER BY d DESC, numcotacao DESC LIMIT 5)
SELECT numcotacao, codprod, codparc, preco, melhor, statusprodcot, codusuresp, dtcotacao FROM o
WHERE numcotacao IN (SELECT numcotacao FROM r)"""


def quotation_purchase_candidates(spark: SparkSession, root: str) -> DataFrame:
    """For each best offer, the quoted supplier's purchase orders dated on or after the quotation."""
    offers = (read_table(spark, root, "quotation_offer").filter(F.col("melhor") == "S").distinct()
              .select("numcotacao", "codprod", "codparc", "dtcotacao"))
    orders = load_current_documents(spark, root).filter(F.col("tipmov") == PURCHASE_ORDER) \
        .select(F.col("nunota").alias("candidate"), F.col("codparc").alias("o_codparc"), "dtneg")
    pairs = offers.join(orders, (offers.codparc == orders.o_codparc) & (orders.dtneg >= offers.dtcotacao))
    lines = (load_items(spark, root).join(orders.select(F.col("candidate").alias("nunota")), "nunota", "left_semi")
             .distinct().select(F.col("nunota").alias("candidate"), F.col("codprod").alias("l_codprod"),
                                "sequencia", "qtdneg"))
    joined = pairs.join(lines, (pairs.candidate == lines.candidate) & (pairs.codprod == lines.l_codprod), "left")
    return joined.select("numcotacao", "codprod", "codparc", pairs.candidate, "dtneg", "sequencia", "qtdneg")


QUOTATION_PURCHASE_CANDIDATES_SQL = "WITH " + CURRENT_DOCUMENTS_CTE + """,
o AS (SELECT numcotacao, codprod, codparc, dtcotacao FROM (SELECT DISTINCT * FROM quotation_offer WHERE melhor = 'S')),
c AS (SELECT nunota AS candidate, codparc, dtneg FROM cur WHERE tipmov = 'O')
SELECT o.numcotacao, o.codprod, o.codparc, c.candidate, c.dtneg, i.sequencia, i.qtdneg
FROM o JOIN c ON c.codparc = o.codparc AND c.dtneg >= o.dtcotacao
LEFT JOIN items i ON i.nunota = c.candidate AND i.codprod = o.codprod"""


def quotation_savings(spark: SparkSession, root: str) -> DataFrame:
    """Per offer that became a purchase: its price against the mean of the other suppliers' offers for the same product.

    The others' mean comes from the totals of the quotation and of the supplier, so offers are never paired with each other.
    """
    offers = read_table(spark, root, "quotation_offer").distinct().filter(F.col("preco").isNotNull())
    pair = ["numcotacao", "codprod"]
    own = offers.groupBy(*pair, "codparc").agg(F.sum("preco").alias("own"), F.count(F.lit(1)).alias("own_n"))
    every = own.groupBy(*pair).agg(F.sum("own").alias("every"), F.sum("own_n").alias("every_n"))
    bought = offers.filter((F.col("melhor") == "S") & F.col("nunotacpa").isNotNull()).select(*pair, "codparc", "nunotacpa", F.col("preco").alias("price"))
    others = F.col("every_n") - F.col("own_n")
    compared = bought.join(own, [*pair, "codparc"]).join(every, pair).filter(others > 0).withColumn(
        "others_mean", (F.col("every") - F.col("own")).cast("double") / others)
    valid = load_current_documents(spark, root).filter(F.col("statusnota") != CANCELLED).select("nunota")
    lines = (load_items(spark, root).join(bought.select(F.col("nunotacpa").alias("nunota")), "nunota", "left_semi").join(valid, "nunota", "left_semi").distinct()
             .groupBy(F.col("nunota").alias("nunotacpa"), "codprod").agg(F.sum("qtdneg").cast("decimal(38,4)").alias("quantity")))
    gain = F.col("others_mean") - F.col("price").cast("double")
    return compared.join(lines, ["nunotacpa", "codprod"], "left").select(
        "numcotacao", "codprod", "codparc", "nunotacpa", "price", "others_mean", F.try_divide(100 * gain, F.col("others_mean")).alias("saving_pct"),
        "quantity", (F.col("quantity").cast("double") * gain).alias("saving"))


QUOTATION_SAVINGS_SQL = "WITH " + CURRENT_DOCUMENTS_CTE + """,
o AS (SELECT DISTINCT * FROM quotation_offer WHERE preco IS NOT NULL),
b AS (SELECT row_number() OVER () AS id, * FROM o WHERE melhor = 'S' AND nunotacpa IS NOT NULL),
m AS (SELECT b.id, avg(o.preco::DOUBLE) AS others_mean FROM b JOIN o ON o.numcotacao = b.numcotacao AND o.codprod = b.codprod AND o.codparc <> b.codparc GROUP BY 1),
q AS (SELECT i.nunota, i.codprod, sum(i.qtdneg)::DECIMAL(38,4) AS quantity FROM items i JOIN cur h USING (nunota) WHERE h.statusnota <> 'C' GROUP BY 1, 2)
SELECT b.numcotacao, b.codprod, b.codparc, b.nunotacpa, b.preco AS price, others_mean,
       CASE WHEN others_mean <> 0 THEN 100 * (others_mean - b.preco::DOUBLE) / others_mean END AS saving_pct, quantity,
       quantity::DOUBLE * (others_mean - b.preco::DOUBLE) AS saving
FROM b JOIN m USING (id) LEFT JOIN q ON q.nunota = b.nunotacpa AND q.codprod = b.codprod"""
