"""Purchasing KPIs and reports: invoices, open orders, fulfilment and suppliers.

Purchase invoices are documents with ``tipmov`` C, purchase orders ``tipmov``
O.  Order lines are fulfilled by links in ``fulfilment``; a link whose
fulfilling document is cancelled does not count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partsflow.operators.documents import CANCELLED, PURCHASE_INVOICE, PURCHASE_ORDER, document_lines, documents_with_lines, of_kind
from partsflow.operators.filters import months_before, optional_filters
from partsflow.operators.ranking import count_rows, top_n
from partsflow.operators.totals import with_totals
from partsflow.plans.common import (
    CURRENT_DOCUMENTS_CTE, PURCHASE_CTES, day, load_current_documents, load_items,
    load_purchase_documents, load_purchase_lines,
)
from partsflow.sources.tables import read_table

AS_OF = dt.date(2026, 2, 1)
ORDER_OPERATIONS = (1301, 1313)

# Warehouse status code -> label used by the purchasing KPIs (Portuguese, as the ERP shows them).
WMS_STATUS_LABELS = {
    -1: "Nao Enviado",
    3: "Aguardando Conferencia",
    4: "Em Conferencia",
    5: "Conferencia Divergente",
    6: "Em Recebimento",
    12: "Aguardando Armazenagem",
    13: "Em Armazenagem",
    14: "Armazenagem Parcial",
    15: "Aguardando Liberacao",
    16: "Liberado",
    17: "Em Processamento",
    18: "Processamento Parcial",
    19: "Armazenado",
    100: "Cancelado",
}
UNKNOWN_LABEL = "Desconhecido"


def purchase_summary(spark: SparkSession, root: str) -> DataFrame:
    """Purchase invoice volume, document count and mean document value."""
    docs = load_purchase_documents(spark, root)
    agg = docs.agg(F.coalesce(F.sum("vlrnota"), F.lit(0).cast("decimal(28,2)")).alias("volume"),
                   F.count(F.lit(1)).alias("orders"))
    return agg.select("volume", "orders",
                      F.coalesce(F.try_divide("volume", "orders").cast("double"), F.lit(0.0))
                       .alias("avg_value"))


PURCHASE_SUMMARY_SQL = PURCHASE_CTES + """
SELECT coalesce(sum(vlrnota), 0)::DECIMAL(28,2) AS volume, count(*) AS orders,
       coalesce(sum(vlrnota)::DOUBLE / nullif(count(*), 0), 0) AS avg_value
FROM purchase_docs"""


def average_unit_cost(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Unweighted mean unit price and total quantity of the most purchased products."""
    lines = load_purchase_lines(spark, root)
    grouped = lines.groupBy("codprod").agg(
        F.avg(F.col("vlrunit").cast("double")).alias("mean_price"),
        F.sum("qtdneg").alias("quantity"), F.count(F.lit(1)).alias("lines"))
    overall = lines.agg(F.avg(F.col("vlrunit").cast("double"))).scalar()
    top = top_n(grouped, [F.col("quantity").desc(), F.col("codprod").asc()], n)
    return top.select("rank", "codprod", "mean_price", "quantity", "lines",
                      overall.alias("overall_mean"))


AVERAGE_UNIT_COST_SQL = PURCHASE_CTES + """,
g AS (SELECT codprod, avg(vlrunit::DOUBLE) AS mean_price, sum(qtdneg) AS quantity, count(*) AS lines
      FROM purchase_lines GROUP BY codprod)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY quantity DESC, codprod)::INT AS rank, codprod, mean_price, quantity,
         lines, (SELECT avg(vlrunit::DOUBLE) FROM purchase_lines) AS overall_mean FROM g) WHERE rank <= 10"""


def elapsed_days(start: str, end: str) -> Column:
    """Whole days elapsed from ``start`` to ``end``, floored (negative when ``end`` is earlier)."""
    return F.floor(F.timestamp_diff("SECOND", F.col(start), F.col(end)) / 86400).cast("int")


def supplier_lead_time(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Mean days from purchase date to goods entry per supplier, plus the overall mean."""
    docs = load_purchase_documents(spark, root).select(
        "codparc", elapsed_days("dtneg", "dtentsai").alias("lead_days"))
    kept = docs.filter(F.col("lead_days").isNotNull() & (F.col("lead_days") >= 0))
    grouped = kept.groupBy("codparc").agg(
        F.count(F.lit(1)).alias("documents"),
        F.bround(F.avg("lead_days"), 1).alias("mean_days"))
    overall = kept.agg(F.bround(F.avg("lead_days"), 1)).scalar()
    top = top_n(grouped, [F.col("documents").desc(), F.col("codparc").asc()], n)
    return top.select("rank", "codparc", "documents", "mean_days", overall.alias("overall_mean_days"))


SUPPLIER_LEAD_TIME_SQL = PURCHASE_CTES + """,
d AS (SELECT codparc, floor(date_diff('second', dtneg, dtentsai) / 86400) AS lead_days FROM purchase_docs),
k AS (SELECT * FROM d WHERE lead_days IS NOT NULL AND lead_days >= 0),
g AS (SELECT codparc, count(*) AS documents, round_even(avg(lead_days), 1) AS mean_days FROM k GROUP BY codparc)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY documents DESC, codparc)::INT AS rank, codparc, documents, mean_days,
         (SELECT round_even(avg(lead_days), 1) FROM k) AS overall_mean_days FROM g) WHERE rank <= 10"""


def receiving_check_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of purchase documents stored (status 19) and count in progress (12-18)."""
    docs = load_purchase_documents(spark, root)
    agg = docs.agg(F.count(F.lit(1)).alias("documents"),
                   F.count_if(F.col("cod_situacao") == 19).alias("stored"),
                   F.count_if(F.col("cod_situacao").between(12, 18)).alias("in_progress"))
    return agg.select("documents", "stored", "in_progress",
                      F.coalesce(F.try_divide(F.col("stored") * 100.0, "documents"), F.lit(0.0))
                       .cast("double").alias("stored_pct"))


RECEIVING_CHECK_RATE_SQL = PURCHASE_CTES + """
SELECT count(*) AS documents, count(*) FILTER (WHERE cod_situacao = 19) AS stored,
       count(*) FILTER (WHERE cod_situacao BETWEEN 12 AND 18) AS in_progress,
       coalesce(100.0 * count(*) FILTER (WHERE cod_situacao = 19) / nullif(count(*), 0), 0)::DOUBLE AS stored_pct
FROM purchase_docs"""


def label_column(code: Column, labels: dict, default: str) -> Column:
    """Look a code up in ``labels`` (a literal map), falling back to ``default``."""
    pairs = []
    for key, value in labels.items():
        pairs += [F.lit(key), F.lit(value)]
    return F.coalesce(F.element_at(F.create_map(*pairs), code), F.lit(default))


def purchases_by_wms_status(spark: SparkSession, root: str,
                            labels: dict = WMS_STATUS_LABELS) -> DataFrame:
    """Purchase documents per warehouse status code, with its label."""
    docs = load_purchase_documents(spark, root).filter(F.col("cod_situacao").isNotNull())
    grouped = docs.groupBy("cod_situacao").agg(F.count(F.lit(1)).alias("documents"))
    return grouped.select("cod_situacao", label_column(F.col("cod_situacao"), labels, UNKNOWN_LABEL)
                          .alias("label"), "documents")


PURCHASES_BY_WMS_STATUS_SQL = PURCHASE_CTES + """,
labels AS (SELECT * FROM (VALUES (-1, 'Nao Enviado'), (3, 'Aguardando Conferencia'), (4, 'Em Conferencia'),
  (5, 'Conferencia Divergente'), (6, 'Em Recebimento'), (12, 'Aguardando Armazenagem'), (13, 'Em Armazenagem'),
  (14, 'Armazenagem Parcial'), (15, 'Aguardando Liberacao'), (16, 'Liberado'), (17, 'Em Processamento'),
  (18, 'Processamento Parcial'), (19, 'Armazenado'), (100, 'Cancelado')) t(code, label))
SELECT cod_situacao, coalesce(label, 'Desconhecido') AS label, count(*) AS documents
FROM purchase_docs LEFT JOIN labels ON code = cod_situacao
WHERE cod_situacao IS NOT NULL GROUP BY cod_situacao, label"""


def top_suppliers(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Suppliers with the largest purchase invoice volume."""
    docs = load_purchase_documents(spark, root)
    grouped = docs.groupBy("codparc").agg(F.sum("vlrnota").alias("volume"),
                                          F.count(F.lit(1)).alias("orders"))
    top = top_n(grouped, [F.col("volume").desc(), F.col("codparc").asc()], n)
    return top.select("rank", "codparc", "volume", "orders", count_rows(grouped).alias("n_groups"))


TOP_SUPPLIERS_SQL = PURCHASE_CTES + """,
g AS (SELECT codparc, sum(vlrnota) AS volume, count(*) AS orders FROM purchase_docs GROUP BY codparc)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY volume DESC, codparc)::INT AS rank, codparc, volume, orders,
         (SELECT count(*) FROM g) AS n_groups FROM g) WHERE rank <= 10"""


def daily_purchases(spark: SparkSession, root: str) -> DataFrame:
    """Purchase invoice volume and document count per day with purchases."""
    docs = load_purchase_documents(spark, root)
    return docs.groupBy(day().alias("day")).agg(F.sum("vlrnota").alias("volume"),
                                                F.count(F.lit(1)).alias("orders"))


DAILY_PURCHASES_SQL = PURCHASE_CTES + """
SELECT dtneg::DATE AS day, sum(vlrnota) AS volume, count(*) AS orders FROM purchase_docs GROUP BY 1"""


def fulfilled_quantities(spark: SparkSession, root: str, docs: DataFrame | None = None) -> DataFrame:
    """Fulfilled quantity per order line ``(nunotaorig, sequenciaorig)``.

    Distinct fulfilment links, minus those whose fulfilling document is a
    current cancelled document, summed per order line.
    """
    docs = docs if docs is not None else load_current_documents(spark, root)
    cancelled = docs.filter(F.col("statusnota") == CANCELLED).select("nunota")
    links = read_table(spark, root, "fulfilment").distinct().join(cancelled, "nunota", "left_anti")
    return links.groupBy(F.col("nunotaorig").alias("nunota"), F.col("sequenciaorig").alias("sequencia")) \
                .agg(F.sum("qtdatendida").alias("fulfilled"))


FULFILLED_CTE = """
fulfilled AS (
  SELECT nunotaorig AS nunota, sequenciaorig AS sequencia, sum(qtdatendida) AS fulfilled
  FROM (SELECT DISTINCT * FROM fulfilment) f
  WHERE f.nunota NOT IN (SELECT nunota FROM cur WHERE statusnota = 'C')
  GROUP BY 1, 2)"""


def _open_orders(docs: DataFrame, ops=None) -> DataFrame:
    cond = ((F.col("tipmov") == PURCHASE_ORDER) & (F.col("pendente") == "S")
            & (F.col("statusnota") != CANCELLED))
    if ops:
        cond = cond & F.col("codtipoper").isin(*ops)
    return docs.filter(cond)


STATUS_ORDER = {"ATRASADO": 0, "SEM PREVISAO": 1, "PROXIMO": 2, "NO PRAZO": 3}


def pending_purchase_items(spark: SparkSession, root: str, as_of: dt.date = AS_OF,
                           ops=ORDER_OPERATIONS) -> DataFrame:
    """Open purchase order lines with fulfilled and pending quantity, days open and urgency."""
    docs = load_current_documents(spark, root)
    orders = _open_orders(docs, ops).select("nunota", "codtipoper", "codparc", "dtneg", "dtprevent")
    lines = (load_items(spark, root).filter(F.col("pendente") == "S")
             .join(orders, "nunota").distinct())
    fulfilled = fulfilled_quantities(spark, root, docs)
    products = read_table(spark, root, "product").select(
        "codprod", "marca", F.col("ad_codcomprador").alias("buyer"))
    zero = F.lit(0).cast("decimal(28,4)")
    joined = (lines.join(fulfilled, ["nunota", "sequencia"], "left")
                   .withColumn("fulfilled", F.coalesce("fulfilled", zero))
                   .withColumn("pending", (F.col("qtdneg") - F.col("fulfilled")).cast("decimal(28,4)"))
                   .filter(F.col("pending") > 0)
                   .join(products, "codprod", "left"))
    end = F.lit(as_of)
    status = (F.when(F.col("dtprevent").isNull(), F.lit("SEM PREVISAO"))
               .when(F.col("dtprevent") < end, F.lit("ATRASADO"))
               .when(F.col("dtprevent") < F.date_add(end, 7), F.lit("PROXIMO"))
               .otherwise(F.lit("NO PRAZO")))
    out = joined.select(
        "nunota", "sequencia", "codemp", "codtipoper", "codparc", "codprod", "marca", "buyer",
        "qtdneg", "fulfilled", "pending",
        F.round(F.col("fulfilled") * F.col("vlrunit"), 2).cast("decimal(28,2)").alias("fulfilled_value"),
        F.round(F.col("pending") * F.col("vlrunit"), 2).cast("decimal(28,2)").alias("pending_value"),
        F.datediff(end, F.to_date("dtneg")).alias("days_open"),
        status.alias("status"))
    rank = label_column(F.col("status"), STATUS_ORDER, "9")
    return out.orderBy(rank.cast("int"), "marca", "codprod", "nunota", "sequencia")


PENDING_PURCHASE_ITEMS_SQL = "WITH " + CURRENT_DOCUMENTS_CTE + "," + FULFILLED_CTE + """,
o AS (SELECT nunota, codtipoper, codparc, dtneg, dtprevent FROM cur
      WHERE tipmov = 'O' AND pendente = 'S' AND statusnota <> 'C' AND codtipoper IN (1301, 1313)),
l AS (SELECT i.*, o.codtipoper, o.codparc, o.dtneg, o.dtprevent FROM items i JOIN o USING (nunota)
      WHERE i.pendente = 'S'),
j AS (SELECT l.*, coalesce(f.fulfilled, 0)::DECIMAL(28,4) AS ful FROM l LEFT JOIN fulfilled f USING (nunota, sequencia))
SELECT j.nunota, j.sequencia, j.codemp, j.codtipoper, j.codparc, j.codprod, p.marca, p.ad_codcomprador AS buyer,
       j.qtdneg, j.ful AS fulfilled, (j.qtdneg - j.ful)::DECIMAL(28,4) AS pending,
       round(j.ful * j.vlrunit, 2)::DECIMAL(28,2) AS fulfilled_value,
       round((j.qtdneg - j.ful) * j.vlrunit, 2)::DECIMAL(28,2) AS pending_value,
       date_diff('day', j.dtneg::DATE, DATE '2026-02-01')::INT AS days_open,
       CASE WHEN j.dtprevent IS NULL THEN 'SEM PREVISAO' WHEN j.dtprevent < DATE '2026-02-01' THEN 'ATRASADO'
            WHEN j.dtprevent < DATE '2026-02-08' THEN 'PROXIMO' ELSE 'NO PRAZO' END AS status
FROM j LEFT JOIN product p USING (codprod) WHERE j.qtdneg - j.ful > 0"""


def supplier_purchase_history(spark: SparkSession, root: str, name: str = "pecas",
                              as_of: dt.date = AS_OF, months: int = 6, n: int = 100) -> DataFrame:
    """Recent purchase documents of suppliers whose name contains ``name`` (case ignored)."""
    text = name.lower()
    partners = read_table(spark, root, "partner")
    suppliers = partners.filter(
        F.coalesce(F.lower("nomeparc").contains(text), F.lit(False))
        | F.coalesce(F.lower("razaosocial").contains(text), F.lit(False))).select("codparc").distinct()
    docs = load_current_documents(spark, root)
    since = months_before(as_of, months)
    chosen = (docs.filter(F.col("tipmov").isin(PURCHASE_INVOICE, PURCHASE_ORDER)
                          & (F.col("statusnota") != CANCELLED) & (F.col("dtneg") >= F.lit(since)))
                  .join(suppliers, "codparc", "left_semi")
                  .select("nunota", "tipmov", "codparc", "dtneg"))
    lines = load_items(spark, root).join(chosen.select("nunota", "tipmov"), "nunota").distinct()
    fulfilled = fulfilled_quantities(spark, root, docs)
    per_line = lines.join(fulfilled, ["nunota", "sequencia"], "left").select(
        "nunota", "vlrtot",
        F.when(F.col("tipmov") == PURCHASE_INVOICE, F.col("vlrtot"))
         .otherwise(F.round(F.least(F.col("qtdneg"), F.coalesce("fulfilled", F.lit(0)))
                            * F.col("vlrunit"), 2)).alias("line_fulfilled"))
    totals = per_line.groupBy("nunota").agg(F.sum("vlrtot").alias("total"),
                                            F.sum("line_fulfilled").alias("fulfilled_sum"))
    zero = F.lit(0).cast("decimal(28,2)")
    out = chosen.join(totals, "nunota", "left").select(
        "nunota", "tipmov", "codparc", "dtneg",
        F.coalesce("total", zero).cast("decimal(28,2)").alias("total"),
        F.coalesce("fulfilled_sum", zero).cast("decimal(28,2)").alias("fulfilled"))
    out = out.withColumn("pending", (F.col("total") - F.col("fulfilled")).cast("decimal(28,2)"))
    return out.orderBy(F.col("dtneg").desc(), F.col("nunota").desc()).limit(n)


SUPPLIER_PURCHASE_HISTORY_SQL = "WITH " + CURRENT_DOCUMENTS_CTE + "," + FULFILLED_CTE + """,
s AS (SELECT DISTINCT codparc FROM partner
      WHERE lower(nomeparc) LIKE '%pecas%' OR lower(razaosocial) LIKE '%pecas%'),
d AS (SELECT nunota, tipmov, codparc, dtneg FROM cur
      WHERE tipmov IN ('C', 'O') AND statusnota <> 'C' AND dtneg >= DATE '2025-08-01'
        AND codparc IN (SELECT codparc FROM s)),
l AS (SELECT i.nunota, i.vlrtot,
             CASE WHEN d.tipmov = 'C' THEN i.vlrtot
                  ELSE round(least(i.qtdneg, coalesce(f.fulfilled, 0)) * i.vlrunit, 2) END AS lf
      FROM items i JOIN d USING (nunota) LEFT JOIN fulfilled f USING (nunota, sequencia)),
t AS (SELECT nunota, sum(vlrtot) AS total, sum(lf) AS ful FROM l GROUP BY nunota)
SELECT d.nunota, d.tipmov, d.codparc, d.dtneg, coalesce(t.total, 0)::DECIMAL(28,2) AS total,
       coalesce(t.ful, 0)::DECIMAL(28,2) AS fulfilled,
       (coalesce(t.total, 0) - coalesce(t.ful, 0))::DECIMAL(28,2) AS pending
FROM d LEFT JOIN t USING (nunota) ORDER BY d.dtneg DESC, d.nunota DESC LIMIT 100"""


def supplier_performance(spark: SparkSession, root: str, as_of: dt.date = AS_OF, months: int = 12,
                         n: int = 20, ops=ORDER_OPERATIONS) -> DataFrame:
    """Per supplier: order lines total, delivered, pending, late and without forecast."""
    docs = load_current_documents(spark, root)
    since = months_before(as_of, months)
    orders = docs.filter((F.col("tipmov") == PURCHASE_ORDER) & F.col("codtipoper").isin(*ops)
                         & (F.col("statusnota") != CANCELLED) & (F.col("dtneg") >= F.lit(since))) \
                 .select("nunota", "codparc", "dtneg", "dtprevent")
    lines = load_items(spark, root).join(orders, "nunota").distinct()
    end = F.lit(as_of)
    pending = F.col("pendente") == "S"
    grouped = lines.groupBy("codparc").agg(
        F.count(F.lit(1)).alias("total_items"),
        F.count_if(F.col("pendente") == "N").alias("delivered"),
        F.count_if(pending).alias("pending"),
        F.count_if(pending & (F.col("dtprevent") < end)).alias("late"),
        F.count_if(pending & F.col("dtprevent").isNull()).alias("no_forecast"),
        F.avg(F.when(pending, F.datediff(end, F.to_date("dtneg")))).cast("double").alias("mean_days_pending"))
    out = grouped.select(
        "codparc", "total_items", "delivered", "pending", "late", "no_forecast",
        F.round(F.try_divide(F.col("late") * 100.0, F.col("pending")), 1).cast("double").alias("late_pct"),
        "mean_days_pending")
    return out.orderBy(F.col("late").desc(), F.col("late_pct").desc_nulls_last(), "codparc").limit(n)


SUPPLIER_PERFORMANCE_SQL = "WITH " + CURRENT_DOCUMENTS_CTE + """,
o AS (SELECT nunota, codparc, dtneg, dtprevent FROM cur
      WHERE tipmov = 'O' AND codtipoper IN (1301, 1313) AND statusnota <> 'C' AND dtneg >= DATE '2025-02-01'),
l AS (SELECT i.*, o.codparc, o.dtneg, o.dtprevent FROM items i JOIN o USING (nunota)),
g AS (SELECT codparc, count(*) AS total_items, count(*) FILTER (WHERE pendente = 'N') AS delivered,
             count(*) FILTER (WHERE pendente = 'S') AS pending,
             count(*) FILTER (WHERE pendente = 'S' AND dtprevent < DATE '2026-02-01') AS late,
             count(*) FILTER (WHERE pendente = 'S' AND dtprevent IS NULL) AS no_forecast,
             avg(CASE WHEN pendente = 'S' THEN date_diff('day', dtneg::DATE, DATE '2026-02-01') END)::DOUBLE
               AS mean_days_pending
      FROM l GROUP BY codparc)
SELECT codparc, total_items, delivered, pending, late, no_forecast,
       round(100.0 * late / nullif(pending, 0), 1)::DOUBLE AS late_pct, mean_days_pending
FROM g ORDER BY late DESC, late_pct DESC NULLS LAST, codparc LIMIT 20"""


def open_order_lines(spark: SparkSession, root: str, carry=("codparc", "codtipoper", "dtneg")) -> DataFrame:
    """Open lines of open, uncancelled purchase orders, with ``open_qty`` and ``value``."""
    return open_lines_of(load_items(spark, root), _open_orders(load_current_documents(spark, root)).select("nunota", *carry))


def open_lines_of(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Lines of ``orders`` that are still open, with ``open_qty`` and ``value``."""
    lines = items.filter(F.col("pendente") == "S").join(orders, "nunota").distinct()
    open_qty = F.col("qtdneg") - F.coalesce("qtdentregue", F.lit(0))
    return (lines.withColumn("open_qty", open_qty).filter(F.col("open_qty") > 0)
                 .withColumn("value", F.col("open_qty") * F.col("vlrunit")))


def by_dimension(lines: DataFrame, *figures: Column) -> DataFrame:
    """``value``, its share and ``figures`` of ``lines``: overall and by company, operation, supplier and month.

    ``lines`` has ``value`` and the document's ``codemp``, ``codtipoper``, ``codparc`` and ``dtneg``.
    """
    groups = {"company": F.col("codemp"), "operation": F.col("codtipoper"), "supplier": F.col("codparc"), "month": F.date_format("dtneg", "yyyy-MM")}
    keyed = lines.withColumns({f"g_{name}": column.cast("string") for name, column in groups.items()})
    dims = [f"g_{name}" for name in groups]
    grouped = keyed.groupingSets([[], *([d] for d in dims)], *dims).agg(F.sum("value").alias("value"), *figures, F.grouping_id(*dims).alias("gid"))
    dimension = (F.when(F.col("gid") == 15, F.lit("all")).when(F.col("gid") == 7, F.lit("company"))
                  .when(F.col("gid") == 11, F.lit("operation")).when(F.col("gid") == 13, F.lit("supplier"))
                  .otherwise(F.lit("month")))
    total = lines.agg(F.sum("value")).scalar()
    share = F.coalesce(F.try_divide(F.col("value") * 100, total).cast("double"), F.lit(0.0))
    return grouped.select(dimension.alias("dimension"), F.coalesce(*dims).alias("group_value"), "value", share.alias("share_pct"),
                          *[c for c in grouped.columns if c not in (*dims, "value", "gid")])


def open_purchase_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Open purchase order value overall and by company, operation, supplier and month."""
    rows = by_dimension(open_order_lines(spark, root), F.count_distinct("nunota").alias("orders"),
                        F.count_distinct("codparc").alias("suppliers"), F.count_distinct("codprod").alias("products"))
    return rows.withColumn("value", F.col("value").cast("decimal(38,6)"))


OPEN_LINES_CTE = """
ol AS (SELECT i.*, h.codparc AS h_codparc, h.codtipoper, h.dtneg, i.qtdneg - coalesce(i.qtdentregue, 0) AS open_qty
       FROM items i JOIN cur h USING (nunota)
       WHERE i.pendente = 'S' AND h.tipmov = 'O' AND h.pendente = 'S' AND h.statusnota <> 'C'),
v AS (SELECT *, open_qty * vlrunit AS value FROM ol WHERE open_qty > 0)"""

OPEN_PURCHASE_BACKLOG_SQL = "WITH " + CURRENT_DOCUMENTS_CTE + "," + OPEN_LINES_CTE + """,
t AS (SELECT sum(value) AS total FROM v),
g AS (
  SELECT 'all' AS dimension, NULL AS group_value, sum(value) AS value, count(DISTINCT nunota) AS orders,
         count(DISTINCT h_codparc) AS suppliers, count(DISTINCT codprod) AS products FROM v
  UNION ALL SELECT 'company', codemp::VARCHAR, sum(value), count(DISTINCT nunota), count(DISTINCT h_codparc),
         count(DISTINCT codprod) FROM v GROUP BY codemp
  UNION ALL SELECT 'operation', codtipoper::VARCHAR, sum(value), count(DISTINCT nunota), count(DISTINCT h_codparc),
         count(DISTINCT codprod) FROM v GROUP BY codtipoper
  UNION ALL SELECT 'supplier', h_codparc::VARCHAR, sum(value), count(DISTINCT nunota), count(DISTINCT h_codparc),
         count(DISTINCT codprod) FROM v GROUP BY h_codparc
  UNION ALL SELECT 'month', strftime(dtneg, '%Y-%m'), sum(value), count(DISTINCT nunota), count(DISTINCT h_codparc),
         count(DISTINCT codprod) FROM v GROUP BY strftime(dtneg, '%Y-%m'))
SELECT dimension, group_value, value::DECIMAL(38,6) AS value,
       coalesce(100 * value::DOUBLE / nullif((SELECT total FROM t), 0), 0) AS share_pct, orders, suppliers, products
FROM g"""


def oldest_open_orders(spark: SparkSession, root: str, as_of: dt.date = AS_OF, n: int = 20) -> DataFrame:
    """The oldest open purchase orders with their pending value and age in days."""
    lines = open_order_lines(spark, root, carry=("codparc", "dtneg"))
    per_doc = lines.groupBy("nunota", "codparc", "dtneg").agg(
        F.sum("value").cast("decimal(38,6)").alias("pending_value"))
    out = per_doc.select("nunota", "codparc", "dtneg", "pending_value",
                         F.datediff(F.lit(as_of), F.to_date("dtneg")).alias("age_days"))
    return out.orderBy("dtneg", "nunota").limit(n)


OLDEST_OPEN_ORDERS_SQL = "WITH " + CURRENT_DOCUMENTS_CTE + "," + OPEN_LINES_CTE + """
SELECT nunota, h_codparc AS codparc, dtneg, sum(value)::DECIMAL(38,6) AS pending_value,
       date_diff('day', dtneg::DATE, DATE '2026-02-01')::INT AS age_days
FROM v GROUP BY nunota, h_codparc, dtneg ORDER BY dtneg, nunota LIMIT 20"""


def open_invoice_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of purchase invoices whose goods are awaited, by the receiving desk's newest flag; the header has none."""
    awaited = (read_table(spark, root, "invoice_status").groupBy("nunota").agg(F.max_by("pendente", "dhalter").alias("pendente"))
               .filter(F.col("pendente") == "S").select("nunota"))
    docs = of_kind(load_current_documents(spark, root), PURCHASE_INVOICE).join(awaited, "nunota", "left_semi")
    lines = document_lines(load_items(spark, root), docs, carry=["codemp", "codtipoper", "codparc", "dtneg"])
    return lines.withColumns({"codemp": F.col("doc_codemp"), "value": F.col("vlrtot")})


def open_invoice_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Value and counts of invoices whose goods are awaited, overall and by company, operation, supplier and month."""
    rows = by_dimension(open_invoice_lines(spark, root), F.count_distinct("nunota").alias("invoices"), F.count_distinct("codparc").alias("suppliers"),
                        F.count_distinct("codprod").alias("products"), F.to_date(F.min("dtneg")).alias("oldest"))
    return rows.withColumn("value", F.col("value").cast("decimal(38,2)"))


OPEN_INVOICE_BACKLOG_SQL = "WITH " + CURRENT_DOCUMENTS_CTE + """,
awaited AS (SELECT nunota FROM invoice_status GROUP BY 1 HAVING arg_max(pendente, dhalter) = 'S'),
v AS (SELECT i.nunota, i.codprod, i.vlrtot, h.codemp, h.codtipoper, h.codparc, h.dtneg
      FROM items i JOIN cur h USING (nunota) WHERE h.tipmov = 'C' AND nunota IN (SELECT nunota FROM awaited)),
d AS (SELECT 'all' AS dimension, NULL AS group_value, * FROM v UNION ALL SELECT 'company', codemp::VARCHAR, * FROM v
      UNION ALL SELECT 'operation', codtipoper::VARCHAR, * FROM v UNION ALL SELECT 'supplier', codparc::VARCHAR, * FROM v
      UNION ALL SELECT 'month', strftime(dtneg, '%Y-%m'), * FROM v)
SELECT dimension, group_value, sum(vlrtot)::DECIMAL(38,2) AS value,
       coalesce(100 * sum(vlrtot)::DOUBLE / nullif((SELECT sum(vlrtot) FROM v)::DOUBLE, 0), 0) AS share_pct,
       count(DISTINCT nunota) AS invoices, count(DISTINCT codparc) AS suppliers, count(DISTINCT codprod) AS products, min(dtneg)::DATE AS oldest
FROM d GROUP BY 1, 2"""


def purchase_report_recipes(spark: SparkSession, root: str, as_of: dt.date = AS_OF, days: int = 90, company: int | None = None,
                            supplier: int | None = None) -> DataFrame:
    """One row: the value of open purchase orders, and how many purchase invoices are stored, over the last ``days``.

    ``company`` and ``supplier`` narrow orders and invoices alike; without a match all figures are zero.
    """
    docs = optional_filters(load_current_documents(spark, root), equals={"codemp": company, "codparc": supplier},
                            ranges={"dtneg": (as_of - dt.timedelta(days=days), None)}, below={"dtneg": as_of})
    open_lines = open_lines_of(load_items(spark, root), _open_orders(docs).select("nunota"))
    orders = open_lines.agg(F.coalesce(F.sum("value"), F.lit(0)).cast("decimal(38,6)").alias("open_value"), F.count_distinct("nunota").alias("open_orders"))
    invoices = documents_with_lines(of_kind(docs, PURCHASE_INVOICE), load_items(spark, root))
    stored, code = F.count_if(F.col("cod_situacao") == 19), F.col("cod_situacao")
    return with_totals(orders, invoices.agg(
        F.count(F.lit(1)).alias("documents"), stored.alias("stored"), F.count_if(code.between(12, 18)).alias("in_progress"),
        F.coalesce(F.try_divide(stored * 100.0, F.count(F.lit(1))), F.lit(0)).cast("double").alias("stored_pct")))


PURCHASE_REPORT_RECIPES_SQL = "WITH " + CURRENT_DOCUMENTS_CTE + """,
recent AS (SELECT * FROM cur WHERE dtneg >= DATE '2026-02-01' - INTERVAL 90 DAY AND dtneg < DATE '2026-02-01'),
o AS (SELECT nunota, qtdneg - coalesce(qtdentregue, 0) AS open_qty, i.vlrunit FROM items i JOIN recent h USING (nunota)
      WHERE i.pendente = 'S' AND h.tipmov = 'O' AND h.pendente = 'S' AND h.statusnota <> 'C'),
c AS (SELECT * FROM recent WHERE tipmov = 'C' AND nunota IN (SELECT nunota FROM doc_item))
SELECT (SELECT coalesce(sum(open_qty * vlrunit), 0) FROM o WHERE open_qty > 0)::DECIMAL(38,6) AS open_value,
       (SELECT count(DISTINCT nunota) FROM o WHERE open_qty > 0) AS open_orders, count(*) AS documents,
       count(*) FILTER (WHERE cod_situacao = 19) AS stored, count(*) FILTER (WHERE cod_situacao BETWEEN 12 AND 18) AS in_progress,
       coalesce(100.0 * count(*) FILTER (WHERE cod_situacao = 19) / nullif(count(*), 0), 0)::DOUBLE AS stored_pct
FROM c"""
