"""Book stock KPIs and reconciliation of book (ERP) stock with warehouse (WMS) stock.

Both sides are always summed to one row per product before they meet, so a
product held in many locations or addresses never multiplies the other side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partsflow.operators.documents import CONFIRMED, SALE
from partsflow.operators.ranking import abc_classes, abc_summary, top_n
from partsflow.plans.common import CURRENT_DOCUMENTS_CTE, SALES_CTES, load_current_documents, load_items, \
    load_sales_lines
from partsflow.plans.purchasing import open_order_lines
from partsflow.sources.tables import read_table

AS_OF = dt.date(2026, 2, 1)
SEPARATION_LOT = "#EXPLOTESEP"
# Sales operation codes whose open confirmed orders consume physical stock.
DEMAND_OPERATIONS = (1000, 1001, 1002, 1007, 1010, 1011, 1020, 1100)

Q = "decimal(38,4)"


def _zero(col: str):
    return F.coalesce(F.col(col), F.lit(0))


def stock_summary(spark: SparkSession, root: str) -> DataFrame:
    """Units, value at unit cost, reserved, available and products with stock."""
    stock = read_table(spark, root, "stock")
    agg = stock.agg(
        F.coalesce(F.sum(_zero("estoque")), F.lit(0)).cast(Q).alias("units"),
        F.coalesce(F.sum(_zero("estoque") * _zero("vlrunit")), F.lit(0)).cast("decimal(38,8)").alias("value"),
        F.coalesce(F.sum(_zero("reservado")), F.lit(0)).cast(Q).alias("reserved"),
        F.count_distinct(F.when(F.col("estoque") > 0, F.col("codprod"))).alias("products_in_stock"))
    return agg.select("units", "value", "reserved",
                      (F.col("units") - F.col("reserved")).cast(Q).alias("available"), "products_in_stock")


STOCK_SUMMARY_SQL = """
SELECT coalesce(sum(coalesce(estoque, 0)), 0)::DECIMAL(38,4) AS units,
       coalesce(sum(coalesce(estoque, 0) * coalesce(vlrunit, 0)), 0)::DECIMAL(38,8) AS value,
       coalesce(sum(coalesce(reservado, 0)), 0)::DECIMAL(38,4) AS reserved,
       (coalesce(sum(coalesce(estoque, 0)), 0) - coalesce(sum(coalesce(reservado, 0)), 0))::DECIMAL(38,4) AS available,
       count(DISTINCT codprod) FILTER (WHERE estoque > 0) AS products_in_stock
FROM stock"""


def out_of_stock_products(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Products with any stock row at or below zero (null as zero), counted, first ``n`` shown."""
    stock = read_table(spark, root, "stock")
    out = (stock.filter(_zero("estoque") <= 0)
                .groupBy("codprod").agg(F.min(_zero("estoque")).cast("decimal(18,4)").alias("min_estoque")))
    n_out = out.agg(F.count(F.lit(1))).scalar()
    return out.orderBy("codprod").limit(n).select("codprod", "min_estoque", n_out.alias("n_out"))


OUT_OF_STOCK_PRODUCTS_SQL = """
WITH o AS (SELECT codprod, min(coalesce(estoque, 0))::DECIMAL(18,4) AS min_estoque FROM stock
           WHERE coalesce(estoque, 0) <= 0 GROUP BY codprod)
SELECT codprod, min_estoque, (SELECT count(*) FROM o) AS n_out FROM o ORDER BY codprod LIMIT 10"""


def stock_by_location(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Units and distinct products of the ``n`` locations holding most units."""
    grouped = read_table(spark, root, "stock").groupBy("codlocal").agg(
        F.coalesce(F.sum(_zero("estoque")), F.lit(0)).cast(Q).alias("units"),
        F.count_distinct("codprod").alias("products"))
    return top_n(grouped, [F.col("units").desc(), F.col("codlocal").asc()], n) \
        .select("rank", "codlocal", "units", "products")


STOCK_BY_LOCATION_SQL = """
SELECT * FROM (SELECT row_number() OVER (ORDER BY units DESC, codlocal)::INT AS rank, * FROM (
  SELECT codlocal, sum(coalesce(estoque, 0))::DECIMAL(38,4) AS units, count(DISTINCT codprod) AS products
  FROM stock GROUP BY codlocal)) WHERE rank <= 10"""


def stock_by_company(spark: SparkSession, root: str) -> DataFrame:
    """Units and distinct products per company."""
    return read_table(spark, root, "stock").groupBy("codemp").agg(
        F.coalesce(F.sum(_zero("estoque")), F.lit(0)).cast(Q).alias("units"),
        F.count_distinct("codprod").alias("products"))


STOCK_BY_COMPANY_SQL = """
SELECT codemp, sum(coalesce(estoque, 0))::DECIMAL(38,4) AS units, count(DISTINCT codprod) AS products
FROM stock GROUP BY codemp"""


def stock_abc(spark: SparkSession, root: str) -> DataFrame:
    """ABC classes of products by stock value: products, value and share per class."""
    values = read_table(spark, root, "stock").groupBy("codprod").agg(
        F.sum(_zero("estoque") * _zero("vlrunit")).cast("decimal(38,8)").alias("value"))
    return abc_summary(abc_classes(values, "codprod", "value"), "value", "products", "value")


STOCK_ABC_SQL = """
WITH t AS (SELECT codprod, sum(coalesce(estoque, 0) * coalesce(vlrunit, 0))::DECIMAL(38,8) AS value
           FROM stock GROUP BY codprod),
r AS (SELECT *, sum(value) OVER (ORDER BY value DESC, codprod ROWS UNBOUNDED PRECEDING) AS running,
             sum(value) OVER () AS total FROM t),
c AS (SELECT *, CASE WHEN total = 0 THEN 'C' WHEN 100 * running <= 80 * total THEN 'A'
                     WHEN 100 * running <= 95 * total THEN 'B' ELSE 'C' END AS abc_class FROM r),
k AS (SELECT unnest(['A', 'B', 'C']) AS abc_class)
SELECT k.abc_class, count(c.codprod) AS products, coalesce(sum(c.value), 0)::DECIMAL(38,8) AS value,
       coalesce(100 * coalesce(sum(c.value), 0)::DOUBLE / nullif((SELECT sum(value) FROM t), 0), 0) AS share_pct
FROM k LEFT JOIN c USING (abc_class) GROUP BY k.abc_class"""


def stock_turnover(spark: SparkSession, root: str) -> DataFrame:
    """Confirmed sales value over current book stock value."""
    sales = load_sales_lines(spark, root).agg(
        F.coalesce(F.sum(F.col("qtdneg") * F.col("vlrunit")), F.lit(0)).cast("decimal(38,8)").alias("sales_value"))
    stock_value = read_table(spark, root, "stock").agg(
        F.coalesce(F.sum(_zero("estoque") * _zero("vlrunit")), F.lit(0)).cast("decimal(38,8)")).scalar()
    return sales.select("sales_value", stock_value.alias("stock_value")).select(
        "sales_value", "stock_value",
        F.coalesce(F.round(F.try_divide(F.col("sales_value"), F.col("stock_value")), 2).cast("double"),
                   F.lit(0.0)).alias("turnover"))


STOCK_TURNOVER_SQL = SALES_CTES + """,
s AS (SELECT coalesce(sum(qtdneg * vlrunit), 0)::DECIMAL(38,8) AS sales_value FROM sales_lines),
k AS (SELECT coalesce(sum(coalesce(estoque, 0) * coalesce(vlrunit, 0)), 0)::DECIMAL(38,8) AS stock_value FROM stock)
SELECT sales_value, stock_value,
       coalesce(round(sales_value / nullif(stock_value, 0), 2)::DOUBLE, 0) AS turnover FROM s, k"""


def book_by_product(stock: DataFrame) -> DataFrame:
    return stock.groupBy("codprod").agg(F.sum(_zero("estoque")).cast(Q).alias("erp"))


def erp_wms_divergence(spark: SparkSession, root: str) -> DataFrame:
    """Per product ERP minus WMS stock, both summed first, products on either side."""
    erp = book_by_product(read_table(spark, root, "stock"))
    wms = read_table(spark, root, "wms_stock").groupBy("codprod").agg(
        F.sum(_zero("estoque")).cast(Q).alias("wms"))
    zero = F.lit(0).cast(Q)
    both = erp.join(wms, "codprod", "full").select(
        "codprod", F.coalesce("erp", zero).alias("erp"), F.coalesce("wms", zero).alias("wms"))
    diverging = both.filter(F.col("erp") != F.col("wms")) \
                    .withColumn("difference", (F.col("erp") - F.col("wms")).cast(Q))
    totals = diverging.agg(F.count(F.lit(1)).alias("n"), F.sum(F.abs("difference")).cast(Q).alias("a"))
    return diverging.select("codprod", "erp", "wms", "difference",
                            totals.select("n").scalar().alias("n_divergent"),
                            totals.select("a").scalar().alias("abs_total"))


ERP_WMS_DIVERGENCE_SQL = """
WITH e AS (SELECT codprod, sum(coalesce(estoque, 0)) AS erp FROM stock GROUP BY codprod),
w AS (SELECT codprod, sum(coalesce(estoque, 0)) AS wms FROM wms_stock GROUP BY codprod),
b AS (SELECT coalesce(e.codprod, w.codprod) AS codprod, coalesce(erp, 0)::DECIMAL(38,4) AS erp,
             coalesce(wms, 0)::DECIMAL(38,4) AS wms FROM e FULL JOIN w USING (codprod)),
d AS (SELECT *, (erp - wms)::DECIMAL(38,4) AS difference FROM b WHERE erp <> wms)
SELECT *, (SELECT count(*) FROM d) AS n_divergent, (SELECT sum(abs(difference)) FROM d)::DECIMAL(38,4) AS abs_total
FROM d"""


def pending_item_divergence(spark: SparkSession, root: str, company: int = 7) -> DataFrame:
    """Pending lines of a company whose product has more warehouse than book stock."""
    docs = load_current_documents(spark, root).select("nunota", "codtipoper")
    lines = (load_items(spark, root)
             .filter((F.col("codemp") == company) & (F.col("statusnota") == "P"))
             .join(docs, "nunota").distinct())
    erp = book_by_product(read_table(spark, root, "stock").filter(F.col("codemp") == company))
    wms = (read_table(spark, root, "wms_stock").filter(F.col("codemp") == company)
           .groupBy("codprod").agg(F.sum(_zero("estoque")).cast(Q).alias("wms")))
    zero = F.lit(0).cast(Q)
    sides = (erp.join(wms, "codprod", "full")
             .select("codprod", F.coalesce("erp", zero).alias("erp"), F.coalesce("wms", zero).alias("wms"))
             .filter(F.col("wms") - F.col("erp") > 0))
    names = read_table(spark, root, "operation_type").groupBy("codtipoper").agg(
        F.min("descroper").alias("descroper"))
    out = lines.join(sides, "codprod").join(names, "codtipoper", "left").select(
        "nunota", "sequencia", "codprod", "codtipoper", "descroper", "qtdneg", "erp", "wms",
        (F.col("wms") - F.col("erp")).cast(Q).alias("divergence"))
    return out.orderBy(F.col("divergence").desc(), "nunota", "sequencia")


PENDING_ITEM_DIVERGENCE_SQL = "WITH " + CURRENT_DOCUMENTS_CTE + """,
l AS (SELECT i.*, h.codtipoper FROM items i JOIN cur h USING (nunota) WHERE i.codemp = 7 AND i.statusnota = 'P'),
e AS (SELECT codprod, sum(coalesce(estoque, 0)) AS erp FROM stock WHERE codemp = 7 GROUP BY codprod),
w AS (SELECT codprod, sum(coalesce(estoque, 0)) AS wms FROM wms_stock WHERE codemp = 7 GROUP BY codprod),
s AS (SELECT coalesce(e.codprod, w.codprod) AS codprod, coalesce(erp, 0)::DECIMAL(38,4) AS erp,
             coalesce(wms, 0)::DECIMAL(38,4) AS wms FROM e FULL JOIN w USING (codprod)),
o AS (SELECT codtipoper, min(descroper) AS descroper FROM operation_type GROUP BY codtipoper)
SELECT l.nunota, l.sequencia, l.codprod, l.codtipoper, o.descroper, l.qtdneg, s.erp, s.wms,
       (s.wms - s.erp)::DECIMAL(38,4) AS divergence
FROM l JOIN s USING (codprod) LEFT JOIN o USING (codtipoper) WHERE s.wms - s.erp > 0"""


def pending_divergence_summary(spark: SparkSession, root: str, company: int = 7) -> DataFrame:
    """Headline figures of the pending-line divergence report, one row.

    Distinct products and documents among the report's lines, the divergence
    summed over its lines, and the largest line divergence (0 for an empty report).
    """
    lines = pending_item_divergence(spark, root, company)
    return lines.agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("codprod").alias("products"),
        F.count_distinct("nunota").alias("documents"),
        F.coalesce(F.sum("divergence"), F.lit(0)).cast(Q).alias("total_divergence"),
        F.coalesce(F.max("divergence"), F.lit(0)).cast(Q).alias("largest_divergence"))


PENDING_DIVERGENCE_SUMMARY_SQL = "SELECT count(*) AS lines, count(DISTINCT codprod) AS products, " \
    "count(DISTINCT nunota) AS documents, coalesce(sum(divergence), 0)::DECIMAL(38,4) AS total_divergence, " \
    "coalesce(max(divergence), 0)::DECIMAL(38,4) AS largest_divergence FROM (" + PENDING_ITEM_DIVERGENCE_SQL + ")"


def usable_wms(spark: SparkSession, root: str) -> DataFrame:
    """Usable warehouse balance per (company, product) of WMS companies."""
    wms_companies = read_table(spark, root, "company").filter(F.col("utilizawms") == "S").select("codemp")
    rows = (read_table(spark, root, "wms_stock")
            .filter((F.col("bloqueado") == "N") & (F.col("exclconf") == "N")
                    & (F.coalesce(F.col("tipdoca"), F.lit("")) != "S")
                    & F.col("controle").isNotNull() & (F.col("controle") != SEPARATION_LOT))
            .join(wms_companies, "codemp", "left_semi"))
    return rows.groupBy("codemp", "codprod").agg(
        F.sum(F.coalesce(F.col("estoque") - F.col("saidpend"), F.lit(0))).cast(Q).alias("usable"))


def wms_usable_balance(spark: SparkSession, root: str) -> DataFrame:
    """Usable warehouse balance per product for WMS companies (see ``usable_wms``)."""
    return usable_wms(spark, root)


USABLE_CTE = """
usable AS (
  SELECT codemp, codprod, sum(coalesce(estoque - saidpend, 0))::DECIMAL(38,4) AS usable FROM wms_stock
  WHERE bloqueado = 'N' AND exclconf = 'N' AND coalesce(tipdoca, '') <> 'S' AND controle IS NOT NULL
    AND controle <> '#EXPLOTESEP' AND codemp IN (SELECT codemp FROM company WHERE utilizawms = 'S')
  GROUP BY codemp, codprod)"""

WMS_USABLE_BALANCE_SQL = "WITH " + USABLE_CTE + " SELECT * FROM usable"


def available_to_promise(spark: SparkSession, root: str, company: int = 1,
                         operations=DEMAND_OPERATIONS) -> DataFrame:
    """Commercial and physical availability at the company's adjustment location, and the promisable quantity."""
    location = (read_table(spark, root, "company").filter(F.col("codemp") == company)
                .select("codemp", F.col("wmslocalajest").alias("codlocal")))
    at_location = read_table(spark, root, "stock").join(location, ["codemp", "codlocal"], "left_semi")
    commercial = at_location.groupBy("codprod").agg(
        F.sum(_zero("estoque") - _zero("reservado") - _zero("wmsbloqueado")).cast(Q).alias("commercial"))
    usable = usable_wms(spark, root).filter(F.col("codemp") == company).select("codprod", "usable")
    docs = load_current_documents(spark, root).filter(
        (F.col("codemp") == company) & (F.col("tipmov") == SALE) & (F.col("statusnota") == CONFIRMED)
        & (F.col("pendente") == "S") & F.col("codtipoper").isin(*operations)).select("nunota")
    demand = (load_items(spark, root).join(docs, "nunota").distinct()
              .groupBy("codprod").agg(F.sum("qtdneg").cast(Q).alias("demand")))
    zero = F.lit(0).cast(Q)
    joined = (commercial.join(usable, "codprod", "left").join(demand, "codprod", "left")
              .select("codprod", "commercial", F.coalesce("usable", zero).alias("usable"),
                      F.coalesce("demand", zero).alias("demand")))
    physical = F.greatest(F.col("usable") - F.col("demand"), zero).cast(Q)
    return joined.withColumn("physical", physical).withColumn(
        "atp", F.when(F.col("commercial") <= 0, zero)
                .otherwise(F.least(F.col("commercial"), F.col("physical"))).cast(Q))


ATP_CTES = "WITH " + CURRENT_DOCUMENTS_CTE + "," + USABLE_CTE + """,
comm AS (SELECT s.codprod,
                sum(coalesce(estoque, 0) - coalesce(reservado, 0) - coalesce(wmsbloqueado, 0))::DECIMAL(38,4)
                  AS commercial
         FROM stock s JOIN company c ON s.codemp = c.codemp AND s.codlocal = c.wmslocalajest
         WHERE s.codemp = 1 GROUP BY s.codprod),
dem AS (SELECT codprod, sum(qtdneg)::DECIMAL(38,4) AS demand FROM items i JOIN cur h USING (nunota)
        WHERE h.codemp = 1 AND h.tipmov = 'V' AND h.statusnota = 'L' AND h.pendente = 'S'
          AND h.codtipoper IN (1000, 1001, 1002, 1007, 1010, 1011, 1020, 1100) GROUP BY codprod),
atp AS (
  SELECT codprod, commercial, coalesce(u.usable, 0)::DECIMAL(38,4) AS usable,
         coalesce(d.demand, 0)::DECIMAL(38,4) AS demand,
         greatest(coalesce(u.usable, 0) - coalesce(d.demand, 0), 0)::DECIMAL(38,4) AS physical
  FROM comm LEFT JOIN (SELECT * FROM usable WHERE codemp = 1) u USING (codprod) LEFT JOIN dem d USING (codprod)),
atp2 AS (SELECT *, CASE WHEN commercial <= 0 THEN 0 ELSE least(commercial, physical) END::DECIMAL(38,4) AS atp
         FROM atp)
"""

AVAILABLE_TO_PROMISE_SQL = ATP_CTES + "SELECT * FROM atp2"


def reconciliation_rows(spark: SparkSession, root: str, company: int = 1) -> DataFrame:
    """Every product whose book stock at the adjustment location differs from usable warehouse stock.

    Columns ``codprod, erp, wms, difference (erp - wms), atp``.
    """
    location = (read_table(spark, root, "company").filter(F.col("codemp") == company)
                .select("codemp", F.col("wmslocalajest").alias("codlocal")))
    erp = book_by_product(read_table(spark, root, "stock").join(location, ["codemp", "codlocal"], "left_semi"))
    usable = usable_wms(spark, root).filter(F.col("codemp") == company).select("codprod", "usable")
    atp = available_to_promise(spark, root, company).select("codprod", "atp")
    zero = F.lit(0).cast(Q)
    rows = (erp.join(usable, "codprod", "left")
            .select("codprod", "erp", F.coalesce("usable", zero).alias("wms"))
            .filter(F.col("erp") != F.col("wms"))
            .withColumn("difference", (F.col("erp") - F.col("wms")).cast(Q))
            .join(atp, "codprod", "left"))
    return rows


def stock_reconciliation(spark: SparkSession, root: str, company: int = 1, n: int = 5000) -> DataFrame:
    """The ``n`` largest book/warehouse differences, with totals over all differing products."""
    rows = reconciliation_rows(spark, root, company)
    totals = rows.agg(F.sum("erp").cast(Q).alias("e"), F.sum("wms").cast(Q).alias("w"),
                      F.sum(F.abs("difference")).cast(Q).alias("a"))
    top = rows.orderBy(F.abs("difference").desc(), "codprod").limit(n)
    return top.select("codprod", "erp", "wms", "difference", "atp",
                      totals.select("e").scalar().alias("total_erp"),
                      totals.select("w").scalar().alias("total_wms"),
                      totals.select("a").scalar().alias("total_abs"))


STOCK_RECONCILIATION_SQL = ATP_CTES + """,
e AS (SELECT s.codprod, sum(coalesce(estoque, 0))::DECIMAL(38,4) AS erp
      FROM stock s JOIN company c ON s.codemp = c.codemp AND s.codlocal = c.wmslocalajest
      WHERE s.codemp = 1 GROUP BY s.codprod),
r AS (SELECT e.codprod, e.erp, coalesce(u.usable, 0)::DECIMAL(38,4) AS wms,
             (e.erp - coalesce(u.usable, 0))::DECIMAL(38,4) AS difference, a.atp
      FROM e LEFT JOIN (SELECT * FROM usable WHERE codemp = 1) u USING (codprod)
      LEFT JOIN atp2 a USING (codprod) WHERE e.erp <> coalesce(u.usable, 0))
SELECT *, (SELECT sum(erp) FROM r)::DECIMAL(38,4) AS total_erp, (SELECT sum(wms) FROM r)::DECIMAL(38,4) AS total_wms,
       (SELECT sum(abs(difference)) FROM r)::DECIMAL(38,4) AS total_abs
FROM r ORDER BY abs(difference) DESC, codprod LIMIT 5000"""


def product_stock_balance(spark: SparkSession, root: str, company: int = 1) -> DataFrame:
    """Four labelled quantities per product: warehouse, book, sales not picked, sales in picking."""
    physical = (read_table(spark, root, "wms_stock").filter(F.col("codemp") == company)
                .groupBy("codprod").agg(F.sum(_zero("estoque")).alias("quantity"))
                .withColumn("label", F.lit("FISICO")))
    book = (read_table(spark, root, "stock").filter(F.col("codemp") == company)
            .groupBy("codprod").agg(F.sum(_zero("estoque")).alias("quantity"))
            .withColumn("label", F.lit("ERP")))
    docs = load_current_documents(spark, root).filter(
        (F.col("codemp") == company) & (F.col("tipmov") == SALE) & (F.col("statusnota") == CONFIRMED)
        & (F.col("pendente") == "S")).select("nunota", "cod_situacao")
    lines = load_items(spark, root).join(docs, "nunota").distinct()
    picking = F.col("cod_situacao").isNotNull() & (F.col("cod_situacao") != -1)
    sales = lines.groupBy("codprod", F.when(picking, F.lit("EM_SEPARACAO"))
                          .otherwise(F.lit("SEM_SEPARACAO")).alias("label")) \
                 .agg(F.sum(_zero("qtdneg")).alias("quantity"))
    return (physical.unionByName(book).unionByName(sales)
            .select("codprod", "label", F.col("quantity").cast(Q).alias("quantity")))


PRODUCT_STOCK_BALANCE_SQL = "WITH " + CURRENT_DOCUMENTS_CTE + """,
l AS (SELECT i.*, h.cod_situacao FROM items i JOIN cur h USING (nunota)
      WHERE h.codemp = 1 AND h.tipmov = 'V' AND h.statusnota = 'L' AND h.pendente = 'S')
SELECT codprod, 'FISICO' AS label, sum(coalesce(estoque, 0))::DECIMAL(38,4) AS quantity FROM wms_stock
  WHERE codemp = 1 GROUP BY codprod
UNION ALL SELECT codprod, 'ERP', sum(coalesce(estoque, 0))::DECIMAL(38,4) FROM stock WHERE codemp = 1 GROUP BY codprod
UNION ALL SELECT codprod, CASE WHEN cod_situacao IS NOT NULL AND cod_situacao <> -1 THEN 'EM_SEPARACAO'
                               ELSE 'SEM_SEPARACAO' END, sum(coalesce(qtdneg, 0))::DECIMAL(38,4)
  FROM l GROUP BY 1, 2"""


def stock_by_address(spark: SparkSession, root: str, company: int = 1) -> DataFrame:
    """Positive warehouse balances of a company per address with dock kind, lot and available quantity."""
    rows = read_table(spark, root, "wms_stock").filter((F.col("codemp") == company) & (F.col("estoque") > 0))
    return rows.select("codend", "codprod", "controle", "tipdoca", "bloqueado", "estoque", "saidpend",
                       (F.col("estoque") - _zero("saidpend")).cast("decimal(18,4)").alias("available"))


STOCK_BY_ADDRESS_SQL = """
SELECT codend, codprod, controle, tipdoca, bloqueado, estoque, saidpend,
       (estoque - coalesce(saidpend, 0))::DECIMAL(18,4) AS available
FROM wms_stock WHERE codemp = 1 AND estoque > 0"""


def reconciliation_summary(spark: SparkSession, root: str, company: int = 1) -> DataFrame:
    """Headline figures of the book/warehouse reconciliation, one row over every differing product.

    Differing products, summed book and usable warehouse stock, and the summed
    absolute difference.
    """
    rows = reconciliation_rows(spark, root, company)
    return rows.agg(F.count(F.lit(1)).alias("products"),
                    F.coalesce(F.sum("erp"), F.lit(0)).cast(Q).alias("total_erp"),
                    F.coalesce(F.sum("wms"), F.lit(0)).cast(Q).alias("total_wms"),
                    F.coalesce(F.sum(F.abs("difference")), F.lit(0)).cast(Q).alias("total_abs"))


RECONCILIATION_SUMMARY_SQL = STOCK_RECONCILIATION_SQL.split("\nSELECT *, (SELECT sum(erp)")[0] + """
SELECT count(*) AS products, coalesce(sum(erp), 0)::DECIMAL(38,4) AS total_erp,
       coalesce(sum(wms), 0)::DECIMAL(38,4) AS total_wms,
       coalesce(sum(abs(difference)), 0)::DECIMAL(38,4) AS total_abs
FROM r"""


def stock_cover(spark: SparkSession, root: str, as_of: dt.date = AS_OF, days: int = 90) -> DataFrame:
    """Per product with book stock: days until it runs out at the sales of the last ``days``, what is on order, and its last sale.

    Without stock the cover is 0, without recent sales it is null.  Lines are summed per product before they meet the stock.
    """
    start = as_of - dt.timedelta(days=days)
    held = read_table(spark, root, "stock").groupBy("codprod").agg(F.sum(_zero("estoque")).cast(Q).alias("units"))
    sales = (load_sales_lines(spark, root, carry=["dtneg"]).filter(F.col("dtneg") < F.lit(as_of)).groupBy("codprod")
             .agg(F.sum(F.when(F.col("dtneg") >= F.lit(start), F.col("qtdneg"))).alias("sold"),
                  F.to_date(F.max(F.when(F.col("qtdneg") > 0, F.col("dtneg")))).alias("last_sale")))
    ordered = open_order_lines(spark, root).groupBy("codprod").agg(F.sum("open_qty").alias("on_order"))
    rows = held.join(sales, "codprod", "left").join(ordered, "codprod", "left").withColumn("sold", _zero("sold").cast(Q))
    cover = (F.when(F.col("sold") <= 0, None).when(F.col("units") <= 0, 0.0)
             .otherwise(F.try_divide(F.col("units").cast("double") * days, F.col("sold").cast("double"))))
    return rows.select("codprod", "units", "sold", cover.alias("cover_days"), _zero("on_order").cast(Q).alias("on_order"), "last_sale",
                       F.datediff(F.lit(as_of), "last_sale").alias("idle_days"))


STOCK_COVER_SQL = "WITH " + CURRENT_DOCUMENTS_CTE + """,
l AS (SELECT i.*, h.dtneg FROM items i JOIN cur h USING (nunota) WHERE h.tipmov = 'V' AND h.statusnota = 'L' AND h.dtneg < DATE '2026-02-01'),
s AS (SELECT codprod, coalesce(sum(qtdneg) FILTER (WHERE dtneg >= DATE '2026-02-01' - INTERVAL 90 DAY), 0) AS sold,
             max(dtneg) FILTER (WHERE qtdneg > 0)::DATE AS last_sale FROM l GROUP BY 1),
o AS (SELECT codprod, sum(i.qtdneg - coalesce(i.qtdentregue, 0)) AS on_order FROM items i JOIN cur h USING (nunota)
      WHERE i.pendente = 'S' AND h.tipmov = 'O' AND h.pendente = 'S' AND h.statusnota <> 'C' AND i.qtdneg > coalesce(i.qtdentregue, 0) GROUP BY 1),
k AS (SELECT codprod, sum(coalesce(estoque, 0)) AS units FROM stock GROUP BY 1)
SELECT codprod, units::DECIMAL(38,4) AS units, coalesce(sold, 0)::DECIMAL(38,4) AS sold,
       CASE WHEN coalesce(sold, 0) <= 0 THEN NULL WHEN units <= 0 THEN 0 ELSE units::DOUBLE * 90 / sold::DOUBLE END AS cover_days,
       coalesce(on_order, 0)::DECIMAL(38,4) AS on_order, last_sale, date_diff('day', last_sale, DATE '2026-02-01')::INT AS idle_days
FROM k LEFT JOIN s USING (codprod) LEFT JOIN o USING (codprod)"""


def stock_critical_report(spark: SparkSession, root: str) -> DataFrame:
    """Per company: book units, products out of stock, and how far book and warehouse stock are apart, product by product.

    Companies that don't run the warehouse system have nulls on the warehouse side.
    """
    stock = read_table(spark, root, "stock")
    runs = read_table(spark, root, "company").filter(F.col("utilizawms") == "S").select("codemp")
    book = stock.groupBy("codemp", "codprod").agg(F.sum(_zero("estoque")).alias("book"), F.max((_zero("estoque") <= 0).cast("int")).alias("out"))
    warehouse = (read_table(spark, root, "wms_stock").join(runs, "codemp", "left_semi").groupBy("codemp", "codprod").agg(F.sum(_zero("estoque")).alias("stored")))
    products = book.join(warehouse, ["codemp", "codprod"], "full").join(runs.withColumn("runs", F.lit(True)), "codemp", "left")
    gap = _zero("book") - _zero("stored")
    checked = F.col("runs").isNotNull()
    return products.groupBy("codemp").agg(
        F.coalesce(F.sum("book"), F.lit(0)).cast(Q).alias("book_units"), F.count("out").alias("products"), F.coalesce(F.sum("out"), F.lit(0)).cast("bigint").alias("out_of_stock"),
        F.sum(F.when(checked, _zero("stored"))).cast(Q).alias("warehouse_units"), F.sum(F.when(checked, (gap != 0).cast("bigint"))).alias("divergent"),
        F.sum(F.when(checked, F.abs(gap))).cast(Q).alias("divergence"))


STOCK_CRITICAL_REPORT_SQL = """
WITH runs AS (SELECT codemp FROM company WHERE utilizawms = 'S'),
b AS (SELECT codemp, codprod, sum(coalesce(estoque, 0)) AS book, max((coalesce(estoque, 0) <= 0)::INT) AS gone FROM stock GROUP BY 1, 2),
w AS (SELECT codemp, codprod, sum(coalesce(estoque, 0)) AS stored FROM wms_stock WHERE codemp IN (SELECT codemp FROM runs) GROUP BY 1, 2),
p AS (SELECT *, codemp IN (SELECT codemp FROM runs) AS checked, coalesce(book, 0) - coalesce(stored, 0) AS gap FROM b FULL JOIN w USING (codemp, codprod))
SELECT codemp, coalesce(sum(book), 0)::DECIMAL(38,4) AS book_units, count(gone) AS products, coalesce(sum(gone), 0)::BIGINT AS out_of_stock,
       CASE WHEN checked THEN coalesce(sum(stored), 0) END::DECIMAL(38,4) AS warehouse_units, CASE WHEN checked THEN count(*) FILTER (WHERE gap <> 0) END AS divergent,
       CASE WHEN checked THEN sum(abs(gap)) END::DECIMAL(38,4) AS divergence
FROM p GROUP BY codemp, checked"""
