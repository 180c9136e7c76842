"""Sales KPIs over confirmed sales documents.

Header figures follow the grain rule: each document's ``vlrnota`` counts once,
however many lines it has.  Item figures (quantities, line values) use the
distinct lines.  Every function takes ``(spark, root)`` plus parameters and
returns a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partsflow.operators.ranking import abc_classes, abc_summary, count_rows, top_n, top_with_others
from partsflow.plans.common import (
    SALES_CTES, SALES_HEADER_CTES, day, load_items, load_sales_documents, load_sales_headers, load_sales_lines, narrowed,
)
from partsflow.sources.tables import read_table

AS_OF = dt.date(2026, 2, 1)


def _revenue_by(docs: DataFrame, key: str, n: int, value: str = "revenue",
                count: str = "orders") -> DataFrame:
    grouped = (docs.filter(F.col(key).isNotNull())
                   .groupBy(key)
                   .agg(F.sum("vlrnota").alias(value), F.count(F.lit(1)).alias(count)))
    top = top_n(grouped, [F.col(value).desc(), F.col(key).asc()], n)
    return top.select("rank", key, value, count, count_rows(grouped).alias("n_groups"))


def sales_summary(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, order count and average ticket over confirmed sales documents."""
    docs = load_sales_documents(spark, root)
    agg = docs.agg(F.coalesce(F.sum("vlrnota"), F.lit(0).cast("decimal(28,2)")).alias("revenue"),
                   F.count(F.lit(1)).alias("orders"))
    return agg.select("revenue", "orders",
                      F.coalesce(F.try_divide("revenue", "orders").cast("double"),
                                 F.lit(0.0)).alias("avg_ticket"))


SALES_SUMMARY_SQL = SALES_CTES + """
SELECT coalesce(sum(vlrnota), 0)::DECIMAL(28,2) AS revenue, count(*) AS orders,
       coalesce(sum(vlrnota)::DOUBLE / nullif(count(*), 0), 0) AS avg_ticket
FROM sales_docs"""


def sales_by_seller(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Top ``n`` sellers by revenue, with order counts and the number of sellers."""
    return _revenue_by(load_sales_documents(spark, root), "codvend", n)


SALES_BY_SELLER_SQL = SALES_CTES + """,
g AS (SELECT codvend, sum(vlrnota) AS revenue, count(*) AS orders FROM sales_docs
      WHERE codvend IS NOT NULL GROUP BY codvend)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY revenue DESC, codvend)::INT AS rank, codvend, revenue, orders,
         (SELECT count(*) FROM g) AS n_groups FROM g) WHERE rank <= 10"""


def sales_by_customer(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Top ``n`` customers by revenue; a multi-line order counts once."""
    return _revenue_by(load_sales_documents(spark, root), "codparc", n)


SALES_BY_CUSTOMER_SQL = SALES_CTES + """,
g AS (SELECT codparc, sum(vlrnota) AS revenue, count(*) AS orders FROM sales_docs GROUP BY codparc)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY revenue DESC, codparc)::INT AS rank, codparc, revenue, orders,
         (SELECT count(*) FROM g) AS n_groups FROM g) WHERE rank <= 10"""


def sales_discount_rate(spark: SparkSession, root: str) -> DataFrame:
    """Total header discount and its share of revenue."""
    docs = load_sales_documents(spark, root)
    agg = docs.agg(
        F.coalesce(F.sum(F.coalesce("vlrdesctot", F.lit(0))), F.lit(0)).cast("decimal(28,2)")
         .alias("discount_total"),
        F.coalesce(F.sum("vlrnota"), F.lit(0)).cast("decimal(28,2)").alias("revenue"))
    return agg.select("discount_total", "revenue",
                      F.coalesce(F.try_divide(F.col("discount_total") * 100, "revenue").cast("double"),
                                 F.lit(0.0)).alias("discount_pct"))


SALES_DISCOUNT_RATE_SQL = SALES_CTES + """
SELECT coalesce(sum(coalesce(vlrdesctot, 0)), 0)::DECIMAL(28,2) AS discount_total,
       coalesce(sum(vlrnota), 0)::DECIMAL(28,2) AS revenue,
       coalesce(100 * sum(coalesce(vlrdesctot, 0))::DOUBLE / nullif(sum(vlrnota), 0), 0) AS discount_pct
FROM sales_docs"""


def monthly_sales_growth(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue and percent change against the previous month that has sales."""
    docs = load_sales_documents(spark, root)
    months = docs.groupBy(F.trunc("dtneg", "month").alias("month")).agg(
        F.sum("vlrnota").alias("revenue"), F.count(F.lit(1)).alias("orders"))
    prev = F.lag("revenue").over(Window.orderBy("month"))
    return months.select(
        "month", "revenue", "orders",
        F.try_divide((F.col("revenue") - prev) * 100, prev).cast("double").alias("growth_pct"))


MONTHLY_SALES_GROWTH_SQL = SALES_CTES + """,
m AS (SELECT date_trunc('month', dtneg)::DATE AS month, sum(vlrnota) AS revenue, count(*) AS orders
      FROM sales_docs GROUP BY 1)
SELECT month, revenue, orders,
       100 * (revenue - lag(revenue) OVER (ORDER BY month))::DOUBLE
         / nullif(lag(revenue) OVER (ORDER BY month), 0) AS growth_pct
FROM m"""


def top_products_by_quantity(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Best-selling products by units, with their line value."""
    lines = load_sales_lines(spark, root)
    grouped = lines.groupBy("codprod").agg(F.sum("qtdneg").alias("quantity"),
                                           F.sum("vlrtot").alias("value"))
    top = top_n(grouped, [F.col("quantity").desc(), F.col("codprod").asc()], n)
    return top.select("rank", "codprod", "quantity", "value", count_rows(grouped).alias("n_groups"))


TOP_PRODUCTS_BY_QUANTITY_SQL = SALES_CTES + """,
g AS (SELECT codprod, sum(qtdneg) AS quantity, sum(vlrtot) AS value FROM sales_lines GROUP BY codprod)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY quantity DESC, codprod)::INT AS rank, codprod, quantity, value,
         (SELECT count(*) FROM g) AS n_groups FROM g) WHERE rank <= 10"""


def customer_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per customer at document grain."""
    return load_sales_documents(spark, root).groupBy("codparc").agg(F.sum("vlrnota").alias("revenue"))


def customer_abc(spark: SparkSession, root: str) -> DataFrame:
    """ABC classes of customers by revenue: customers, revenue and share per class."""
    classified = abc_classes(customer_revenue(spark, root), "codparc", "revenue")
    summary = abc_summary(classified, "revenue", "customers", "revenue")
    return summary.withColumn("revenue", F.col("revenue").cast("decimal(28,2)"))


def _abc_sql(ctes: str, items: str, key: str, value: str, count_col: str, value_col: str) -> str:
    return ctes + f""",
t AS ({items}),
r AS (SELECT *, sum({value}) OVER (ORDER BY {value} DESC, {key} ROWS UNBOUNDED PRECEDING) AS running,
             sum({value}) OVER () AS total FROM t),
c AS (SELECT *, CASE WHEN total = 0 OR total IS NULL THEN 'C' WHEN 100 * running <= 80 * total THEN 'A'
                     WHEN 100 * running <= 95 * total THEN 'B' ELSE 'C' END AS abc_class FROM r),
k AS (SELECT unnest(['A', 'B', 'C']) AS abc_class)
SELECT k.abc_class, coalesce(count(c.{key}), 0) AS {count_col},
       coalesce(sum(c.{value}), 0) AS {value_col},
       coalesce(100 * coalesce(sum(c.{value}), 0)::DOUBLE / nullif((SELECT sum({value}) FROM t), 0), 0)
         AS share_pct
FROM k LEFT JOIN c USING (abc_class) GROUP BY k.abc_class ORDER BY 1"""


CUSTOMER_ABC_SQL = _abc_sql(
    SALES_CTES, "SELECT codparc, sum(vlrnota) AS revenue FROM sales_docs GROUP BY codparc",
    "codparc", "revenue", "customers", "revenue")


def daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and orders per day with sales, plus the day's line value."""
    header = load_sales_documents(spark, root).groupBy(day().alias("day")).agg(
        F.sum("vlrnota").alias("revenue"), F.count(F.lit(1)).alias("orders"))
    items = load_sales_lines(spark, root, carry=["dtneg"]).groupBy(day().alias("day")).agg(
        F.sum("vlrtot").alias("item_value"))
    return header.join(items, "day", "left").select(
        "day", "revenue", "orders",
        F.coalesce("item_value", F.lit(0).cast("decimal(28,2)")).alias("item_value"))


DAILY_SALES_SQL = SALES_CTES + """,
h AS (SELECT dtneg::DATE AS day, sum(vlrnota) AS revenue, count(*) AS orders FROM sales_docs GROUP BY 1),
i AS (SELECT dtneg::DATE AS day, sum(vlrtot) AS item_value FROM sales_lines GROUP BY 1)
SELECT h.day, revenue, orders, coalesce(item_value, 0)::DECIMAL(28,2) AS item_value
FROM h LEFT JOIN i USING (day)"""


def trailing_sales_kpis(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Headline figures over the ``days`` before the latest sales date."""
    lines = load_sales_lines(spark, root, carry=["dtneg", "codparc"])
    anchor = lines.agg(F.max(day())).scalar()
    start = F.date_sub(anchor, days)
    kept = lines.filter(day() >= start)
    agg = kept.agg(
        F.coalesce(F.sum("vlrtot"), F.lit(0).cast("decimal(28,2)")).alias("item_revenue"),
        F.count_distinct("nunota").alias("orders"),
        F.coalesce(F.sum("qtdneg"), F.lit(0).cast("decimal(28,4)")).alias("units"),
        F.count_distinct("codparc").alias("active_customers"),
        F.count_distinct("codprod").alias("products"))
    return agg.select(
        start.alias("start_day"), anchor.alias("end_day"), "item_revenue", "orders", "units",
        F.coalesce(F.try_divide("item_revenue", "orders").cast("double"), F.lit(0.0)).alias("ticket"),
        "active_customers", "products")


TRAILING_SALES_KPIS_SQL = SALES_CTES + """,
a AS (SELECT max(dtneg)::DATE AS anchor FROM sales_lines),
k AS (SELECT * FROM sales_lines WHERE dtneg::DATE >= (SELECT anchor FROM a) - INTERVAL 30 DAY)
SELECT ((SELECT anchor FROM a) - INTERVAL 30 DAY)::DATE AS start_day, (SELECT anchor FROM a) AS end_day,
       coalesce(sum(vlrtot), 0)::DECIMAL(28,2) AS item_revenue, count(DISTINCT nunota) AS orders,
       coalesce(sum(qtdneg), 0)::DECIMAL(28,4) AS units,
       coalesce(sum(vlrtot)::DOUBLE / nullif(count(DISTINCT nunota), 0), 0) AS ticket,
       count(DISTINCT codparc) AS active_customers, count(DISTINCT codprod) AS products
FROM k"""


def filtered_sales_lines(spark: SparkSession, root: str, customer=None, seller=None, company=1,
                         product="pastilha", **unknown) -> DataFrame:
    """Sales lines narrowed by optional filters, ANDed; unknown filter names are ignored.

    Numbers filter by equality on the code column.  Texts match the product's
    description or the partner's or seller's name, case-insensitively.
    """
    lines = load_sales_lines(spark, root, carry=["codparc", "codvend", "codemp"])
    lines = lines.select("nunota", "sequencia", "codparc", "codvend",
                         F.col("doc_codemp").alias("codemp"), "codprod", "vlrtot")
    return narrowed(spark, root, lines, customer=customer, seller=seller, company=company, product=product).select(*lines.columns)


FILTERED_SALES_LINES_SQL = SALES_CTES + """
SELECT l.nunota, l.sequencia, l.codparc, l.codvend, l.doc_codemp AS codemp, l.codprod, l.vlrtot
FROM sales_lines l LEFT JOIN product p USING (codprod)
WHERE l.doc_codemp = 1 AND lower(p.descrprod) LIKE '%pastilha%'"""


def period_sales_lines(spark: SparkSession, root: str, period: str = "90d",
                       as_of: dt.date = AS_OF) -> DataFrame:
    """Sales lines within a named period ending at ``as_of``."""
    from partsflow.operators.filters import period_bounds
    start, end = period_bounds(period, as_of)
    lines = load_sales_lines(spark, root, carry=["dtneg"])
    return (lines.filter((F.col("dtneg") >= F.lit(start)) & (F.col("dtneg") < F.lit(end)))
                 .select("nunota", "sequencia", "dtneg", "vlrtot"))


PERIOD_SALES_LINES_SQL = SALES_CTES + """
SELECT nunota, sequencia, dtneg, vlrtot FROM sales_lines
WHERE dtneg >= DATE '2026-02-01' - INTERVAL 90 DAY AND dtneg < DATE '2026-02-01'"""


def weekly_revenue_series(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per week ending Sunday, empty weeks filled with zero, with series statistics."""
    from partsflow.operators.timeseries import resample
    docs = load_sales_headers(spark, root)
    return resample(docs, "dtneg", "vlrnota", freq="W", out_date="week_end", out_value="revenue")


WEEKLY_REVENUE_SERIES_SQL = SALES_HEADER_CTES + """,
b AS (SELECT (dtneg::DATE + ((7 - isodow(dtneg)) % 7) * INTERVAL 1 DAY)::DATE AS week_end,
             sum(vlrnota) AS revenue FROM sales_docs GROUP BY 1),
w AS (SELECT unnest(generate_series((SELECT min(week_end) FROM b), (SELECT max(week_end) FROM b),
                                    INTERVAL 7 DAY))::DATE AS week_end),
s AS (SELECT w.week_end, coalesce(b.revenue, 0)::DECIMAL(28,2) AS revenue FROM w LEFT JOIN b USING (week_end))
SELECT week_end, revenue, sum(revenue) OVER ()::DECIMAL(28,2) AS total, avg(revenue::DOUBLE) OVER () AS mean,
       min(revenue) OVER () AS min, max(revenue) OVER () AS max FROM s"""


def brand_ranking_with_others(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Top brands by sales line value plus an 'Outros' row for the rest."""
    lines = load_sales_lines(spark, root)
    products = read_table(spark, root, "product").select("codprod", "marca")
    grouped = (lines.join(products, "codprod", "inner").filter(F.col("marca").isNotNull())
                    .groupBy("marca").agg(F.sum("vlrtot").alias("value")))
    return top_with_others(grouped, "marca", "value", n)


BRAND_RANKING_WITH_OTHERS_SQL = SALES_CTES + """,
g AS (SELECT marca, sum(vlrtot) AS value FROM sales_lines JOIN product USING (codprod)
      WHERE marca IS NOT NULL GROUP BY marca),
r AS (SELECT row_number() OVER (ORDER BY value DESC, marca)::INT AS rank, marca, value FROM g)
SELECT rank, marca, value FROM r WHERE rank <= 10
UNION ALL
SELECT 11, 'Outros', sum(value) FROM r WHERE rank > 10 HAVING sum(value) > 0"""


def group_share_breakdown(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Share of sales line value by product group: top ``n`` groups and 'Outros'."""
    lines = load_sales_lines(spark, root)
    products = read_table(spark, root, "product").select(
        "codprod", F.trim("descrgrupoprod").alias("group_name"))
    grouped = lines.join(products, "codprod", "inner").groupBy("group_name").agg(
        F.sum("vlrtot").alias("value"))
    total = grouped.agg(F.sum("value")).scalar()
    shares = top_with_others(grouped, "group_name", "value", n, rank_col=None)
    return shares.select("group_name", "value",
                         F.coalesce(F.try_divide(F.col("value") * 100, total).cast("double"),
                                    F.lit(0.0)).alias("pct"))


GROUP_SHARE_BREAKDOWN_SQL = SALES_CTES + """,
g AS (SELECT trim(descrgrupoprod) AS group_name, sum(vlrtot) AS value
      FROM sales_lines JOIN product USING (codprod) GROUP BY 1),
r AS (SELECT row_number() OVER (ORDER BY value DESC, group_name) AS rn, * FROM g),
o AS (SELECT group_name, value FROM r WHERE rn <= 5
      UNION ALL SELECT 'Outros', sum(value) FROM r WHERE rn > 5 HAVING sum(value) > 0)
SELECT group_name, value, coalesce(100 * value::DOUBLE / nullif((SELECT sum(value) FROM g), 0), 0) AS pct
FROM o"""


def company_month_heatmap(spark: SparkSession, root: str) -> DataFrame:
    """Revenue by company and month of year, missing cells zero, with the extreme cells."""
    from partsflow.operators.timeseries import heatmap
    docs = load_sales_headers(spark, root).withColumn("month", F.month("dtneg"))
    return heatmap(docs, "codemp", "month", "vlrnota", out_value="revenue")


COMPANY_MONTH_HEATMAP_SQL = SALES_HEADER_CTES + """,
g AS (SELECT codemp, month(dtneg)::INT AS month, sum(vlrnota) AS revenue FROM sales_docs GROUP BY 1, 2),
cells AS (SELECT c.codemp, m.month, coalesce(g.revenue, 0)::DECIMAL(28,2) AS revenue
          FROM (SELECT DISTINCT codemp FROM g) c CROSS JOIN (SELECT DISTINCT month FROM g) m
          LEFT JOIN g USING (codemp, month))
SELECT *, min(revenue) OVER () AS min_cell, max(revenue) OVER () AS max_cell FROM cells"""


def compare_sales_periods(spark: SparkSession, root: str, as_of: dt.date = AS_OF,
                          days: int = 30) -> DataFrame:
    """Revenue of the last ``days`` against the ``days`` before, with change and direction."""
    from partsflow.operators.timeseries import compare_periods
    docs = load_sales_headers(spark, root)
    end = F.lit(as_of)
    mid = F.date_sub(end, days)
    start = F.date_sub(end, 2 * days)
    current = docs.filter((F.col("dtneg") >= mid) & (F.col("dtneg") < end))
    previous = docs.filter((F.col("dtneg") >= start) & (F.col("dtneg") < mid))
    return compare_periods(current, previous, "vlrnota")


COMPARE_SALES_PERIODS_SQL = SALES_HEADER_CTES + """,
v AS (SELECT
  coalesce(sum(vlrnota) FILTER (WHERE dtneg >= DATE '2026-02-01' - INTERVAL 30 DAY
                                  AND dtneg < DATE '2026-02-01'), 0)::DECIMAL(28,2) AS current,
  coalesce(sum(vlrnota) FILTER (WHERE dtneg >= DATE '2026-02-01' - INTERVAL 60 DAY
                                  AND dtneg < DATE '2026-02-01' - INTERVAL 30 DAY), 0)::DECIMAL(28,2) AS previous
  FROM sales_docs)
SELECT current, previous, (current - previous)::DECIMAL(28,2) AS change,
       CASE WHEN previous = 0 THEN (CASE WHEN current > 0 THEN 100.0 ELSE 0.0 END)
            ELSE 100 * (current - previous)::DOUBLE / previous END AS change_pct,
       CASE WHEN current > previous THEN 'up' WHEN current < previous THEN 'down' ELSE 'stable' END
         AS direction
FROM v"""


def products_bought_together(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """For every product the ``n`` others that share most documents with it, with their share of its documents and the lift.

    Each pair is counted once, in one order, and combined before the shuffle; so a product that stands in very many
    documents costs no task more than another.
    """
    # Whether a document holds a product doesn't depend on repeated lines, so only the two keys are kept, not whole lines.
    items = load_items(spark, root).filter(F.col("qtdneg") > 0).select("nunota", "codprod")
    held = items.join(load_sales_headers(spark, root).select("nunota"), "nunota", "left_semi").distinct()
    holding = held.groupBy("codprod").agg(F.count(F.lit(1)).alias("documents"))
    every = held.agg(F.count_distinct("nunota")).scalar()
    pairs = (held.withColumnRenamed("codprod", "a").join(held.withColumnRenamed("codprod", "b"), "nunota").filter(F.col("a") < F.col("b"))
             .groupBy("a", "b").agg(F.count(F.lit(1)).alias("together")))
    both = pairs.select(F.explode(F.array(F.struct(F.col("a").alias("codprod"), F.col("b").alias("other")),
                                          F.struct(F.col("b").alias("codprod"), F.col("a").alias("other")))).alias("p"), "together")
    order = Window.partitionBy("codprod").orderBy(F.col("together").desc(), "other")
    top = both.select("p.*", "together").withColumn("rank", F.row_number().over(order).cast("int")).filter(F.col("rank") <= n)
    others = holding.select(F.col("codprod").alias("other"), F.col("documents").alias("other_documents"))
    return top.join(holding, "codprod").join(others, "other").select(
        "codprod", "rank", "other", "together", (100.0 * F.col("together") / F.col("documents")).cast("double").alias("share_pct"),
        (F.col("together").cast("double") * every / (F.col("documents").cast("double") * F.col("other_documents"))).alias("lift"))


PRODUCTS_BOUGHT_TOGETHER_SQL = SALES_CTES + """,
h AS (SELECT DISTINCT nunota, codprod FROM sales_lines WHERE qtdneg > 0),
d AS (SELECT codprod, count(*) AS n FROM h GROUP BY 1),
p AS (SELECT a.codprod, b.codprod AS other, count(*) AS together FROM h a JOIN h b ON a.nunota = b.nunota AND a.codprod <> b.codprod GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY codprod ORDER BY together DESC, other)::INT AS rank FROM p)
SELECT r.codprod, r.rank, r.other, r.together, 100.0 * r.together / d.n AS share_pct,
       r.together::DOUBLE * (SELECT count(DISTINCT nunota) FROM h) / (d.n::DOUBLE * o.n) AS lift
FROM r JOIN d ON d.codprod = r.codprod JOIN d o ON o.codprod = r.other WHERE rank <= 5"""
