"""KPI reports on sales, purchases and stock as rows of ``(metric, key, value)``.

A report filters its input once, writes it under the checkpoint folder (every
metric reads it, so it is computed once), evaluates each metric as a small
aggregate, and unions them: ``key`` is the group (seller, month, class...) or
null for a single figure.  Metrics whose input columns are absent are listed as
``skipped`` rows; ``rows`` and ``period`` rows describe the input; ``card``
rows are the headline figures.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partsflow.operators.documents import CANCELLED, PURCHASE_INVOICE, PURCHASE_ORDER
from partsflow.operators.filters import period_bounds
from partsflow.operators.ranking import abc_classes
from partsflow.operators.totals import with_totals
from partsflow.plans.common import load_current_documents, load_items, load_sales_lines, narrowed
from partsflow.plans.stock import book_by_product
from partsflow.session import stage
from partsflow.sources.tables import read_table

AS_OF = dt.date(2026, 2, 1)
REPORT_SCHEMA = "metric string, key string, value double"


def _row(metric: str, key: Column | None, value: Column) -> list[Column]:
    return [F.lit(metric).alias("metric"), (key.cast("string") if key is not None
                                            else F.lit(None).cast("string")).alias("key"),
            value.cast("double").alias("value")]


def _single(df: DataFrame, metric: str, value: Column) -> DataFrame:
    return df.agg(value.alias("_v")).select(*_row(metric, None, F.coalesce(F.col("_v"), F.lit(0))))


def _top(df: DataFrame, metric: str, key: str, value: Column, n: int = 10) -> DataFrame:
    grouped = df.filter(F.col(key).isNotNull()).groupBy(key).agg(value.alias("_v"))
    top = grouped.orderBy(F.col("_v").desc(), F.col(key).asc()).limit(n)
    return top.select(*_row(metric, F.col(key), F.col("_v")))


# --- sales ----------------------------------------------------------------------------------------

def _sales_frames(spark: SparkSession, root: str, start, end, filters: dict) -> dict[str, DataFrame]:
    lines = load_sales_lines(spark, root, carry=["dtneg", "codparc", "codvend", "vlrnota", "vlrdesctot", "codemp"])
    lines = lines.withColumnRenamed("doc_codemp", "codemp_doc").drop("codemp").withColumnRenamed("codemp_doc",
                                                                                                  "codemp")
    if start is not None:
        lines = lines.filter((F.col("dtneg") >= F.lit(start)) & (F.col("dtneg") < F.lit(end)))
    lines = stage(spark, narrowed(spark, root, lines, **filters), "sales-report")
    docs = lines.select("nunota", "dtneg", "codparc", "codvend", "vlrnota", "vlrdesctot", "codemp").distinct()
    return {"lines": lines, "docs": docs}


def _monthly_growth(docs: DataFrame) -> DataFrame:
    months = docs.groupBy(F.trunc("dtneg", "month").alias("month")).agg(F.sum("vlrnota").alias("revenue"))
    prev = F.lag("revenue").over(Window.orderBy("month"))
    with_growth = months.withColumn("growth", F.try_divide((F.col("revenue") - prev) * 100, prev))
    per_month = with_growth.select(*_row("monthly_revenue", F.date_format("month", "yyyy-MM"), F.col("revenue")))
    last = with_growth.orderBy(F.col("month").desc()).limit(1).select(
        *_row("growth_pct", None, F.coalesce(F.col("growth"), F.lit(0))))
    return per_month.unionByName(last)


def _abc(values: DataFrame, key: str, metric: str) -> DataFrame:
    classes = abc_classes(values, key, "_v")
    total = values.agg(F.sum("_v")).scalar()
    per = classes.groupBy("abc_class").agg(F.sum("_v").alias("_s"))
    return per.select(*_row(metric, F.col("abc_class"),
                            F.coalesce(F.try_divide(F.col("_s") * 100, total), F.lit(0))))


SALES_METRICS: dict[str, tuple[tuple[str, ...], Callable[[dict], DataFrame]]] = {
    "revenue": (("vlrnota",), lambda f: _single(f["docs"], "revenue", F.sum("vlrnota"))),
    "orders": (("nunota",), lambda f: _single(f["docs"], "orders", F.count(F.lit(1)))),
    "avg_ticket": (("vlrnota",), lambda f: _single(f["docs"], "avg_ticket",
                                                   F.try_divide(F.sum("vlrnota"), F.count(F.lit(1))))),
    "sales_by_seller": (("codvend",), lambda f: _top(f["docs"], "sales_by_seller", "codvend", F.sum("vlrnota"))),
    "sales_by_customer": (("codparc",), lambda f: _top(f["docs"], "sales_by_customer", "codparc",
                                                       F.sum("vlrnota"))),
    "discount_pct": (("vlrdesctot",), lambda f: _single(f["docs"], "discount_pct", F.try_divide(
        100 * F.sum(F.coalesce("vlrdesctot", F.lit(0))), F.sum("vlrnota")))),
    "monthly_growth": (("dtneg",), lambda f: _monthly_growth(f["docs"])),
    "top_products": (("codprod", "qtdneg"), lambda f: _top(f["lines"], "top_products", "codprod", F.sum("qtdneg"))),
    "customer_abc": (("codparc",), lambda f: _abc(
        f["docs"].groupBy("codparc").agg(F.sum("vlrnota").alias("_v")), "codparc", "customer_abc")),
}


def _sales_cards(f: dict) -> DataFrame:
    docs = f["docs"]
    agg = docs.agg(F.sum("vlrnota").alias("r"), F.count(F.lit(1)).alias("o"))
    return (agg.select(*_row("card", F.lit("revenue"), F.coalesce("r", F.lit(0))))
            .unionByName(agg.select(*_row("card", F.lit("avg_ticket"),
                                          F.coalesce(F.try_divide("r", "o"), F.lit(0)))))
            .unionByName(agg.select(*_row("card", F.lit("orders"), F.col("o")))))


# --- purchases ------------------------------------------------------------------------------------

def _purchase_frames(spark: SparkSession, root: str, start, end, filters: dict) -> dict[str, DataFrame]:
    docs = load_current_documents(spark, root)
    invoices = docs.filter(F.col("tipmov") == PURCHASE_INVOICE)
    if start is not None:
        invoices = invoices.filter((F.col("dtneg") >= F.lit(start)) & (F.col("dtneg") < F.lit(end)))
    invoices = narrowed(spark, root, invoices.select("nunota", "codparc", "codemp", "dtneg", "dtentsai", "vlrnota",
                                                     "cod_situacao"), **filters)
    items = load_items(spark, root)
    inv = stage(spark, invoices.join(items.select("nunota"), "nunota", "left_semi"), "purchase-report-docs")
    lines = inv.select("nunota").join(items, "nunota").distinct()
    orders = narrowed(spark, root, docs.filter((F.col("tipmov") == PURCHASE_ORDER) & (F.col("statusnota") != CANCELLED)
                                               & (F.col("pendente") == "S"))
                      .select("nunota", "codparc", "codemp"), **filters)
    open_lines = (items.filter(F.col("pendente") == "S").join(orders.select("nunota"), "nunota").distinct()
                  .withColumn("_open", (F.col("qtdneg") - F.coalesce("qtdentregue", F.lit(0))))
                  .filter((F.col("qtdneg") > 0) & (F.col("_open") > 0)))
    return {"docs": inv, "lines": lines, "open_lines": open_lines}


def _lead_time(docs: DataFrame) -> DataFrame:
    days = F.floor((F.unix_timestamp("dtentsai") - F.unix_timestamp("dtneg")) / 86400)
    valid = docs.withColumn("_d", days).filter(F.col("_d").isNotNull() & (F.col("_d") >= 0))
    per = _top(valid, "supplier_lead_time", "codparc", F.round(F.avg("_d"), 1))
    return per.unionByName(_single(valid, "supplier_lead_time_overall", F.round(F.avg("_d"), 1)))


PURCHASE_METRICS: dict[str, tuple[tuple[str, ...], Callable[[dict], DataFrame]]] = {
    "purchase_volume": (("vlrnota",), lambda f: _single(f["docs"], "purchase_volume", F.sum("vlrnota"))),
    "purchase_orders": (("nunota",), lambda f: _single(f["docs"], "purchase_orders", F.count(F.lit(1)))),
    "average_unit_cost": (("vlrunit",), lambda f: _top(f["lines"], "average_unit_cost", "codprod",
                                                       F.avg("vlrunit")).unionByName(
        _single(f["lines"], "average_unit_cost_overall", F.avg("vlrunit")))),
    "supplier_lead_time": (("dtentsai",), lambda f: _lead_time(f["docs"])),
    "open_order_value": (("qtdentregue",), lambda f: _single(f["open_lines"], "open_order_value",
                                                             F.sum(F.col("_open") * F.col("vlrunit")))),
    "top_suppliers": (("codparc",), lambda f: _top(f["docs"], "top_suppliers", "codparc", F.sum("vlrnota"))),
    "receiving_check_rate": (("cod_situacao",), lambda f: _single(f["docs"], "receiving_check_rate", F.try_divide(
        100 * F.count_if(F.col("cod_situacao") == 19), F.count(F.lit(1))))),
}


def _purchase_cards(f: dict) -> DataFrame:
    agg = f["docs"].agg(F.sum("vlrnota").alias("v"), F.count(F.lit(1)).alias("o"))
    return (agg.select(*_row("card", F.lit("purchase_volume"), F.coalesce("v", F.lit(0))))
            .unionByName(agg.select(*_row("card", F.lit("purchase_orders"), F.col("o")))))


# --- stock ----------------------------------------------------------------------------------------

def _stock_frames(spark: SparkSession, root: str, start, end, filters: dict) -> dict[str, DataFrame]:
    """Book stock, warehouse stock and sales, all narrowed alike, so that figures that compare them speak of the same goods.

    Warehouse addresses don't belong to a stock location: with a ``location`` set there is no warehouse side.
    """
    stock = stage(spark, narrowed(spark, root, read_table(spark, root, "stock"), **filters), "stock-report")
    sales = load_sales_lines(spark, root, carry=["codemp"])
    frames = {"stock": stock, "sales": narrowed(spark, root, sales.drop("codemp").withColumnRenamed("doc_codemp", "codemp"), **filters)}
    if filters.get("location") is None:
        frames["wms"] = narrowed(spark, root, read_table(spark, root, "wms_stock"), **filters)
    return frames


def _turnover(f: dict) -> DataFrame:
    sold = f["sales"].agg(F.sum(F.col("qtdneg") * F.col("vlrunit")).alias("s"))
    held = f["stock"].agg(F.sum(F.col("estoque") * F.col("vlrunit")).alias("h"))
    return with_totals(sold, held).select(*_row("stock_turnover", None,
                                             F.coalesce(F.round(F.try_divide("s", "h"), 2), F.lit(0))))


def _divergence(f: dict) -> DataFrame:
    erp = book_by_product(f["stock"]).withColumnRenamed("erp", "_erp")
    wms = f["wms"].groupBy("codprod").agg(F.sum("estoque").alias("_wms"))
    both = erp.join(wms, "codprod", "full").select(
        (F.coalesce("_erp", F.lit(0)) - F.coalesce("_wms", F.lit(0))).alias("_diff"))
    diverging = both.filter(F.col("_diff") != 0)
    return (_single(diverging, "divergent_products", F.count(F.lit(1)))
            .unionByName(_single(diverging, "divergence_abs_total", F.sum(F.abs("_diff")))))


STOCK_METRICS: dict[str, tuple[tuple[str, ...], Callable[[dict], DataFrame]]] = {
    "stock_value": (("estoque", "vlrunit"), lambda f: _single(f["stock"], "stock_value",
                                                             F.sum(F.col("estoque") * F.col("vlrunit")))),
    "stock_units": (("estoque",), lambda f: _single(f["stock"], "stock_units", F.sum("estoque"))),
    "stock_turnover": (("estoque", "vlrunit"), _turnover),
    "out_of_stock": (("estoque",), lambda f: _single(f["stock"].filter(F.col("estoque") <= 0), "out_of_stock",
                                                    F.count_distinct("codprod"))),
    "stock_abc": (("estoque", "vlrunit"), lambda f: _abc(
        f["stock"].groupBy("codprod").agg(F.sum(F.col("estoque") * F.col("vlrunit")).alias("_v")),
        "codprod", "stock_abc")),
    "erp_wms_divergence": (("estoque", "codend"), _divergence),
}


def _stock_cards(f: dict) -> DataFrame:
    stock = f["stock"]
    agg = stock.agg(F.sum(F.col("estoque") * F.col("vlrunit")).alias("v"), F.sum("estoque").alias("u"),
                    F.count_distinct(F.when(F.col("estoque") <= 0, F.col("codprod"))).alias("z"))
    return (agg.select(*_row("card", F.lit("stock_value"), F.coalesce("v", F.lit(0))))
            .unionByName(agg.select(*_row("card", F.lit("stock_units"), F.coalesce("u", F.lit(0)))))
            .unionByName(agg.select(*_row("card", F.lit("out_of_stock"), F.col("z")))))


FAMILIES = {
    "sales": (_sales_frames, SALES_METRICS, _sales_cards, "lines"),
    "purchases": (_purchase_frames, PURCHASE_METRICS, _purchase_cards, "docs"),
    "stock": (_stock_frames, STOCK_METRICS, _stock_cards, "stock"),
}


def kpi_report(spark: SparkSession, root: str, family: str, as_of: dt.date = AS_OF, period: str | None = None,
               metrics: tuple[str, ...] | None = None, **filters) -> DataFrame:
    """Report on one family of figures: ``(metric, key, value)`` rows, with input size, period and cards.

    ``metrics`` picks from the family's metrics; all are computed by default.  ``period`` is a named period before
    ``as_of``; without one, or with ``"all"``, the whole history counts.
    """
    build, catalogue, cards, main = FAMILIES[family]
    start, end = period_bounds(period, as_of) if period and period != "all" else (None, None)
    chosen = {k: v for k, v in filters.items() if v is not None}
    frames = build(spark, root, start, end, chosen)
    present = set().union(*[set(df.columns) for df in frames.values()])
    parts, skipped = [], []
    for name in metrics or catalogue:
        needs, compute = catalogue[name]
        if set(needs) <= present:
            parts.append(compute(frames))
        else:
            skipped.append(name)
    parts.append(_single(frames[main], "rows", F.count(F.lit(1))))
    if start is not None:
        parts.append(spark.range(1).select(*_row("period", F.lit(f"{start}..{end}"),
                                                 F.lit((end - start).days))))
    if skipped:
        parts.append(spark.createDataFrame([("skipped", s, None) for s in skipped], REPORT_SCHEMA))
    parts.append(cards(frames))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def sales_kpi_report(spark: SparkSession, root: str, period: str | None = None, as_of: dt.date = AS_OF,
                     **filters) -> DataFrame:
    """The full sales report over the last 30 days (by default) before ``as_of``."""
    return kpi_report(spark, root, "sales", as_of, period or "30d", **filters)


def purchase_kpi_report(spark: SparkSession, root: str, period: str | None = None, as_of: dt.date = AS_OF,
                        **filters) -> DataFrame:
    """The full purchasing report over the last 30 days (by default) before ``as_of``."""
    return kpi_report(spark, root, "purchases", as_of, period or "30d", **filters)


def stock_kpi_report(spark: SparkSession, root: str, **filters) -> DataFrame:
    """The full stock report: current stock figures and reconciliation totals."""
    return kpi_report(spark, root, "stock", **filters)
