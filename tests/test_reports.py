"""Report recipes: listed metrics, skipped metrics, input size, period and headline cards."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from partsflow.plans import reports, sales


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_sales_report_matches_the_standalone_summary(spark, small):
    as_of = dt.date(2026, 2, 1)
    rows = _rows(reports.kpi_report(spark, small, "sales", as_of, period="1y"))
    metrics = {m for m, _, _ in rows}
    assert {"revenue", "orders", "avg_ticket", "card", "rows", "period", "customer_abc"} <= metrics
    cards = {k: v for m, k, v in rows if m == "card"}
    assert set(cards) == {"revenue", "avg_ticket", "orders"}
    revenue = next(v for m, _, v in rows if m == "revenue")
    assert cards["revenue"] == pytest.approx(revenue)
    period = next((k, v) for m, k, v in rows if m == "period")
    assert period == ("2025-02-01..2026-02-01", 365.0)


def test_whole_history_equals_sales_summary(spark, small):
    rows = _rows(reports.kpi_report(spark, small, "sales", period="all", metrics=("revenue", "orders")))
    got = {m: v for m, k, v in rows if k is None}
    want = sales.sales_summary(spark, small).first()
    assert got["revenue"] == pytest.approx(float(want["revenue"]))
    assert got["orders"] == want["orders"]


def test_metric_lists_are_honoured_and_filters_apply(spark, small):
    base = reports.kpi_report(spark, small, "sales", period="all", metrics=("orders",))
    assert {r["metric"] for r in base.collect()} == {"orders", "rows", "card"}
    one = reports.kpi_report(spark, small, "sales", period="all", metrics=("orders",), company=1)
    all_orders = base.filter(F.col("metric") == "orders").first()["value"]
    assert one.filter(F.col("metric") == "orders").first()["value"] <= all_orders


def test_stock_and_purchase_reports(spark, small):
    stock = _rows(reports.stock_kpi_report(spark, small))
    assert {k for m, k, _ in stock if m == "card"} == {"stock_value", "stock_units", "out_of_stock"}
    assert any(m == "divergent_products" for m, _, _ in stock)
    purchases = _rows(reports.purchase_kpi_report(spark, small, period="all"))
    assert any(m == "purchase_volume" for m, _, _ in purchases)


def test_stock_report_narrows_all_sides_alike(spark, tmp_path):
    """Made-up stock and sales of two companies: the turnover and the gaps of one don't see the other."""
    def save(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")

    d = Decimal
    save("stock", [(1, 5, 10, d(4), d(2)), (2, 5, 10, d(100), d(2)), (1, 6, 20, d(1), d(2))], "codemp long, codprod long, codlocal long, estoque decimal(18,4), vlrunit decimal(18,4)")
    save("wms_stock", [(1, 5, 900, d(1)), (2, 5, 901, d(100))], "codemp long, codprod long, codend long, estoque decimal(18,4)")
    when = dt.datetime(2025, 1, 1)
    save("doc_header", [(1, 1, "V", "L", when), (2, 2, "V", "L", when)], "nunota long, codemp long, tipmov string, statusnota string, dhalter timestamp_ntz")
    save("doc_item", [(1, 1, 1, 5, d(3), d(10), 10), (2, 1, 2, 5, d(50), d(10), 10)],
         "nunota long, sequencia int, codemp long, codprod long, qtdneg decimal(18,4), vlrunit decimal(18,4), codlocalorig long")

    def figures(**filters):
        return {r["metric"]: r["value"] for r in reports.stock_kpi_report(spark, str(tmp_path), **filters).collect() if r["key"] is None or r["metric"] == "skipped"}

    one = figures(company=1)
    assert (one["stock_turnover"], one["divergent_products"], one["divergence_abs_total"]) == (3.0, 2, 4)
    both = figures()
    assert (both["stock_turnover"], both["divergent_products"], both["divergence_abs_total"]) == (2.52, 2, 4)
    located = figures(company=1, location=10)
    assert located["stock_turnover"] == 3.75 and "skipped" in located and "divergent_products" not in located
