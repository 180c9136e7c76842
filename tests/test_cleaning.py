"""Cleaning steps, Brazilian formats, partners and segments with expected values written by hand.  All rows are made up for the test."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from partsflow.functions.scalar import format_count, format_day, format_money, format_percent
from partsflow.operators.cleaning import dedupe_keep_last, normalize_strings, parse_dates
from partsflow.operators.filters import dynamic_filter, period_bounds
from partsflow.plans import forecasting, segments


def test_last_row_per_key_and_blank_markers(spark):
    df = spark.createDataFrame([(1, 1, " a\t"), (1, 2, "nan"), (2, 1, None), (3, 1, "NAN")], "k long, v long, t string")
    kept = normalize_strings(dedupe_keep_last(df, ["k", "absent"], [F.col("v").desc()]))
    assert {r["k"]: r["t"] for r in kept.collect()} == {1: "", 2: "", 3: "NAN"}


def test_one_date_layout_per_column_from_four_fifths(spark):
    """Four of five values are day-first: the fifth becomes null.  At three of five, every value is read by itself."""
    clear = spark.createDataFrame([("01/02/2025",)] * 4 + [("2025-03-04",), (None,)], "d string")
    assert sorted((r["d"] for r in parse_dates(clear, ["d"]).collect()), key=str) == [dt.datetime(2025, 2, 1)] * 4 + [None] * 2
    mixed = spark.createDataFrame([("01/02/2025",)] * 3 + [("2025-03-04",), ("junk",)], "d string")
    assert sorted((r["d"] for r in parse_dates(mixed, ["d"]).collect()), key=str) == [dt.datetime(2025, 2, 1)] * 3 + [dt.datetime(2025, 3, 4), None]


def test_brazilian_formats(spark):
    row = (Decimal("1234567.895"), Decimal("-0.5"), 12.25, dt.date(2026, 2, 1))
    df = spark.createDataFrame([row, (None,) * 4], "m decimal(18,3), c decimal(18,1), p double, d date")
    shown = df.select(format_money(F.col("m")), format_count(F.col("m")), format_percent(F.col("p")), format_day(F.col("d"))).collect()
    assert tuple(shown[0]) == ("R$ 1.234.567,90", "1.234.568", "12.3%", "01/02/2026") and tuple(shown[1]) == ("-",) * 4


def test_named_periods():
    as_of = dt.date(2026, 2, 10)
    assert period_bounds("30d", as_of) == (dt.date(2026, 1, 11), as_of)
    assert period_bounds("current_month", as_of) == (dt.date(2026, 2, 1), dt.date(2026, 2, 11))
    assert period_bounds("previous_month", as_of) == (dt.date(2026, 1, 1), dt.date(2026, 2, 1))
    assert period_bounds("ytd", as_of) == (dt.date(2026, 1, 1), dt.date(2026, 2, 11))


def test_text_filters_look_names_up(spark):
    df = spark.createDataFrame([(1, 10), (2, 20), (3, None)], "nunota long, codparc long")
    names = spark.createDataFrame([(10, "ACME Ltda"), (10, "Acme"), (20, None)], "codparc long, nomeparc string")
    assert [r["nunota"] for r in dynamic_filter(df, {"customer": names}, customer="acme", nonsense=4).collect()] == [1]
    assert [r["nunota"] for r in dynamic_filter(df, customer="20").collect()] == [2]
    with pytest.raises(ValueError, match="customer"):
        dynamic_filter(df, customer="acme")


def test_customer_profiles(spark):
    df = spark.createDataFrame([("VIP", 10, 4, Decimal(300)), ("VIP", 20, 2, Decimal(100)), ("Novo", 1, 1, Decimal(100))],
                               "segment string, recency_days int, frequency long, monetary decimal(28,2)")
    got = {r["segment"]: tuple(r)[1:] for r in segments.segment_profiles_of(df).collect()}
    assert got["VIP"] == (2, 15.0, 3.0, 200.0, 400, pytest.approx(200 / 3), 80.0) and got["Novo"][-1] == 20.0


def test_product_segments_follow_revenue(spark, small):
    named = segments.product_segments(spark, small).join(segments.product_metrics(spark, small), "codprod")
    revenue = {r["segment"]: r["r"] for r in named.groupBy("segment").agg(F.sum("revenue").alias("r")).collect()}
    assert revenue["Estrela"] == max(revenue.values()) and revenue["Abacaxi"] == min(revenue.values())
    assert named.count() == segments.product_metrics(spark, small).count()


def test_group_portfolio_adds_up(spark, small):
    rows = forecasting.category_forecast_portfolio(spark, small, top=3, periods=10).collect()
    assert 0 < len(rows) <= 3 and rows[0]["successes"] + rows[0]["failures"] == len(rows)
    assert rows[0]["group_total"] == pytest.approx(sum(r["forecast_total"] for r in rows if r["ok"]))
