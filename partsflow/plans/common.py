"""Inputs shared by the business queries: current documents and their lines.

Every query reads the raw tables from ``root`` and builds one lazy plan.  The
SQL constants here are the same definitions written for DuckDB; tests run
them over the same Parquet files as an independent statement of each result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partsflow.operators.documents import (
    CONFIRMED, PURCHASE_INVOICE, SALE, current_documents, document_lines,
    documents_with_lines, of_kind,
)
from partsflow.operators.filters import dynamic_filter
from partsflow.sources.tables import read_table


def load_current_documents(spark: SparkSession, root: str) -> DataFrame:
    return current_documents(read_table(spark, root, "doc_header"))


def load_items(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "doc_item")


def load_sales_documents(spark: SparkSession, root: str) -> DataFrame:
    """Current confirmed sales documents (tipmov V, statusnota L) having at least one line."""
    docs = of_kind(load_current_documents(spark, root), SALE, status=CONFIRMED)
    return documents_with_lines(docs, load_items(spark, root))


def load_sales_headers(spark: SparkSession, root: str) -> DataFrame:
    """Current confirmed sales documents, with or without lines."""
    return of_kind(load_current_documents(spark, root), SALE, status=CONFIRMED)


def load_sales_lines(spark: SparkSession, root: str, carry: Sequence[str] = ()) -> DataFrame:
    """Distinct lines of current confirmed sales documents, with header columns ``carry``."""
    docs = of_kind(load_current_documents(spark, root), SALE, status=CONFIRMED)
    return document_lines(load_items(spark, root), docs, carry)


def load_purchase_documents(spark: SparkSession, root: str) -> DataFrame:
    """Current purchase invoices (tipmov C, any status) having at least one line."""
    docs = of_kind(load_current_documents(spark, root), PURCHASE_INVOICE)
    return documents_with_lines(docs, load_items(spark, root))


def load_purchase_lines(spark: SparkSession, root: str, carry: Sequence[str] = ()) -> DataFrame:
    docs = of_kind(load_current_documents(spark, root), PURCHASE_INVOICE)
    return document_lines(load_items(spark, root), docs, carry)


# Filter -> raw table, code and text that a name is looked up in.
NAMES = {
    "customer": ("partner", "codparc", "nomeparc"), "supplier": ("partner", "codparc", "nomeparc"),
    "seller": ("seller", "codvend", "apelido"), "product": ("product", "codprod", "descrprod"),
}


def narrowed(spark: SparkSession, root: str, df: DataFrame, **filters) -> DataFrame:
    """``df`` by customer, supplier, seller, company, product or location, each a code or, but for the last two, part of a name."""
    names = {f: read_table(spark, root, table).select(code, text) for f, (table, code, text) in NAMES.items() if isinstance(filters.get(f), str)}
    return dynamic_filter(df, names, **filters)


def day(col: str = "dtneg"):
    return F.to_date(F.col(col))


# DuckDB statements of the same inputs, used as common table expressions.
CURRENT_DOCUMENTS_CTE = """
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY nunota ORDER BY dhalter DESC) AS rn FROM doc_header)
  WHERE rn = 1
),
items AS (SELECT DISTINCT * FROM doc_item)"""

SALES_HEADER_CTES = "WITH " + CURRENT_DOCUMENTS_CTE + """,
sales_docs AS (SELECT * FROM cur WHERE tipmov = 'V' AND statusnota = 'L')"""

SALES_CTES = "WITH " + CURRENT_DOCUMENTS_CTE + """,
sales_docs AS (
  SELECT * FROM cur
  WHERE tipmov = 'V' AND statusnota = 'L' AND nunota IN (SELECT nunota FROM doc_item)
),
sales_lines AS (
  SELECT i.*, h.vlrnota, h.codparc, h.codvend, h.dtneg, h.codemp AS doc_codemp
  FROM items i JOIN cur h USING (nunota)
  WHERE h.tipmov = 'V' AND h.statusnota = 'L'
)
"""

PURCHASE_CTES = "WITH " + CURRENT_DOCUMENTS_CTE + """,
purchase_docs AS (
  SELECT * FROM cur WHERE tipmov = 'C' AND nunota IN (SELECT nunota FROM doc_item)
),
purchase_lines AS (
  SELECT i.*, h.codparc, h.dtneg FROM items i JOIN cur h USING (nunota) WHERE h.tipmov = 'C'
)
"""
