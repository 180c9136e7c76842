"""Extraction and export jobs: id-range extraction of document lines and CSV round trips."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partsflow.operators.documents import SALE, of_kind
from partsflow.operators.filters import date_range_filter
from partsflow.plans.common import load_current_documents, load_items
from partsflow.session import work_folder
from partsflow.sources.files import csv_export, read_csv
from partsflow.sources.gateway import by_id_range
from partsflow.sources.lake import Loaded, read_with_fallback


def range_scan_extract(spark: SparkSession, root: str, step: int = 5000) -> DataFrame:
    """Document lines extracted by half-open document id ranges; together they are the whole table."""
    return by_id_range(load_items(spark, root).select("nunota", "sequencia", "codprod", "qtdneg", "vlrtot"), "nunota", step)


RANGE_SCAN_EXTRACT_SQL = """
SELECT (min_id + ((nunota - min_id) // 5000) * 5000)::BIGINT AS range_lo, nunota, sequencia, codprod, qtdneg, vlrtot
FROM doc_item, (SELECT min(nunota) AS min_id FROM doc_item)"""

DOCUMENT_REPORT_SCHEMA = "nunota bigint, tipmov string, observacao string, vlrnota decimal(18,2), dtneg timestamp_ntz"


def csv_export_round_trip(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the current documents report as CSV with a header, and read it back with its schema."""
    report = load_current_documents(spark, root).select("nunota", "tipmov", "observacao", "vlrnota", "dtneg")
    target = target or work_folder(spark, "documents-csv")
    csv_export(report, target)
    return read_csv(spark, target, DOCUMENT_REPORT_SCHEMA)


CSV_EXPORT_ROUND_TRIP_SQL = """
SELECT nunota, tipmov, observacao, vlrnota, dtneg FROM (
  SELECT *, row_number() OVER (PARTITION BY nunota ORDER BY dhalter DESC) AS rn FROM doc_header) WHERE rn = 1"""


def sales_of_period(spark: SparkSession, root: str, dataset: str, start: dt.date, end: dt.date) -> Loaded:
    """Sales documents from ``start`` to ``end``, both whole days, from the lake's ``dataset`` or else from the raw tables."""
    def source() -> DataFrame:
        return of_kind(load_current_documents(spark, root), SALE)

    return read_with_fallback(spark, lambda: date_range_filter(spark.read.parquet(dataset), start, end), lambda: date_range_filter(source(), start, end))


def loaded_sales(spark: SparkSession, root: str, requests: dict[str, tuple[str, dt.date, dt.date]]) -> DataFrame:
    """One row per request ``name: (dataset, start, end)``: where its sales came from, their number and value, and why not from the lake."""
    rows = []
    for name, (dataset, start, end) in requests.items():
        loaded = sales_of_period(spark, root, dataset, start, end)
        found = loaded.rows.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("vlrnota"), F.lit(0)).alias("value")).first()
        rows.append((name, loaded.origin, found["n"], found["value"], loaded.reason))
    return spark.createDataFrame(rows, "request string, origin string, documents bigint, value decimal(28,2), reason string")
