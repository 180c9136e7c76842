"""Raw ERP tables as they land in the lake: one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "doc_header", "doc_item", "partner", "product", "operation_type", "company",
    "stock", "wms_stock", "fulfilment", "commitment", "quotation_offer", "receiving",
)
#: Extracts outside the profile of raw tables.
FURTHER_TABLES = ("seller", "price_exception", "delivery_receipt", "invoice_status")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table; column pruning and filters push down to the scan."""
    return spark.read.parquet(table_path(root, name))
