"""Links between the extracts: rows that refer to something missing are counted and set aside."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partsflow.session import work_folder
from partsflow.sources.tables import read_table

# Table -> the columns that refer to another table.
LINKS = {
    "doc_item": ("nunota", "codprod"),
    "doc_header": ("codparc", "codvend", "codtipoper", "nunotaorig"),
    "stock": ("codprod",),
    "wms_stock": ("codprod",),
    "commitment": ("nunota", "nunotapedven", "codprod"),
    "fulfilment": ("nunota", "nunotaorig"),
    "receiving": ("nunota",),
    "quotation_offer": ("codparc", "codprod", "nunotacpa"),
}
# Column, or how it begins -> the table and column it refers to.
TARGETS = {
    "nunota": ("doc_header", "nunota"), "codprod": ("product", "codprod"), "codparc": ("partner", "codparc"),
    "codvend": ("seller", "codvend"), "codtipoper": ("operation_type", "codtipoper"),
}


def unknown_references(rows: DataFrame, column: str, known: DataFrame, key: str) -> DataFrame:
    """Whole rows, as often as they occur, whose ``column`` is set but occurs nowhere in ``known[key]``."""
    return rows.filter(F.col(column).isNotNull()).join(known.select(F.col(key).alias(column)), column, "left_anti").select(*rows.columns)


def extract_integrity(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """One row per link ``table.column``: rows, rows without a value, rows with an unknown one, and distinct unknown values.

    The rows with unknown values are written to ``quarantine``, one dataset per link, with the link's name in ``link``.  Links
    don't depend on each other and are submitted together.
    """
    quarantine = quarantine or work_folder(spark, "quarantine")

    def check(link: tuple[str, str]) -> tuple:
        name, column = link
        rows = read_table(spark, root, name)
        table, key = next(target for start, target in TARGETS.items() if column.startswith(start))
        path = f"{quarantine}/{name}.{column}"
        unknown_references(rows, column, read_table(spark, root, table), key).withColumn("link", F.lit(f"{name}.{column}")).write.mode("overwrite").parquet(path)
        found = spark.read.parquet(path).agg(F.count(F.lit(1)), F.count_distinct(column)).first()
        return f"{name}.{column}", *rows.agg(F.count(F.lit(1)), F.count_if(F.col(column).isNull())).first(), *found

    with ThreadPoolExecutor(max_workers=4) as pool:
        rows = list(pool.map(check, [(table, column) for table, columns in LINKS.items() for column in columns]))
    return spark.createDataFrame(rows, "link string, n_rows bigint, empty bigint, unknown bigint, unknown_codes bigint")


EXTRACT_INTEGRITY_SQL = " UNION ALL ".join(
    f"""SELECT '{table}.{column}' AS link, count(*) AS n_rows, count(*) FILTER (WHERE t.{column} IS NULL) AS empty,
    count(*) FILTER (WHERE t.{column} IS NOT NULL AND k.code IS NULL) AS unknown, count(DISTINCT t.{column}) FILTER (WHERE k.code IS NULL) AS unknown_codes
    FROM {table} t LEFT JOIN (SELECT DISTINCT {key} AS code FROM {target}) k ON k.code = t.{column}"""
    for table, columns in LINKS.items() for column in columns
    for target, key in [next(v for start, v in TARGETS.items() if column.startswith(start))])
