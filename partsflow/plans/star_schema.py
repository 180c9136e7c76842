"""A star schema of sales: product, partner and seller dimensions with dense keys, and the fact table of all sales lines."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partsflow.operators.cleaning import with_surrogate_key
from partsflow.operators.documents import SALE, document_lines, of_kind
from partsflow.operators.versions import latest_version
from partsflow.plans.common import CURRENT_DOCUMENTS_CTE, day, load_current_documents, load_items
from partsflow.session import work_folder
from partsflow.sources.lake import load_entity
from partsflow.sources.tables import read_table

log = logging.getLogger(__name__)

# Dimension -> raw table, code, surrogate key, descriptive columns.
DIMENSIONS = {
    "dim_product": ("product", "codprod", "sk_product", ("descrprod", "marca", "descrgrupoprod", "ativo")),
    "dim_partner": ("partner", "codparc", "sk_partner", ("nomeparc", "tippessoa", "uf", "ativo")),
    "dim_seller": ("seller", "codvend", "sk_seller", ("apelido", "tipvend", "codger", "ativo")),
}
FACT_COLUMNS = ("nunota", "sequencia", "ds", "sk_product", "sk_partner", "sk_seller", "quantity", "gross", "discount", "net")


def dimension(rows: DataFrame, code: str, surrogate: str, columns: Sequence[str]) -> DataFrame:
    """One member per distinct non-null ``code``, numbered 1, 2, 3, ... in ascending code."""
    members = latest_version(rows.select(code, *columns).filter(F.col(code).isNotNull()), [code], [F.col(c).desc_nulls_last() for c in columns])
    return with_surrogate_key(members, code, surrogate).select(surrogate, code, *columns)


def with_dimension_key(fact: DataFrame, members: DataFrame, code: str, surrogate: str) -> DataFrame:
    """``fact`` with the surrogate key of its ``code``; a null or unknown code gives a null key and the row stays.

    ``members`` has one row per code, so no row is doubled.
    """
    return fact.join(members.select(code, surrogate), code, "left")


def sales_facts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct lines of all current sales documents, any status, with their codes and measures."""
    docs = of_kind(load_current_documents(spark, root), SALE)
    lines = document_lines(load_items(spark, root), docs, carry=["codparc", "codvend", "dtneg"])
    discount = F.coalesce("vlrdesc", F.lit(0)).cast("decimal(18,2)")
    return lines.select("nunota", "sequencia", day().alias("ds"), "codprod", "codparc", "codvend", F.col("qtdneg").alias("quantity"),
                        F.col("vlrtot").alias("gross"), discount.alias("discount"), (F.col("vlrtot") - discount).cast("decimal(19,2)").alias("net"))


def sales_star_schema(spark: SparkSession, root: str, lake_root: str | None = None, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Write the dimensions and the fact table to the curated layer and return the fact table.

    The fact table looks its keys up in the written dimensions, so both always agree.
    """
    lake_root = lake_root or work_folder(spark, "lake")
    facts, written = sales_facts(spark, root), {}
    for name, (raw, code, surrogate, columns) in DIMENSIONS.items():
        members, report = load_entity(spark, dimension(read_table(spark, root, raw), code, surrogate, columns), lake_root, name, "curated", loaded_at)
        facts, written[name] = with_dimension_key(facts, members, code, surrogate), report.rows
    facts, report = load_entity(spark, facts.select(*FACT_COLUMNS), lake_root, "fact_sales", "curated", loaded_at)
    log.info("rows written: %s", written | {"fact_sales": report.rows})
    return facts


SALES_STAR_SCHEMA_SQL = "WITH " + CURRENT_DOCUMENTS_CTE + """,
p AS (SELECT codprod, row_number() OVER (ORDER BY codprod) AS sk_product FROM (SELECT DISTINCT codprod FROM product WHERE codprod IS NOT NULL)),
c AS (SELECT codparc, row_number() OVER (ORDER BY codparc) AS sk_partner FROM (SELECT DISTINCT codparc FROM partner WHERE codparc IS NOT NULL)),
v AS (SELECT codvend, row_number() OVER (ORDER BY codvend) AS sk_seller FROM (SELECT DISTINCT codvend FROM seller WHERE codvend IS NOT NULL))
SELECT i.nunota, i.sequencia, h.dtneg::DATE AS ds, sk_product, sk_partner, sk_seller, i.qtdneg AS quantity, i.vlrtot AS gross,
       coalesce(i.vlrdesc, 0)::DECIMAL(18,2) AS discount, (i.vlrtot - coalesce(i.vlrdesc, 0))::DECIMAL(19,2) AS net
FROM items i JOIN cur h USING (nunota) LEFT JOIN p ON p.codprod = i.codprod LEFT JOIN c ON c.codparc = h.codparc
LEFT JOIN v ON v.codvend = h.codvend WHERE h.tipmov = 'V'"""
