"""The five master and line extracts, each cleaned and mapped by its rules and written to the lake."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partsflow.operators.documents import SALE, of_kind
from partsflow.operators.entities import EntityRules, clean_and_map
from partsflow.plans.common import CURRENT_DOCUMENTS_CTE, load_current_documents, load_items
from partsflow.plans.sellers import SELLER_KINDS
from partsflow.session import work_folder
from partsflow.sources.lake import load_entity
from partsflow.sources.tables import read_table

PERSON_KINDS = {"J": "Jurídica", "F": "Física"}

RULES = {
    "partners": EntityRules(
        key=("codparc",), required=("codparc", "nomeparc"), newest=("dtalter",), dates=("dtcad", "dtalter"),
        flags={"cliente": "is_customer", "fornecedor": "is_supplier", "ativo": "active"}, codes={"tippessoa": PERSON_KINDS},
        names={"nomeparc": "name", "razaosocial": "legal_name", "cgc_cpf": "tax_id", "tippessoa": "person_kind", "nomecid": "city", "uf": "state",
               "telefone": "phone", "limcred": "credit_limit", "dtcad": "registered_at", "dtalter": "changed_at"}),
    "sales": EntityRules(
        key=("nunota", "sequencia"), required=("nunota", "codprod", "qtdneg"), flags={"pendente": "pending"},
        names={"qtdneg": "quantity", "qtdentregue": "delivered", "vlrunit": "unit_price", "vlrtot": "total", "vlrdesc": "discount", "codvol": "unit",
               "controle": "lot", "codlocalorig": "location"}),
    "products": EntityRules(
        key=("codprod",), required=("codprod", "descrprod"), newest=("dtalter",), flags={"ativo": "active"},
        names={"descrprod": "description", "compldesc": "complement", "referencia": "reference", "marca": "brand", "descrgrupoprod": "group_name",
               "codvol": "unit", "pesobruto": "gross_weight", "dtalter": "changed_at"}),
    "stock": EntityRules(
        key=("codemp", "codprod", "codlocal", "controle"), required=("codprod", "estoque"),
        names={"controle": "lot", "codlocal": "location", "estoque": "on_hand", "reservado": "reserved", "wmsbloqueado": "blocked", "vlrunit": "unit_cost"}),
    "sellers": EntityRules(
        key=("codvend",), required=("codvend", "apelido"), flags={"ativo": "active"}, codes={"tipvend": SELLER_KINDS},
        names={"apelido": "name", "tipvend": "kind", "codger": "leader"}),
}


def sales_extract(spark: SparkSession, root: str) -> DataFrame:
    """Lines, repeats included, of documents that are sales in their newest version."""
    return load_items(spark, root).join(of_kind(load_current_documents(spark, root), SALE).select("nunota"), "nunota", "left_semi")


EXTRACTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "partners": lambda spark, root: read_table(spark, root, "partner"),
    "sales": sales_extract,
    "products": lambda spark, root: read_table(spark, root, "product"),
    "stock": lambda spark, root: read_table(spark, root, "stock"),
    "sellers": lambda spark, root: read_table(spark, root, "seller"),
}


def clean_entities(spark: SparkSession, root: str, lake_root: str | None = None, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Write every cleaned entity to the processed layer; one row per entity with its rows read, removed by rule and written.

    The counts are taken while the rows are written.  The entities don't depend on each other and are submitted together.
    """
    lake_root = lake_root or work_folder(spark, "lake")

    def clean(entity: str) -> tuple:
        rows, counts = clean_and_map(EXTRACTS[entity](spark, root), RULES[entity])
        load_entity(spark, rows, lake_root, entity, loaded_at=loaded_at)
        return entity, *counts.result().values()

    with ThreadPoolExecutor(max_workers=len(RULES)) as pool:
        return spark.createDataFrame(list(pool.map(clean, RULES)), "entity string, rows_read bigint, duplicates bigint, missing bigint, rows_written bigint")


CLEAN_ENTITIES_SQL = "WITH " + CURRENT_DOCUMENTS_CTE + """,
lines AS (SELECT * FROM doc_item WHERE nunota IN (SELECT nunota FROM cur WHERE tipmov = 'V')),
counted AS (
  SELECT 'partners' AS entity, count(*) AS rows_read, count(DISTINCT codparc) AS keys, 0 AS missing FROM partner
  UNION ALL SELECT 'sales', count(*), count(DISTINCT (nunota, sequencia)), 0 FROM lines
  UNION ALL SELECT 'products', count(*), count(DISTINCT codprod), count(*) FILTER (WHERE descrprod IS NULL) FROM product
  UNION ALL SELECT 'stock', count(*), count(DISTINCT (codemp, codprod, codlocal, controle)), count(*) FILTER (WHERE estoque IS NULL) FROM stock
  UNION ALL SELECT 'sellers', count(*), count(DISTINCT codvend), count(*) FILTER (WHERE apelido IS NULL) FROM seller)
SELECT entity, rows_read, rows_read - keys AS duplicates, missing, keys - missing AS rows_written FROM counted"""
