"""Sellers, buyers and representatives: the cleaned dimension, and sales by team."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partsflow.functions.scalar import clean_text, flag
from partsflow.operators.cleaning import decode_codes
from partsflow.operators.hierarchy import members_below
from partsflow.plans.common import SALES_HEADER_CTES, load_sales_headers
from partsflow.session import work_folder
from partsflow.sources.lake import load_entity
from partsflow.sources.tables import read_table

SELLER_KINDS = {"V": "Vendedor", "C": "Comprador", "R": "Representante"}


def build_sellers(spark: SparkSession, root: str, active_only: bool = False, kind: str | None = None) -> DataFrame:
    """One cleaned row per seller; ``kind`` keeps one seller type, by its code."""
    rows = read_table(spark, root, "seller").withColumns({c: clean_text(F.col(c)) for c in ("apelido", "email", "tipvend")})
    if active_only:
        rows = rows.filter(F.col("ativo") == "S")
    if kind is not None:
        rows = rows.filter(F.col("tipvend") == kind)
    return rows.select("codvend", "apelido", flag(F.col("ativo")).alias("active"), decode_codes(F.col("tipvend"), SELLER_KINDS).alias("kind"),
                       "email", F.coalesce("codger", F.lit(0)).cast("bigint").alias("codger"))


def ingest_sellers(spark: SparkSession, root: str, lake_root: str | None = None, active_only: bool = False, kind: str | None = None,
                   loaded_at: dt.datetime | None = None) -> DataFrame:
    """Write the seller dimension to the processed layer's ``sellers`` dataset and return it."""
    rows = build_sellers(spark, root, active_only, kind)
    return load_entity(spark, rows, lake_root or work_folder(spark, "lake"), "sellers", loaded_at=loaded_at,
                       rows_read=read_table(spark, root, "seller").count())[0]


INGEST_SELLERS_SQL = """
WITH c AS (SELECT *, regexp_replace(apelido, '^\\s+|\\s+$', '', 'g') AS a, regexp_replace(email, '^\\s+|\\s+$', '', 'g') AS e,
                  regexp_replace(tipvend, '^\\s+|\\s+$', '', 'g') AS k FROM seller),
t AS (SELECT *, CASE WHEN a IS NULL OR a IN ('None', 'nan', 'NaN', 'null') THEN '' ELSE a END AS a2,
             CASE WHEN e IS NULL OR e IN ('None', 'nan', 'NaN', 'null') THEN '' ELSE e END AS e2,
             CASE WHEN k IS NULL OR k IN ('None', 'nan', 'NaN', 'null') THEN '' ELSE k END AS k2 FROM c)
SELECT codvend, a2 AS apelido, ativo = 'S' AS active,
       CASE k2 WHEN 'V' THEN 'Vendedor' WHEN 'C' THEN 'Comprador' WHEN 'R' THEN 'Representante' ELSE k2 END AS kind,
       e2 AS email, coalesce(codger, 0) AS codger FROM t"""


def sales_by_team(spark: SparkSession, root: str) -> DataFrame:
    """Confirmed sales per seller and per team; a seller's team is the seller and everyone below, each counted once.

    Sales are first reduced to one row per seller, so only the hierarchy decides how much is joined.
    """
    sellers = read_table(spark, root, "seller")
    sales = load_sales_headers(spark, root).groupBy("codvend").agg(F.sum("vlrnota").alias("revenue"), F.count(F.lit(1)).alias("orders"))
    own = sellers.select("codvend", F.regexp_replace("apelido", r"^\s+|\s+$", "").alias("name")).join(sales, "codvend", "left")
    below = members_below(sellers, "codvend", "codger")
    themselves = sellers.select(F.col("codvend").alias("leader"), F.col("codvend").alias("member"))
    money = "decimal(38,2)"
    teams = (below.union(themselves).distinct().join(sales, F.col("member") == F.col("codvend"), "left").groupBy("leader")
             .agg(F.count(F.lit(1)).alias("team_size"), F.sum("revenue").alias("team_revenue"), F.sum("orders").alias("team_orders")))
    return own.join(teams, F.col("codvend") == F.col("leader")).select(
        "codvend", "name", F.coalesce("revenue", F.lit(0)).cast(money).alias("own_revenue"), "team_size",
        F.coalesce("team_revenue", F.lit(0)).cast(money).alias("team_revenue"), F.coalesce("team_orders", F.lit(0)).cast("bigint").alias("team_orders"))


SALES_BY_TEAM_SQL = SALES_HEADER_CTES.replace("WITH", "WITH RECURSIVE", 1) + """,
sold AS (SELECT codvend, sum(vlrnota) AS revenue, count(*) AS orders FROM sales_docs GROUP BY 1),
team AS (SELECT codvend AS leader, codvend AS member FROM seller
         UNION SELECT t.leader, s.codvend FROM team t JOIN seller s ON s.codger = t.member)
SELECT s.codvend, regexp_replace(s.apelido, '^\\s+|\\s+$', '', 'g') AS name, coalesce(any_value(o.revenue), 0)::DECIMAL(38,2) AS own_revenue,
       count(*) AS team_size, coalesce(sum(m.revenue), 0)::DECIMAL(38,2) AS team_revenue, coalesce(sum(m.orders), 0)::BIGINT AS team_orders
FROM seller s JOIN team t ON t.leader = s.codvend LEFT JOIN sold m ON m.codvend = t.member LEFT JOIN sold o ON o.codvend = s.codvend
GROUP BY s.codvend, s.apelido"""
