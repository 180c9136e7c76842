"""Extraction by id ranges, and the row-oriented JSON envelopes of a SQL-over-HTTP gateway.

Envelopes have the shape ``{status, responseBody: {fieldsMetadata: [{name}],
rows: [[text, ...]]}}``; only status ``"1"`` is a success.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from partsflow.session import stage

log = logging.getLogger(__name__)

ENVELOPE_SCHEMA = ("status string, responseBody struct<fieldsMetadata: array<struct<name: string>>, "
                   "rows: array<array<string>>>")


def by_id_range(df: DataFrame, id_column: str, step: int = 5000) -> DataFrame:
    """All rows with ``range_lo``, the lower bound of their half-open id range of ``step``, counted from the least id.

    One scan serves all ranges; a filter on the id column still reaches the files.
    """
    first = df.agg(F.min(id_column)).scalar()
    key = F.col(id_column)
    return df.select((key - F.pmod(key - first, F.lit(step))).cast("bigint").alias("range_lo"), "*")


def to_envelopes(df: DataFrame, batch_rows: int = 500, status: Column | None = None) -> DataFrame:
    """Pack rows into envelopes of about ``batch_rows`` text rows each.

    Rows are spread over ``ceil(count / batch_rows)`` batches by a hash of the
    row, so every envelope holds a bounded share of the data.
    """
    names = df.columns
    n_batches = df.agg(F.greatest(F.ceil(F.count(F.lit(1)) / batch_rows), F.lit(1))).scalar()
    text_row = F.array(*[F.col(c).cast("string") for c in names])
    batched = df.select(F.pmod(F.xxhash64(*names), n_batches).alias("batch"), text_row.alias("row"))
    grouped = batched.groupBy("batch").agg(F.collect_list("row").alias("rows"))
    meta = F.array(*[F.struct(F.lit(c).alias("name")) for c in names])
    return grouped.select(
        "batch",
        F.struct((status if status is not None else F.lit("1")).alias("status"),
                 F.struct(meta.alias("fieldsMetadata"), F.col("rows")).alias("responseBody")).alias("envelope"))


def decode_envelopes(envelopes: DataFrame, schema: StructType, failed: Observation | None = None) -> DataFrame:
    """Typed rows of the successful envelopes; fields are found by name, bad values become null.

    ``envelopes`` has the columns of ``ENVELOPE_SCHEMA``.  When ``failed`` is
    given, the number of skipped envelopes is observed into it.
    """
    if failed is not None:
        envelopes = envelopes.observe(failed, F.count_if(F.coalesce(F.col("status") != "1", F.lit(True)))
                                      .alias("failed"),
                                      F.count(F.lit(1)).alias("envelopes"))
    ok = envelopes.filter(F.col("status") == "1")
    rows = ok.select(F.col("responseBody.fieldsMetadata.name").alias("names"),
                     F.explode("responseBody.rows").alias("row"))
    by_name = F.map_from_arrays("names", "row")
    return rows.select(*[F.try_element_at(by_name, F.lit(f.name)).try_cast(f.dataType).alias(f.name)
                         for f in schema.fields])


def load_envelopes(spark: SparkSession, folder: str, schema: StructType) -> tuple[DataFrame, dict[str, int]]:
    """Typed rows of all envelopes in the JSON files of ``folder``, and how many ``envelopes`` there were and ``failed``."""
    seen = Observation()
    rows = stage(spark, decode_envelopes(spark.read.schema(ENVELOPE_SCHEMA).json(folder), schema, seen), "envelopes")
    log.log(logging.WARNING if seen.get["failed"] else logging.INFO, "%s of %s envelopes failed and were skipped", seen.get["failed"], seen.get["envelopes"])
    return rows, seen.get
