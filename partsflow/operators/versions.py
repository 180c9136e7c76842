"""Latest-version selection and version-aware joins.

ERP extracts carry several versions of the same entity (a document re-extracted
after a change, an operation type edited over time).  Only the newest version
applies.  ``row_number() == 1`` over a per-key window lets Spark insert a
partial ``WindowGroupLimit`` before the shuffle, so only one row per key and
input partition crosses the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_version(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep one row per ``keys``: the first by ``order`` (e.g. ``[F.col('dhalter').desc()]``)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_version_rank", F.row_number().over(w))
              .filter(F.col("_version_rank") == 1)
              .drop("_version_rank"))


def latest_version_join(fact: DataFrame, dim: DataFrame, key: str, version: str,
                        columns: Sequence[str]) -> DataFrame:
    """Left-join ``fact`` to the newest version (greatest ``version``) of each ``key`` in ``dim``."""
    newest = latest_version(dim.select(key, version, *columns), [key], [F.col(version).desc()])
    return fact.join(newest.drop(version), key, "left")


def current_operation_types(op_types: DataFrame) -> DataFrame:
    """Each operation code's newest version (greatest ``dhalter``)."""
    return latest_version(op_types, ["codtipoper"], [F.col("dhalter").desc()])
