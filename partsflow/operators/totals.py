"""Attaching grand totals to grouped rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_totals(rows: DataFrame, totals: DataFrame) -> DataFrame:
    """Append the columns of ``totals``, an aggregate without grouping keys (exactly one row), to every row.

    The one-row side is broadcast, so ``rows`` is neither shuffled nor
    gathered; the join key is a constant, so no row pairs are enumerated.
    """
    key = "_totals_key"
    return (rows.withColumn(key, F.lit(1))
                .join(F.broadcast(totals.withColumn(key, F.lit(1))), key, "inner")
                .drop(key))
