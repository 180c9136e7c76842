"""Cleaning and mapping of raw ERP extracts.

The steps run in a fixed order: drop exact or versioned repeats, normalise
text, coerce numbers and fill defaults, and parse text dates.  Each is a
``DataFrame -> DataFrame`` function so they chain with ``DataFrame.transform``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from partsflow.functions.scalar import clean_text, flag
from partsflow.operators.ranking import running_total
from partsflow.operators.versions import latest_version

# Text date layouts of the ERP extracts, in the order they are tried.
DATE_FORMATS = (
    "ddMMyyyy HH:mm:ss", "ddMMyyyy",
    "yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd",
    "dd/MM/yyyy HH:mm:ss", "dd/MM/yyyy",
)


def dedupe_keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep one row per key: the first by ``order`` (an explicit ordering is required)."""
    present = [k for k in keys if k in df.columns]
    if not present:
        return df.distinct()
    return latest_version(df, present, order)


def normalize_strings(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Strip surrounding white space; null and null markers (None, nan, NaN, null) become ``""``."""
    cols = cols if cols is not None else [f.name for f in df.schema if isinstance(f.dataType, StringType)]
    return df.withColumns({c: clean_text(F.col(c)) for c in cols if c in df.columns})


def coerce_and_fill(df: DataFrame, numeric: dict[str, str] | None = None, text: Sequence[str] = (),
                    flags: Sequence[str] = ()) -> DataFrame:
    """Cast ``numeric`` columns to their types, unparseable or null as 0; text to ``""``; flags to ``N``."""
    out = {}
    for col, typ in (numeric or {}).items():
        if col in df.columns:
            out[col] = F.coalesce(F.col(col).try_cast(typ), F.lit(0).cast(typ))
    for col in text:
        if col in df.columns:
            out[col] = F.coalesce(F.col(col), F.lit(""))
    for col in flags:
        if col in df.columns:
            out[col] = F.coalesce(F.col(col), F.lit("N"))
    return df.withColumns(out) if out else df


def _parse(col: str, fmt: str) -> Column:
    return F.try_to_timestamp(F.col(col), F.lit(fmt)).cast("timestamp_ntz")


def parse_dates(df: DataFrame, cols: Sequence[str], formats: Sequence[str] = DATE_FORMATS,
                min_share: float = 0.8, shares_of: DataFrame | None = None) -> DataFrame:
    """Parse text date columns, choosing one layout per column.

    For each column the first layout that parses at least ``min_share`` of the
    column's non-null values is used and other values become null; when no
    layout reaches the share, each value takes the first layout that parses it.
    The shares come from one aggregate over the whole column, evaluated as
    scalar subqueries, so the choice is made per column, never per row.
    ``shares_of`` is the frame to take them from, ``df`` unless given.
    """
    shares = (df if shares_of is None else shares_of).agg(*[
        F.try_divide(F.count(_parse(c, f)), F.count(F.col(c))).alias(f"{c}|{i}")
        for c in cols for i, f in enumerate(formats)])
    out = {}
    for c in cols:
        chosen = None
        for i, f in enumerate(formats):
            share = shares.select(F.coalesce(F.col(f"`{c}|{i}`"), F.lit(0.0))).scalar()
            chosen = (F.when(share >= min_share, _parse(c, f)) if chosen is None
                      else chosen.when(share >= min_share, _parse(c, f)))
        out[c] = chosen.otherwise(F.coalesce(*[_parse(c, f) for f in formats]))
    return df.withColumns(out)


def drop_missing_required(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Rows with none of ``required`` null."""
    return df.dropna(subset=[c for c in required if c in df.columns])


def decode_flags(df: DataFrame, cols: dict[str, str]) -> DataFrame:
    """``S``/``N`` flags to booleans (anything but ``S`` is false), renamed per ``cols``."""
    return df.withColumns({new: flag(F.col(old)) for old, new in cols.items() if old in df.columns}) \
             .drop(*[old for old, new in cols.items() if old != new and old in df.columns])


def decode_codes(col: Column, mapping: dict[str, str]) -> Column:
    """Map codes to names; unknown codes pass through unchanged."""
    pairs = []
    for key, value in mapping.items():
        pairs += [F.lit(key), F.lit(value)]
    return F.coalesce(F.element_at(F.create_map(*pairs), col), col)


def derived_sales_columns(df: DataFrame) -> DataFrame:
    """Net value and discount share of sales lines; a zero total gives a zero share."""
    discount = F.coalesce(F.col("vlrdesc"), F.lit(0))
    return df.withColumns({
        "net_value": (F.col("vlrtot") - discount).cast("decimal(18,2)"),
        "discount_pct": F.when(F.col("vlrtot") == 0, F.lit(0.0))
                         .otherwise(F.try_divide(discount * 100, F.col("vlrtot")).cast("double")),
    })


def with_surrogate_key(df: DataFrame, key: str, out: str) -> DataFrame:
    """Dense surrogate key 1, 2, 3, ... in ascending ``key`` order, without a single-task window."""
    numbered = running_total(df.withColumn("_one", F.lit(1).cast("bigint")), "_one", [F.col(key).asc()],
                             out=out)
    return numbered.drop("_one")


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema if isinstance(f.dataType, StringType)]
