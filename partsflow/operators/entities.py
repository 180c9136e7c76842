"""Cleaning and mapping an extract by a set of rules, with the rows that each rule removes counted on the way."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from partsflow.operators.cleaning import coerce_and_fill, decode_codes, decode_flags, dedupe_keep_last, drop_missing_required, normalize_strings, parse_dates, string_columns


@dataclass(frozen=True)
class EntityRules:
    """How to clean and map one entity.

    ``key`` names the columns that identify a row and ``required`` those that must not be null.  Of several rows with one
    key, the one with the latest ``newest`` columns stays.  ``dates`` are text dates, ``flags`` maps S/N columns to the
    boolean columns they become, ``codes`` has the names of coded values per column, ``names`` renames columns.
    """
    key: tuple[str, ...]
    required: tuple[str, ...]
    newest: tuple[str, ...] = ()
    dates: tuple[str, ...] = ()
    flags: Mapping[str, str] = field(default_factory=dict)
    codes: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    names: Mapping[str, str] = field(default_factory=dict)


class CleaningCounts:
    """Rows read, and removed as duplicates or for a missing field, known once the cleaned frame has been written."""

    def __init__(self):
        self._read, self._unique, self._written = Observation(), Observation(), Observation()

    def watch(self, df: DataFrame, step: str) -> DataFrame:
        return df.observe(getattr(self, f"_{step}"), F.count(F.lit(1)).alias("rows"))

    def result(self) -> dict[str, int]:
        read, unique, written = (int(o.get.get("rows") or 0) for o in (self._read, self._unique, self._written))
        return {"rows_read": read, "duplicates": read - unique, "missing": unique - written, "rows_written": written}


def clean_and_map(df: DataFrame, rules: EntityRules) -> tuple[DataFrame, CleaningCounts]:
    """The cleaned and mapped rows, and their counts.

    Steps: read text dates; keep one row per key; drop rows that lack a required field; strip text and blank out null
    markers; fill missing numbers with 0 and missing flags with N; decode flags and codes; rename.  Required fields are
    judged before anything is filled in, so blank text counts as present.  Ties between rows of one key are broken by
    all their columns, which keeps the choice independent of row order.
    """
    counts = CleaningCounts()
    text, numbers = string_columns(df), {f.name: f.dataType.simpleString() for f in df.schema if isinstance(f.dataType, NumericType)}
    rows = counts.watch(df, "read")
    if rules.dates:
        rows = parse_dates(rows, rules.dates, shares_of=df)
    order = [F.col(c).desc_nulls_last() for c in (*rules.newest, *(c for c in df.columns if c not in rules.newest))]
    rows = counts.watch(dedupe_keep_last(rows, rules.key, order), "unique")
    rows = counts.watch(drop_missing_required(rows, rules.required), "written")
    rows = coerce_and_fill(rows, numeric={c: t for c, t in numbers.items() if c not in rules.key}, flags=tuple(rules.flags))
    rows = normalize_strings(rows, [c for c in text if c not in rules.dates])
    for column, names in rules.codes.items():
        rows = rows.withColumn(column, decode_codes(F.col(column), names))
    return decode_flags(rows, dict(rules.flags)).withColumnsRenamed(dict(rules.names)), counts
