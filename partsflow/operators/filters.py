"""Date, period, dynamic and optional filters, and sorted pages.

Predicates are built on bare columns so Catalyst can push them to the Parquet
scan when they apply to a raw table.  Parameters that are not set add no
predicate at all.
"""

from __future__ import annotations

import calendar
import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from partsflow.operators.ranking import running_total

DATE_COLUMNS = ("dtneg", "data", "dt_negociacao", "data_negociacao")

TRAILING_DAYS = {"1d": 1, "7d": 7, "15d": 15, "30d": 30, "60d": 60, "90d": 90, "6m": 180, "1y": 365}


def _first_column(df: DataFrame, candidates: Sequence[str]) -> str | None:
    by_lower = {c.lower(): c for c in df.columns}
    for name in candidates:
        if name.lower() in by_lower:
            return by_lower[name.lower()]
    return None


def date_range_filter(df: DataFrame, start: dt.date | None, end: dt.date | None,
                      candidates: Sequence[str] = DATE_COLUMNS) -> DataFrame:
    """Inclusive day bounds on the first present date column; no such column, no filter.

    The end bound covers the whole end day: ``column < end + 1 day``.
    """
    col = _first_column(df, candidates)
    if col is None:
        return df
    if start is not None:
        df = df.filter(F.col(col) >= F.lit(start))
    if end is not None:
        df = df.filter(F.col(col) < F.lit(end + dt.timedelta(days=1)))
    return df


def _add_months(day: dt.date, months: int) -> dt.date:
    month_index = day.month - 1 + months
    year, month = day.year + month_index // 12, month_index % 12 + 1
    last = calendar.monthrange(year, month)[1]
    if day.day == calendar.monthrange(day.year, day.month)[1]:
        return dt.date(year, month, last)
    return dt.date(year, month, min(day.day, last))


def months_before(day: dt.date, months: int) -> dt.date:
    """``day`` minus ``months`` calendar months; a month end stays a month end."""
    return _add_months(day, -months)


def period_bounds(period: str, as_of: dt.date) -> tuple[dt.date, dt.date]:
    """Half-open ``[start, end)`` bounds of a named period ending at ``as_of``.

    Trailing periods (``1d`` .. ``90d``, ``6m`` = 180 days, ``1y`` = 365 days)
    end before ``as_of``; ``current_month`` and ``ytd`` run from the start of
    ``as_of``'s month or year through the whole of ``as_of``; ``previous_month``
    is the whole previous month.
    """
    key = period.lower()
    if key in TRAILING_DAYS:
        return as_of - dt.timedelta(days=TRAILING_DAYS[key]), as_of
    first = as_of.replace(day=1)
    if key == "current_month":
        return first, as_of + dt.timedelta(days=1)
    if key == "previous_month":
        return _add_months(first, -1), first
    if key == "ytd":
        return as_of.replace(month=1, day=1), as_of + dt.timedelta(days=1)
    raise ValueError(f"unknown period {period!r}")


# Filter name -> candidate columns, first present wins.
FILTER_COLUMNS = {
    "customer": ("codparc", "cliente", "nomeparc"),
    "seller": ("codvend", "vendedor", "apelido_vend"),
    "supplier": ("codparc", "fornecedor"),
    "company": ("codemp", "empresa"),
    "product": ("codprod", "descrprod"),
    "location": ("codlocal", "codlocalorig"),
}


def _is_number(value) -> bool:
    if isinstance(value, bool):
        return False
    if isinstance(value, (int, float)):
        return True
    return isinstance(value, str) and value.strip().isdigit()


def dynamic_filter(df: DataFrame, names: dict[str, DataFrame] | None = None, **filters) -> DataFrame:
    """AND the set filters; numbers compare by equality, text searches case-insensitively.

    A numeric value filters the filter's code column, a text value its text column.  Where ``df`` has no text column,
    ``names`` tells which codes carry the text: per filter, a frame with the code and one text column.  Unset values and
    unknown filter names are ignored; a filter that ``df`` can't answer is an error.
    """
    for name, value in filters.items():
        if value is None or name not in FILTER_COLUMNS:
            continue
        present = [c for c in FILTER_COLUMNS[name] if c in df.columns]
        codes = [c for c in present if isinstance(df.schema[c].dataType, NumericType)]
        texts = [c for c in present if c not in codes]
        if _is_number(value) and codes:
            df = df.filter(F.col(codes[0]) == F.lit(int(value)))
        elif texts:
            df = df.filter(F.coalesce(F.lower(F.col(texts[0])).contains(str(value).lower()), F.lit(False)))
        elif codes and name in (names or {}):
            code, text = names[name].columns
            found = names[name].filter(F.lower(F.col(text)).contains(str(value).lower())).select(F.col(code).alias(codes[0]))
            df = df.join(found, codes[0], "left_semi")
        else:
            raise ValueError(f"no column to find {name} {value!r} in")
    return df


def optional_filters(df: DataFrame, equals: dict | None = None, ranges: dict | None = None, below: dict | None = None) -> DataFrame:
    """Keep rows that satisfy every condition that is set; None sets none, and null values never satisfy one.

    ``equals`` maps columns to values, ``ranges`` to pairs of a least and a greatest value, both included, and ``below`` to
    a bound that is left out.
    """
    for column, value in (equals or {}).items():
        if value is not None:
            df = df.filter(F.col(column) == F.lit(value))
    for column, (least, most) in (ranges or {}).items():
        if least is not None:
            df = df.filter(F.col(column) >= F.lit(least))
        if most is not None:
            df = df.filter(F.col(column) <= F.lit(most))
    for column, bound in (below or {}).items():
        if bound is not None:
            df = df.filter(F.col(column) < F.lit(bound))
    return df


def numbered_pages(df: DataFrame, order: Sequence[Column], page_size: int, page: int | None = None) -> DataFrame:
    """Number all rows 1, 2, 3, ... by ``order`` (``position``) and split them into pages (``page``); keep one ``page`` if set.

    ``order`` must break all ties.  Rows are numbered in ranges, so no task sorts them all, however many match.
    """
    rows = running_total(df.withColumn("_one", F.lit(1).cast("bigint")), "_one", order, out="position").drop("_one")
    rows = rows.withColumn("page", F.floor((F.col("position") - 1) / page_size).cast("bigint") + 1)
    return rows if page is None else rows.filter(F.col("page") == page)
