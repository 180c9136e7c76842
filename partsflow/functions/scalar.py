"""Column expressions shared by the queries: document timestamps, Brazilian formats, text cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_TEXT = "-"


def document_timestamp(date: Column, hhmmss: Column) -> Column:
    """Date part of ``date`` plus a time of day packed as the integer HHMMSS; null time is midnight."""
    packed = F.coalesce(hhmmss, F.lit(0))
    seconds = (F.floor(packed / 10000) * 3600 + (F.floor(packed / 100) % 100) * 60 + packed % 100)
    return F.timestamp_add("SECOND", seconds, F.to_timestamp_ntz(F.to_date(date)))


def _swap_separators(text: Column) -> Column:
    # US-style "1,234.56" becomes Brazilian "1.234,56".
    return F.translate(text, ",.", ".,")


def format_money(value: Column) -> Column:
    """``R$ 1.234,56``; a null value gives ``-``."""
    return F.when(value.isNull(), F.lit(NULL_TEXT)).otherwise(
        F.concat(F.lit("R$ "), _swap_separators(F.format_number(value.cast("decimal(38,2)"), 2))))


def format_count(value: Column) -> Column:
    """``1.235``: dot thousands separator, no decimals; null gives ``-``."""
    return F.when(value.isNull(), F.lit(NULL_TEXT)).otherwise(
        _swap_separators(F.format_number(F.round(value.cast("decimal(38,4)"), 0), 0)))


def format_percent(value: Column) -> Column:
    """``12.3%``: one decimal, rounded half-up, the decimal point kept; null gives ``-``."""
    rounded = F.round(value.cast("decimal(38,10)"), 1).cast("double")
    return F.when(value.isNull(), F.lit(NULL_TEXT)).otherwise(F.format_string("%.1f%%", rounded))


def format_day(value: Column) -> Column:
    """``dd/MM/yyyy``; null gives ``-``."""
    return F.coalesce(F.date_format(value, "dd/MM/yyyy"), F.lit(NULL_TEXT))


BLANK_MARKERS = ("None", "nan", "NaN", "null")


def clean_text(col: Column) -> Column:
    """Strip spaces and tabs (and other white space) at both ends; null and null markers become ``""``."""
    stripped = F.regexp_replace(col, r"^\s+|\s+$", "")
    return F.when(col.isNull() | stripped.isin(*BLANK_MARKERS), F.lit("")).otherwise(stripped)


def flag(col: Column) -> Column:
    """ERP ``S``/``N`` flag as a boolean: true only for ``S``."""
    return F.coalesce(col == F.lit("S"), F.lit(False))
