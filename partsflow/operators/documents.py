"""The ERP document model: current headers, their distinct lines, and the grain rule.

A document (``nunota``) has one header and zero or more lines.  Headers arrive in
several versions; the current one has the greatest ``dhalter``.  Lines may repeat
exactly and may point at documents missing from the headers.  Header KPIs are
computed per document (``vlrnota`` once), item KPIs per line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partsflow.operators.versions import latest_version

#: Rows of a task that keeps whole document lines in memory.
TASK_ROWS = 500_000

SALE = "V"
PURCHASE_INVOICE = "C"
PURCHASE_ORDER = "O"
REQUEST = "J"

CONFIRMED = "L"
PENDING = "P"
CANCELLED = "C"


def current_documents(headers: DataFrame) -> DataFrame:
    """One row per ``nunota``: the header version with the greatest ``dhalter``."""
    return latest_version(headers, ["nunota"], [F.col("dhalter").desc()])


def by_document(rows: int, *tables: DataFrame) -> list[DataFrame]:
    """``tables`` dealt out by ``nunota``, alike and over so many tasks that each has about ``TASK_ROWS`` of ``rows`` rows.

    Joins, distinct lines and totals by document then stay within these tasks, whose memory doesn't grow with the tables.
    """
    parts = max(int(tables[0].sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-rows // TASK_ROWS))
    return [t.repartition(parts, "nunota") for t in tables]


def document_lines(items: DataFrame, documents: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Distinct item rows of ``documents``, with header columns ``carry`` attached.

    Header columns whose name also exists on the line are renamed ``doc_<name>``.
    The join runs first and the de-duplication after it: the join leaves the
    rows hash-partitioned by ``nunota``, which already satisfies the distinct's
    clustering, so the line table is shuffled only once.
    """
    header = documents.select(
        "nunota", *[F.col(c).alias(f"doc_{c}" if c in items.columns else c) for c in carry])
    return items.join(header, "nunota", "inner").distinct()


def documents_with_lines(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Documents having at least one line (a semi join; line repeats do not matter)."""
    return documents.join(items.select("nunota"), "nunota", "left_semi")


def of_kind(documents: DataFrame, *kinds: str, status: str | None = None) -> DataFrame:
    """Documents whose ``tipmov`` is one of ``kinds`` and, optionally, with a given ``statusnota``."""
    cond = F.col("tipmov").isin(*kinds)
    if status is not None:
        cond = cond & (F.col("statusnota") == status)
    return documents.filter(cond)
