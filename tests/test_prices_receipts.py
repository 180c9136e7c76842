"""Price list versions and delivery slips on small made-up tables."""

import datetime as dt
from decimal import Decimal

import pytest

from partsflow.plans.prices import current_price_exceptions, price_change_history


@pytest.fixture()
def prices(spark, tmp_path):
    """One list with versions whose numbers are not in order of time, one with a future version only, one without any."""
    def row(codtab, nutab, day, codprod, price):
        return codtab, f"List {codtab}", nutab, day and dt.datetime.fromisoformat(day), codprod, None if price is None else Decimal(price), None, "V"

    rows = [row(1, 9, "2025-01-01", 5, "10"), row(1, 9, "2025-01-01", 5, "10"), row(1, 3, "2025-02-01", 5, None), row(1, 4, "2025-03-01", 5, "15"),
            row(1, 2, "2025-04-01", 5, "15"), row(1, 2, "2025-04-01", 6, "0"), row(1, 8, "2025-05-01", 6, "4"), row(1, 7, "2026-06-01", 5, "99"),
            row(2, 6, "2026-03-01", 5, "1"), row(3, None, None, None, None)]
    spark.createDataFrame(rows, "codtab long, nometab string, nutab long, dtvigor timestamp_ntz, codprod long, vlrvenda decimal(18,4), percdesc decimal(18,2), "
                          "tipo string").write.parquet(f"{tmp_path}/price_exception.parquet")
    return str(tmp_path)


def test_newest_version_in_force(spark, prices):
    got = {(r["codtab"], r["nutab"], r["codprod"]) for r in current_price_exceptions(spark, prices).collect()}
    assert got == {(1, 8, 6), (2, None, None), (3, None, None)}
    assert {r["nutab"] for r in current_price_exceptions(spark, prices, as_of=dt.date(2026, 7, 1), codtab=1).collect()} == {7}


def test_changes_pass_over_versions_without_a_price(spark, prices):
    got = {(r["codprod"], r["since"].date().isoformat(), int(r["previous"]), int(r["vlrvenda"]), r["change_pct"]) for r in price_change_history(spark, prices).collect()}
    assert got == {(5, "2025-03-01", 10, 15, 50.0), (6, "2025-05-01", 0, 4, None)}
