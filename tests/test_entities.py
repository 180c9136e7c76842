"""Cleaning by rules: rows removed by each rule, and what the written rows look like.  All rows are made up for the test."""

import datetime as dt

from partsflow.operators.entities import clean_and_map
from partsflow.plans.entities import RULES
from partsflow.sources.lake import write_entity

PARTNER = ("codparc long, nomeparc string, tippessoa string, cliente string, fornecedor string, ativo string, limcred double, "
           "dtcad string, dtalter string")


def test_counts_and_mapped_rows(spark, tmp_path):
    rows = [
        (1, " Old name", "J", "S", "N", "S", 5.0, "2020-01-01", "2021-01-01"), (1, "New name\t", "J", "S", None, "x", None, "2020-01-01", "2022-01-01"),
        (2, None, "F", "S", "N", "S", 1.0, None, "2021-01-01"), (3, "  ", "Z", "N", "S", "S", 1.0, "nan", None),
        (None, "No code", "F", "S", "N", "S", 1.0, None, None), (None, "No code", "F", "S", "N", "S", 1.0, None, None)]
    cleaned, counts = clean_and_map(spark.createDataFrame(rows, PARTNER), RULES["partners"])
    write_entity(cleaned, str(tmp_path), "partners")
    assert counts.result() == {"rows_read": 6, "duplicates": 2, "missing": 2, "rows_written": 2}
    got = {r["codparc"]: r for r in spark.read.parquet(f"{tmp_path}/raw/partners").collect()}
    new, blank = got[1], got[3]
    assert (new["name"], new["person_kind"], new["is_customer"], new["is_supplier"], new["active"], new["credit_limit"]) == ("New name", "Jurídica", True, False, False, 0)
    assert new["changed_at"] == dt.datetime(2022, 1, 1)
    assert (blank["name"], blank["person_kind"], blank["registered_at"]) == ("", "Z", None)
