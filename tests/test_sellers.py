"""Sellers: the cleaned dimension and teams with a circle of leaders.  All rows are made up for the test."""

import datetime as dt
from decimal import Decimal

import pytest

from partsflow.operators.hierarchy import members_below
from partsflow.plans import sellers

SELLER = "codvend long, apelido string, ativo string, tipvend string, email string, codger long"


@pytest.fixture()
def tables(spark, tmp_path):
    people = [(1, "\tAna ", "S", "V", "ana@example.com", None), (2, "BIA", "N", "C", " ", 1), (3, "nan", "S", " R", None, 2),
              (4, "Caio", None, None, "None", 5), (5, "Davi", "S", "X", "d@example.com", 4), (6, "Eva", "S", "V", "", 99), (7, "Fabi", "S", "V", "", 4)]
    docs = [(10, 2, "10.00", 1), (11, 3, "5.50", 1), (11, 3, "7.00", 2), (12, 5, "1.00", 1), (13, None, "90.00", 1), (14, 99, "90.00", 1), (15, 3, "2.00", 1)]
    spark.createDataFrame(people, SELLER).write.parquet(f"{tmp_path}/seller.parquet")
    spark.createDataFrame([(n, v, Decimal(x), "V", "L", dt.datetime(2025, 1, day)) for n, v, x, day in docs],
                          "nunota long, codvend long, vlrnota decimal(18,2), tipmov string, statusnota string, dhalter timestamp_ntz").write.parquet(f"{tmp_path}/doc_header.parquet")
    return str(tmp_path)


def test_teams_reach_any_depth_and_count_circles_once(spark, tables):
    got = {r["codvend"]: (r["name"], float(r["own_revenue"]), r["team_size"], float(r["team_revenue"]), r["team_orders"]) for r in sellers.sales_by_team(spark, tables).collect()}
    assert got == {
        1: ("Ana", 0, 3, 19, 3), 2: ("BIA", 10, 3 - 1, 19, 3), 3: ("nan", 9, 1, 9, 2),
        4: ("Caio", 0, 3, 1, 1), 5: ("Davi", 1, 3, 1, 1), 6: ("Eva", 0, 1, 0, 0), 7: ("Fabi", 0, 1, 0, 0)}


def test_long_chain(spark):
    chain = spark.createDataFrame([(i, i - 1) for i in range(1, 21)], "k long, up long")
    assert members_below(chain, "k", "up").count() == 20 * 19 // 2


def test_cleaned_sellers(spark, tables):
    got = {r["codvend"]: tuple(r)[1:] for r in sellers.ingest_sellers(spark, tables).collect()}
    assert got[1] == ("Ana", True, "Vendedor", "ana@example.com", 0) and got[2] == ("BIA", False, "Comprador", "", 1)
    assert got[3] == ("", True, "Representante", "", 2) and got[4] == ("Caio", False, "", "", 5) and got[5][2] == "X"
    assert {r["codvend"] for r in sellers.ingest_sellers(spark, tables, active_only=True, kind="V").collect()} == {1, 6, 7}
    with pytest.raises(ValueError, match="empty"):
        sellers.ingest_sellers(spark, tables, kind="Z")
