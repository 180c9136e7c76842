"""Tables streamed from landed files: restarts take each file once, replays change nothing, a rebuild agrees.

All headers are made up for the test.
"""

import datetime as dt
from decimal import Decimal

from partsflow.streaming.upsert import header_table, item_table, refresh_daily_sales

SCHEMA = "nunota long, dhalter timestamp_ntz, statusnota string, vlrnota long"
SALES_SCHEMA = "nunota long, dhalter timestamp_ntz, tipmov string, statusnota string, codemp long, dtneg timestamp_ntz, vlrnota decimal(18,2)"


def _land(spark, landing, rows, schema=SCHEMA):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)


def _t(h):
    return dt.datetime(2026, 1, 1, h)


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_newest_version_wins_across_restarts(spark, tmp_path):
    landing, table = str(tmp_path / "landing"), header_table(str(tmp_path / "table"), SCHEMA)
    # Document 1 changes twice, the newest change lands first.
    _land(spark, landing, [(1, _t(3), "L", 30), (2, _t(1), "P", 20)])
    table.take(spark, landing)
    assert _rows(table.read(spark)) == [(1, _t(3), "L", 30), (2, _t(1), "P", 20)]
    _land(spark, landing, [(1, _t(2), "P", 25), (3, _t(1), "C", 5)])
    _land(spark, landing, [(1, _t(3), "L", 30), (2, _t(1), "P", 20)])  # the first file landed again
    table.take(spark, landing)
    assert _rows(table.read(spark)) == [(1, _t(3), "L", 30), (2, _t(1), "P", 20), (3, _t(1), "C", 5)] == _rows(table.rebuilt(spark, landing))
    # A rerun with nothing new appends nothing.
    stored = spark.read.option("recursiveFileLookup", "true").parquet(f"{table.folder}/rows").count()
    table.take(spark, landing)
    assert spark.read.option("recursiveFileLookup", "true").parquet(f"{table.folder}/rows").count() == stored == 6


def test_item_repeats_collapse(spark, tmp_path):
    landing, table = str(tmp_path / "landing"), item_table(str(tmp_path / "table"), SCHEMA)
    _land(spark, landing, [(1, _t(1), "L", 1), (1, _t(1), "L", 1)])
    table.take(spark, landing)
    _land(spark, landing, [(1, _t(1), "L", 1), (2, _t(1), "L", 2)])
    table.take(spark, landing, max_files_per_trigger=1)
    assert table.read(spark).count() == 2


def test_nothing_published_reads_empty(spark, tmp_path):
    assert header_table(str(tmp_path / "none"), SCHEMA).read(spark).count() == 0


def test_daily_sales_follow_changed_documents(spark, tmp_path):
    """A sale moves to another day, one is cancelled, and an old version lands late."""
    landing, headers, target = str(tmp_path / "landing"), header_table(str(tmp_path / "table"), SALES_SCHEMA), str(tmp_path / "daily")
    one, two = dt.datetime(2026, 1, 5), dt.datetime(2026, 1, 6)

    def totals():
        return {(r["day"].day, r["codemp"]): (int(r["revenue"]), r["orders"]) for r in refresh_daily_sales(spark, landing, headers, target).collect()}

    _land(spark, landing, [(1, _t(1), "V", "L", 1, one, Decimal(10)), (2, _t(1), "V", "L", 1, one, Decimal(5)), (3, _t(1), "V", "L", 2, one, Decimal(7)), (4, _t(1), "C", "L", 2, one, Decimal(7))], SALES_SCHEMA)
    assert totals() == {(5, 1): (15, 2), (5, 2): (7, 1)}
    _land(spark, landing, [(1, _t(3), "V", "L", 1, two, Decimal(11)), (3, _t(2), "V", "C", 2, one, Decimal(7))], SALES_SCHEMA)
    assert totals() == {(5, 1): (5, 1), (6, 1): (11, 1)}
    _land(spark, landing, [(1, _t(2), "V", "L", 1, one, Decimal(99))], SALES_SCHEMA)
    assert totals() == {(5, 1): (5, 1), (6, 1): (11, 1)}
