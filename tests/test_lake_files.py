"""Files and datasets of the lake: mixed folders, exports, partitions and their state.  All rows are made up for the test."""

import datetime as dt

import pytest
from partsflow.sources.files import csv_export, json_export, read_csv, read_text_corpus
from partsflow.sources.lake import entity_status, load_entity, read_entity, read_with_fallback, write_entity, write_partitioned


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_mixed_folder(spark, tmp_path):
    """Columns that a file lacks are null, and a file that is no Parquet is skipped."""
    folder = str(tmp_path / "mixed")
    spark.createDataFrame([(1, "a")], "id long, name string").write.parquet(folder)
    spark.createDataFrame([(2, 2.5)], "id long, price double").write.mode("append").parquet(folder)
    (tmp_path / "mixed" / "notes.parquet").write_text("not a parquet file")
    assert rows(read_entity(spark, folder).select("id", "name", "price")) == [(1, "a", None), (2, None, 2.5)]


def test_only_present_partitions_are_replaced(spark, tmp_path):
    path = str(tmp_path / "months")
    first = spark.createDataFrame([(1, "jan"), (2, "jan"), (3, "feb")], "id long, month string")
    assert rows(write_partitioned(first, path, "month")) == [("feb", 1), ("jan", 2)]
    assert rows(write_partitioned(spark.createDataFrame([(9, "feb"), (10, "mar")], "id long, month string"), path, "month")) == [("feb", 1), ("mar", 1)]
    assert {tuple(r) for r in spark.read.parquet(path).collect()} == {(1, "jan"), (2, "jan"), (9, "feb"), (10, "mar")}


def test_failed_or_empty_load_keeps_the_old_dataset(spark, tmp_path):
    one = spark.createDataFrame([(1,)], "id long")
    write_entity(one, str(tmp_path), "things")
    with pytest.raises(ValueError, match="empty"):
        write_entity(one.filter("id > 5"), str(tmp_path), "things")
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        write_entity(one.selectExpr("id div 0 AS id"), str(tmp_path), "things")
    # A load that reads the dataset which it replaces.
    again = spark.read.parquet(f"{tmp_path}/raw/things")
    assert write_entity(again.union(again), str(tmp_path), "things").rows == 2
    assert rows(spark.read.parquet(f"{tmp_path}/raw/things")) == [(1,), (1,)]


def test_status_of_entities(spark, tmp_path):
    loaded = dt.datetime(2026, 2, 1, 9)
    load_entity(spark, spark.range(3), str(tmp_path), "sales", loaded_at=loaded)
    load_entity(spark, spark.range(5), str(tmp_path), "partners", loaded_at=loaded)
    found = {r["entity"]: r for r in entity_status(spark, str(tmp_path), {"sales": "hourly", "partners": "weekly"}, loaded + dt.timedelta(hours=3)).collect()}
    assert {e: (r["rows"], r["last_loaded"], r["age_hours"], r["fresh"]) for e, r in found.items()} == {"sales": (3, loaded, 3.0, False), "partners": (5, loaded, 3.0, True)}
    assert all(r["size_bytes"] > 0 for r in found.values())


def test_fallback_for_a_missing_broken_or_empty_dataset(spark, tmp_path):
    spark.range(4).write.parquet(f"{tmp_path}/good")
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "part.parquet").write_text("not a parquet file")
    # Good files first, so that the broken one only shows while its rows are read.
    spark.range(4).write.parquet(f"{tmp_path}/late")
    (tmp_path / "late" / "z.parquet").write_text("not a parquet file")

    def load(name, condition="true"):
        got = read_with_fallback(spark, lambda: spark.read.schema("id long").parquet(f"{tmp_path}/{name}").filter(condition), lambda: spark.range(2))
        return got.origin, got.rows.count(), got.reason is None

    assert load("good") == ("lake", 4, True)
    assert load("missing") == load("broken") == load("late") == load("good", "id > 9") == ("source", 2, False)
    nothing = read_with_fallback(spark, lambda: spark.range(0), lambda: spark.range(0))
    assert (nothing.origin, nothing.rows.count()) == ("none", 0)


def test_exports_read_back(spark, tmp_path):
    odd = [(1, 'quote " and; comma,', None), (2, "line\nbreak\té", ""), (3, None, " padded ")]
    df = spark.createDataFrame(odd, "id long, a string, b string")
    csv_export(df, f"{tmp_path}/csv")
    assert rows(read_csv(spark, f"{tmp_path}/csv", "id long, a string, b string")) == rows(df)
    json_export(df, f"{tmp_path}/json")
    assert rows(spark.read.schema(df.schema).json(f"{tmp_path}/json")) == rows(df)


def test_text_corpus(spark, tmp_path):
    for name, text in (("a/1.txt", "Olá\nmundo\n"), ("a/2.note", "left out"), ("b/3.txt", ""), ("b/deep/4.txt", "left out")):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(text)
    found = read_text_corpus(spark, [(f"{tmp_path}/a", "*.txt", "first"), (f"{tmp_path}/b", "*.txt", "second")])
    assert rows(found.select("label", "file_name", "text")) == [("first", "1.txt", "Olá\nmundo\n"), ("second", "3.txt", "")]
