"""Files that land in another folder add to an existing table instead of being skipped."""

from partsflow.streaming.upsert import LandedTable


def test_second_landing_folder_keeps_new_files(spark, tmp_path):
    table = LandedTable(str(tmp_path / "table"), "k long, v string", ("k",), "v")
    for n in (1, 2):
        spark.createDataFrame([(n, f"row {n}")], table.schema).write.parquet(str(tmp_path / f"landing{n}"))
        for _ in range(2):
            table.take(spark, str(tmp_path / f"landing{n}"))
    assert sorted(r["k"] for r in table.read(spark).collect()) == [1, 2]
