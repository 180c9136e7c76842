"""Extraction by id ranges: every row lands in exactly one range."""

from partsflow.sources.gateway import by_id_range


def test_ranges_cover_the_table(spark):
    # Ids with gaps and a repeated id, built for the test; ranges are [1,6) [6,11) [11,16) [16,21) [21,26).
    ids = [1, 2, 5, 6, 11, 11, 14, 19, 20, 23]
    df = by_id_range(spark.createDataFrame([(i, f"v{n}") for n, i in enumerate(ids)], "id bigint, v string"), "id", step=5)
    rows = sorted((r["range_lo"], r["id"], r["v"]) for r in df.collect())
    assert rows == sorted((1 + (i - 1) // 5 * 5, i, f"v{n}") for n, i in enumerate(ids))
