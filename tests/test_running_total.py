"""Surrogate keys and running totals keep every row, also with wide rows over many partitions."""

from pyspark.sql import functions as F

from partsflow.operators.cleaning import with_surrogate_key


def test_surrogate_keys_have_no_gaps(spark):
    rows = spark.range(500_000).select(F.col("id").alias("codprod"), F.repeat(F.sha2(F.col("id").cast("string"), 256), 3).alias("descrprod"))
    keyed = with_surrogate_key(rows, "codprod", "sk")
    found = keyed.agg(F.count("*"), F.countDistinct("sk"), F.min("sk"), F.max("sk"), F.sum((F.col("sk") != F.col("codprod") + 1).cast("int"))).first()
    assert tuple(found) == (500_000, 500_000, 1, 500_000, 0)


def test_tables_are_dealt_out_by_document_over_more_tasks_as_they_grow(spark):
    from partsflow.operators.documents import TASK_ROWS, by_document
    a, b = by_document(20 * TASK_ROWS, spark.range(50).withColumnRenamed("id", "nunota"), spark.range(9).withColumnRenamed("id", "nunota"))
    assert a.rdd.getNumPartitions() == b.rdd.getNumPartitions() == 20
