"""CSV and JSON exports, and text corpora read from folders of files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# CSV options that keep nulls (nothing) apart from empty text (a pair of quotes) and survive quotes, tabs and line breaks.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
EMPTY_MARK = "\x00"


def csv_export(df: DataFrame, path: str) -> None:
    """Write ``df`` as a folder of UTF-8 CSV files with a header row."""
    df.write.options(**CSV_OPTIONS).mode("errorifexists").csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a CSV folder written by ``csv_export`` with an explicit schema (no inference)."""
    # The reader would take empty text for a null, so it marks it with a character that no CSV text holds.
    rows = spark.read.options(**CSV_OPTIONS, emptyValue=EMPTY_MARK).schema(schema).csv(path)
    return rows.withColumns({f.name: F.when(F.col(f.name) == EMPTY_MARK, "").otherwise(F.col(f.name)) for f in rows.schema if isinstance(f.dataType, StringType)})


def json_export(df: DataFrame, path: str) -> None:
    """Write ``df`` as JSON lines."""
    df.write.mode("errorifexists").json(path)


def read_text_corpus(spark: SparkSession, specs: Sequence[tuple[str, str, str]]) -> DataFrame:
    """One row per file matching a ``(folder, glob, label)`` spec: label, file name, path and whole text.

    A spec that matches no file is an error.  The DataFrame readers leave out empty files, so the files are read as an RDD.
    """
    parts = []
    for folder, pattern, label in specs:
        files = spark.sparkContext.wholeTextFiles(f"{folder}/{pattern}", spark.sparkContext.defaultParallelism).toDF("path string, text string")
        parts.append(files.select(F.lit(label).alias("label"), F.element_at(F.split("path", "/"), -1).alias("file_name"), "path", "text"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
