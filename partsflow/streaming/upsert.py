"""Lake tables kept up to date from landed extract files, with Structured Streaming.

Each run takes every file that has landed since the last one and stops (``availableNow``), so it can be scheduled, stopped and
restarted at will.  Landed rows are appended to the table by Spark's file sink, which publishes a batch as a whole and takes
every file once.  Readers see the newest row per key: appending costs as much as the new rows, however large the table is,
and a row that lands twice changes nothing.

A table is a folder with its ``rows`` and the streams' ``checkpoints``.  Files can land in several folders: each has a stream,
and a part of the rows, of its own, as a file sink takes two streams for one and would skip the second one's batches.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from partsflow.operators.documents import CONFIRMED, SALE, of_kind
from partsflow.operators.versions import latest_version


@dataclass(frozen=True)
class LandedTable:
    """A table in ``folder`` whose rows are told apart by ``keys``; the one with the greatest ``version`` counts.

    Without keys the whole row is the key, and repeats collapse.
    """
    folder: str
    schema: StructType | str
    keys: Sequence[str] = ()
    version: str | None = None

    def current(self, rows: DataFrame) -> DataFrame:
        return latest_version(rows, self.keys, [F.col(self.version).desc()]) if self.keys else rows.distinct()

    def take(self, spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> None:
        """Append the rows of every file that is new in ``landing``, and stop; safe to rerun."""
        reader = spark.readStream.schema(self.schema).format("parquet")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        stream = hashlib.sha256(landing.rstrip("/").encode()).hexdigest()[:16]
        query = (reader.load(landing).writeStream.format("parquet").option("path", f"{self.folder}/rows/{stream}")
                 .option("checkpointLocation", f"{self.folder}/checkpoints/{stream}").trigger(availableNow=True).start())
        query.awaitTermination()

    def read(self, spark: SparkSession) -> DataFrame:
        """The table as last published; empty before the first run."""
        try:
            return self.current(spark.read.schema(self.schema).option("recursiveFileLookup", "true").parquet(f"{self.folder}/rows"))
        except AnalysisException:
            return spark.createDataFrame([], self.schema)

    def rebuilt(self, spark: SparkSession, landing: str) -> DataFrame:
        """The same table computed in one batch from every landed file."""
        return self.current(spark.read.schema(self.schema).parquet(landing))


def header_table(folder: str, schema: StructType | str) -> LandedTable:
    """Document headers: the newest change of each document."""
    return LandedTable(folder, schema, ("nunota",), "dhalter")


def item_table(folder: str, schema: StructType | str) -> LandedTable:
    """Document lines, which carry no change time."""
    return LandedTable(folder, schema)


def refresh_daily_sales(spark: SparkSession, landing: str, headers: LandedTable, target: str) -> DataFrame:
    """Take newly landed headers, and write revenue and orders per day and company to ``target``.

    Totals come from the current versions, so a document that was cancelled or moved no longer counts where it was.
    """
    headers.take(spark, landing)
    sales = of_kind(headers.read(spark), SALE, status=CONFIRMED)
    daily = sales.groupBy(F.to_date("dtneg").alias("day"), "codemp").agg(
        F.sum("vlrnota").cast("decimal(28,2)").alias("revenue"), F.count(F.lit(1)).alias("orders"))
    daily.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)
