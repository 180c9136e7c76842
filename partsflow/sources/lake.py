"""The Parquet lake: ``{root}/{layer}/{entity}`` datasets, written and read back.

Writers count rows with ``DataFrame.observe`` while writing, so the report
costs no extra pass over the data.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from partsflow.session import stage

log = logging.getLogger(__name__)

LAYERS = ("raw", "processed", "curated")

# Freshness limit per refresh frequency.
FRESHNESS = {"hourly": dt.timedelta(hours=2), "daily": dt.timedelta(hours=30), "weekly": dt.timedelta(days=8)}


@dataclass
class WriteReport:
    entity: str
    layer: str
    path: str
    rows: int
    columns: int
    rows_read: int | None = None


def entity_path(root: str, layer: str, entity: str) -> str:
    if layer not in LAYERS:
        raise ValueError(f"unknown layer {layer!r}; expected one of {LAYERS}")
    return f"{root.rstrip('/')}/{layer}/{entity}"


def write_entity(df: DataFrame, root: str, entity: str, layer: str = "raw") -> WriteReport:
    """Replace a layer's dataset with ``df``; an empty frame is refused.

    The rows are computed once, into a new folder, and counted on the way.  Only when that has succeeded and there are rows
    is the old dataset replaced with a copy, so a failing or empty load leaves it as it was, even if ``df`` reads from it.
    """
    path = entity_path(root, layer, entity)
    obs = Observation(f"write_{entity}")
    loaded = stage(df.sparkSession, df.observe(obs, F.count(F.lit(1)).alias("rows")), f"load-{entity}")
    rows = int(obs.get.get("rows") or 0)
    if not rows:
        raise ValueError(f"refusing to write an empty {entity} dataset to {path}")
    loaded.write.mode("overwrite").parquet(path)
    log.info("wrote %s rows, %s columns of %s to %s", rows, len(df.columns), entity, path)
    return WriteReport(entity, layer, path, rows, len(df.columns))


def load_entity(spark: SparkSession, df: DataFrame, root: str, entity: str, layer: str = "processed", loaded_at: dt.datetime | None = None,
                rows_read: int | None = None) -> tuple[DataFrame, WriteReport]:
    """Write ``df`` with its entity name and load time; returns the dataset read back, with the columns of ``df``, and the report."""
    loaded = loaded_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    stamped = df.withColumns({"_entity": F.lit(entity), "_extracted_at": F.lit(loaded).cast("timestamp_ntz")})
    report = write_entity(stamped, root, entity, layer)
    report.rows_read = rows_read
    if rows_read is not None:
        log.info("%s: read %s, written %s", entity, rows_read, report.rows)
    return spark.read.parquet(report.path).select(*df.columns), report


def write_partitioned(df: DataFrame, path: str, column: str, files: int = 4) -> DataFrame:
    """Write one sub-folder per value of ``column``, replacing only the values present in ``df``; returns the rows written to each.

    The rows are computed once.  Each value is spread over at most ``files`` tasks, so a value with very many rows isn't
    written by one task, and a value with few doesn't leave a file per task.
    """
    rows = stage(df.sparkSession, df, "partitioned")
    (rows.repartition(column, F.pmod(F.xxhash64(*rows.columns), F.lit(files))).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path))
    return rows.groupBy(column).agg(F.count(F.lit(1)).alias("rows"))


def read_entity(spark: SparkSession, path: str) -> DataFrame:
    """Read every Parquet file under ``path``; unreadable files are skipped, missing columns are null."""
    return (spark.read.option("mergeSchema", "true").option("ignoreCorruptFiles", "true")
            .parquet(path))


@dataclass
class Loaded:
    """Rows that were read to the end, where they came from (``lake``, ``source`` or ``none``), and why not from the lake."""
    rows: DataFrame
    origin: str
    reason: str | None


def read_with_fallback(spark: SparkSession, lake: Callable[[], DataFrame], source: Callable[[], DataFrame]) -> Loaded:
    """The rows of ``lake()`` or, if it is missing, can't be read or has no rows, those of ``source()``; never both.

    A broken file only shows once it is read, perhaps late in a job.  So the rows are written to a new folder first: what
    comes back has been read whole, and only from one side.  Errors of the source are raised.
    """
    def copied(rows: DataFrame) -> tuple[DataFrame, int]:
        obs = Observation()
        copy = stage(spark, rows.observe(obs, F.count(F.lit(1)).alias("rows")), "loaded")
        return copy, int(obs.get.get("rows") or 0)

    try:
        rows, n = copied(lake())
        if n:
            return Loaded(rows, "lake", None)
        reason = "no rows in the lake"
    except (PySparkException, Py4JJavaError) as err:
        reason = f"the lake can't be read: {type(err).__name__}: {str(err).splitlines()[0]}"
    log.warning("%s; reading the source", reason)
    rows, n = copied(source())
    return Loaded(rows, "source" if n else "none", reason)


def entity_status(spark: SparkSession, root: str, entities: dict[str, str], as_of: dt.datetime,
                  layer: str = "processed") -> DataFrame:
    """Rows, bytes, latest load time and freshness per lake entity.

    ``entities`` maps entity names to their refresh frequency (hourly, daily,
    weekly).  Sizes come from the files' metadata, load times from the
    ``_extracted_at`` column written with each dataset.
    """
    parts = []
    for entity, frequency in entities.items():
        df = spark.read.parquet(entity_path(root, layer, entity))
        limit_hours = FRESHNESS[frequency].total_seconds() / 3600
        files = df.select(F.col("_metadata.file_path").alias("f"), F.col("_metadata.file_size").alias("s")) \
                  .distinct().agg(F.sum("s").alias("size_bytes"))
        rows = df.agg(F.count(F.lit(1)).alias("rows"), F.max("_extracted_at").alias("last_loaded"))
        age = F.timestamp_diff("SECOND", F.col("last_loaded"), F.lit(as_of)) / 3600.0
        parts.append(rows.select(
            F.lit(entity).alias("entity"), F.lit(frequency).alias("frequency"), "rows",
            files.select("size_bytes").scalar().alias("size_bytes"), "last_loaded",
            age.alias("age_hours"), (age <= limit_hours).alias("fresh")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
