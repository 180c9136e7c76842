"""Session helpers: a tuned local session and the shared working folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def build_session(master: str = "local[*]", app: str = "partsflow",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library is tuned for.

    On a cluster the caller's own session is used instead; this helper is for
    local runs and tests.  ``shuffle_partitions`` should be sized so that one
    shuffle partition holds roughly 100-200 MB at the target data volume.
    """
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def small_batches(spark: SparkSession, rows: int = 1000) -> None:
    """From now on, Spark sends ``rows`` rows a batch to Python workers: 10,000 long texts, its default, fill their memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows)


def one_thread_per_worker(spark: SparkSession) -> None:
    """From now on, NumPy's matrix products run on one thread in each new Python worker, unless the session says otherwise.

    Spark starts a worker for every core; by default each would use as many threads as its executor has cores.
    """
    spark.sparkContext.environment.setdefault("OPENBLAS_NUM_THREADS", "1")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that must cut lineage or publish intermediate tables write under this
    folder, which on a cluster is shared storage reachable by every executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder for it")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the configured checkpoint folder, or set ``fallback`` when none is set."""
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not current:
        spark.sparkContext.setCheckpointDir(fallback)
        spark.conf.set("spark.checkpoint.dir", fallback)
    return checkpoint_root(spark)


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/partsflow/{name}-{uuid.uuid4().hex[:12]}"


def stage(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the checkpoint root and return it read back.

    Used where one intermediate result feeds several later steps: the work is
    done once, the lineage is cut, and a lost executor costs only a re-read.
    """
    path = work_folder(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
