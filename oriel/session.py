"""Session helpers shared by every job: a tuned local session for tests and
scripts, and the shared folder that iterative and streaming jobs write to."""

from __future__ import annotations

import logging
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# Settings every job relies on: adaptive execution for skewed joins and
# partition coalescing, ANSI semantics, and UTC for date arithmetic.
JOB_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Let coalesced shuffle partitions stay small, so CPU-heavy per-row stages
    # (tokenising, gram generation, pixel work) keep one task per core.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "oriel") -> SparkSession:
    """A single-machine session with the settings the jobs expect."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        # One BLAS thread per Python worker: the workers already use every core.
        .config("spark.executorEnv.OPENBLAS_NUM_THREADS", "1")
        .config("spark.executorEnv.OMP_NUM_THREADS", "1")
    )
    for key, value in JOB_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    When the session names none and runs in local mode, as in a test run, a
    fresh folder is created and registered as the checkpoint folder, with a
    warning. A cluster session without the setting is refused: a folder on
    one machine would not be seen by executors elsewhere, nor survive them.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a shared folder: iterative and streaming jobs write there")
    local = tempfile.mkdtemp(prefix="oriel-checkpoints-")
    log.warning("spark.checkpoint.dir is unset; using local folder %s", local)
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir()


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the shared folder for one job's output."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def materialise(df, name: str):
    """Write ``df`` once under the shared folder and return a reader of the files.

    Several consumers of the result then neither repeat its work nor depend on
    the executors that did it.
    """
    spark = df.sparkSession
    path = new_work_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def default_partitions(spark: SparkSession) -> int:
    """Partition count for explicit repartitions: the session's shuffle width."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread(df):
    """Round-robin a DataFrame over the cluster's cores when its scan yields fewer partitions.

    Small tables stored as one Parquet row group arrive as a single partition;
    large inputs already have many splits and pass through untouched, so no
    shuffle is added at scale.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def reuse(df):
    """Persist a table that several branches of one plan read.

    Consumers that prune a shared aggregate differently defeat exchange
    reuse, so without this the inputs would be re-read and re-processed per
    branch. Blocks spill to disk and are recomputed from lineage if an
    executor is lost.
    """
    from pyspark import StorageLevel

    return df.persist(StorageLevel.MEMORY_AND_DISK)
