"""Helpers that read settings from the caller's SparkSession.

Operators never change session settings.  The only thing they need from the
session is a shared folder for reliable checkpoints and job outputs, which a
cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and default job outputs.

    The folder comes from the session's checkpoint directory, or from
    ``spark.checkpoint.dir``.  Only a local session without either setting
    gets a fresh private folder; on a cluster that setting is required,
    because a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        # The context appends a random sub-folder; its parent is the shared root.
        return current.rstrip("/").rsplit("/", 1)[0]
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        configured = tempfile.mkdtemp(prefix="tidyframe-")
    sc.setCheckpointDir(configured)
    return configured


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable, reading the folder from the session."""
    work_dir(spark)


def run_dir(spark: SparkSession, job: str) -> str:
    """A new output folder for one run of ``job`` under the shared folder."""
    return os.path.join(work_dir(spark), job, uuid.uuid4().hex)


def job_dir(spark: SparkSession, job: str) -> str:
    """The folder under the shared one where every run of ``job`` publishes."""
    return os.path.join(work_dir(spark), job)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job itself wrote earlier in this run."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def saved(df: DataFrame) -> DataFrame:
    """``df`` written as a table to the session's shared folder and read back,
    so that a lost executor costs only the tasks it was running."""
    path = run_dir(df.sparkSession, "steps")
    df.write.option("compression", "zstd").parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _FOLDERS[table] = path
    return table


def spent(*tables: DataFrame) -> None:
    """Delete tables that :func:`saved` returned and nothing will read again."""
    for table in tables:
        remove_folder(table.sparkSession, _FOLDERS.pop(table))


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle width, used to size range partitioning."""
    try:
        return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    except (TypeError, ValueError):
        return 200


def spread(df):
    """Give CPU-heavy per-row work at least one partition per core.

    A small input read from one file arrives as a single partition; it is
    spread round-robin over the cluster's default parallelism.  An input
    that already has that many partitions, as any large one does, is
    returned unchanged, so no shuffle is added at scale.  Batch only.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
