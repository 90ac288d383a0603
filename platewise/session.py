"""Session settings and the shared work folder.

Jobs never create their own session: callers pass one in.  ``build_session`` is
a convenience for command-line use and tests, with settings sized for large
shuffles (adaptive execution with skew-join splitting and partition
coalescing).  ``work_path`` hands out a fresh folder under the cluster's shared
checkpoint directory for intermediate tables, checkpoints and sinks, so that
jobs survive the loss of an executor and never write to a machine-local folder
on a cluster.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    # Partition pruning of fact tables from the filtered dimension side.
    "spark.sql.optimizer.dynamicPartitionPruning.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "platewise",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are designed for."""
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = dict(SCALE_SETTINGS)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    Reads ``spark.checkpoint.dir``.  Only a local-mode session that names none
    (a test session) gets a private folder created and registered; on a
    cluster a missing setting is an error, since executors on other machines
    could not see a folder local to this one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="platewise-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def computed_once(df: DataFrame) -> DataFrame:
    """``df``, computed now and kept in the shared checkpoint folder, for later steps that read it several times."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def work_path(spark: SparkSession, *parts: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one run."""
    return "/".join([checkpoint_root(spark), "platewise", *parts, uuid.uuid4().hex])
