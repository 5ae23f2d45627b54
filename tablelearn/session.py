"""Session helpers: building a session and locating the shared work folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "tablelearn", master: str | None = None,
                  shuffle_partitions: int | None = None, checkpoint_dir: str | None = None) -> SparkSession:
    """A session with the settings these jobs expect.

    AQE stays on so shuffle partitions coalesce and skewed joins split at run time;
    the web UI is off; session time zone is UTC so TIMESTAMP_NTZ columns are read
    as stored.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return builder.getOrCreate()


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of `job` under the cluster's shared checkpoint folder.

    The folder comes from `spark.checkpoint.dir` (or the SparkContext's checkpoint
    directory). Jobs write their side outputs (feature tables, quarantines, weights)
    there; a cluster must point that setting at shared storage.
    """
    base = _conf_checkpoint_dir(spark) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    path = os.path.join(base, "tablelearn", job, uuid.uuid4().hex[:12])
    return path


def _conf_checkpoint_dir(spark: SparkSession) -> str | None:
    return spark.sparkContext.getConf().get("spark.checkpoint.dir", None)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure the SparkContext checkpoints into `spark.checkpoint.dir`."""
    base = _conf_checkpoint_dir(spark)
    current = spark.sparkContext.getCheckpointDir()
    if base and not current:
        spark.sparkContext.setCheckpointDir(base)
        current = spark.sparkContext.getCheckpointDir()
    if not (base or current):
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return current or base
