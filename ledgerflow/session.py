"""Session helpers.

``local_session`` builds a session for scripts and tests.  ``job_folder`` gives a
fresh folder for the output and stream checkpoints of one job run, under the shared
folder that the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "ledgerflow", extra: dict | None = None) -> SparkSession:
    """A local session with the settings the jobs expect: UTC, AQE, no web UI.

    Rows are spread over all cores before costly work, since local tables are often one file.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ledgerflow.spreadPartitions", str(cores))
        .config("spark.driver.memory", "8g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; it must be set."""
    base = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set: name a folder that every executor can reach")
    return base.rstrip("/")


def job_folder(spark: SparkSession, job: str, folder: str | None = None) -> str:
    """``folder`` if the caller names one, else a new one for this run under the shared folder."""
    return folder or f"{shared_dir(spark)}/ledgerflow/{job}/{uuid.uuid4().hex}"
