"""Shared steps of the jobs: keep a result in the shared folder, print it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.session import job_folder


def keep(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to a new folder under the shared folder and read it back.

    Later steps (printing, text output, the returned rows) read the written table, so
    the work runs once and the lineage ends at durable files that survive the loss of
    an executor.
    """
    path = f"{job_folder(spark, job)}/result"
    df.write.parquet(path)
    return spark.read.parquet(path)
