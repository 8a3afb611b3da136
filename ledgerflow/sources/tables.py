"""Parquet tables, read in batch or as a file stream, always with a declared schema.

A table named ``name`` lives at ``{tables_dir}/{name}.parquet``, either as one file or
as a folder of part files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow import schemas

# Most bytes of files that one micro-batch takes.
BATCH_BYTES = 16 << 30
# Session setting: into how many partitions rows are dealt before costly work on each.
SPREAD_KEY = "spark.ledgerflow.spreadPartitions"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of one table; filters and projections reach the parquet scan."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))


def _is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_bytes_per_trigger: int | None = BATCH_BYTES) -> DataFrame:
    """The table as a file stream: every file that lands in it is read once.

    A micro-batch takes files up to ``max_bytes_per_trigger``, one at least; None takes all.

    A table kept as a folder of part files is streamed as that folder; a table kept as
    one file is streamed from the folder holding it, filtered to the table's name.
    """
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    path = table_path(tables_dir, name)
    if _is_folder(spark, path):
        return reader.parquet(path)
    return (reader.option("pathGlobFilter", f"{name}.parquet")
            .option("recursiveFileLookup", "false")
            .parquet(tables_dir.rstrip("/")))


def spread(df: DataFrame) -> DataFrame:
    """Deal rows into as many partitions as the session sets in ``spark.ledgerflow.spreadPartitions``.

    CPU-heavy per-row work (JSON parsing, AES) would otherwise run in a handful of tasks when
    a table is one file of one row group, or a topic has few partitions.  Unset, as is right
    for tables of many files, rows stay where they are and nothing is shuffled.
    """
    partitions = df.sparkSession.conf.get(SPREAD_KEY, None)
    return df.repartition(int(partitions)) if partitions else df
