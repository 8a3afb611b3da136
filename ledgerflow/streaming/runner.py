"""Starting and finishing streaming jobs, and the tables that they write batch by batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

# Trigger of a long-running job: one micro-batch, and one checkpoint, per second.
EVERY_SECOND = {"processingTime": "1 second"}
# Trigger of a catch-up run: process everything available, then stop.
CATCH_UP = {"availableNow": True}


def batch_path(folder: str, batch_id: int) -> str:
    """Folder of one micro-batch's output; a replayed batch writes the same folder again."""
    return f"{folder}/batch_id={batch_id}"


class BatchTable:
    """A table with one folder for each micro-batch, which a replay of the batch writes anew."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.written: set[int] = set()

    def write(self, rows: DataFrame, batch_id: int, form: str = "parquet") -> None:
        rows.write.mode("overwrite").format(form).save(batch_path(self.folder, batch_id))
        self.written.add(batch_id)

    def read(self, batch_id: int, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(batch_path(self.folder, batch_id))

    def forget(self, batch_id: int) -> None:
        """Remove a micro-batch's folder, if this run wrote it."""
        if batch_id in self.written:
            self.written.remove(batch_id)
            path = self.spark._jvm.org.apache.hadoop.fs.Path(batch_path(self.folder, batch_id))
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def finish(*queries: StreamingQuery) -> None:
    """Wait for catch-up queries to stop; raise if one failed."""
    for query in queries:
        query.awaitTermination()
        error = query.exception()
        if error is not None:
            raise error
