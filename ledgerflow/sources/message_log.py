"""Message-log (Kafka) source and sink for the payment streams.

The jobs take a stream of ``msg_offset, msg_ts, value`` rows.  ``read_message_log``
builds it from a Kafka topic; ``write_message_log`` publishes a ``value`` column.  Both
need the Spark Kafka connector on the classpath.  File streams of the same shape
stand in for a topic where no broker is reachable.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


# Most messages that one micro-batch takes, and messages for each of its tasks.
BATCH_MESSAGES = 20_000_000
TASK_MESSAGES = 500_000


def source_options(servers: str, topic: str, starting_offsets: str = "latest", group_id_prefix: str | None = None,
                   batch_messages: int = BATCH_MESSAGES, task_messages: int = TASK_MESSAGES) -> dict[str, str]:
    """Options of a Kafka source reading one topic from ``starting_offsets``.

    A long topic is read from its start in many micro-batches of ``batch_messages`` at most, also in
    a catch-up run.  Topic partitions with more than their share of a micro-batch are read by
    several tasks.
    """
    options = {"kafka.bootstrap.servers": servers, "subscribe": topic,
               "startingOffsets": starting_offsets, "failOnDataLoss": "true",
               "maxOffsetsPerTrigger": str(batch_messages), "minPartitions": str(-(-batch_messages // task_messages))}
    if group_id_prefix:
        options["groupIdPrefix"] = group_id_prefix
    return options


def read_message_log(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "latest",
                     group_id_prefix: str | None = None, batch_messages: int = BATCH_MESSAGES) -> DataFrame:
    """A topic as ``msg_partition, msg_offset, msg_ts, value``."""
    raw = (spark.readStream.format("kafka")
           .options(**source_options(servers, topic, starting_offsets, group_id_prefix, batch_messages)).load())
    return raw.select(F.col("partition").alias("msg_partition"), F.col("offset").alias("msg_offset"),
                      F.col("timestamp").alias("msg_ts"), "value")


def sink_options(servers: str, topic: str, checkpoint_dir: str) -> dict[str, str]:
    """Options of a Kafka sink writing value-only messages to one topic, at least once."""
    return {"kafka.bootstrap.servers": servers, "topic": topic, "checkpointLocation": checkpoint_dir}


def publisher(servers: str, topic: str) -> Callable[[DataFrame], None]:
    """Sends the ``value`` column of a batch to a topic, with no key."""
    def publish(messages: DataFrame) -> None:
        (messages.select(F.col("value").cast("binary").alias("value")).write.format("kafka")
         .options(**{"kafka.bootstrap.servers": servers, "topic": topic}).save())

    return publish


def write_message_log(messages: DataFrame, servers: str, topic: str, checkpoint_dir: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Publish the ``value`` column (text or bytes) of a stream to a topic, with no key."""
    writer = (messages.select(F.col("value").cast("binary").alias("value")).writeStream
              .format("kafka").options(**sink_options(servers, topic, checkpoint_dir)))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
