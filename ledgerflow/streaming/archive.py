"""Streaming archive of the payment topic, partitioned by the day on which messages came.

Each micro-batch, bounded by the stream's own limits, is decoded once.  Accepted payments go to
``{out_dir}/payments/msg_date=.../batch_id=...``, so queries on some days read those days only, and
rejected messages go unchanged to ``{out_dir}/rejected/batch_id=...``.  A micro-batch that is written
twice replaces its own folders, so no message is lost or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.functions.text import utc_date
from ledgerflow.operators.payments import accepted_payments, decode_messages, message_place, rejected_text_only
from ledgerflow.streaming.runner import CATCH_UP, BatchTable

ARCHIVE_SCHEMA = ("msg_offset BIGINT, msg_ts TIMESTAMP, transId BIGINT, userId STRING, amount BIGINT, transTime STRING, "
                  "bank STRING, status STRING, totalAmount BIGINT, msg_date DATE, batch_id BIGINT")
REJECTED_SCHEMA = "msg_offset BIGINT, msg_ts TIMESTAMP, value BINARY, batch_id BIGINT"


def start_archive(messages: DataFrame, out_dir: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Archive a stream of ``msg_offset, msg_ts, value``, perhaps with ``msg_partition``."""
    place = message_place(messages)
    rejected = BatchTable(messages.sparkSession, f"{out_dir}/rejected")

    def archive(raw: DataFrame, batch_id: int) -> None:
        decoded = rejected_text_only(decode_messages(raw, "value").drop("raw"), "value").persist()
        try:
            rejected.write(decoded.where("fault IS NOT NULL").select(*place, "msg_ts", "value"), batch_id)
            (accepted_payments(decoded).withColumns({"msg_date": utc_date("msg_ts"), "batch_id": F.lit(batch_id)})
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("msg_date", "batch_id").parquet(f"{out_dir}/payments"))
        finally:
            decoded.unpersist()

    return (messages.select(*place, "msg_ts", "value").writeStream.foreachBatch(archive)
            .option("checkpointLocation", f"{checkpoint_dir}/archive")
            .trigger(**(trigger or CATCH_UP)).start())
