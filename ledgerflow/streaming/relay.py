"""Streaming payment relay: decode, stamp ``SUC``, keep large amounts, publish as JSON.

One stream feeds three outputs per micro-batch: the relayed messages (their place in the
source topic, the stamped payment fields and the JSON ``value``), the quarantine of rejected
messages, and a printout of the relayed payments.  A fourth, the outgoing topic, is optional.
Each micro-batch is decoded once and persisted for the outputs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.functions.json_codec import encode_payment
from ledgerflow.operators.payments import (accepted_payments, decode_messages, keep_large, message_place,
                                           rejected_messages, rejected_text_only, stamp_status)
from ledgerflow.schemas import PAYMENT_FIELDS
from ledgerflow.sinks import print_lines
from ledgerflow.streaming.runner import CATCH_UP, batch_path

RELAYED_SCHEMA = ("msg_offset BIGINT, transId BIGINT, userId STRING, amount BIGINT, transTime STRING, "
                  "bank STRING, status STRING, totalAmount BIGINT, value STRING, batch_id BIGINT")
QUARANTINE_SCHEMA = "msg_offset BIGINT, msg_ts TIMESTAMP, raw STRING, reason STRING, batch_id BIGINT"


def relay(payments: DataFrame, threshold: int = 3000, status: str = "SUC") -> DataFrame:
    """Stamp, filter and encode: the message's place, the seven fields and ``value``."""
    kept = keep_large(stamp_status(payments, status), threshold)
    return kept.select(*message_place(kept), *PAYMENT_FIELDS,
                       encode_payment(*[F.col(n) for n in PAYMENT_FIELDS]).alias("value"))


def start_relay(messages: DataFrame, out_dir: str, checkpoint_dir: str, threshold: int = 3000,
                trigger: dict | None = None, print_relayed: bool = True,
                publish: Callable[[DataFrame], None] | None = None) -> StreamingQuery:
    """Relay a stream of payment messages (``msg_offset, msg_ts, value``, perhaps ``msg_partition``).

    Writes ``{out_dir}/relayed`` (the outgoing topic's messages and fields) and
    ``{out_dir}/quarantine``, one folder per micro-batch, and prints each relayed
    payment's JSON on the executors.  ``publish`` gets each micro-batch's relayed messages, for
    example to send them to a topic (``message_log.publisher``); a replayed batch is sent again.
    """
    def write_batch(raw: DataFrame, batch_id: int) -> None:
        batch = rejected_text_only(decode_messages(raw)).persist()
        try:
            rejected_messages(batch).write.mode("overwrite").parquet(
                batch_path(f"{out_dir}/quarantine", batch_id))
            relayed_path = batch_path(f"{out_dir}/relayed", batch_id)
            relay(accepted_payments(batch), threshold).write.mode("overwrite").parquet(relayed_path)
        finally:
            batch.unpersist()
        relayed = batch.sparkSession.read.parquet(relayed_path)
        if publish:
            publish(relayed)
        if print_relayed:
            print_lines(relayed, "value")

    return (messages.select(*message_place(messages), "msg_ts", "value").writeStream.foreachBatch(write_batch)
            .option("checkpointLocation", f"{checkpoint_dir}/relay")
            .trigger(**(trigger or CATCH_UP))
            .start())
