"""Streaming per-user totals in SQL, kept in a table keyed by ``UserId``.

Each micro-batch is decoded once.  Its accepted payments are registered as the ``Transaction`` view
and queried with the same SQL as the batch job, its rejected messages go to a quarantine, and the
sums are added to the totals that the table has for these users.

The totals table is a log: each micro-batch's folder holds the users whose total changed, and the
current table is the latest row per ``UserId`` (``read_totals``).  Every ``FOLD_EVERY`` micro-batches
a folder holds all users instead.  Folders from before the last such folder but one are removed, if
the same run wrote them; those of earlier runs stay, and change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.operators.payments import (USER_TOTALS_SQL, VIEW_NAME, accepted_payments, decode_messages,
                                           message_place, payments_view, rejected_messages, rejected_text_only)
from ledgerflow.streaming.runner import CATCH_UP, BatchTable

UPDATES_SCHEMA = "UserId STRING, AmountTT BIGINT, changed BOOLEAN, batch_id BIGINT"
FOLD_EVERY = 100


def add_sums(sums: DataFrame, totals: DataFrame, everyone: bool = False) -> DataFrame:
    """Users whose total is new or other than in ``totals``, or else everyone: ``UserId, AmountTT, changed``.

    A missing sum counts as nothing; the total is null only if there is no amount at all.
    """
    known = totals.select(F.col("UserId").alias("user"), F.col("AmountTT").alias("before"), F.lit(True).alias("known"))
    added = sums.join(known, F.col("UserId") == F.col("user"), "full" if everyone else "left")
    before, paid = F.col("before"), F.col("AmountTT")
    total = F.coalesce(before + paid, before, paid)
    changed = F.col("known").isNull() | ~total.eqNullSafe(before)
    rows = added.select(F.coalesce("UserId", "user").alias("UserId"), total.alias("AmountTT"), changed.alias("changed"))
    return rows if everyone else rows.where("changed")


def start_user_totals(messages: DataFrame, out_dir: str, checkpoint_dir: str, trigger: dict | None = None,
                      sql: str = USER_TOTALS_SQL, view_name: str = VIEW_NAME,
                      fold_every: int = FOLD_EVERY) -> StreamingQuery:
    """Keep the totals in ``{out_dir}/updates`` and rejected messages in ``{out_dir}/quarantine``."""
    updates = BatchTable(messages.sparkSession, f"{out_dir}/updates")
    quarantine = BatchTable(messages.sparkSession, f"{out_dir}/quarantine")

    def upsert(raw: DataFrame, batch_id: int) -> None:
        spark = raw.sparkSession
        decoded = rejected_text_only(decode_messages(raw)).persist()
        try:
            quarantine.write(rejected_messages(decoded), batch_id)
            payments_view(accepted_payments(decoded), view_name)
            totals = spark.createDataFrame([], UPDATES_SCHEMA)
            if batch_id:
                # The last folder with all users, and those after it.
                log = read_updates(spark, out_dir)
                last_fold = (batch_id - 1) // fold_every * fold_every
                totals = latest_totals(log.where(f"batch_id BETWEEN {last_fold} AND {batch_id - 1}"))
            updates.write(add_sums(spark.sql(sql), totals, batch_id % fold_every == 0), batch_id)
        finally:
            decoded.unpersist()
        if batch_id % fold_every == 0:
            for old in [b for b in updates.written if b < batch_id - fold_every]:
                updates.forget(old)

    return (messages.select(*message_place(messages), "msg_ts", "value").writeStream.foreachBatch(upsert)
            .option("checkpointLocation", f"{checkpoint_dir}/totals")
            .trigger(**(trigger or CATCH_UP)).start())


def read_updates(spark: SparkSession, out_dir: str) -> DataFrame:
    """The log of totals: ``UserId, AmountTT, batch_id``, and whether the micro-batch ``changed`` the total."""
    return spark.read.schema(UPDATES_SCHEMA).parquet(f"{out_dir}/updates")


def latest_totals(updates: DataFrame) -> DataFrame:
    """The latest total per user from update rows carrying ``batch_id``."""
    return updates.groupBy("UserId").agg(F.max_by("AmountTT", "batch_id").alias("AmountTT"))


def read_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current totals table: ``UserId, AmountTT``."""
    return latest_totals(read_updates(spark, out_dir))
