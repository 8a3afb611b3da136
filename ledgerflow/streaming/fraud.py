"""Streaming small-then-large fraud detector.

What a later micro-batch needs to know of an earlier one is little: an account's last row, if
that was small.  Each micro-batch is scanned together with these rows by the batch operator, which
deals even a single busy account over all tasks, and then leaves the rows for the next one in a
table of its own.  A replayed micro-batch reads the same table and writes the same folders again.

Rows of one account are taken in arrival order (``arrival_ts``, then ``txn_seq``) within a
micro-batch; across micro-batches the stream must deliver each account's rows in that order, as a
log keyed by account does.

Three ways to expire the small amount:

- ``"arrival"``: the large row must arrive less than ``gap_ms`` after the small one,
  measured on ``arrival_ts``.  Small rows older than that leave the table as soon as rows that
  arrived ``ACCOUNTS_APART_MS`` later have come, so that partitions of a log may be out of step.
- ``"event"``: ``event_ms`` of the large row minus that of the small row must be below
  ``gap_ms``; negative differences pass, so small rows stay until their account's next row.
- ``"wall_clock"``: the same limit on the engine's clock.  A micro-batch drops all small rows that
  have been there for that long, also those of accounts that stay silent.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.operators.fraud import ARRIVAL_ORDER, LARGE_ABOVE, SMALL_BELOW, fraud_alerts, is_small
from ledgerflow.streaming.runner import CATCH_UP, BatchTable

ALERT_SCHEMA = ("account_id BIGINT, txn_seq BIGINT, small_txn_seq BIGINT, small_amount DOUBLE, "
                "large_amount DOUBLE, gap_ms BIGINT")
ALERT_ROW_SCHEMA = ALERT_SCHEMA + ", alert_line STRING, batch_id BIGINT"
PENDING_SCHEMA = "txn_seq BIGINT, account_id BIGINT, event_ms BIGINT, amount DOUBLE, arrival_ts TIMESTAMP, seen_us BIGINT"
PENDING_COLUMNS = ["txn_seq", "account_id", "event_ms", "amount", "arrival_ts", "seen_us"]
CLOCKS = ("arrival", "event", "wall_clock")
ACCOUNTS_APART_MS = 24 * 3_600_000


def last_small_rows(rows: DataFrame, small_below: float = SMALL_BELOW) -> DataFrame:
    """The last row of each account, if it is small; one row per account and task is shuffled."""
    last = F.max_by(F.struct(*PENDING_COLUMNS), F.struct(*ARRIVAL_ORDER)).alias("last")
    return rows.groupBy("account_id").agg(last).select("last.*").where(is_small(F.col("amount"), small_below))


def unexpired(pending: DataFrame, latest_us: int, gap_ms: int) -> DataFrame:
    return pending.where(F.col("seen_us") > latest_us - gap_ms * 1000)


def start_fraud_job(txns: DataFrame, out_dir: str, checkpoint_dir: str, clock: str = "arrival",
                    gap_ms: int | None = 60_000, trigger: dict | None = None,
                    small_below: float = SMALL_BELOW, large_above: float = LARGE_ABOVE) -> StreamingQuery:
    """Run the detector, writing each micro-batch's alerts to ``{out_dir}/alerts`` (parquet)
    and their lines to ``{out_dir}/alert_lines`` (text).  Stream position and small rows lie
    in ``checkpoint_dir``."""
    if clock not in CLOCKS:
        raise ValueError(f"clock must be one of {CLOCKS}")
    spark = txns.sparkSession
    alerts, lines = BatchTable(spark, f"{out_dir}/alerts"), BatchTable(spark, f"{out_dir}/alert_lines")
    pending = BatchTable(spark, f"{checkpoint_dir}/pending")
    limit = {"max_event_gap_ms" if clock == "event" else "max_arrival_gap_ms": gap_ms}

    def scan(batch: DataFrame, batch_id: int) -> None:
        now_us = int(time.time() * 1e6)
        seen = F.lit(now_us) if clock == "wall_clock" else F.unix_micros("arrival_ts")
        rows = batch.withColumn("seen_us", seen).select(*PENDING_COLUMNS)
        if batch_id:
            rows = rows.unionByName(pending.read(batch_id - 1, PENDING_SCHEMA))
        found = fraud_alerts(rows, small_below, large_above, clock_us="seen_us", **limit)
        alerts.write(found, batch_id)
        # The text lines come from the written rows, so the scan runs once.
        lines.write(alerts.read(batch_id, ALERT_ROW_SCHEMA).select("alert_line"), batch_id, "text")
        left = last_small_rows(rows, small_below)
        if gap_ms is not None and clock == "wall_clock":
            left = unexpired(left, now_us, gap_ms)
        elif gap_ms is not None and clock == "arrival":
            latest = batch.agg(F.max(F.unix_micros("arrival_ts"))).first()[0]
            left = unexpired(left, latest or 0, gap_ms + ACCOUNTS_APART_MS)
        pending.write(left, batch_id)
        # A replay of this micro-batch needs the table before it, but none from further back.
        pending.forget(batch_id - 2)

    return (txns.select("txn_seq", "account_id", "event_ms", "amount", "arrival_ts").writeStream.foreachBatch(scan)
            .option("checkpointLocation", f"{checkpoint_dir}/alerts")
            .trigger(**(trigger or CATCH_UP))
            .start())
