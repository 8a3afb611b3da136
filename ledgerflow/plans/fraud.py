"""Fraud queries and jobs over the ``account_txns`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import fraud as FR
from ledgerflow.operators.activity import account_activity
from ledgerflow.session import job_folder
from ledgerflow.sources.tables import read_table, stream_table
from ledgerflow.streaming import fraud as FS
from ledgerflow.streaming.runner import finish

GAP_MS = 60_000
STREAM_COLUMNS = ["account_id", "txn_seq", "small_amount", "large_amount", "alert_line"]


def account_txns_by_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FR.by_account(read_table(spark, tables_dir, "account_txns"))


def account_activity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each transaction's account did in the hour and the day before it."""
    return account_activity(read_table(spark, tables_dir, "account_txns"))


def fraud_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Small transaction directly followed by a large one, with no time limit."""
    return FR.fraud_alerts(read_table(spark, tables_dir, "account_txns")).select(
        "account_id", "txn_seq", "small_txn_seq", "small_amount", "large_amount")


def fraud_alerts_within_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``fraud_alerts``, with the two rows less than 60 s apart in event time."""
    return FR.fraud_alerts(read_table(spark, tables_dir, "account_txns"), max_event_gap_ms=GAP_MS).select(
        "account_id", "txn_seq", "small_txn_seq", "small_amount", "large_amount", "gap_ms")


def _run(spark: SparkSession, tables_dir: str, clock: str, job: str, folder: str | None) -> str:
    """Run a fraud stream over all new files of the table and return its output folder."""
    folder = job_folder(spark, job, folder)
    # Files of a table are in no order, but an account's rows must come in theirs: one
    # micro-batch takes all files that are there.
    finish(FS.start_fraud_job(stream_table(spark, tables_dir, "account_txns", None), f"{folder}/out",
                              f"{folder}/checkpoint", clock, GAP_MS))
    return f"{folder}/out"


def _stream_alerts(spark: SparkSession, tables_dir: str, clock: str, job: str, folder: str | None) -> DataFrame:
    alerts = spark.read.schema(FS.ALERT_ROW_SCHEMA).parquet(f"{_run(spark, tables_dir, clock, job, folder)}/alerts")
    return alerts.select(*STREAM_COLUMNS)


# The stream jobs go on where their last run stopped if they are given the same ``folder`` again.

def fraud_detection_job(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """The streaming fraud job: the small amount expires 60 s after its arrival."""
    return _stream_alerts(spark, tables_dir, "arrival", "fraud_detection", folder)


def fraud_alert_lines(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """The lines that the streaming fraud job writes to its text folder, one for each alert."""
    lines = f"{_run(spark, tables_dir, 'arrival', 'fraud_detection', folder)}/alert_lines"
    return spark.read.text(lines).select(F.col("value").alias("alert_line"))


def fraud_alerts_event_gap_stream(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Replayable streaming alerts with the 60 s limit measured on event time."""
    return _stream_alerts(spark, tables_dir, "event", "fraud_event_gap", folder)


def fraud_alerts_wall_clock_expiry(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Streaming alerts whose 60 s expiry runs on the engine's processing-time clock."""
    return _stream_alerts(spark, tables_dir, "wall_clock", "fraud_wall_clock", folder)


# Reference SQL (DuckDB): each row paired with the account's previous row in arrival order.
_PAIRED = """WITH paired AS (
  SELECT account_id, txn_seq, amount, event_ms, arrival_ts,
         lag(txn_seq) OVER w AS small_txn_seq, lag(amount) OVER w AS small_amount,
         lag(event_ms) OVER w AS small_event_ms, lag(arrival_ts) OVER w AS small_arrival_ts
  FROM account_txns
  WINDOW w AS (PARTITION BY account_id ORDER BY arrival_ts, txn_seq)
), alerts AS (
  SELECT *, amount AS large_amount, event_ms - small_event_ms AS gap_ms,
         'Alert{id=' || account_id::VARCHAR || '}' AS alert_line
  FROM paired
  WHERE small_txn_seq IS NOT NULL AND NOT isnan(amount) AND amount > 500.0
    AND NOT isnan(small_amount) AND small_amount < 1.0
)"""

FRAUD_ALERTS_SQL = (f"{_PAIRED} SELECT account_id, txn_seq, small_txn_seq, small_amount, large_amount "
                    "FROM alerts")
FRAUD_ALERTS_EVENT_GAP_SQL = (f"{_PAIRED} SELECT account_id, txn_seq, small_txn_seq, small_amount, "
                              "large_amount, gap_ms FROM alerts WHERE gap_ms < 60000")
FRAUD_ALERTS_EVENT_GAP_LINES_SQL = (f"{_PAIRED} SELECT account_id, txn_seq, small_amount, large_amount, "
                                    "alert_line FROM alerts WHERE gap_ms < 60000")
FRAUD_ALERTS_ARRIVAL_GAP_LINES_SQL = (
    f"{_PAIRED} SELECT account_id, txn_seq, small_amount, large_amount, alert_line FROM alerts "
    "WHERE epoch_us(arrival_ts) - epoch_us(small_arrival_ts) < 60000000")
ACCOUNT_TXNS_SQL = "SELECT txn_seq, account_id, event_ms, amount, arrival_ts FROM account_txns"
FRAUD_ALERT_TEXT_SQL = f"SELECT alert_line FROM ({FRAUD_ALERTS_ARRIVAL_GAP_LINES_SQL})"

ACCOUNT_ACTIVITY_SQL = """
WITH numbered AS (
  SELECT *, epoch_us(arrival_ts) AS t, CASE WHEN isfinite(amount) THEN amount END AS finite FROM account_txns
)
SELECT a.txn_seq, a.account_id, a.amount,
       count(b.txn_seq) FILTER (WHERE a.t - b.t < 3600000000) AS n_hour, count(b.txn_seq) AS n_day,
       round(coalesce(sum(b.finite) FILTER (WHERE a.t - b.t < 3600000000), 0), 2) AS total_hour,
       round(coalesce(sum(b.finite), 0), 2) AS total_day, max(b.finite) AS max_day
FROM numbered a LEFT JOIN numbered b
  ON a.account_id = b.account_id AND (b.t, b.txn_seq) < (a.t, a.txn_seq) AND a.t - b.t < 86400000000
GROUP BY ALL"""
