"""Payment queries and jobs over the ``payment_messages`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import payments as P
from ledgerflow.schemas import PAYMENT_FIELDS
from ledgerflow.session import job_folder
from ledgerflow.sources.tables import read_table, stream_table
from ledgerflow.streaming import archive as AR
from ledgerflow.streaming import relay as R
from ledgerflow.streaming import totals as UT
from ledgerflow.streaming.runner import CATCH_UP, finish

PAYMENT_COLUMNS = ["msg_offset", *PAYMENT_FIELDS]
VIEW_COLUMNS = ["msg_offset", *P.VIEW_FIELDS]
LARGE_ABOVE = 3000
USER_BOUND = "5"


def _decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.decode_messages(read_table(spark, tables_dir, "payment_messages"))


def _accepted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.accepted_payments(_decoded(spark, tables_dir))


def decode_payment_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted payment messages as typed payments, redelivered copies included."""
    return _accepted(spark, tables_dir).select(*PAYMENT_COLUMNS)


def payment_decode_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected messages with their text and reason (``malformed`` or ``unknown_field``)."""
    return P.rejected_messages(_decoded(spark, tables_dir))


def stamp_payment_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.stamp_status(_accepted(spark, tables_dir)).select(*PAYMENT_COLUMNS)


def large_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.keep_large(_accepted(spark, tables_dir), LARGE_ABOVE).select(*PAYMENT_COLUMNS)


def encode_payment_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.encode_messages(_accepted(spark, tables_dir))


def partition_payments_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.partition_by_user(_accepted(spark, tables_dir).select(*PAYMENT_COLUMNS))


def payments_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments under the view name ``Transaction`` with capitalised column names."""
    P.payments_view(_accepted(spark, tables_dir).select(*PAYMENT_COLUMNS))
    return spark.table(P.VIEW_NAME).select(*VIEW_COLUMNS)


def filter_users_lexicographic(spark: SparkSession, tables_dir: str) -> DataFrame:
    view = P.payments_view(_accepted(spark, tables_dir).select(*PAYMENT_COLUMNS))
    return P.users_after(view, USER_BOUND).select(*VIEW_COLUMNS)


def payment_ledger_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each payment once, however often its message was delivered."""
    return P.delivered_once(read_table(spark, tables_dir, "payment_messages")).drop("msg_ts")


def bank_settlement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments settled by day and bank, each counted once."""
    return P.settlement(P.delivered_once(read_table(spark, tables_dir, "payment_messages")))


def payment_archive_job(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Archive the topic as a stream, in steps of bounded size; returns the archive table.

    In a named ``folder`` the job goes on where its last run there stopped.
    """
    folder = job_folder(spark, "payment_archive", folder)
    finish(AR.start_archive(stream_table(spark, tables_dir, "payment_messages"), f"{folder}/out", f"{folder}/checkpoint"))
    archived = spark.read.schema(AR.ARCHIVE_SCHEMA).parquet(f"{folder}/out/payments")
    return archived.select("msg_date", "msg_offset", "msg_ts", *PAYMENT_FIELDS)


def user_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-user totals for user ids above '5' as text, in SQL over the payments view."""
    P.payments_view(_accepted(spark, tables_dir))
    return P.user_totals_sql(spark)


def user_totals_all_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.totals_all_users(_accepted(spark, tables_dir))


# Dealing rows by ranges reads them twice, so the next two keep the decoded columns that they need.

def payment_merge_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    payments = _accepted(spark, tables_dir).select("msg_ts", "msg_offset", "userId", "amount", "bank")
    return P.merge_pairs(payments.where("userId IS NOT NULL").checkpoint())


def user_totals_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    view = P.users_after(P.payments_view(_accepted(spark, tables_dir)), USER_BOUND)
    return P.totals_changelog(view.select("msg_ts", "msg_offset", "UserId", "Amount").checkpoint())


def payment_relay_job(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Relay the message table as a stream; returns the relayed messages.

    In a named ``folder`` the job goes on where its last run there stopped.
    """
    folder = job_folder(spark, "payment_relay", folder)
    query = R.start_relay(stream_table(spark, tables_dir, "payment_messages"), f"{folder}/out",
                          f"{folder}/checkpoint", LARGE_ABOVE, CATCH_UP)
    finish(query)
    relayed = spark.read.schema(R.RELAYED_SCHEMA).parquet(f"{folder}/out/relayed")
    return relayed.select(*PAYMENT_COLUMNS, "value")


def relay_topic(spark: SparkSession, topic: DataFrame, folder: str) -> DataFrame:
    """Relay a topic of several partitions into ``folder``; returns the relayed messages so far.

    ``topic`` is a stream of ``msg_partition, msg_offset, msg_ts, value``.  A later run in the
    same folder goes on where this one stops.
    """
    finish(R.start_relay(topic, f"{folder}/out", f"{folder}/checkpoint", LARGE_ABOVE, CATCH_UP))
    relayed = spark.read.schema(f"msg_partition INT, {R.RELAYED_SCHEMA}").parquet(f"{folder}/out/relayed")
    return relayed.select("msg_partition", *PAYMENT_COLUMNS, "value")


def _run_totals_stream(spark: SparkSession, tables_dir: str, folder: str | None) -> str:
    folder = job_folder(spark, "user_totals", folder)
    finish(UT.start_user_totals(stream_table(spark, tables_dir, "payment_messages"),
                                f"{folder}/out", f"{folder}/checkpoint", CATCH_UP))
    return f"{folder}/out"


def user_totals_job(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """The streaming totals job from the earliest message; returns the totals table.

    In a named ``folder`` the job goes on where its last run there stopped.
    """
    return UT.read_totals(spark, _run_totals_stream(spark, tables_dir, folder))


def user_totals_batch_updates(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """The streaming totals job's per-micro-batch updates: ``batch_id, UserId, AmountTT``."""
    updates = UT.read_updates(spark, _run_totals_stream(spark, tables_dir, folder))
    return updates.where("changed").select("batch_id", "UserId", "AmountTT")


# Reference SQL (DuckDB) over the raw tables, stating what each query returns.

# Every message decoded: typed fields and fault (null when accepted).
DECODED_PAYMENTS_SQL = r"""
WITH msg AS (
  SELECT msg_offset, msg_ts, TRY(decode(value)) AS raw FROM payment_messages
), obj AS (
  SELECT *, coalesce(TRY(json_type(raw::JSON)) = 'OBJECT', false) AS is_object FROM msg
), txt AS (
  SELECT *,
    CASE WHEN is_object THEN json_extract_string(raw, '$.transId') END AS t_transId,
    CASE WHEN is_object THEN json_extract_string(raw, '$.amount') END AS t_amount,
    CASE WHEN is_object THEN json_extract_string(raw, '$.totalAmount') END AS t_totalAmount,
    CASE WHEN is_object THEN json_extract_string(raw, '$.userId') END AS userId,
    CASE WHEN is_object THEN json_extract_string(raw, '$.transTime') END AS transTime,
    CASE WHEN is_object THEN json_extract_string(raw, '$.bank') END AS bank,
    CASE WHEN is_object THEN json_extract_string(raw, '$.status') END AS status,
    CASE WHEN is_object THEN json_keys(raw) END AS keys
  FROM obj
), num AS (
  SELECT *,
    CASE WHEN regexp_full_match(t_transId, '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trunc(TRY_CAST(t_transId AS DECIMAL(38, 18))) AS BIGINT) END AS n_transId,
    CASE WHEN regexp_full_match(t_amount, '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trunc(TRY_CAST(t_amount AS DECIMAL(38, 18))) AS BIGINT) END AS amount,
    CASE WHEN regexp_full_match(t_totalAmount, '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trunc(TRY_CAST(t_totalAmount AS DECIMAL(38, 18))) AS BIGINT) END AS totalAmount
  FROM txt
)
SELECT msg_offset, msg_ts, raw,
  coalesce(n_transId, 0)::BIGINT AS transId, userId, amount, transTime, bank, status, totalAmount,
  CASE WHEN NOT is_object THEN 'malformed'
       WHEN (t_transId IS NOT NULL AND n_transId IS NULL)
         OR (t_amount IS NOT NULL AND amount IS NULL)
         OR (t_totalAmount IS NOT NULL AND totalAmount IS NULL) THEN 'malformed'
       WHEN NOT list_has_all(['transId', 'userId', 'amount', 'transTime', 'bank', 'status', 'totalAmount'], keys)
         THEN 'unknown_field'
  END AS fault
FROM num
"""

_PAYMENTS = f"WITH decoded AS ({DECODED_PAYMENTS_SQL}), payments AS (SELECT * FROM decoded WHERE fault IS NULL)"
_FIELDS = "msg_offset, transId, userId, amount, transTime, bank, status, totalAmount"
_VIEW = ("msg_offset, transId AS TransId, userId AS UserId, amount AS Amount, transTime AS TransTime, "
         "bank AS Bank, status AS Status, totalAmount AS TotalAmount")

ACCEPTED_PAYMENTS_SQL = f"{_PAYMENTS} SELECT {_FIELDS} FROM payments"
REJECTED_MESSAGES_SQL = (f"WITH decoded AS ({DECODED_PAYMENTS_SQL}) "
                         "SELECT msg_offset, msg_ts, raw, fault AS reason FROM decoded WHERE fault IS NOT NULL")
STAMPED_PAYMENTS_SQL = (f"{_PAYMENTS} SELECT msg_offset, transId, userId, amount, transTime, bank, "
                        "'SUC' AS status, totalAmount FROM payments")
LARGE_PAYMENTS_SQL = f"{_PAYMENTS} SELECT {_FIELDS} FROM payments WHERE amount > 3000"
PAYMENTS_VIEW_SQL = f"{_PAYMENTS} SELECT {_VIEW} FROM payments"
USERS_AFTER_5_SQL = f"{_PAYMENTS} SELECT {_VIEW} FROM payments WHERE userId > '5'"
USER_TOTALS_AFTER_5_SQL = (f"{_PAYMENTS} SELECT userId AS UserId, SUM(amount)::BIGINT AS AmountTT "
                           "FROM payments WHERE userId > '5' GROUP BY userId")
USER_TOTALS_ALL_SQL = (f"{_PAYMENTS} SELECT userId, SUM(amount)::BIGINT AS total_amount, "
                       "COUNT(*)::BIGINT AS n_payments FROM payments GROUP BY userId")
MERGED_PAIRS_SQL = f"""{_PAYMENTS}, ordered AS (
  SELECT *, lag(msg_offset) OVER w AS first_offset, lag(amount) OVER w AS first_amount,
         row_number() OVER w AS rn
  FROM payments WHERE userId IS NOT NULL
  WINDOW w AS (PARTITION BY lower(userId) ORDER BY msg_ts, msg_offset)
)
SELECT first_offset, msg_offset AS second_offset, 0::BIGINT AS transId, userId, amount,
       NULL::VARCHAR AS transTime, bank, NULL::VARCHAR AS status,
       (first_amount + amount)::BIGINT AS totalAmount
FROM ordered WHERE rn > 1"""
TOTALS_CHANGELOG_SQL = f"""{_PAYMENTS}, running AS (
  SELECT msg_offset, userId,
         SUM(amount) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before,
         SUM(amount) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS after,
         row_number() OVER w AS rn
  FROM payments WHERE userId > '5'
  WINDOW w AS (PARTITION BY userId ORDER BY msg_ts, msg_offset)
)
SELECT msg_offset, '+I' AS op, userId AS UserId, after::BIGINT AS AmountTT FROM running WHERE rn = 1
UNION ALL
SELECT msg_offset, '-U', userId, before::BIGINT FROM running WHERE rn > 1 AND before IS DISTINCT FROM after
UNION ALL
SELECT msg_offset, '+U', userId, after::BIGINT FROM running WHERE rn > 1 AND before IS DISTINCT FROM after"""

# Payments once each, with the number of their deliveries.
LEDGER_SQL = f"""{_PAYMENTS}, delivered AS (
  SELECT p.*, count(*) OVER (PARTITION BY m.value) AS n_deliveries,
         row_number() OVER (PARTITION BY m.value ORDER BY p.msg_ts, p.msg_offset) AS delivery
  FROM payments p JOIN payment_messages m USING (msg_offset)
)
SELECT * FROM delivered WHERE delivery = 1"""
PAYMENT_LEDGER_SQL = f"SELECT {_FIELDS}, n_deliveries FROM ({LEDGER_SQL})"
BANK_SETTLEMENT_SQL = f"""
WITH dated AS (
  SELECT *, coalesce(CASE WHEN regexp_full_match(transTime, '\\d{{4}}-\\d\\d-\\d\\d( \\d\\d:\\d\\d:\\d\\d|T\\d\\d:\\d\\d:\\d\\dZ)')
                          THEN TRY_CAST(TRY_CAST(replace(rtrim(transTime, 'Z'), 'T', ' ') AS TIMESTAMP) AS DATE) END,
                     msg_ts::DATE) AS pay_date
  FROM ({LEDGER_SQL})
)
SELECT pay_date, nullif(upper(trim(bank, ' ')), '') AS bank, count(*) AS n_payments, sum(amount)::BIGINT AS total_amount
FROM dated GROUP BY ALL"""
PAYMENT_ARCHIVE_SQL = f"""{_PAYMENTS}
SELECT msg_ts::DATE AS msg_date, msg_offset, msg_ts, transId, userId, amount, transTime, bank, status, totalAmount
FROM payments"""
