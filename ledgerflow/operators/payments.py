"""Payment messages: decode, quarantine, stamp, filter, encode, partition, view, merge, totals.

Decoded payments keep ``msg_offset`` (the message's log position, which identifies
it) and ``msg_ts`` (delivery time) next to the seven payment fields, so that every
row can be traced back to its message and ordered as delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.json_codec import (encode_payment, field_text, message_object, message_text,
                                            payment_fault, sealed, typed_field)
from ledgerflow.functions.text import utc_date, written_date
from ledgerflow.sources.tables import spread
from ledgerflow.operators.common import with_columns_once
from ledgerflow.operators.ordered import previous_row, running_total
from ledgerflow.schemas import PAYMENT_FIELDS

VIEW_NAME = "Transaction"
VIEW_FIELDS = ("TransId", "UserId", "Amount", "TransTime", "Bank", "Status", "TotalAmount")
DELIVERY_ORDER = ["msg_ts", "msg_offset"]

# Per-user totals over the payments view, for user ids above '5' compared as text.
USER_TOTALS_SQL = f"""
SELECT UserId, SUM(Amount) AS AmountTT
FROM {VIEW_NAME}
WHERE UserId > '5'
GROUP BY UserId
"""


def message_place(df: DataFrame) -> list[str]:
    """The columns that identify a message in its topic."""
    return [c for c in ("msg_partition", "msg_offset") if c in df.columns]


def decode_messages(messages: DataFrame, *others: str) -> DataFrame:
    """Every message with its text and decoding: ``msg_offset, msg_ts, raw``, the seven
    fields and ``fault`` (null when accepted).  Works on batch and streaming input.
    ``others`` names further columns to keep.

    Offsets are unique within a topic partition only, so ``msg_partition`` is kept if there.

    The decoded columns come out of a one-row generator (``with_columns_once``), so a
    filter such as ``fault IS NULL`` stays above the JSON parse instead of inlining it.
    """
    place = message_place(messages)
    base = [*place, "msg_ts", *others, "raw"]
    raw, fields = F.col("raw"), F.col("_fields")
    typed = {name: F.col(f"_{name}") for name in PAYMENT_FIELDS}
    parsed = (spread(messages).select(*place, "msg_ts", *others, message_text(F.col("value")).alias("raw"))
              .select(*base, sealed(raw).alias("_parsed"))
              .select(*base, message_object(raw, F.col("_parsed")).alias("_fields"))
              .select(*base, "_fields", *(field_text(raw, fields, name).alias(f"_{name}") for name in PAYMENT_FIELDS))
              .select(*base, "_fields", *(typed_field(typed[name], name).alias(f"_{name}") for name in PAYMENT_FIELDS)))
    decoded = typed | {"transId": F.coalesce(typed["transId"], F.lit(0).cast("bigint")),
                       "fault": payment_fault(fields, typed)}
    return with_columns_once(parsed, decoded).select(*base, *PAYMENT_FIELDS, "fault")


def accepted_payments(decoded: DataFrame) -> DataFrame:
    """Accepted messages as payments: their place, ``msg_ts`` and the seven fields."""
    return decoded.where(F.col("fault").isNull()).select(*message_place(decoded), "msg_ts", *PAYMENT_FIELDS)


def rejected_text_only(decoded: DataFrame, text: str = "raw") -> DataFrame:
    """Decoded messages to keep for several outputs: accepted ones lose their ``text``, which the payment replaces."""
    return decoded.withColumn(text, F.when(F.col("fault").isNotNull(), F.col(text)))


def rejected_messages(decoded: DataFrame) -> DataFrame:
    """Quarantine rows: the message's place, ``msg_ts, raw, reason``."""
    return decoded.where(F.col("fault").isNotNull()).select(
        *message_place(decoded), "msg_ts", "raw", F.col("fault").alias("reason"))


def stamp_status(payments: DataFrame, status: str = "SUC") -> DataFrame:
    """Set every payment's status to ``status``."""
    return payments.withColumn("status", F.lit(status))


def keep_large(payments: DataFrame, threshold: int = 3000) -> DataFrame:
    """Payments whose amount is strictly above ``threshold``; a null amount is dropped."""
    return payments.where(F.col("amount") > F.lit(threshold).cast("bigint"))


def encode_messages(payments: DataFrame) -> DataFrame:
    """``msg_offset, value``: each payment as JSON text without its null fields."""
    return payments.select("msg_offset", encode_payment(*[F.col(n) for n in PAYMENT_FIELDS]).alias("value"))


def partition_by_user(payments: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Hash-partition by exact ``userId``; all null user ids share one partition."""
    if num_partitions:
        return payments.repartition(num_partitions, "userId")
    return payments.repartition("userId")


def payments_view(payments: DataFrame, view_name: str = VIEW_NAME) -> DataFrame:
    """Rename the seven fields by position to the view's capitalised names and register
    the result as a temporary view, so that SQL can query it."""
    extra = [c for c in payments.columns if c not in PAYMENT_FIELDS]
    view = payments.select(*extra, *[F.col(f).alias(v) for f, v in zip(PAYMENT_FIELDS, VIEW_FIELDS)])
    view.createOrReplaceTempView(view_name)
    return view


def users_after(view: DataFrame, bound: str = "5") -> DataFrame:
    """Rows whose ``UserId`` sorts after ``bound`` as text (code-point order); null fails."""
    return view.where(F.col("UserId") > F.lit(bound))


def user_totals_sql(spark: SparkSession, sql: str = USER_TOTALS_SQL) -> DataFrame:
    """Per-user totals, queried in SQL over the registered payments view."""
    return spark.sql(sql)


def totals_all_users(payments: DataFrame) -> DataFrame:
    """``userId, total_amount, n_payments`` for every user id, null included.

    Partial aggregation runs before the shuffle, so a hot user costs one row per task.
    """
    return payments.groupBy("userId").agg(
        F.sum("amount").alias("total_amount"), F.count(F.lit(1)).alias("n_payments"))


def merge_pairs(payments: DataFrame, slices: int | None = None) -> DataFrame:
    """One merged record per consecutive pair of a user's payments.

    Users match ignoring case; payments are ordered by delivery.  The merged record has
    the second payment's user, amount and bank, ``totalAmount`` = sum of both amounts,
    ``transId`` 0 and null ``transTime`` and ``status``.
    """
    users = payments.where(F.col("userId").isNotNull()).select(
        "msg_ts", "msg_offset", "userId", "amount", "bank", F.lower("userId").alias("_user"))
    paired = previous_row(users, "_user", DELIVERY_ORDER, ["msg_offset", "amount"], slices)
    return paired.where("has_prev").select(
        F.col("prev_msg_offset").alias("first_offset"),
        F.col("msg_offset").alias("second_offset"),
        F.lit(0).cast("bigint").alias("transId"),
        "userId",
        "amount",
        F.lit(None).cast("string").alias("transTime"),
        "bank",
        F.lit(None).cast("string").alias("status"),
        (F.col("prev_amount") + F.col("amount")).alias("totalAmount"),
    )


def totals_changelog(view: DataFrame, slices: int | None = None) -> DataFrame:
    """Change log of the running per-user totals, in delivery order.

    A user's first payment gives ``+I`` with its total; a later payment that changes
    the total gives ``-U`` with the old total and ``+U`` with the new one.
    """
    totals = running_total(view.select(*DELIVERY_ORDER, "UserId", "Amount"), "UserId", DELIVERY_ORDER, "Amount", slices)
    changed = ~F.col("total_before").eqNullSafe(F.col("total_after"))
    entry = "struct<op:string,AmountTT:bigint>"
    events = (F.when(F.col("is_first"), F.array(F.struct(F.lit("+I").alias("op"),
                                                          F.col("total_after").alias("AmountTT"))))
              .when(changed, F.array(
                  F.struct(F.lit("-U").alias("op"), F.col("total_before").alias("AmountTT")),
                  F.struct(F.lit("+U").alias("op"), F.col("total_after").alias("AmountTT"))))
              .otherwise(F.array().cast(f"array<{entry}>")))
    return (totals.select("msg_offset", "UserId", F.explode(events).alias("e"))
            .select("msg_offset", "e.op", "UserId", "e.AmountTT"))


def delivered_once(messages: DataFrame) -> DataFrame:
    """Each accepted payment once: ``msg_offset`` and ``msg_ts`` of its first delivery, the seven
    fields and ``n_deliveries``.

    Messages of the same bytes are deliveries of one payment; only the first is decoded.
    """
    firsts = (messages.groupBy("value").agg(F.min(F.struct("msg_ts", "msg_offset")).alias("first"),
                                            F.count("*").alias("n_deliveries"))
              .select("first.*", "value", "n_deliveries"))
    return (decode_messages(firsts, "n_deliveries").where(F.col("fault").isNull())
            .select("msg_offset", "msg_ts", *PAYMENT_FIELDS, "n_deliveries"))


def settlement(payments: DataFrame) -> DataFrame:
    """Number and total of the payments of each day and bank: ``pay_date, bank, n_payments, total_amount``.

    A payment belongs to the day in its ``transTime``, so late ones settle on the day they were
    made; without a readable time, the UTC date of its message counts.  Banks match ignoring case and
    spaces at either end; payments without a bank have a row of their own.  A busy bank costs one row
    for each task and day, and a total beyond 64 bits raises.
    """
    day = F.coalesce(written_date(F.col("transTime")), utc_date("msg_ts"))
    bank = F.nullif(F.upper(F.trim("bank")), F.lit(""))
    return payments.groupBy(day.alias("pay_date"), bank.alias("bank")).agg(
        F.count("*").alias("n_payments"), F.sum("amount").alias("total_amount"))
