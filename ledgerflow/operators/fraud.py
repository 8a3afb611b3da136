"""Small-then-large fraud pattern over account transactions, in batch.

Per account, in arrival order (``arrival_ts``, then ``txn_seq``), a transaction
alerts when it is large and the account's immediately preceding transaction is
small.  Small is ``amount < 1.00`` and large is ``amount > 500.00``; NaN is neither,
zero and negative amounts are small.  Any transaction in between breaks the pattern,
so only the previous row matters and a lag over the account's rows is exact.

Optional limits: ``max_event_gap_ms`` on the difference of the two rows' ``event_ms``
(negative differences pass), and ``max_arrival_gap_ms`` on the difference of their
arrival times, or of another clock's times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.text import alert_line
from ledgerflow.operators.ordered import previous_row

SMALL_BELOW = 1.0
LARGE_ABOVE = 500.0
ARRIVAL_ORDER = ["arrival_ts", "txn_seq"]


def is_small(amount: Column, small_below: float = SMALL_BELOW) -> Column:
    return ~F.isnan(amount) & (amount < F.lit(small_below))


def is_large(amount: Column, large_above: float = LARGE_ABOVE) -> Column:
    # Spark orders NaN above every number, so NaN must be excluded explicitly.
    return ~F.isnan(amount) & (amount > F.lit(large_above))


def by_account(txns: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Hash-partition so that all rows of an account are in one partition, rows unchanged."""
    if num_partitions:
        return txns.repartition(num_partitions, "account_id")
    return txns.repartition("account_id")


def fraud_alerts(txns: DataFrame, small_below: float = SMALL_BELOW, large_above: float = LARGE_ABOVE,
                 max_event_gap_ms: int | None = None, max_arrival_gap_ms: int | None = None,
                 slices: int | None = None, clock_us: str | None = None) -> DataFrame:
    """One row per alert: ``account_id, txn_seq`` (the large row), ``small_txn_seq,
    small_amount, large_amount, gap_ms`` (event-time difference), ``alert_line``.

    ``clock_us`` names a column of microseconds that ``max_arrival_gap_ms`` is measured on in
    place of the arrival time.
    """
    with_arrival = txns.withColumn("_arrival_us", F.col(clock_us) if clock_us else F.unix_micros("arrival_ts"))
    paired = previous_row(with_arrival, "account_id", ARRIVAL_ORDER,
                          ["txn_seq", "amount", "event_ms", "_arrival_us"], slices)
    gap = F.col("event_ms") - F.col("prev_event_ms")
    hit = (F.col("has_prev") & is_large(F.col("amount"), large_above)
           & is_small(F.col("prev_amount"), small_below))
    if max_event_gap_ms is not None:
        hit = hit & (gap < F.lit(max_event_gap_ms))
    if max_arrival_gap_ms is not None:
        hit = hit & ((F.col("_arrival_us") - F.col("prev__arrival_us")) < F.lit(max_arrival_gap_ms * 1000))
    return paired.where(hit).select(
        "account_id",
        "txn_seq",
        F.col("prev_txn_seq").alias("small_txn_seq"),
        F.col("prev_amount").alias("small_amount"),
        F.col("amount").alias("large_amount"),
        gap.alias("gap_ms"),
        alert_line(F.col("account_id")).alias("alert_line"),
    )
