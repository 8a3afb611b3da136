"""What an account did in the hour and the day before each of its transactions.

A busy account's rows must not meet in one task, so its time is cut into blocks of ten minutes.
The span before a transaction consists of

- the rows before it in its own block,
- whole blocks, of which only counts, sums and maxima are needed, and
- the late part of one older block.

For the last, each row is copied to the place where it leaves the hour and to where it leaves the
day.  All rows of a block of an account then meet in one task, but never all rows of an account,
and no row is compared with more than the 144 blocks of a day.

All other accounts have few rows, which are shuffled once and stay together.  Their blocks are as
long as the span, so no whole blocks lie between, and the copies are made after the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_US = 600_000_000
SPANS = {"hour": 3_600_000_000, "day": 86_400_000_000}


def _measures(prefix: str, amount: Column, counted: Column) -> dict[str, Column]:
    """Aggregates of the rows where ``counted`` holds; only finite amounts are summed and compared."""
    finite = F.when(counted & ~F.isnan(amount) & (F.abs(amount) != float("inf")), amount)
    return {f"{prefix}_n": F.count_if(counted), f"{prefix}_total": F.sum(finite), f"{prefix}_max": F.max(finite)}


def _earlier_blocks(txns: DataFrame) -> DataFrame:
    """For each block of an account, the whole blocks before it that lie within each span."""
    blocks = txns.groupBy("account_id", "block").agg(*(
        column.alias(name) for name, column in _measures("block", F.col("amount"), F.lit(True)).items()))
    columns = []
    for span, length in SPANS.items():
        before = Window.partitionBy("account_id").orderBy("block").rangeBetween(1 - length // BLOCK_US, -1)
        columns += [F.sum("block_n").over(before).alias(f"whole_{span}_n"),
                    F.sum("block_total").over(before).alias(f"whole_{span}_total"),
                    F.max("block_max").over(before).alias(f"whole_{span}_max")]
    return blocks.select("account_id", "block", *columns)


def _with_exits(rows: DataFrame) -> DataFrame:
    """Each row, and for each span a copy at the time when the row leaves it: as much ``later`` as the span is long."""
    places = F.array(*(F.struct(F.lit(kind).alias("kind"), F.lit(later).cast("long").alias("later"))
                       for kind, later in {"row": 0, **SPANS}.items()))
    return rows.select("*", F.inline(places)).withColumn("at", F.col("at") + F.col("later"))


def _described(rows: DataFrame, parts_of: Callable[[str], list[str]]) -> DataFrame:
    """The result's columns; ``parts_of`` names the parts that make up a span."""
    def parts(span: str, what: str) -> list[Column]:
        return [F.col(f"{part}_{what}") for part in parts_of(span)]

    def added(span: str, what: str) -> Column:
        return reduce(add, (F.coalesce(part, F.lit(0)) for part in parts(span, what)))

    return rows.select(
        "txn_seq", "account_id", "amount", added("hour", "n").alias("n_hour"), added("day", "n").alias("n_day"),
        F.round(added("hour", "total"), 2).alias("total_hour"), F.round(added("day", "total"), 2).alias("total_day"),
        F.greatest(*parts("day", "max")).alias("max_day"))


def _busy_activity(rows: DataFrame, partitions: int) -> DataFrame:
    """Activity of accounts with any number of rows, by blocks of ten minutes."""
    rows = rows.withColumn("block", F.floor(F.col("at") / BLOCK_US))
    events = _with_exits(rows).withColumn("block", F.col("block") + F.floor(F.col("later") / BLOCK_US))
    is_row = F.col("kind") == "row"
    block = Window.partitionBy("account_id", "block")
    before = block.orderBy("at", "txn_seq").rowsBetween(Window.unboundedPreceding, -1)
    # A row exactly as old as the span has left it: at equal times rows come first here.
    still_in = block.orderBy(F.col("at").desc(), (~is_row).cast("int")).rowsBetween(Window.unboundedPreceding, -1)
    columns = {name: column.over(before) for name, column in _measures("own", F.col("amount"), is_row).items()}
    for span in SPANS:
        columns |= {name: column.over(still_in) for name, column in
                    _measures(f"old_{span}", F.col("amount"), F.col("kind") == span).items()}
    joined = (events.repartition(partitions, "account_id", "block").withColumns(columns).where(is_row)
              .join(_earlier_blocks(rows), ["account_id", "block"]))
    return _described(joined, lambda span: ["own", f"old_{span}", f"whole_{span}"])


def _add_measures(rows: DataFrame, part: str, order: list[str], counted: dict[str, Column]) -> DataFrame:
    """For each span, measures of the ``counted`` rows that come earlier in the row's ``day`` or ``hour``."""
    # A day is ordered by hour first.  That changes nothing, and lets one sort serve both windows.
    windows = {"day": Window.partitionBy("account_id", "day").orderBy("hour", *order),
               "hour": Window.partitionBy("account_id", "day", "hour").orderBy(*order)}
    for span, window in windows.items():
        earlier = window.rowsBetween(Window.unboundedPreceding, -1)
        rows = rows.withColumns({name: column.over(earlier) for name, column in
                                 _measures(f"{part}_{span}", F.col("amount"), counted[span]).items()})
    return rows


def _quiet_activity(rows: DataFrame, partitions: int) -> DataFrame:
    """Activity of accounts with few rows, each in one task."""
    start = {span: F.col("at") - F.pmod("at", F.lit(length)) for span, length in SPANS.items()}
    own = _add_measures(rows.repartition(partitions, "account_id").withColumns(start),
                        "own", ["at", "txn_seq"], {span: F.lit(True) for span in SPANS})
    # Back in time.  A row exactly as old as the span has left it: at equal times rows come first here.
    events = _with_exits(own).withColumns({"day": start["day"], "hour": -start["hour"], "back": -F.col("at"),
                                           "is_exit": F.col("kind") != "row"})
    old = _add_measures(events, "old", ["back", "is_exit"], {span: F.col("kind") == span for span in SPANS})
    return _described(old.where(~F.col("is_exit")), lambda span: [f"own_{span}", f"old_{span}"])


def _busy_accounts(rows: DataFrame, share: int) -> DataFrame:
    """Accounts with more than one in ``share`` of all rows: fewer than ``share``, however many rows there are."""
    accounts = rows.groupBy("account_id").agg(F.count("*").alias("n"))
    total = accounts.agg(F.sum("n").alias("total"))
    return accounts.join(F.broadcast(total), F.col("n") * share > F.col("total")).select("account_id")


def account_activity(txns: DataFrame) -> DataFrame:
    """One row per transaction: ``txn_seq, account_id, amount``, and number, total and highest
    amount of the account's rows that came before it (``arrival_ts``, then ``txn_seq``) and less
    than an hour or a day earlier.

    Amounts that are NaN or infinite count as rows only.  Totals have two decimals, and are 0 where
    no amount is left; the maximum is null there.  Rows without an account or a time are left out.
    """
    rows = txns.where("account_id IS NOT NULL AND arrival_ts IS NOT NULL").select(
        "txn_seq", "account_id", "amount", F.unix_micros("arrival_ts").alias("at"))
    # Spark merges no partitions if their number is given.  It would judge them by their size in the shuffle, but
    # the windows sort wider rows, and for quiet accounts three times as many.
    partitions = int(txns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # No quiet account has more rows than half a partition of average size.
    busy = F.broadcast(_busy_accounts(rows, max(1_000, 2 * partitions)))
    return _quiet_activity(rows.join(busy, "account_id", "left_anti"), partitions).unionByName(
        _busy_activity(rows.join(busy, "account_id", "left_semi"), partitions))
