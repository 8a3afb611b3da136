"""Ordered scans within a key that stay balanced when one key holds many rows.

A window ``partitionBy(key).orderBy(...)`` sends every row of a key to one task, so a key
holding a third of a table would be sorted and scanned by a single task.  The helpers here
work the same way at every size and for every key:

1. Rows are dealt into slices of about equal size by ranges of key and order columns.  A
   key with many rows spreads over many slices, even if all its rows have one time.  The
   dealt rows are checkpointed, so that all later steps see the same slices.
2. The window runs per (key, slice).
3. Each slice's last row is carried to the next slice's first row by a lag over the slice
   edge rows only (two per key and slice); running totals add the sum of the key's earlier
   slices, from a partially aggregated table of slice totals.

Rows without a key are a key of their own, as in a window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SLICE = "_slice"
_RN = "_rn"
_IS_LAST = "_is_last"


def in_slices(df: DataFrame, key: str, order: list[str], slices: int | None = None) -> DataFrame:
    """Rows with ``_slice``: within a key, no row of a slice comes before one of an earlier slice.

    Without a number of slices Spark picks it by the size of the data.
    """
    dealt = df.repartitionByRange(*([slices] if slices else []), key, *order)
    return dealt.withColumn(_SLICE, F.spark_partition_id()).checkpoint()


def previous_row(df: DataFrame, key: str, order: list[str], carry: list[str],
                 slices: int | None = None) -> DataFrame:
    """Adds ``prev_<c>`` for each ``c`` in ``carry``: the value on the row just before,
    within the same key in ``order``; and ``has_prev``, false on a key's first row.

    ``order`` must identify rows within a key.
    """
    w = Window.partitionBy(key, _SLICE).orderBy(*order)
    inner = (in_slices(df, key, order, slices).withColumn(_RN, F.row_number().over(w))
             .withColumn(_IS_LAST, F.lead(F.lit(1)).over(w).isNull()))
    for c in carry:
        inner = inner.withColumn(f"_lag_{c}", F.lag(c).over(w))
    # Rows after the first of their slice already have their predecessor.
    rest = inner.where(F.col(_RN) > 1).withColumn("has_prev", F.lit(True))
    for c in carry:
        rest = rest.withColumn(f"prev_{c}", F.col(f"_lag_{c}"))
    # A slice's first row follows the previous slice's last row: among the edge rows
    # (first and last of each slice, two per slice) that is simply the preceding one.
    # Both branches read the same shuffled rows, so Spark reuses one exchange.
    edge_order = Window.partitionBy(key).orderBy(_SLICE, *order)
    edges = inner.where((F.col(_RN) == 1) | F.col(_IS_LAST))
    edges = edges.withColumn("has_prev", F.lag(F.lit(True)).over(edge_order).isNotNull())
    for c in carry:
        edges = edges.withColumn(f"prev_{c}", F.lag(c).over(edge_order))
    firsts = edges.where(F.col(_RN) == 1)
    drop = [_SLICE, _RN, _IS_LAST, *[f"_lag_{c}" for c in carry]]
    return rest.drop(*drop).unionByName(firsts.drop(*drop))


def _null_add(a: Column, b: Column) -> Column:
    """a + b where a missing side counts as nothing; null only when both are null."""
    return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(a + b)


def running_total(df: DataFrame, key: str, order: list[str], value: str, slices: int | None = None) -> DataFrame:
    """Adds ``total_before`` and ``total_after``: the sum of non-null ``value`` over the
    key's earlier rows, without and with the current row (null until a value is seen);
    and ``is_first``, true on each key's first row.  Overflow raises under ANSI mode.
    """
    sliced = in_slices(df, key, order, slices)
    w = Window.partitionBy(key, _SLICE).orderBy(*order)
    inner = (sliced.withColumn(_RN, F.row_number().over(w))
             .withColumn("_in_before", F.sum(value).over(w.rowsBetween(Window.unboundedPreceding, -1)))
             .withColumn("_in_after", F.sum(value).over(
                 w.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    # Slice totals come from a partial aggregation, so only one small row per slice and
    # task crosses the network; the offsets then need one row per slice of a key.
    earlier = Window.partitionBy(key).orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    bridge = (sliced.groupBy(key, _SLICE).agg(F.sum(value).alias("_slice_total"))
              .withColumn("_offset", F.sum("_slice_total").over(earlier))
              .withColumn("_n_before", F.count(F.lit(1)).over(earlier))
              .select(F.col(key).alias("_bridge_key"), F.col(_SLICE).alias("_bridge_slice"), "_offset", "_n_before"))
    joined = inner.join(bridge, inner[key].eqNullSafe(bridge["_bridge_key"])
                        & (inner[_SLICE] == bridge["_bridge_slice"]), "left").drop("_bridge_key", "_bridge_slice")
    return (joined
            .withColumn("total_before", _null_add(F.col("_offset"), F.col("_in_before")))
            .withColumn("total_after", _null_add(F.col("_offset"), F.col("_in_after")))
            .withColumn("is_first", (F.col(_RN) == 1) & (F.col("_n_before") == 0))
            .drop(_SLICE, _RN, "_in_before", "_in_after", "_offset", "_n_before"))
