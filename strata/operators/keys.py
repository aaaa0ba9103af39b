"""Dense surrogate keys, key maxima and running totals.

New rows get the keys ``base+1 … base+n`` in a stated order.  A global
``row_number()`` would move every row to one partition, so instead the rows
are range-partitioned and sorted by the order, materialised with a reliable
checkpoint so the sampled range boundaries cannot move between the two passes
below, and numbered as ``offset(partition) + position in partition``.  The
offsets come from per-partition counts, a table with one row per partition,
which is the only thing broadcast.  Running totals are made the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import checkpoint_dir


def max_key(df: DataFrame, key: str) -> int:
    """Highest key in ``df``; 0 for an empty table or if no key is positive."""
    value = df.agg(F.max(key)).first()[0]
    return max(int(value), 0) if value is not None else 0


def assign_dense_keys(df: DataFrame, key: str, base: int, order: list[Column]) -> DataFrame:
    """Add ``key`` numbering the rows ``base+1 …`` in ``order`` (dense, unique)."""
    position = F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)
    placed = _sorted_partitions(df, order).withColumn("_pos", position)
    return (
        _with_offsets(placed, F.count(F.lit(1)))
        .withColumn(key, (F.lit(base) + F.col("_off") + F.col("_pos") + 1).cast("bigint"))
        .drop("_pid", "_pos", "_off")
    )


def running_total(df: DataFrame, value: str, total: str, order: str) -> DataFrame:
    """Add ``total``, the sum of ``value`` over all rows up to this one; ``order`` must be unique."""
    placed = _sorted_partitions(df, [F.col(order)])
    within = F.sum(value).over(Window.partitionBy("_pid").orderBy(order))
    return _with_offsets(placed, F.sum(value)).withColumn(total, F.col("_off") + within).drop("_pid", "_off")


def _sorted_partitions(df: DataFrame, order: list[Column]) -> DataFrame:
    """The rows in ``order``, fixed, with the number of their partition (_pid)."""
    checkpoint_dir(df.sparkSession)
    return df.orderBy(*order).checkpoint(eager=True).withColumn("_pid", F.spark_partition_id())


def _with_offsets(placed: DataFrame, amount: Column) -> DataFrame:
    """Add what all earlier partitions amount to (_off)."""
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    amounts = placed.groupBy("_pid").agg(amount.alias("_n"))
    offsets = amounts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return placed.join(F.broadcast(offsets), "_pid")
