"""Row, key and range checks that compare a source with the table loaded from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def side_summary(
    df: DataFrame,
    side: str,
    keys: list[Column],
    low: Column,
    high: Column,
    names: tuple[str, str, str, str] = ("Rows", "Keys", "MinDate", "MaxDate"),
) -> DataFrame:
    """One row: row count, distinct keys with no NULL part, and the range of ``low``/``high``.

    ``count(DISTINCT a, b)`` skips tuples with a NULL part, which is the key rule.
    """
    rows, key_count, lo, hi = names
    return df.agg(
        F.lit(side).alias("Side"),
        F.count(F.lit(1)).alias(rows),
        F.count_distinct(*keys).alias(key_count),
        F.min(low).alias(lo),
        F.max(high).alias(hi),
    )


def reconcile(source: DataFrame, target: DataFrame) -> DataFrame:
    """Stack two one-row summaries (``Side`` 'source' and 'target')."""
    return source.unionByName(target)
