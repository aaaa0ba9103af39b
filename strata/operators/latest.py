"""Latest (or earliest) known value of each column per key, in one scan.

For each measure ``c`` and key, only rows where ``c`` is not NULL count.  The
row holding the newest ordering value wins; a NULL ordering value ranks below
every value.  When two or more rows share the winning position the result is
NULL (``ties='null'``), or the largest of their values (``ties='max'``).  A key
with a NULL part gets NULL measures.

Plan: two aggregations and no joins or windows.  The first groups by key and
ordering value and keeps, per measure, the count and maximum of the non-null
values (map-side partial aggregation collapses repeated reports before the
shuffle, so a hot instrument costs one row per date).  The second groups by
key and keeps, per measure, the extreme ordering value with the count and
value found there (``max_by``/``min_by`` on primitive columns, so both
levels are hash aggregations).  Both shuffles are keyed by the
instrument and provider, so no single task receives a key's raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _key_present(keys: list[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def latest_values(
    df: DataFrame,
    keys: list[str],
    order: str,
    measures: list[str],
    *,
    descending: bool = True,
    ties: str = "null",
    date_suffix: str = "LastUpdate",
) -> DataFrame:
    """One row per distinct key with ``<c>`` and ``<c><date_suffix>`` for each measure.

    ``descending=False`` takes the oldest report instead (NULL order first).
    ``ties`` is ``'null'`` or ``'max'``.
    """
    if ties not in ("null", "max"):
        raise ValueError("ties must be 'null' or 'max'")
    per_day = df.groupBy(*keys, order).agg(
        *[F.count(c).alias(f"_n_{c}") for c in measures],
        *[F.max(c).alias(f"_v_{c}") for c in measures],
    )
    # After the first aggregation each key holds at most one row per ordering
    # value, so max_by/min_by pick a unique row; the row with a NULL ordering
    # value (at most one per key) is carried separately because *_by skip it.
    extreme, pick_by = (F.max, F.max_by) if descending else (F.min, F.min_by)
    aggs = []
    for c in measures:
        n, v, o = F.col(f"_n_{c}"), F.col(f"_v_{c}"), F.col(order)
        dated = (n > 0) & o.isNotNull()
        undated = (n > 0) & o.isNull()
        aggs += [
            extreme(F.when(dated, o)).alias(f"_o_{c}"),
            pick_by(F.when(dated, n), F.when(dated, o)).alias(f"_dn_{c}"),
            pick_by(F.when(dated, v), F.when(dated, o)).alias(f"_dv_{c}"),
            F.max(F.when(undated, n)).alias(f"_un_{c}"),
            F.max(F.when(undated, v)).alias(f"_uv_{c}"),
        ]
    per_key = per_day.groupBy(*keys).agg(*aggs)
    present = _key_present(keys)
    cols = [F.col(k) for k in keys]
    for c in measures:
        has_dated = F.col(f"_o_{c}").isNotNull()
        # Newest first: a dated report beats an undated one.  Oldest first: the undated one comes first.
        use_dated = has_dated if descending else has_dated & F.col(f"_un_{c}").isNull()
        n = F.when(use_dated, F.col(f"_dn_{c}")).otherwise(F.col(f"_un_{c}"))
        v = F.when(use_dated, F.col(f"_dv_{c}")).otherwise(F.col(f"_uv_{c}"))
        won = present & (n == 1) if ties == "null" else present & n.isNotNull()
        cols.append(F.when(won, v).alias(c))
        cols.append(F.when(won & use_dated, F.col(f"_o_{c}")).alias(f"{c}{date_suffix}"))
    return per_key.select(*cols)


def running_count(df: DataFrame, keys: list[str], order: str, measure: str) -> DataFrame:
    """Per key, the number of non-null reports at or after each report's position, newest first.

    Rows sharing an ordering value share one count; NULL orders rank below
    every value and equal each other.  Reports are first counted per key and
    ordering value, the running sum is taken over those counts (a window per
    key over at most one row per date, however many rows the key has), and
    the sums are joined back to the rows on key and ordering value, so a hot
    key is spread over its dates rather than sorted in one task.
    """
    rows = df.where(F.col(measure).isNotNull() & _key_present(keys)).select(*keys, order, F.col(measure).alias("Value"))
    counts = rows.groupBy(*keys, order).agg(F.count(F.lit(1)).alias("_n"))
    newest_first = Window.partitionBy(*keys).orderBy(F.col(order).desc_nulls_last()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = counts.select(*[F.col(k).alias(f"_r_{k}") for k in keys], F.col(order).alias("_r_o"), F.sum("_n").over(newest_first).alias("RunningCount"))
    cond = F.col(f"_r_{keys[0]}") == F.col(keys[0])
    for k in keys[1:]:
        cond = cond & (F.col(f"_r_{k}") == F.col(k))
    cond = cond & F.col("_r_o").eqNullSafe(F.col(order))
    return rows.join(running, cond).select(*keys, order, "Value", F.col("RunningCount").cast("bigint").alias("RunningCount"))


def newest_day_conflicts(df: DataFrame, keys: list[str], order: str, measures: list[str], measure_col: str = "Measure") -> DataFrame:
    """Key and measure pairs whose newest non-null ordering value carries two or more reports.

    Each measure's newest ordering value per key comes first, from an
    aggregation that holds one row per key.  The rows are then joined to those
    values, so only newest reports are set out by measure and counted.  The
    join is on key and ordering value, which spreads a hot key over its dates.
    """
    rows = df.where(_key_present(keys) & F.col(order).isNotNull()).select(*keys, order, *measures)
    newest = rows.groupBy(*keys).agg(*[F.max(F.when(F.col(c).isNotNull(), F.col(order))).alias(f"_o_{c}") for c in measures])
    days = newest.withColumn(order, F.explode(F.array_distinct(F.array(*[F.col(f"_o_{c}") for c in measures]))))
    reports = rows.join(days, [*keys, order]).select(
        *keys,
        order,
        F.explode(F.array(*[F.struct(F.lit(c).alias("m"), F.when(F.col(order) == F.col(f"_o_{c}"), F.col(c)).alias("v")) for c in measures])).alias("_mv"),
    ).where(F.col("_mv.v").isNotNull())
    return reports.groupBy(*keys, F.col("_mv.m").alias(measure_col), order).agg(
        F.count(F.lit(1)).alias("Reports"),
        F.count_distinct(F.col("_mv.v")).alias("DistinctValues"),
        F.min("_mv.v").alias("MinValue"),
        F.max("_mv.v").alias("MaxValue"),
    ).where(F.col("Reports") >= 2)
