"""Audited upserts into gold tables with surrogate keys and load stamps.

Both upserts are DataFrame transformations over one snapshot of the target:
matched target rows are rewritten in place (keeping their surrogate key and
``DWHCreated``), unmatched source rows are appended with new dense keys, and
nothing is deleted.  The result carries a ``_change`` column (``kept``,
``updated`` or ``inserted``) from which the load counts are taken in the same
pass as the write.

Rows whose business key has a NULL part can never match, so they bypass the
join instead of hashing together into one hot shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.keys import assign_dense_keys, max_key

SILVER_RATE_COLUMNS = ["IssueDate", "IssueDateKey", "CreatedDate", "CurrencyCode", "Id", "ExchangeRate"]
GOLD_RATE_COLUMNS = ["ExchangeRateKey", *SILVER_RATE_COLUMNS, "DWHCreated", "DWHUpdated"]
RATE_KEY = ["CurrencyCode", "IssueDate"]
RATE_VERSION = "CreatedDate"

STATS_KEY7 = ["InstrumentId", "InstrumentKey", "YearFrom", "MonthFrom", "YearTo", "MonthTo", "Type"]
SILVER_STATS_COLUMNS = [*STATS_KEY7, "Currency", "Value"]
GOLD_STATS_COLUMNS = ["InstrumentStatisticsKey", *SILVER_STATS_COLUMNS, "CompositeBbgid", "DWHCreated", "DWHUpdated"]

CHANGE = "_change"


def _all_present(cols: list[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


# Source key sets up to this size are broadcast so gold rows of untouched keys skip the shuffle.
BROADCAST_SOURCE_KEYS = 1_000_000


def split_by_source_keys(target: DataFrame, keys: DataFrame, on: list[str], limit: int = BROADCAST_SOURCE_KEYS) -> tuple[DataFrame, DataFrame | None]:
    """Target rows whose key occurs in ``keys``, and the rest, without shuffling the target.

    When the distinct source keys number at most ``limit`` (counted first, so
    the broadcast has a proven size), both halves are broadcast semi/anti
    joins: the untouched rows stream straight to the output.  Above the limit
    the whole target is returned as touched (a shuffle join handles it) and
    the second value is None.
    """
    distinct = keys.select(*on).distinct()
    if distinct.limit(limit + 1).count() > limit:
        return target, None
    small = F.broadcast(distinct)
    return target.join(small, on, "left_semi"), target.join(small, on, "left_anti")


# ---- exchange rates ------------------------------------------------------


def _newest_complete_rates(source: DataFrame) -> DataFrame:
    """Newest version per currency and issue time among rows with key and version present."""
    complete = _all_present([*RATE_KEY, RATE_VERSION])
    best = (
        source.where(complete)
        .groupBy(*RATE_KEY)
        .agg(F.max(F.struct(RATE_VERSION, "Id", "ExchangeRate", "IssueDateKey")).alias("_b"))
        .select(*RATE_KEY, *[F.col(f"_b.{c}").alias(c) for c in (RATE_VERSION, "Id", "ExchangeRate", "IssueDateKey")])
    )
    return best.select(*SILVER_RATE_COLUMNS)


def reduce_rate_source(source: DataFrame) -> DataFrame:
    """One row per currency and issue time among rows with key and version present.

    The newest ``CreatedDate`` wins, then the greatest ``Id``, then the
    greatest rate (NULL lowest).  Rows missing a key part or the version all
    stay.
    """
    complete = _all_present([*RATE_KEY, RATE_VERSION])
    return _newest_complete_rates(source).unionByName(source.where(~complete).select(*SILVER_RATE_COLUMNS))


def rate_upsert_parts(
    target: DataFrame, source: DataFrame, now: Column, on_stale: str = "insert", key_limit: int = BROADCAST_SOURCE_KEYS, buckets: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """The rewritten target rows (with ``_change``) and the source rows to insert, before keys.

    A target row matches the reduced source row of its currency and issue time
    when its ``CreatedDate`` is not newer.  A match whose ``Id`` (NULL as '')
    or ``CreatedDate`` differs takes the source's silver columns and a new
    ``DWHUpdated``; a rate-only difference changes nothing.  Unmatched source
    rows are inserted; with ``on_stale='ignore'`` those whose key already
    exists in the target are dropped instead.

    Plan: gold rows whose key the source does not hold pass through without
    a shuffle (``split_by_source_keys``); the reduced source is one
    aggregation that feeds both joins unchanged, so its shuffle is planned
    once and reused; the touched target rows are joined row by row for the
    updates and, pre-aggregated per key, for the insert decision.

    ``buckets`` is the number of buckets of a target that is bucketed by
    currency and issue time.  The source is then dealt to as many partitions,
    and both joins and the aggregation read the target as it is stored.
    """
    if on_stale not in ("insert", "ignore"):
        raise ValueError("on_stale must be 'insert' or 'ignore'")
    keyed = _all_present(RATE_KEY)
    best = _newest_complete_rates(source)
    versionless = source.where(keyed & F.col(RATE_VERSION).isNull()).select(*SILVER_RATE_COLUMNS)
    unkeyed_source = source.where(~keyed).select(*SILVER_RATE_COLUMNS)
    if buckets:
        best, versionless = (rows.repartition(buckets, *RATE_KEY) for rows in (best, versionless))
        # Rows without a key already lie apart, so one scan takes all rows.
        tgt_keyed, untouched, tgt_unkeyed = target, None, None
    else:
        tgt_unkeyed = target.where(~keyed)
        tgt_keyed, untouched = split_by_source_keys(target.where(keyed), source.where(keyed).select(*RATE_KEY), RATE_KEY, key_limit)

    s = best.select(*RATE_KEY, *[F.col(c).alias(f"_s_{c}") for c in SILVER_RATE_COLUMNS if c not in RATE_KEY])
    joined = tgt_keyed.join(s, RATE_KEY, "left")
    matched = F.coalesce(F.col(RATE_VERSION) <= F.col(f"_s_{RATE_VERSION}"), F.lit(False))
    changed = matched & (
        (F.coalesce(F.col("Id"), F.lit("")) != F.coalesce(F.col("_s_Id"), F.lit("")))
        | (F.col(RATE_VERSION) != F.col(f"_s_{RATE_VERSION}"))
    )
    existing = joined.select(
        "ExchangeRateKey",
        *[F.col(c) if c in RATE_KEY else F.when(changed, F.col(f"_s_{c}")).otherwise(F.col(c)).alias(c) for c in SILVER_RATE_COLUMNS],
        "DWHCreated",
        F.when(changed, now).otherwise(F.col("DWHUpdated")).alias("DWHUpdated"),
        F.when(changed, F.lit("updated")).otherwise(F.lit("kept")).alias(CHANGE),
    )
    for rows in (tgt_unkeyed, untouched):
        if rows is not None:
            existing = existing.unionByName(rows.select(*GOLD_RATE_COLUMNS, F.lit("kept").alias(CHANGE)))

    summary = tgt_keyed.where(keyed).groupBy(*RATE_KEY).agg(F.min(RATE_VERSION).alias("_t_min"), F.count(F.lit(1)).alias("_t_n"))
    is_match = F.coalesce(F.col("_t_min") <= F.col(RATE_VERSION), F.lit(False))
    keep = ~is_match if on_stale == "insert" else (~is_match & F.col("_t_n").isNull())
    # Joined separately so the reduced source keeps its key partitioning (no second shuffle).
    fresh = best.join(summary, RATE_KEY, "left").where(keep).select(*SILVER_RATE_COLUMNS)
    fresh_versionless = versionless.join(summary, RATE_KEY, "left").where(keep).select(*SILVER_RATE_COLUMNS)
    inserts = fresh.unionByName(fresh_versionless).unionByName(unkeyed_source)
    return existing.select(*GOLD_RATE_COLUMNS, CHANGE), inserts


def rate_insert_order() -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in ("CurrencyCode", "IssueDate", "CreatedDate", "Id", "ExchangeRate")]


def versioned_rate_upsert(
    target: DataFrame, source: DataFrame, now: Column, on_stale: str = "insert", key_limit: int = BROADCAST_SOURCE_KEYS, buckets: int | None = None
) -> DataFrame:
    """Gold rates after a versioned upsert, with a ``_change`` column (see ``rate_upsert_parts``).

    Inserted rows get the keys ``max(key, 0)+1 …`` in currency, issue time,
    version, ``Id`` and rate order, with both stamps at ``now``.
    """
    existing, inserts = rate_upsert_parts(target, source, now, on_stale, key_limit, buckets)
    new_rows = keyed_rate_inserts(inserts, max_key(target, "ExchangeRateKey"), now)
    if buckets:
        new_rows = new_rows.repartition(buckets, *RATE_KEY)
    return existing.unionByName(new_rows.withColumn(CHANGE, F.lit("inserted")))


def keyed_rate_inserts(inserts: DataFrame, base: int, now: Column) -> DataFrame:
    """Rows to insert as gold rows, with keys from ``base + 1`` on and both stamps at ``now``."""
    keyed = assign_dense_keys(inserts, "ExchangeRateKey", base, rate_insert_order())
    return keyed.withColumns({"DWHCreated": now, "DWHUpdated": now}).select(*GOLD_RATE_COLUMNS)


def change_counts(existing: DataFrame, inserts: DataFrame) -> DataFrame:
    """One row: target rows updated and source rows inserted."""
    updated = existing.where(F.col(CHANGE) == "updated").select(F.lit(1).alias("_u"), F.lit(0).alias("_i"))
    inserted = inserts.select(F.lit(0).alias("_u"), F.lit(1).alias("_i"))
    return updated.unionByName(inserted).agg(
        F.coalesce(F.sum("_u"), F.lit(0)).cast("bigint").alias("UpdatedRows"),
        F.coalesce(F.sum("_i"), F.lit(0)).cast("bigint").alias("InsertedRows"),
    )


def rate_inserts(target: DataFrame, source: DataFrame) -> DataFrame:
    """Reduced source rows whose currency and issue time are absent from the target."""
    src = reduce_rate_source(source)
    keyed = _all_present(RATE_KEY)
    absent = src.where(keyed).join(target.where(keyed).select(*RATE_KEY).distinct(), RATE_KEY, "left_anti")
    return absent.select(*SILVER_RATE_COLUMNS).unionByName(src.where(~keyed).select(*SILVER_RATE_COLUMNS))


def stale_rates(target: DataFrame, source: DataFrame) -> DataFrame:
    """Reduced source rows older than every target row of their key."""
    src = reduce_rate_source(source).where(_all_present([*RATE_KEY, RATE_VERSION]))
    tgt = target.where(_all_present(RATE_KEY)).groupBy(*RATE_KEY).agg(
        F.min(RATE_VERSION).alias("_t_min"), F.max(RATE_VERSION).alias("GoldNewest")
    )
    joined = src.join(tgt, RATE_KEY, "inner")
    stale = ~F.coalesce(F.col("_t_min") <= F.col(RATE_VERSION), F.lit(False))
    return joined.where(stale).select("CurrencyCode", "IssueDate", "CreatedDate", "Id", "GoldNewest")


# ---- instrument statistics ----------------------------------------------


def currency_key(col: Column) -> Column:
    """Currency as compared in the business key: NULL and '' are equal."""
    return F.coalesce(col, F.lit(""))


def _newest_complete_statistics(source: DataFrame) -> DataFrame:
    complete = _all_present(STATS_KEY7)
    return (
        source.where(complete)
        .groupBy(*STATS_KEY7, currency_key(F.col("Currency")).alias("_ck"))
        .agg(F.max(F.struct("Value", "Currency")).alias("_b"))
        .select(*STATS_KEY7, F.col("_b.Currency").alias("Currency"), F.col("_b.Value").alias("Value"))
    )


def reduce_statistics_source(source: DataFrame) -> DataFrame:
    """One row per eight-column key among rows with all seven strict parts present.

    Greatest ``Value`` (NULL lowest) wins, then greatest ``Currency``.  Rows
    with a NULL strict part all stay.
    """
    complete = _all_present(STATS_KEY7)
    return _newest_complete_statistics(source).unionByName(source.where(~complete).select(*SILVER_STATS_COLUMNS))


def statistics_upsert_parts(
    target: DataFrame, source: DataFrame, now: Column, key_limit: int = BROADCAST_SOURCE_KEYS
) -> tuple[DataFrame, DataFrame]:
    """The rewritten target rows (with ``_change``) and the source rows to insert, before keys.

    Every target row whose eight-column key equals a reduced source row's
    takes its ``Value`` and ``Currency`` and a new ``DWHUpdated``, changed or
    not.  Target rows take a left join to the reduced source (a hot key's
    partition can be split by adaptive skew handling); the inserts are the
    reduced source rows anti-joined to the target's distinct keys.  Gold rows
    of keys the source does not hold skip both joins (see
    ``split_by_source_keys``).
    """
    complete = _all_present(STATS_KEY7)
    best = _newest_complete_statistics(source).withColumn("_ck", currency_key(F.col("Currency")))
    join_key = [*STATS_KEY7, "_ck"]
    tgt_complete = target.where(complete).withColumn("_ck", currency_key(F.col("Currency")))
    tgt_keyed, untouched = split_by_source_keys(tgt_complete, best, join_key, key_limit)
    tgt_unkeyed = target.where(~complete)

    s = best.select(*join_key, F.col("Currency").alias("_s_Currency"), F.col("Value").alias("_s_Value"), F.lit(True).alias("_hit"))
    joined = tgt_keyed.join(s, join_key, "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    existing = joined.select(
        "InstrumentStatisticsKey",
        *STATS_KEY7,
        F.when(hit, F.col("_s_Currency")).otherwise(F.col("Currency")).alias("Currency"),
        F.when(hit, F.col("_s_Value")).otherwise(F.col("Value")).alias("Value"),
        "CompositeBbgid",
        "DWHCreated",
        F.when(hit, now).otherwise(F.col("DWHUpdated")).alias("DWHUpdated"),
        F.when(hit, F.lit("updated")).otherwise(F.lit("kept")).alias(CHANGE),
    ).unionByName(tgt_unkeyed.select(*GOLD_STATS_COLUMNS, F.lit("kept").alias(CHANGE)))
    if untouched is not None:
        existing = existing.unionByName(untouched.select(*GOLD_STATS_COLUMNS, F.lit("kept").alias(CHANGE)))
    # Distinct target keys collapse repeated business keys before the anti-join.
    target_keys = tgt_keyed.select(*join_key).distinct()
    new_keys = best.join(target_keys, join_key, "left_anti").select(*SILVER_STATS_COLUMNS)
    inserts = new_keys.unionByName(source.where(~complete).select(*SILVER_STATS_COLUMNS))
    return existing.select(*GOLD_STATS_COLUMNS, CHANGE), inserts


def composite_statistics_upsert(target: DataFrame, source: DataFrame, now: Column, key_limit: int = BROADCAST_SOURCE_KEYS) -> DataFrame:
    """Gold statistics after the upsert, with a ``_change`` column (see ``statistics_upsert_parts``).

    Unmatched source rows are inserted with keys ``max(key, 0)+1 …`` in
    eight-column key then ``Value`` order, a NULL ``CompositeBbgid`` and both
    stamps at ``now``.
    """
    existing, inserts = statistics_upsert_parts(target, source, now, key_limit)
    return existing.unionByName(keyed_statistics_inserts(target, inserts, now).withColumn(CHANGE, F.lit("inserted")))


def keyed_statistics_inserts(target: DataFrame, inserts: DataFrame, now: Column) -> DataFrame:
    base = max_key(target, "InstrumentStatisticsKey")
    return assign_dense_keys(inserts, "InstrumentStatisticsKey", base, statistics_insert_order()).select(
        "InstrumentStatisticsKey",
        *SILVER_STATS_COLUMNS,
        F.lit(None).cast("string").alias("CompositeBbgid"),
        now.alias("DWHCreated"),
        now.alias("DWHUpdated"),
    )


def statistics_insert_order() -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in (*STATS_KEY7, "Currency", "Value")]


def statistics_inserts(target: DataFrame, source: DataFrame, reduced: DataFrame | None = None) -> DataFrame:
    """Reduced source rows whose eight-column key matches no target row (NULL-part rows always)."""
    src = reduced if reduced is not None else reduce_statistics_source(source)
    complete = _all_present(STATS_KEY7)
    join_key = [*STATS_KEY7, "_ck"]
    tgt_keys = target.where(complete).select(*STATS_KEY7, currency_key(F.col("Currency")).alias("_ck"))
    absent = src.where(complete).withColumn("_ck", currency_key(F.col("Currency"))).join(tgt_keys, join_key, "left_anti")
    return absent.select(*SILVER_STATS_COLUMNS).unionByName(src.where(~complete).select(*SILVER_STATS_COLUMNS))
