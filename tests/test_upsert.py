import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from strata.functions.dates import instant_literal
from strata.operators.keys import assign_dense_keys
from strata.operators.upsert import (
    change_counts,
    composite_statistics_upsert,
    rate_upsert_parts,
    versioned_rate_upsert,
)

UTC = dt.timezone.utc
ISSUE = dt.datetime(2024, 1, 1, tzinfo=UTC)
NOW = "2025-01-02T00:05:07Z"
SILVER = "IssueDate timestamp, IssueDateKey int, CreatedDate timestamp, CurrencyCode string, Id string, ExchangeRate decimal(18,6)"
GOLD = "ExchangeRateKey bigint, " + SILVER + ", DWHCreated timestamp, DWHUpdated timestamp"
STAMP = dt.datetime(2020, 1, 1, tzinfo=UTC)


def version(n):
    return dt.datetime(2024, 1, 1, 0, n, tzinfo=UTC)


def gold(spark, rows=None):
    rows = rows if rows is not None else [(7, ISSUE, 20240101, version(5), "USD", "a", Decimal("1.0"), STAMP, STAMP)]
    return spark.createDataFrame(rows, GOLD)


def source(spark, cur, ver, rid, rate):
    return spark.createDataFrame([(ISSUE, 20240101, version(ver) if ver is not None else None, cur, rid, Decimal(rate))], SILVER)


def run(spark, src, on_stale="insert", target=None):
    target = target if target is not None else gold(spark)
    changes = versioned_rate_upsert(target, src, instant_literal(NOW), on_stale)
    rows = changes.collect()
    updated = sum(r._change == "updated" for r in rows)
    inserted = [r for r in rows if r._change == "inserted"]
    return rows, updated, inserted


@pytest.mark.parametrize(
    "cur,ver,rid,rate,updated,inserted",
    [
        ("USD", 6, "a", "1.1", 1, 0),
        ("USD", 5, "b", "1.1", 1, 0),
        ("USD", 5, "a", "1.1", 0, 0),
        ("USD", 4, "c", "0.9", 0, 1),
        ("EUR", 1, "d", "2.0", 0, 1),
        (None, 1, "e", "2.0", 0, 1),
    ],
)
def test_versioned_upsert_cases(spark, cur, ver, rid, rate, updated, inserted):
    rows, n_updated, new = run(spark, source(spark, cur, ver, rid, rate))
    assert (n_updated, len(new)) == (updated, inserted)
    kept = [r for r in rows if r.ExchangeRateKey == 7][0]
    assert kept.DWHCreated.replace(tzinfo=UTC) == STAMP
    if updated:
        assert kept.Id == rid and kept.ExchangeRate == Decimal(rate)
    else:
        assert kept.ExchangeRate == Decimal("1.0")
    for r in new:
        assert r.ExchangeRateKey == 8


def test_stale_row_is_dropped_when_ignoring(spark):
    _, updated, new = run(spark, source(spark, "USD", 4, "c", "0.9"), on_stale="ignore")
    assert (updated, len(new)) == (0, 0)


def test_empty_target_keys_from_one(spark):
    _, _, new = run(spark, source(spark, "EUR", 1, "d", "2.0"), target=gold(spark, []))
    assert [r.ExchangeRateKey for r in new] == [1]


def test_counts_match_change_column(spark):
    src = source(spark, "USD", 6, "a", "1.1").unionByName(source(spark, "EUR", 1, "d", "2.0"))
    counts = change_counts(*rate_upsert_parts(gold(spark), src, instant_literal(NOW))).first()
    assert (counts.UpdatedRows, counts.InsertedRows) == (1, 1)


def test_repeated_upsert_inserts_nothing(spark):
    src = spark.createDataFrame(
        [(ISSUE + dt.timedelta(minutes=5 * i), 20240101, version(i % 7), c, f"id{i}", Decimal("1.5")) for i in range(40) for c in ("USD", "EUR")],
        SILVER,
    )
    first = versioned_rate_upsert(gold(spark), src, instant_literal(NOW)).drop("_change")
    second = versioned_rate_upsert(first, src, instant_literal(NOW))
    assert second.where(F.col("_change") != "kept").count() == 0


def test_dense_keys_are_unique_dense_and_ordered(spark):
    df = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("v")).repartition(9)
    keyed = assign_dense_keys(df, "k", 100, [F.col("v")]).collect()
    assert sorted(r.k for r in keyed) == list(range(101, 5101))
    assert all(r.k == 101 + r.v for r in keyed)


STATS = "InstrumentId string, InstrumentKey bigint, YearFrom int, MonthFrom int, YearTo int, MonthTo int, Type string, Currency string, Value decimal(18,6)"
STATS_GOLD = "InstrumentStatisticsKey bigint, " + STATS + ", CompositeBbgid string, DWHCreated timestamp, DWHUpdated timestamp"


def stats_row(cur, value, typ="T"):
    return ("I", 1, 2024, 1, 2024, 2, typ, cur, Decimal(value))


def stats_gold(spark, cur=None, typ="T"):
    return spark.createDataFrame([(3, *stats_row(cur, "1", typ), "BBG", STAMP, STAMP)], STATS_GOLD)


def stats_changes(spark, target, rows):
    out = composite_statistics_upsert(target, spark.createDataFrame(rows, STATS), instant_literal(NOW)).collect()
    return out, [r for r in out if r._change == "updated"], [r for r in out if r._change == "inserted"]


def test_null_and_blank_currency_match(spark):
    _, updated, inserted = stats_changes(spark, stats_gold(spark, None), [stats_row("", "2")])
    assert len(updated) == 1 and not inserted and updated[0].Currency == ""


def test_identical_source_counts_as_update(spark):
    _, updated, _ = stats_changes(spark, stats_gold(spark, "USD"), [stats_row("USD", "1")])
    assert len(updated) == 1


def test_null_type_is_inserted(spark):
    _, updated, inserted = stats_changes(spark, stats_gold(spark, "USD", typ=None), [stats_row("USD", "1", typ=None)])
    assert not updated and len(inserted) == 1


def test_duplicate_new_key_keeps_greatest_value(spark):
    _, _, inserted = stats_changes(spark, stats_gold(spark, "USD"), [stats_row("EUR", "1"), stats_row("EUR", "2")])
    assert [(r.Value, r.InstrumentStatisticsKey, r.CompositeBbgid) for r in inserted] == [(Decimal("2.000000"), 4, None)]


def test_broadcast_and_shuffle_paths_agree(spark):
    from rowcompare import data_dir, normalize_rows
    from strata.sources.tables import read_table

    root = data_dir("sf0.01")
    now = instant_literal(NOW)
    gold_rates, silver_rates = read_table(spark, root, "rate_gold"), read_table(spark, root, "rate_snapshot")
    small = versioned_rate_upsert(gold_rates, silver_rates, now).collect()
    large = versioned_rate_upsert(gold_rates, silver_rates, now, key_limit=0).collect()
    assert normalize_rows(small) == normalize_rows(large)
    gold_stats, silver_stats = read_table(spark, root, "stats_gold"), read_table(spark, root, "stats_silver")
    small = composite_statistics_upsert(gold_stats, silver_stats, now).collect()
    large = composite_statistics_upsert(gold_stats, silver_stats, now, key_limit=0).collect()
    assert normalize_rows(small) == normalize_rows(large)
