"""Rate histories and gold rebuilds agree with plain-Python models over the same source rows."""

import datetime as dt
from collections import defaultdict

import pytest

from rowcompare import data_dir, normalize_rows
from strata.plans import rates
from strata.plans.audit import audit_log
from strata.sources.lake import Lake

LOWEST = (False,)


def rank(*values):
    """Sort key in which NULL is lowest."""
    return tuple(LOWEST if v is None else (True, v) for v in values)


@pytest.fixture(scope="module")
def versions(spark):
    return rates.all_rate_versions(spark, data_dir("sf0.01")).collect()


@pytest.mark.parametrize("stretch", [rates.VERSION_STRETCH, 3])
def test_history_numbers_every_version(spark, versions, monkeypatch, stretch):
    monkeypatch.setattr(rates, "VERSION_STRETCH", stretch)
    groups = defaultdict(list)
    for r in versions:
        if None not in (r.CurrencyCode, r.IssueDate, r.CreatedDate):
            groups[r.CurrencyCode, r.IssueDate, r.CreatedDate].append(r)
    expected, moments = [], sorted(groups)
    for i, (code, issued, created) in enumerate(moments):
        rows = groups[code, issued, created]
        best = max(rows, key=lambda r: rank(r.Id, r.ExchangeRate))
        same = [m for m in moments[max(0, i - 50) : i + 50] if m[:2] == (code, issued)]
        at = same.index((code, issued, created))
        until = same[at + 1][2] if at + 1 < len(same) else None
        files = [r.FilePath for r in rows if r.FilePath is not None]
        expected.append((code, issued, at + 1, created, until, best.Id, best.ExchangeRate, min(files, default=None)))
    got = rates.rate_version_history(spark, data_dir("sf0.01"))
    assert got.columns == ["CurrencyCode", "IssueDate", "Version", "ValidFrom", "ValidTo", "Id", "ExchangeRate", "FirstFile"]
    assert normalize_rows(got.collect()) == normalize_rows(expected)


def test_history_of_one_rate_crosses_stretches(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(rates, "VERSION_STRETCH", 4)
    at = lambda minute: None if minute is None else dt.datetime(2024, 1, 1, 0, minute)
    # Made-up rates: EUR has ten versions, one of them twice; the last three rows lack a part of their key.
    rows = [("CHF", 1, 5), *(("EUR", 1, m) for m in range(10)), ("EUR", 1, 3), ("EUR", 2, 0), ("USD", 1, 7), ("USD", 1, 8), (None, 1, 1), ("USD", None, 1), ("USD", 1, None)]
    table = spark.createDataFrame([(at(i), 20240101, at(c), code, f"{c}") for code, i, c in rows], "IssueDate timestamp, IssueDateKey int, CreatedDate timestamp, CurrencyCode string, Id string")
    table.selectExpr("*", "cast(1 as decimal(18,6)) as ExchangeRate").write.parquet(f"{scratch_dir}/rate_snapshot.parquet")
    spark.createDataFrame([], "FilePath string, Body binary").write.parquet(f"{scratch_dir}/rate_events.parquet")
    history = rates.rate_version_history(spark, scratch_dir)
    found = sorted((r.CurrencyCode, r.IssueDate.minute, r.Version, r.ValidFrom.minute, r.ValidTo and r.ValidTo.minute, r.Id) for r in history.collect())
    expected = [("CHF", 1, 1, 5, None, "5"), *(("EUR", 1, m + 1, m, m + 1 if m < 9 else None, f"{m}") for m in range(10)), ("EUR", 2, 1, 0, None, "0"), ("USD", 1, 1, 7, 8, "7"), ("USD", 1, 2, 8, None, "8")]
    assert found == expected


def test_history_compares_versions_without_joining_all_of_them(spark):
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")  # as if the tables were large
    try:
        plan = rates.rate_version_history(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(limit, before)
    assert "Window" in plan and "SortMergeJoin" not in plan


def test_rebuild_replaces_gold_with_the_newest_versions(spark, scratch_dir, versions):
    groups = {}
    for r in versions:
        key, value = rank(r.CurrencyCode, r.IssueDate), rank(r.CreatedDate, r.Id, r.ExchangeRate)
        if key not in groups or value > groups[key][0]:
            groups[key] = (value, r)
    expected = [(i, r.CurrencyCode, r.IssueDate, r.CreatedDate, r.Id, r.ExchangeRate) for i, (_, (_, r)) in enumerate(sorted(groups.items()), start=1)]
    for _ in range(2):
        gold = rates.rebuild_gold_rates(spark, data_dir("sf0.01"), lake_root=scratch_dir)
        rows = gold.select("ExchangeRateKey", "CurrencyCode", "IssueDate", "CreatedDate", "Id", "ExchangeRate").collect()
        assert normalize_rows(rows) == normalize_rows(expected)


def test_failed_rebuild_of_one_environment_keeps_gold(spark, scratch_dir):
    root, lake = f"{scratch_dir}/tables", Lake(spark, f"{scratch_dir}/lake")
    spark.read.parquet(data_dir("sf0.001") + "/rate_snapshot.parquet").write.parquet(f"{root}/Sales_rate_snapshot.parquet")
    events = spark.read.parquet(data_dir("sf0.001") + "/rate_events.parquet")
    events.write.parquet(f"{root}/sales_rate_events.parquet")
    before = rates.rebuild_gold_rates(spark, root, env="SALES", lake_root=lake.root).count()
    assert before > 0 and not lake.exists(rates.GOLD)
    with pytest.raises(Exception):
        rates.rebuild_gold_rates(spark, root, lake_root=lake.root)
    assert lake.read(f"sales_{rates.GOLD}").count() == before
    assert sorted((r.TableName, r.IndError) for r in audit_log(lake).collect()) == [("MainWH.snpexchangerate", 1), ("SalesWH.snpexchangerate", 0)]
