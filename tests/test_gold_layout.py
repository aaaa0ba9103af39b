"""Gold rates stored in buckets or by month, and loads that keep the layout."""

import re

import pytest
from pyspark.sql import functions as F
from rowcompare import data_dir, normalize_rows

from strata.functions.dates import instant_literal
from strata.operators.upsert import rate_upsert_parts, versioned_rate_upsert
from strata.plans import rates
from strata.plans.audit import audit_log
from strata.sources.lake import Lake, buckets_of
from strata.sources.parts import PartedTable
from strata.sources.tables import read_table


def gold_scans_below_exchange(plan: str) -> list[str]:
    """Scans of the gold table that lie below a shuffle, found by their indentation."""
    shuffles, found = [], []
    for line in plan.splitlines():
        depth = len(re.match(r"[ :+\-*()0-9]*", line)[0])
        shuffles = [at for at in shuffles if at < depth]
        if " Exchange " in f" {line.lstrip(' :+-')}":
            shuffles.append(depth)
        if "FileScan" in line and rates.GOLD in line and shuffles:
            found.append(line)
    return found


def test_upsert_joins_bucketed_gold_without_shuffling_it(spark, scratch_dir):
    root, lake_root = data_dir("sf0.01"), f"{scratch_dir}/lake"
    gold = rates.bucketed_gold_rates(spark, root, buckets=5, lake_root=lake_root)
    files = gold.select("CurrencyCode", "IssueDate", F.regexp_extract(F.col("_metadata.file_name"), r"_([0-9]+)\.c", 1).alias("bucket"))
    assert files.groupBy("CurrencyCode", "IssueDate").agg(F.count_distinct("bucket").alias("n")).where("n > 1").count() == 0
    assert files.select("bucket").distinct().count() == 5
    source = spark.read.parquet(f"{root}/rate_snapshot.parquet")
    joining = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        existing, inserts = rate_upsert_parts(gold, source, instant_literal("2025-01-02T00:05:07Z"), buckets=5)
        shuffled, _ = rate_upsert_parts(gold, source, instant_literal("2025-01-02T00:05:07Z"), key_limit=0)
        assert gold_scans_below_exchange(shuffled._jdf.queryExecution().executedPlan().toString())
        plans = [part._jdf.queryExecution().executedPlan().toString() for part in (existing, inserts)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", joining)
    assert all("SortMergeJoin" in plan and "Bucketed: true" in plan for plan in plans)
    assert [gold_scans_below_exchange(plan) for plan in plans] == [[], []]


def test_loads_keep_the_buckets_and_give_the_same_rows(spark, scratch_dir):
    root, lake_root = data_dir("sf0.01"), f"{scratch_dir}/lake"
    rates.bucketed_gold_rates(spark, root, buckets=3, lake_root=lake_root)
    lake = Lake(spark, lake_root)
    loaded = rates.upsert_exchange_rates(spark, root, lake_root=lake_root, resume=True)
    assert buckets_of(lake.current(rates.GOLD)) == buckets_of("x-buckets3-CurrencyCode.IssueDate")
    plain = rates.upsert_exchange_rates(spark, root, lake_root=f"{scratch_dir}/plain")
    assert normalize_rows(loaded.collect()) == normalize_rows(plain.collect())
    counted = [row.asDict() for row in (audit_log(Lake(spark, folder)).select("UpdatedRows", "InsertedRows").first() for folder in (lake_root, f"{scratch_dir}/plain"))]
    assert counted[0] == counted[1] and counted[0]["UpdatedRows"] > 0
    spark.sql(f"DROP TABLE {lake.catalog_name(rates.GOLD)}")  # as in a new session
    assert "Bucketed: true" in lake.read(rates.GOLD).groupBy("CurrencyCode", "IssueDate").count()._jdf.queryExecution().executedPlan().toString()


def stored_files(table):
    return {value: sorted(table.read([part]).select(F.col("_metadata.file_path")).distinct().collect()) for value, part in table.parts().items()}


def test_monthly_load_rewrites_changed_months_only(spark, scratch_dir, monkeypatch):
    root, lake_root = data_dir("sf0.001"), f"{scratch_dir}/lake"
    lake = Lake(spark, lake_root)
    table = PartedTable(lake, rates.GOLD_MONTHLY, "IssueMonth", "ExchangeRateKey")
    first = {row.IssueMonth: row for row in rates.monthly_gold_rate_load(spark, root, lake_root=lake_root).collect()}
    assert {row.Rewritten for row in first.values()} == {True, False}
    whole = versioned_rate_upsert(read_table(spark, root, "rate_gold"), rates.dedupe_rate_events(spark, root, lake_root), instant_literal(rates.SAMPLE_LOAD_NOW))
    rows = spark.table(lake.catalog_name(rates.GOLD_MONTHLY))
    assert normalize_rows(rows.drop("IssueMonth").collect()) == normalize_rows(whole.drop("_change").collect())
    assert rows.where("IssueMonth = 202402").count() == first[202402].Rows

    before = stored_files(table)
    again = rates.monthly_gold_rate_load(spark, root, lake_root=lake_root, resume=True).collect()
    after = stored_files(table)
    assert all(row.UpdatedRows == 0 and row.Rewritten == (before[row.IssueMonth] != after[row.IssueMonth]) for row in again)
    silver = rates.dedupe_rate_events(spark, root, lake_root)
    assert sum(row.InsertedRows for row in again) == silver.where("CurrencyCode is null or IssueDate is null or CreatedDate is null").count()

    monkeypatch.setattr(PartedTable, "_register", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        rates.monthly_gold_rate_load(spark, root, lake_root=lake_root)
    assert stored_files(table) == after
    assert [row.IndError for row in audit_log(lake).orderBy("LoadSeq").collect()] == [0, 0, 1]
