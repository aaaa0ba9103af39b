"""Publishing, audited loads and the gateway log."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from strata.plans import gateway
from strata.plans.audit import audit_log, audited_load, key_audit
from strata.sources.lake import Lake


def test_publish_replaces_and_keeps_previous_on_failure(spark, scratch_dir):
    lake = Lake(spark, f"{scratch_dir}/lake")
    lake.publish(spark.range(3), "t")
    lake.publish(spark.range(5), "t")
    assert lake.read("t").count() == 5
    failing = spark.range(10).select(F.when(F.col("id") == 7, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        lake.publish(failing, "t")
    assert lake.read("t").count() == 5
    assert spark.table("strata_lake.t").count() == 5
    spark.range(1).createOrReplaceTempView("t")
    lake.publish(spark.range(6), "t")
    assert spark.table("strata_lake.t").count() == 6


def test_audited_load_success_and_failure(spark, scratch_dir):
    lake = Lake(spark, f"{scratch_dir}/lake")
    changes = spark.createDataFrame([(1, "kept"), (2, "updated"), (3, "inserted"), (4, "inserted")], "k int, _change string")
    ok = audited_load(lake, "gold", lambda: changes, layer="Gold", table_name="MainWH.t", now="2024-01-01T00:05:07Z")
    row = ok.audit.first()
    assert (row.UpdatedRows, row.InsertedRows, row.IndLastUpdate, row.IndError, row.DateKey, row.TimeKey) == (1, 2, 1, 0, 20240101, 507)
    failing = changes.select(F.when(F.col("k") == 3, F.raise_error(F.lit("x" * 900))).otherwise(F.col("k")).alias("k"), "_change")
    with pytest.raises(Exception):
        audited_load(lake, "gold", lambda: failing, layer="Gold", table_name="MainWH.t", now="2024-01-02T00:00:00Z")
    assert lake.read("gold").count() == 4
    log = audit_log(lake).orderBy("LoadedAt").collect()
    assert [(r.IndLastUpdate, r.IndError, r.UpdatedRows) for r in log] == [(0, 0, 1), (1, 1, 0)]
    assert len(log[1].ErrorMessage) <= 500


def test_key_audit_counts_gaps_and_repeats(spark):
    df = spark.createDataFrame([(1,), (2,), (2,), (5,), (None,)], "k bigint")
    r = key_audit(df, "t", "k").first()
    assert (r.Rows, r.NullKeys, r.DistinctKeys, r.MinKey, r.MaxKey, r.Repeated, r.Gaps) == (5, 1, 3, 1, 5, 1, 2)
    empty = key_audit(spark.createDataFrame([], "k bigint"), "t", "k").first()
    assert (empty.Rows, empty.Gaps, empty.MinKey) == (0, 0, None)


def test_logged_report_success_and_unknown_action(spark, scratch_dir):
    root = f"{scratch_dir}/tables"
    stats = spark.createDataFrame(
        [(i, "I", 1, 2024, 1, 2024, 1, "T", "USD", None, "BBGA", None, None) for i in range(1000)],
        "InstrumentStatisticsKey bigint, InstrumentId string, InstrumentKey bigint, YearFrom int, MonthFrom int, YearTo int, MonthTo int, "
        "Type string, Currency string, Value decimal(18,6), CompositeBbgid string, DWHCreated timestamp, DWHUpdated timestamp",
    )
    stats.write.parquet(f"{root}/stats_gold.parquet")
    lake_root = f"{scratch_dir}/lake"
    now = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    log = gateway.run_logged_report(spark, root, 2, "tester", ["bbga ", "2024", None], now, run_id="R1", lake_root=lake_root)
    got = {r.Status: r for r in log.collect()}
    assert set(got) == {"Triggered", "Success"}
    assert got["Success"].ReturnedRows == 1000 and got["Success"].RunDurationMilliSeconds >= 0
    assert got["Triggered"].ReturnedRows is None
    with pytest.raises(ValueError):
        gateway.run_logged_report(spark, root, 4, "tester", [], now, run_id="R2", lake_root=lake_root)
    failed = {r.Status: r for r in Lake(spark, lake_root).read_log("run_log").where(F.col("RunId") == "R2").collect()}
    assert set(failed) == {"Triggered", "Failure"} and failed["Failure"].ReturnedRows == 0


def test_run_summary_takes_start_and_end_rows(spark):
    ts = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    log = spark.createDataFrame(
        [
            ("A", "c1", 2, ts, "Triggered", "p", None, None, None),
            ("A", "C1", 2, ts, "Success", "p", 5, 10, None),
            ("B", "c2", None, ts, "Failure", "p", 0, 3, "bad"),
            ("C", "c3", 1, ts, "Triggered", "p", None, None, None),
            ("C", "c3", 1, ts, "Triggered", "p", None, None, None),
        ],
        gateway.RUN_LOG_SCHEMA,
    )
    rows = {r.RunId: r for r in gateway.summarize_runs(log).collect()}
    assert (rows["A"].Caller, rows["A"].Outcome, rows["A"].ReturnedRows) == ("c1", "Success", 5)
    assert (rows["B"].StartedAt, rows["B"].Caller, rows["B"].Outcome) == (None, "c2", "Failure")
    assert (rows["C"].Outcome, rows["C"].StartedAt is not None) == (None, True)


def test_snapshot_reload_by_environment(spark, scratch_dir):
    from strata.plans import rates

    root = f"{scratch_dir}/tables"
    schema = "IssueDate timestamp, IssueDateKey int, CreatedDate timestamp, CurrencyCode string, Id string, ExchangeRate decimal(18,6)"
    spark.createDataFrame([(None, 1, None, "USD", "a", None)] * 2, schema).write.parquet(f"{root}/Sales_rate_snapshot.parquet")
    out = rates.load_rate_snapshot(spark, root, env="SALES", lake_root=f"{scratch_dir}/lake")
    assert out.count() == 2 and out.schema.simpleString() == spark.read.parquet(f"{root}/Sales_rate_snapshot.parquet").schema.simpleString()
    assert Lake(spark, f"{scratch_dir}/lake").exists("sales_bronze_exchangerate")


def test_back_to_back_publishes_keep_their_order(spark, scratch_dir):
    lake = Lake(spark, f"{scratch_dir}/lake")
    for n in range(1, 6):
        lake.publish(spark.range(n), "quick")
    assert lake.read("quick").count() == 5
    assert len(lake.versions("quick")) == 5


def _rows_per_file(spark, path, columns):
    df = spark.read.parquet(path).select(F.input_file_name().alias("_f"), *columns)
    files = {}
    for row in df.collect():
        files.setdefault(row["_f"], []).append(tuple(row[c] for c in columns))
    return files


def test_compaction_writes_fewer_sorted_files(spark, scratch_dir):
    from rowcompare import data_dir
    from strata.plans import market

    lake_root = f"{scratch_dir}/lake"
    out = market.compact_market_data(spark, data_dir("sf0.01"), lake_root=lake_root, target_file_bytes=100_000)
    path = Lake(spark, lake_root).current("market_data")
    files = _rows_per_file(spark, path, ["InstrumentId", "ProviderKey", "MarketDate"])
    assert 1 < len(files) <= 10
    for rows in files.values():
        keyed = [tuple((v is not None, v) for v in r) for r in rows]
        assert keyed == sorted(keyed)
    assert out.count() == spark.read.parquet(f"{data_dir('sf0.01')}/market_data.parquet").count()


def test_snapshot_reload_is_compacted_and_sorted(spark, scratch_dir):
    from rowcompare import data_dir
    from strata.plans import rates

    lake_root = f"{scratch_dir}/lake"
    out = rates.load_rate_snapshot(spark, data_dir("sf0.01"), lake_root=lake_root)
    files = _rows_per_file(spark, Lake(spark, lake_root).current("bronze_exchangerate"), ["CurrencyCode", "IssueDate"])
    assert len(files) == 1
    rows = [tuple((v is not None, v) for v in r) for r in next(iter(files.values()))]
    assert rows == sorted(rows) and len(rows) == out.count()


def test_quarantine_passes_only_valid_rows_to_silver(spark, scratch_dir):
    from rowcompare import data_dir
    from strata.plans import rates

    lake_root = f"{scratch_dir}/lake"
    rejected = rates.quarantine_rate_events(spark, data_dir("sf0.01"), lake_root=lake_root)
    silver = Lake(spark, lake_root).read(rates.SILVER_VALIDATED)
    assert rejected.count() > 0
    assert silver.where(F.col("CurrencyCode").isNull() | F.col("IssueDate").isNull() | F.col("CreatedDate").isNull()
                        | F.col("ExchangeRate").isNull() | F.col("Id").isNull()).count() == 0
    assert silver.groupBy("CurrencyCode", "IssueDate").count().where(F.col("count") > 1).count() == 0


def test_environment_naming():
    from strata.sources.tables import lake_table_name, snapshot_name, warehouse_table_name

    assert lake_table_name("exchangerate", "Sales") == "sales_exchangerate"
    assert lake_table_name("exchangerate", "  ") == "exchangerate"
    assert snapshot_name("rate_snapshot", "sales") == "Sales_rate_snapshot"
    assert warehouse_table_name("factinstrumentstatistics", "") == "MainWH.factinstrumentstatistics"
    assert warehouse_table_name("factinstrumentstatistics", "uat") == "UatWH.factinstrumentstatistics"
    with pytest.raises(ValueError):
        lake_table_name("t", "sales; drop")


def test_catalog_follows_changed_columns(spark, scratch_dir):
    lake = Lake(spark, scratch_dir, database="strata_lake_columns")
    lake.publish(spark.range(2), "numbers")
    lake.publish(spark.range(3).selectExpr("id", "id * 2 AS twice"), "numbers")
    table = spark.table(lake.catalog_name("numbers"))
    assert sorted(map(tuple, table.collect())) == [(0, 0), (1, 2), (2, 4)]
    assert len(lake.versions("numbers")) == 2
