"""Failed loads, resumed runs, tables stored as folders, and damaged event bodies."""

import os
import shutil

import pytest
from pyspark.sql import functions as F
from rowcompare import data_dir, normalize_rows

from strata.functions.dates import parse_instant
from strata.functions.payloads import decode_body, flatten
from strata.plans import gateway, rates
from strata.plans.audit import audit_log
from strata.sources.lake import Lake
from strata.streaming import runs


@pytest.mark.parametrize("load, damaged", [(rates.audited_rate_load, "rate_snapshot")])
def test_damaged_source_leaves_one_failure_row(spark, scratch_dir, load, damaged):
    root, lake_root = f"{scratch_dir}/tables", f"{scratch_dir}/lake"
    shutil.copytree(data_dir("sf0.001"), root)
    os.chmod(root, 0o755)
    load(spark, root, lake_root=lake_root)
    lake = Lake(spark, lake_root)
    before = {name: lake.current(name) for name in ("rate_gold", "stats_gold")}
    file = f"{root}/{damaged}.parquet"
    os.chmod(file, 0o644)
    with open(file, "r+b") as data:
        data.seek(4)
        data.write(bytes(os.path.getsize(file) // 2))
    with pytest.raises(Exception):
        load(spark, root, lake_root=lake_root)
    assert {name: lake.current(name) for name in before} == before
    assert [row.IndError for row in audit_log(lake).orderBy("LoadedAt", "LoadSeq").collect()] == [0, 1]


def test_failing_catalog_step_keeps_the_old_version(spark, scratch_dir, monkeypatch):
    lake = Lake(spark, f"{scratch_dir}/lake")
    lake.publish(spark.range(3), "t")
    first = lake.current("t")

    def fail(*_):
        raise RuntimeError("catalog unavailable")

    monkeypatch.setattr(lake, "register", fail)
    with pytest.raises(RuntimeError):
        lake.publish(spark.range(9), "t")
    assert lake.current("t") == first


def test_resumed_runs_equal_one_run(spark, scratch_dir):
    root, silver = data_dir("sf0.001"), ["CurrencyCode", "IssueDate", "CreatedDate", "Id", "ExchangeRate"]
    run = lambda folder, now, **more: rates.events_to_gold_rates(spark, root, "2024-03-01", 0, now, f"{scratch_dir}/{folder}", **more).select(silver).collect()
    run("parts", "2024-03-10T05:30:00Z", resume=True)
    twice = run("parts", "2024-03-20T05:30:00Z", resume=True)
    assert normalize_rows(run("parts", "2024-03-20T05:30:00Z", resume=True)) == normalize_rows(twice)
    once = {(r.CurrencyCode, r.IssueDate) for r in run("whole", "2024-03-20T05:30:00Z")}
    assert {(r.CurrencyCode, r.IssueDate) for r in twice} == once


def test_stream_reads_a_table_stored_as_a_folder(spark, scratch_dir):
    log = spark.read.parquet(data_dir("sf0.001") + "/run_log.parquet")
    root = f"{scratch_dir}/tables"
    half = F.pmod(F.xxhash64("RunId"), F.lit(2))
    log.where(half == 0).repartition(3).write.parquet(f"{root}/run_log.parquet")
    runs.stream_run_summary(spark, root)
    log.where((half != 0) | half.isNull()).repartition(2).write.mode("append").parquet(f"{root}/run_log.parquet")
    assert normalize_rows(runs.stream_run_summary(spark, root).collect()) == normalize_rows(gateway.run_summary(spark, root).collect())


def test_odd_bodies_and_offsets(spark):
    # Made-up event bodies, some of them damaged on purpose.
    good = '{"Id":"a","Data":{"ExchangeRate":%s}}'
    bodies = [good % "1.5", good % '"1.5"', good % '"1,5"', good % "1.5" + " x", good % "1" + good % "2", good % "1" + "," + good % "2"]
    rows = spark.createDataFrame([(i, body) for i, body in enumerate(bodies)], "i int, body string")
    got = rows.select("i", *flatten(decode_body(F.col("body").cast("binary")))).orderBy("i").collect()
    assert [(r.Id, r.ExchangeRate and float(r.ExchangeRate)) for r in got] == [("a", 1.5), ("a", 1.5), ("a", None), (None, None), (None, None), (None, None)]
    texts = ["2024-01-02T10:00:00+0200", "2024-01-02T10:00:00+02", "2024-01-02T10:00:00+02:00", "2024-01-02T08:00:00Z", "2024-01-02T08:00", "2024-01-02"]
    hours = spark.createDataFrame(enumerate(texts), "i int, t string").select("i", F.hour(parse_instant(F.col("t"))).alias("h")).orderBy("i").collect()
    assert [r.h for r in hours] == [8, 8, 8, 8, 8, 0]


def test_impossible_hour_folders_are_not_pending(spark):
    paths = ["x/0/2024/03/29/07/a.avro", "x/0/2024/03/29/77/a.avro", "x/0/2024/03/30/01/a.avro"]
    events = spark.createDataFrame([(path,) for path in paths], "FilePath string")
    start, end = (rates.utc_instant(f"2024-03-{day}T00:00:00Z") for day in (29, 31))
    assert {r.FilePath for r in rates.events_in_hours(events, start, end).collect()} == {paths[0], paths[2]}


def test_a_second_run_within_the_hour_loads_what_arrived_since(spark, scratch_dir):
    root, lake_root = f"{scratch_dir}/tables", f"{scratch_dir}/lake"
    shutil.copytree(data_dir("sf0.001"), root)
    os.chmod(root, 0o755)
    run = lambda minute: rates.events_to_gold_rates(spark, root, "2024-04-01", 4, f"2024-04-01T05:{minute}:00Z", lake_root, resume=True)
    # Made-up events, the second of which lands between two runs of one hour.
    events = spark.read.parquet(f"{root}/rate_events.parquet")
    os.mkdir(f"{root}/landed")
    shutil.move(f"{root}/rate_events.parquet", f"{root}/landed/first.parquet")
    body = '{{"Id":"{0}","CurrencyCode":"{0}","CreatedDate":"2024-04-01T05:00:00Z","Data":{{"IssueDate":"2024-04-01T05:00:00Z","ExchangeRate":2}}}}'
    event = lambda i, code: (i, "0", "4/1/2024 5:00:00 AM", f"exchangerateevents/0/2024/04/01/05/{i}.avro", body.format(code).encode())
    table = f"{root}/rate_events.parquet"
    spark.createDataFrame([event(1, "AAA")], events.schema).write.parquet(table)
    known = lambda gold: {row.CurrencyCode for row in gold.where("CurrencyCode in ('AAA', 'BBB')").collect()}
    assert known(run(20)) == {"AAA"}
    spark.createDataFrame([event(2, "BBB")], events.schema).write.mode("append").parquet(table)
    assert known(run(50)) == {"AAA", "BBB"}
    assert audit_log(Lake(spark, lake_root)).count() == 2
