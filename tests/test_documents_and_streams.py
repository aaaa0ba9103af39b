import datetime as dt
import json
import os

from pyspark.sql import functions as F

from rowcompare import normalize_rows
from strata.plans import gateway, positions
from strata.streaming import events as event_streams
from strata.streaming import runs as run_streams
from strata.streaming.events import LANDED_SCHEMA, stream_rate_events
from strata.streaming.runs import stream_run_summary

UTC = dt.timezone.utc


def docs(spark):
    rows = [
        ("d1", dt.datetime(2024, 1, 7, 12, tzinfo=UTC), None, "x"),
        ("d2", dt.datetime(2024, 1, 7, 11, 59, tzinfo=UTC), None, ""),
        ("d3", None, None, None),
        ("d4", dt.datetime(2023, 1, 1, tzinfo=UTC), dt.datetime(2024, 1, 9, tzinfo=UTC), " "),
    ]
    return spark.createDataFrame(
        [(i, c, u, e) for i, c, u, e in rows], "_id string, c timestamp, u timestamp, MinorCodeEntityId string"
    ).select(
        "_id", "MinorCodeEntityId", F.col("c").alias("CreateDate"),
        F.when(F.col("c").isNotNull(), F.struct(F.col("c").alias("Date"))).alias("CreateAudit"),
        F.when(F.col("u").isNotNull(), F.struct(F.col("u").alias("Date"))).alias("UpdateAudit"),
    )


def test_lookback_boundary_and_full_copy(spark):
    now = "2024-01-10T12:00:00Z"
    assert [r._id for r in positions.created_since(docs(spark), now).collect()] == ["d1"]
    assert sorted(r._id for r in positions.created_since(docs(spark), now, copy_type="FULL").collect()) == ["d1", "d2", "d4"]


def test_changed_since_uses_update_audit(spark):
    got = sorted(r._id for r in positions.changed_since(docs(spark), "2024-01-10T12:00:00Z").collect())
    assert got == ["d1", "d4"]


def test_exports_with_iso_and_wrapped_dates_read_alike(spark, scratch_dir):
    # Made-up exported documents: the same instant as ISO text and wrapped as {"$date": ...}.
    iso = {"_id": "a", "CreateDate": "2024-01-01T01:00:00.000Z", "CreateAudit": {"Date": "2024-01-01T01:00:00.000Z"}, "Tags": []}
    wrapped = {"_id": "b", "CreateDate": {"$date": "2024-01-01T01:00:00.000Z"}, "CreateAudit": {"Date": {"$date": "2024-01-01T01:00:00.000Z"}}, "Tags": ["Ω"]}
    os.makedirs(f"{scratch_dir}/exports")
    with open(f"{scratch_dir}/exports/part.json", "w") as fh:
        fh.write(json.dumps(iso) + "\n" + json.dumps(wrapped) + "\n")
    out = positions.read_position_exports(spark, f"{scratch_dir}/exports").orderBy("_id").collect()
    expected = dt.datetime(2024, 1, 1, 1, tzinfo=UTC)
    assert [r.CreateDate.replace(tzinfo=UTC) for r in out] == [expected, expected]
    assert [r.CreateAudit.Date.replace(tzinfo=UTC) for r in out] == [expected, expected]
    assert out[0].UpdateAudit is None


def landed(spark, rows):
    return spark.createDataFrame(rows, LANDED_SCHEMA)


def event(seq, path):
    body = json.dumps({"Id": str(seq), "CurrencyCode": "USD", "Data": {"IssueDate": "2024-01-01"}}).encode()
    return (seq, "0", "1/1/2024 1:00:00 AM", path, body)


def test_event_stream_reads_each_file_once_across_restarts(spark, scratch_dir):
    landing, lake_root = f"{scratch_dir}/landing", f"{scratch_dir}/lake"
    landed(spark, [event(1, "r/0/2024/01/01/05/a.avro"), event(1, "r/0/2024/01/01/05/a.avro")]).coalesce(1).write.mode("append").parquet(landing)
    assert stream_rate_events(spark, landing, lake_root=lake_root, glob="*.parquet").count() == 2
    # A late file for an earlier hour, with an old modification time.
    landed(spark, [event(2, "r/1/2024/01/01/01/b.avro")]).coalesce(1).write.mode("append").parquet(landing)
    newest = max((os.path.join(landing, f) for f in os.listdir(landing) if f.endswith(".parquet")), key=os.path.getmtime)
    old = (dt.datetime.now() - dt.timedelta(days=40)).timestamp()
    os.utime(newest, (old, old))
    out = stream_rate_events(spark, landing, lake_root=lake_root, glob="*.parquet")
    assert sorted(r.HourEventFolder for r in out.collect()) == ["01", "05", "05"]
    assert stream_rate_events(spark, landing, lake_root=lake_root, glob="*.parquet").count() == 3


def test_run_summary_stream_handles_end_before_start(spark, scratch_dir):
    landing, lake_root = f"{scratch_dir}/runs", f"{scratch_dir}/lake"
    ts = dt.datetime(2024, 1, 1, tzinfo=UTC)
    end = ("A", "c", 2, ts, "Success", "p", 5, 10, None)
    start = ("A", "c", 2, ts, "Triggered", "p", None, None, None)
    other = ("B", "d", 1, ts, "Triggered", "p", None, None, None)
    spark.createDataFrame([end], gateway.RUN_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    first = {r.RunId: r for r in stream_run_summary(spark, landing, lake_root=lake_root, glob="*.parquet").collect()}
    assert first["A"].StartedAt is None and first["A"].Outcome == "Success"
    spark.createDataFrame([start, other, start], gateway.RUN_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    streamed = stream_run_summary(spark, landing, lake_root=lake_root, glob="*.parquet")
    batch = gateway.summarize_runs(spark.read.schema(gateway.RUN_LOG_SCHEMA).parquet(landing))
    assert normalize_rows(streamed.collect()) == normalize_rows(batch.collect())


def test_statistics_stream_restart_applies_each_batch_once(spark, scratch_dir):
    from decimal import Decimal

    from strata.streaming.statistics import SILVER_STATISTICS_SCHEMA, stream_statistics_upsert

    root, lake_root = f"{scratch_dir}/tables", f"{scratch_dir}/lake"
    gold_schema = (
        "InstrumentStatisticsKey bigint, InstrumentId string, InstrumentKey bigint, YearFrom int, MonthFrom int, YearTo int, MonthTo int, "
        "Type string, Currency string, Value decimal(18,6), CompositeBbgid string, DWHCreated timestamp, DWHUpdated timestamp"
    )
    stamp = dt.datetime(2020, 1, 1, tzinfo=UTC)
    spark.createDataFrame([(1, "I", 1, 2024, 1, 2024, 2, "T", None, Decimal("1"), "B", stamp, stamp)], gold_schema).write.parquet(
        f"{root}/stats_gold.parquet"
    )
    silver = [("I", 1, 2024, 1, 2024, 2, "T", "", Decimal("5")), ("J", 2, 2024, 1, 2024, 2, "T", "USD", Decimal("7")), ("K", 3, 2024, 1, 2024, 2, None, None, None)]
    import pyarrow as pa
    import pyarrow.parquet as pq

    arrow_schema = pa.schema(
        [("InstrumentId", pa.string()), ("InstrumentKey", pa.int64()), ("YearFrom", pa.int32()), ("MonthFrom", pa.int32()),
         ("YearTo", pa.int32()), ("MonthTo", pa.int32()), ("Type", pa.string()), ("Currency", pa.string()), ("Value", pa.decimal128(18, 6))]
    )
    pq.write_table(pa.Table.from_pylist([dict(zip(arrow_schema.names, r)) for r in silver], schema=arrow_schema), f"{root}/stats_silver_1.parquet")
    assert SILVER_STATISTICS_SCHEMA.names == arrow_schema.names
    first = sorted((r.InstrumentStatisticsKey, r.InstrumentId, r.Value) for r in stream_statistics_upsert(spark, root, lake_root=lake_root).collect())
    assert first == [(1, "I", Decimal("5.000000")), (2, "J", Decimal("7.000000")), (3, "K", None)]
    again = sorted((r.InstrumentStatisticsKey, r.InstrumentId, r.Value) for r in stream_statistics_upsert(spark, root, lake_root=lake_root).collect())
    assert again == first


def test_a_body_arrives_once_across_restarts(spark, scratch_dir):
    root, lake_root = f"{scratch_dir}/tables", f"{scratch_dir}/lake"
    # Made-up bodies; one comes again weeks later, in another folder.
    good = b'{"Id": "a", "CurrencyCode": "EUR", "Data": {"ExchangeRate": "1.5"}}'
    days = [[good, good, b"", None, b"broken"], [good + b" ", good, b"broken"], [b"broken"]]
    run = lambda: event_streams.stream_unique_rate_events(spark, root, lake_root)
    for day, bodies in enumerate(days):
        rows = [(10 * day + i, "0", "now", f"x/0/2024/0{day + 1}/01/00/{i}.avro", body) for i, body in enumerate(bodies)]
        spark.createDataFrame(rows, event_streams.LANDED_SCHEMA).write.parquet(f"{root}/rate_events_{day}.parquet")
        run()
    found = {bytes(row.Body): (row.Id, row.CurrencyCode, row.ExchangeRate and float(row.ExchangeRate)) for row in run().collect()}
    assert run().count() == 3
    assert found == {good: ("a", "EUR", 1.5), good + b" ": ("a", "EUR", 1.5), b"broken": (None, None, None)}


def test_overdue_runs_in_any_order(spark, scratch_dir):
    from itertools import permutations

    at = lambda second: dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=second)
    row = lambda run, status, second: (run, "me", 2, at(second), status, "", None, None, None)
    # Made-up runs: in time, exactly in time, too late, never ended, still open, without a start.
    parts = [
        [row("fast", "Triggered", 0), row("limit", "Success", 30), row("late", "Triggered", 0), row("lost", "Failure", 5)],
        [row("fast", "Failure", 1), row("limit", "Triggered", 0), row("never", "Triggered", 9)],
        [row("late", "Success", 31), row("open", "Triggered", 10), row("lost", "Success", 40)],
    ]
    for order in permutations(parts):
        state = None
        for part in order:
            state = run_streams.open_runs(state, spark.createDataFrame(part, gateway.RUN_LOG_SCHEMA), 30)
        assert {row.RunId for row in state.collect()} == {None, "late", "never", "open", "lost"}
    root = f"{scratch_dir}/tables"
    for i, part in enumerate(parts):
        spark.createDataFrame(part, gateway.RUN_LOG_SCHEMA).coalesce(1).write.parquet(f"{root}/run_log_{i}.parquet")
        found = run_streams.stream_overdue_runs(spark, root, lake_root=f"{scratch_dir}/lake")
    assert {(row.RunId, row.Caller, row.ActionId) for row in found.collect()} == {("late", "me", 2), ("never", "me", 2)}
