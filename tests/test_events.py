import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from strata.functions.dates import date_key, parse_instant, time_key
from strata.functions.paths import folder_parts
from strata.plans import rates
from strata.sources.events import AVRO_FORMAT, read_event_hours

UTC = dt.timezone.utc


def test_pending_hours_cross_midnight():
    hours = rates.pending_hour_list("2024-01-01", 22, "2024-01-02T01:30:00Z")
    assert [(h.day, h.hour) for h in hours] == [(1, 22), (1, 23), (2, 0), (2, 1), (2, 2)]


def test_pending_hours_same_day_caps_at_23():
    hours = rates.pending_hour_list("2024-01-02", 22, "2024-01-02T23:10:00Z")
    assert [(h.day, h.hour) for h in hours] == [(2, 22), (2, 23)]


def test_pending_hours_checkpoint_in_future_is_empty():
    assert rates.pending_hour_list("2024-01-03", 0, "2024-01-02T23:10:00Z") == []
    assert rates.pending_hour_list("2024-01-02", 5, "2024-01-02T02:10:00Z") == []


def test_instant_parsing_honours_zones(spark):
    df = spark.createDataFrame(
        [("2024-01-01T01:00:00+02:00",), ("2024-01-01T01:00:00.000Z",), ("2024-01-01T01:00:00",), ("2024-01-01",), ("2024-13-01",), ("junk",), (None,)],
        "s string",
    )
    out = df.select(parse_instant(F.col("s")).alias("t")).select("t", date_key(F.col("t")).alias("k"), time_key(F.col("t")).alias("h")).collect()
    got = [(r.t.replace(tzinfo=UTC) if r.t else None, r.k, r.h) for r in out]
    assert got[0] == (dt.datetime(2023, 12, 31, 23, tzinfo=UTC), 20231231, 230000)
    assert got[1][0] == got[2][0] == dt.datetime(2024, 1, 1, 1, tzinfo=UTC)
    assert got[3][0] == dt.datetime(2024, 1, 1, tzinfo=UTC)
    assert got[4:] == [(None, None, None)] * 3


def test_time_key_reads_as_integer(spark):
    row = spark.range(1).select(time_key(F.lit("2024-01-01T00:05:07Z").cast("timestamp")).alias("k")).first()
    assert row.k == 507


@pytest.mark.parametrize(
    "path,parts",
    [
        ("exchangerateevents/0/2024/01/05/07/00_1.avro", ("0", "2024", "01", "05", "07")),
        ("a/b/exchangerateevents/3/2024/12/31/23/x.avro", ("3", "2024", "12", "31", "23")),
        ("exchangerateevents/0/2024/1/05/07/00_1.avro", ("", "", "", "", "")),
        ("0/2024/01/05/07/00_1.avro", ("", "", "", "", "")),
        (None, ("", "", "", "", "")),
    ],
)
def test_folder_parts(spark, path, parts):
    row = spark.createDataFrame([(path,)], "p string").select(*folder_parts(F.col("p")).values()).first()
    assert tuple(row) == parts


def body(**fields):
    return json.dumps(fields).encode()


def test_decoding_keeps_text_and_reads_quoted_rates(spark):
    rows = [
        (body(Id="a", CurrencyCode=" usd ", CreatedDate="2024-01-01", Data={"IssueDate": "2024-01-01", "ExchangeRate": "1.25"}),),
        (body(Id="b", CurrencyCode="EUR", Data={"ExchangeRate": None}),),
        (b'{"Id": "c", "Data": {"Exch',),
        (b"",),
        (None,),
    ]
    landed = spark.createDataFrame([(r[0], "root/0/2024/01/01/00/f.avro") for r in rows], "Body binary, FilePath string")
    out = rates.bronze_rows(landed).collect()
    assert (out[0].CurrencyCode, out[0].ExchangeRate, out[0].IssueDate) == (" usd ", Decimal("1.250000"), "2024-01-01")
    assert out[1].ExchangeRate is None and out[1].IssueDate is None
    assert all(r.Id is None and r.CurrencyCode is None for r in out[2:])


def test_quarantine_first_reason(spark):
    good = dict(Id="a", CurrencyCode="USD", CreatedDate="2024-01-01T00:00:00Z", Data={"IssueDate": "2024-01-01", "ExchangeRate": 1.5})
    cases = [
        (b"[1, 2]", "body"),
        (body(**{**good, "CurrencyCode": "  "}), "currency"),
        (body(**{**good, "Data": {"IssueDate": "01/02/2024", "ExchangeRate": 1}}), "issue_date"),
        (body(**{**good, "CreatedDate": None}), "created_date"),
        (body(**{**good, "Data": {"IssueDate": "2024-01-01", "ExchangeRate": "abc"}}), "rate"),
        (body(**{**good, "Id": ""}), "id"),
        (body(**good), None),
    ]
    landed = spark.createDataFrame([(i, "p", b) for i, (b, _) in enumerate(cases)], "SequenceNumber bigint, FilePath string, Body binary")
    got = {r.SequenceNumber: r.Reason for r in rates.rejection_reason(landed).collect()}
    assert [got[i] for i in range(len(cases))] == [reason for _, reason in cases]


def test_avro_hour_folders_skip_absent_hours(spark, scratch_dir):
    hours = [dt.datetime(2024, 1, 1, h, tzinfo=UTC) for h in (3, 4, 5)]
    for h, partition in ((3, "0"), (3, "1"), (5, "0")):
        rows = [(body(Id=f"{h}-{partition}-{i}", CurrencyCode="USD", Data={"IssueDate": "2024-01-01"}),) for i in range(3)]
        spark.createDataFrame(rows, "Body binary").coalesce(1).write.format(AVRO_FORMAT).save(f"{scratch_dir}/events/{partition}/2024/01/01/{h:02d}")
    landed = read_event_hours(spark, f"{scratch_dir}/events", hours)
    out = rates.bronze_rows(landed).collect()
    assert len(out) == 9
    assert sorted({r.HourEventFolder for r in out}) == ["03", "05"]
    assert all(r.ExchangeRate is None for r in out)
    assert read_event_hours(spark, f"{scratch_dir}/events", [dt.datetime(2024, 1, 2, tzinfo=UTC)]) is None


def test_ingest_with_no_pending_rows_leaves_bronze(spark, scratch_dir):
    lake_root = f"{scratch_dir}/lake"
    empty = rates.ingest_rate_events(spark, "/nonexistent", "2024-01-03", 0, "2024-01-02T00:00:00Z", lake_root=lake_root)
    assert empty.count() == 0 and empty.columns == rates.BRONZE_COLUMNS


def test_avro_folders_with_different_envelopes_and_stream_equals_batch(spark, scratch_dir):
    from strata.streaming.events import avro_events_stream, stream_to_bronze

    root = f"{scratch_dir}/landing"
    first = spark.createDataFrame([(body(Id="1", CurrencyCode="USD"),)], "Body binary")
    second = spark.createDataFrame([(body(Id="2", CurrencyCode="EUR"), "extra")], "Body binary, Source string")
    first.coalesce(1).write.format(AVRO_FORMAT).save(f"{root}/0/2024/01/01/01")
    second.coalesce(1).write.format(AVRO_FORMAT).save(f"{root}/1/2024/01/01/02")
    hours = [dt.datetime(2024, 1, 1, h, tzinfo=UTC) for h in (1, 2)]
    batch = rates.bronze_rows(read_event_hours(spark, root, hours))
    streamed = stream_to_bronze(spark, avro_events_stream(spark, root), f"{scratch_dir}/bronze", f"{scratch_dir}/ck")
    assert sorted(streamed.collect()) == sorted(batch.collect())
    assert sorted(r.Id for r in batch.collect()) == ["1", "2"]


def test_hour_windows_group_pending_hours_per_day():
    hours = rates.pending_hour_list("2024-01-01", 22, "2024-01-02T01:30:00Z")
    assert rates.hour_windows(hours) == [("2024", "01", "01", 22, 2), ("2024", "01", "02", 0, 3)]


def test_catch_up_from_avro_folders(spark, scratch_dir):
    root = f"{scratch_dir}/landing"
    for h in (22, 1):
        day = 1 if h == 22 else 2
        rows = [(body(Id=f"{h}-{i}", CurrencyCode="USD", CreatedDate="2024-01-01T00:00:00Z",
                      Data={"IssueDate": "2024-01-01T00:00:00Z", "ExchangeRate": 1.5}),) for i in range(2)]
        spark.createDataFrame(rows, "Body binary").coalesce(1).write.format(AVRO_FORMAT).save(f"{root}/0/2024/01/{day:02d}/{h:02d}")
    bronze = rates.ingest_rate_events(spark, "/unused", "2024-01-01", 22, "2024-01-02T01:30:00Z", lake_root=f"{scratch_dir}/lake", landing_root=root)
    assert sorted((r.DayEventFolder, r.HourEventFolder) for r in bronze.collect()) == [("01", "22"), ("01", "22"), ("02", "01"), ("02", "01")]


def test_inferred_ingest_skips_absent_hours_and_types_missing_rate_as_text(spark, scratch_dir):
    root = f"{scratch_dir}/landing"
    for h in (5, 7):
        rows = [(body(Id=f"{h}", CurrencyCode="USD", CreatedDate="2024-01-01", Data={"IssueDate": "2024-01-01"}),)]
        spark.createDataFrame(rows, "Body binary").coalesce(1).write.format(AVRO_FORMAT).save(f"{root}/0/2024/01/01/{h:02d}")
    out = rates.ingest_rate_events_inferred(spark, "/unused", "2024-01-01", 5, "2024-01-01T06:10:00Z", lake_root=f"{scratch_dir}/lake", landing_root=root)
    rows = out.collect()
    assert sorted(r.HourEventFolder for r in rows) == ["05", "07"]
    assert dict(out.dtypes)["ExchangeRate"] == "string" and all(r.ExchangeRate is None for r in rows)


def test_truncated_body_yields_no_fields(spark):
    # Made-up body cut off after complete leading fields.
    cut = b'{"Id": "a", "CurrencyCode": "USD", "CreatedDate": "2024-01-21T11:23:49Z", "Data": {"Issu'
    landed = spark.createDataFrame([(cut, "r/0/2024/01/21/11/f.avro")], "Body binary, FilePath string")
    row = rates.bronze_rows(landed).first()
    assert (row.Id, row.CurrencyCode, row.CreatedDate, row.HourEventFolder) == (None, None, None, "11")


def test_catch_up_resumes_after_the_last_saved_hour(spark, scratch_dir):
    from rowcompare import data_dir

    root, lake_root = data_dir("sf0.01"), f"{scratch_dir}/lake"
    # A first run that stopped after the hours up to 2024-03-29 21:00 ...
    first = rates.catch_up_event_hours(spark, root, "2024-03-29", 18, "2024-03-29T20:10:00Z", lake_root=lake_root, scope="desk")
    assert [r.Step for r in first.orderBy("Step").collect()] == [1, 2, 3, 4]
    # ... and the restart over the full range, which resumes at step 5.
    final = rates.catch_up_event_hours(spark, root, "2024-03-29", 18, "2024-03-30T01:30:00Z", lake_root=lake_root, scope="desk").orderBy("Step").collect()
    assert [r.Step for r in final] == list(range(1, 10))
    assert len({r.HourStart for r in final}) == 9
    landed = spark.read.parquet(f"{root}/rate_events.parquet")
    expected = landed.where(F.col("FilePath").rlike("/2024/03/29/18/")).count()
    assert final[0].Rows == expected


def test_feed_windows_equal_a_walk_over_the_hours(spark):
    import random

    rng = random.Random(7)
    start = dt.datetime(2024, 2, 27, 18, tzinfo=dt.timezone.utc)
    hours = {feed: sorted(rng.sample(range(200), 120)) for feed in ("0", "1")}
    paths = [f"root/{feed}/{start + dt.timedelta(hours=hour):%Y/%m/%d/%H}/{i}.avro" for feed, own in hours.items() for hour in own for i in range(1 + hour % 3)]
    odd = ["root/0/2024/02/31/00/a.avro", "root/0/2024/02/01/24/a.avro", "root/0/2024/2/01/00/a.avro", None]
    expected = []
    for feed, own in hours.items():
        own = [hour for hour in own if feed == "0" or hour >= own[50]]
        for i, hour in enumerate(own):
            if i == 0 or own[i - 1] != hour - 1:
                expected.append([feed, hour, hour, 0, 0, hour - own[i - 1] - 1 if i else None])
            expected[-1][2] = hour
            expected[-1][3] += 2 * (1 + hour % 3)
            expected[-1][4] += 1 + hour % 3
    checkpoints = spark.createDataFrame([("1", start + dt.timedelta(hours=hours["1"][50])), ("9", start)], "PartitionEventFolder string, CheckpointHour timestamp")
    found = rates.feed_windows(spark.createDataFrame([(path,) for path in [*paths, *paths, *odd]], "FilePath string"), checkpoints)
    since = lambda name: (F.unix_seconds(name) - int(start.timestamp())) / 3600
    rows = found.select("PartitionEventFolder", since("FirstHour"), since("LastHour"), "Rows", "Files", "MissingHours", "Hours").collect()
    assert sorted(tuple(row[:6]) for row in rows) == sorted(map(tuple, expected))
    assert all(row[6] == row[2] - row[1] + 1 for row in rows)


def test_a_body_is_parsed_once(spark):
    landed = spark.createDataFrame([], "FilePath string, Body binary")
    plan = rates.conform(rates.bronze_rows(landed))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1
