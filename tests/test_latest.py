import datetime as dt

from rowcompare import normalize_rows
from strata.operators.latest import latest_values, newest_day_conflicts, running_count

SCHEMA = "k string, p bigint, d date, v double"


def day(n):
    return dt.date(2024, 1, n) if n is not None else None


def frame(spark, rows):
    return spark.createDataFrame([(k, p, day(d), v) for k, p, d, v in rows], SCHEMA)


def one(spark, rows, **kw):
    out = latest_values(frame(spark, rows), ["k", "p"], "d", ["v"], **kw).collect()
    assert len(out) == 1
    return out[0].v, out[0].vLastUpdate


def test_newest_non_null_value_wins(spark):
    assert one(spark, [("a", 1, 1, 10.0), ("a", 1, 2, 11.0), ("a", 1, 3, None)]) == (11.0, day(2))


def test_all_null_gives_null(spark):
    assert one(spark, [("a", 1, 1, None)]) == (None, None)


def test_same_day_conflict_blanks_or_takes_max(spark):
    rows = [("a", 1, 1, 10.0), ("a", 1, 2, 11.0), ("a", 1, 2, 12.0)]
    assert one(spark, rows) == (None, None)
    assert one(spark, rows, ties="max") == (12.0, day(2))


def test_repeated_rows_on_newest_day_still_conflict(spark):
    assert one(spark, [("a", 1, 2, 5.0), ("a", 1, 2, 5.0)]) == (None, None)


def test_older_conflict_does_not_matter(spark):
    assert one(spark, [("a", 1, 1, 10.0), ("a", 1, 1, 11.0), ("a", 1, 2, 12.0)]) == (12.0, day(2))


def test_null_date_ranks_lowest(spark):
    assert one(spark, [("a", 1, None, 7.0)]) == (7.0, None)
    assert one(spark, [("a", 1, None, 7.0), ("a", 1, 1, 8.0)]) == (8.0, day(1))
    assert one(spark, [("a", 1, None, 7.0), ("a", 1, 1, 8.0)], descending=False) == (7.0, None)


def test_null_key_part_gets_null_measures(spark):
    assert one(spark, [(None, 1, 1, 10.0)]) == (None, None)


def test_partition_count_changes_nothing(spark):
    rows = [(f"i{i % 7}", i % 3, i % 5 + 1, float(i % 4) if i % 6 else None) for i in range(300)]
    df = frame(spark, rows)
    a = sorted(latest_values(df, ["k", "p"], "d", ["v"]).collect())
    b = sorted(latest_values(df.repartition(13), ["k", "p"], "d", ["v"]).collect())
    assert a == b


def test_running_count_shares_ties(spark):
    rows = [("a", 1, 3, 1.0), ("a", 1, 2, 2.0), ("a", 1, 2, 3.0), ("a", 1, None, 4.0), ("a", 1, 1, None)]
    out = running_count(frame(spark, rows), ["k", "p"], "d", "v").select("d", "RunningCount").collect()
    got = sorted((r.d or dt.date(1900, 1, 1), r.RunningCount) for r in out)
    assert got == [(dt.date(1900, 1, 1), 4), (day(2), 3), (day(2), 3), (day(3), 1)]


def test_conflicts_report_newest_day_only(spark):
    rows = [("a", 1, 1, 1.0), ("a", 1, 1, 2.0), ("a", 1, 2, 3.0), ("b", 1, 2, 4.0), ("b", 1, 2, 4.0)]
    out = newest_day_conflicts(frame(spark, rows), ["k", "p"], "d", ["v"]).collect()
    assert [(r.k, r.Reports, r.DistinctValues) for r in out] == [("b", 2, 1)]


def test_conflicts_of_each_measure_on_its_own_newest_day(spark):
    rows = [
        ("a", 1, 3, 1.0, None), ("a", 1, 3, 2.0, None), ("a", 1, 3, 2.0, None), ("a", 1, 2, 9.0, 5.0), ("a", 1, 2, 9.0, 5.0), ("a", 1, 1, 9.0, 6.0),
        ("b", 1, 2, 1.0, None), ("b", 1, 1, 3.0, 4.0), ("b", 1, 1, 3.0, None), ("c", 1, None, 1.0, 1.0), ("c", 1, None, 1.0, 1.0),
        (None, 1, 2, 1.0, 1.0), (None, 1, 2, 1.0, 1.0), ("d", None, 2, 1.0, 1.0), ("d", None, 2, 1.0, 1.0), ("e", 1, 2, None, None), ("e", 1, 2, None, None),
        ("f", 1, 1, float("nan"), 0.0), ("f", 1, 1, float("nan"), -0.0),
    ]
    df = spark.createDataFrame([(k, p, day(d), v, w) for k, p, d, v, w in rows], f"{SCHEMA}, w double")
    out = newest_day_conflicts(df, ["k", "p"], "d", ["v", "w"])
    assert out.columns == ["k", "p", "Measure", "d", "Reports", "DistinctValues", "MinValue", "MaxValue"]
    found = {(r.k, r.Measure): (r.d, r.Reports, r.DistinctValues, r.MinValue, r.MaxValue) for r in out.where("k != 'f'").collect()}
    assert found == {("a", "v"): (day(3), 3, 2, 1.0, 2.0), ("a", "w"): (day(2), 2, 1, 5.0, 5.0)}
    assert sorted((r.Measure, r.Reports, r.DistinctValues) for r in out.where("k = 'f'").collect()) == [("v", 2, 1), ("w", 2, 1)]
    assert newest_day_conflicts(df.limit(0), ["k", "p"], "d", ["v", "w"]).collect() == []


def test_conflicts_set_out_by_measure_only_newest_reports(spark):
    """Older reports leave in the join, before each row becomes one row per measure."""
    out = newest_day_conflicts(frame(spark, [("a", 1, 1, 1.0), ("a", 1, 2, 2.0)]), ["k", "p"], "d", ["v"])
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert 0 <= plan.find("explode(array(struct(") < plan.find("Join Inner")


def test_stream_merge_equals_batch(spark, scratch_dir):
    from strata.plans.market import MEASURES, compute_latest
    from strata.streaming.market import MARKET_SCHEMA, stream_latest_market_values

    base = [("x", 1, day(1)), ("x", 1, day(2)), ("x", 1, day(2)), ("y", 2, None), ("y", 2, day(3)), (None, 3, day(1))]
    rows = []
    for i, (k, p, d) in enumerate(base * 3):
        rows.append((k, p, d, *[float(i % 5) if (i + j) % 3 else None for j in range(len(MEASURES))]))
    df = spark.createDataFrame(rows, MARKET_SCHEMA)
    landing = f"{scratch_dir}/market"
    for part in df.randomSplit([1.0, 1.0, 1.0], seed=7):
        part.coalesce(1).write.mode("append").parquet(landing)
    lake = f"{scratch_dir}/lake"
    streamed = stream_latest_market_values(spark, landing, lake_root=lake, glob="*.parquet", max_files_per_trigger=1)
    expected = normalize_rows(compute_latest(df).collect())
    assert normalize_rows(streamed.collect()) == expected
    # A restart over the same files reads nothing new and changes nothing.
    again = stream_latest_market_values(spark, landing, lake_root=lake, glob="*.parquet")
    assert normalize_rows(again.collect()) == expected


def test_latest_equals_running_count_of_one_on_newest_day(spark):
    rows = [(f"i{i % 5}", i % 2, (i * 7) % 9 + 1 if i % 11 else None, float(i % 3) if i % 4 else None) for i in range(400)]
    df = frame(spark, rows)
    latest = {(r.k, r.p): (r.v, r.vLastUpdate) for r in latest_values(df, ["k", "p"], "d", ["v"]).collect()}
    counted = running_count(df, ["k", "p"], "d", "v").collect()
    expected = {}
    for key in latest:
        top = [r for r in counted if (r.k, r.p) == key and r.RunningCount == min(x.RunningCount for x in counted if (x.k, x.p) == key)]
        expected[key] = (top[0].Value, top[0].d) if len(top) == 1 else (None, None)
    assert latest == {k: expected.get(k, (None, None)) for k in latest}
