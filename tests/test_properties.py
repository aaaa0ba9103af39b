"""Jobs without exact SQL, checked against exact or brute-force results."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rowcompare import data_dir
from strata.operators.latest import latest_values
from strata.plans import market, rates


def test_approximate_counts_within_five_percent(spark):
    root = data_dir("sf0.01")
    approx = {r.ProviderKey: r for r in market.approx_market_key_count(spark, root).collect()}
    md = market.market_data(spark, root)
    exact = md.groupBy("ProviderKey").agg(
        F.count(F.lit(1)).alias("Rows"), F.count_distinct("InstrumentId").alias("Keys"), F.count_distinct("MarketDate").alias("Days")
    ).collect()
    assert len(exact) == len(approx)
    errors = []
    for r in exact:
        a = approx[r.ProviderKey]
        assert a.Rows == r.Rows
        for est, true in ((a.ApproxKeys, r.Keys), (a.ApproxDays, r.Days)):
            errors.append(abs(est - true) / true if true else float(est != 0))
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_inferred_ingest_matches_declared_text_fields(spark, scratch_dir):
    root = data_dir("sf0.01")
    declared = rates.ingest_rate_events(spark, root, lake_root=f"{scratch_dir}/a")
    inferred = rates.ingest_rate_events_inferred(spark, root, lake_root=f"{scratch_dir}/b")
    text = ["IssueDate", "CreatedDate", "CurrencyCode", "Id", "YearEventFolder", "MonthEventFolder", "DayEventFolder", "HourEventFolder"]
    assert sorted(declared.select(*text).collect()) == sorted(inferred.select(*text).collect())


def brute_force_latest(rows):
    out = {}
    for key in {(k, p) for k, p, _, _ in rows}:
        reports = [(d, v) for k, p, d, v in rows if (k, p) == key and v is not None]
        if None in key or not reports:
            out[key] = (None, None)
            continue
        dated = [r for r in reports if r[0] is not None]
        pool = dated if dated else reports
        newest = max(d for d, _ in pool) if dated else None
        top = [v for d, v in pool if d == newest]
        out[key] = (top[0], newest) if len(top) == 1 else (None, None)
    return out


row = st.tuples(
    st.sampled_from(["a", "b", None]),
    st.sampled_from([1, 2]),
    st.one_of(st.none(), st.integers(1, 4).map(lambda n: dt.date(2024, 1, n))),
    st.one_of(st.none(), st.sampled_from([1.0, 2.0, 3.0])),
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=25))
def test_latest_values_equal_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k string, p bigint, d date, v double")
    got = {(r.k, r.p): (r.v, r.vLastUpdate) for r in latest_values(df, ["k", "p"], "d", ["v"]).collect()}
    assert got == brute_force_latest(rows)


def test_checkpoint_advances_only_after_gold_succeeds(spark, scratch_dir, monkeypatch):
    from strata.sources.lake import Lake

    root, lake_root = data_dir("sf0.001"), f"{scratch_dir}/lake"
    lake = Lake(spark, lake_root)

    def failing_load(*args, **kwargs):
        raise RuntimeError("gold load failed")

    with monkeypatch.context() as patch:
        patch.setattr(rates, "load_gold_rates", failing_load)
        try:
            rates.events_to_gold_rates(spark, root, lake_root=lake_root)
        except RuntimeError:
            pass
    assert rates.saved_checkpoint(lake, rates.BRONZE_EVENTS) is None
    rates.events_to_gold_rates(spark, root, lake_root=lake_root)
    assert rates.saved_checkpoint(lake, rates.BRONZE_EVENTS) == (dt.date(2024, 3, 30), 5)


def test_hot_key_holding_a_third_of_rows(spark):
    from strata.operators.latest import running_count

    # One instrument holds a third of the rows, spread over dates with repeats.
    rows = [("hot", 1, dt.date(2024, 1, 1 + i % 28), float(i % 7)) for i in range(3000)]
    rows += [(f"k{i % 600}", i % 3, dt.date(2024, 1, 1 + i % 28), float(i % 5) if i % 9 else None) for i in range(6000)]
    df = spark.createDataFrame(rows, "k string, p bigint, d date, v double").repartition(16)
    got = {(r.k, r.p): (r.v, r.vLastUpdate) for r in latest_values(df, ["k", "p"], "d", ["v"]).collect()}
    assert got == brute_force_latest(rows)
    counts = running_count(df, ["k", "p"], "d", "v").where(F.col("k") == "hot").groupBy("d").agg(F.max("RunningCount").alias("n")).collect()
    newest_first = sorted(((r.d, r.n) for r in counts), reverse=True)
    assert newest_first[0][1] == sum(1 for k, _, d, v in rows if k == "hot" and d == newest_first[0][0])
    assert newest_first[-1][1] == 3000


def model_rate_upsert(target, source, on_stale):
    """Plain-Python statement of the versioned upsert, for comparison.

    Rows are (key, currency, issue, created, id, rate); keys of new rows are
    left out of the comparison except for their count and range.
    """
    complete = [s for s in source if None not in (s[0], s[1], s[2])]
    best = {}
    for cur, issue, created, rid, rate in complete:
        rank = (created, rid is not None, rid or "", rate is not None, rate if rate is not None else 0)
        if (cur, issue) not in best or rank > best[(cur, issue)][0]:
            best[(cur, issue)] = (rank, (cur, issue, created, rid, rate))
    reduced = [v for _, v in best.values()] + [s for s in source if None in (s[0], s[1], s[2])]
    out, updated = [], 0
    for key, cur, issue, created, rid, rate in target:
        s = best.get((cur, issue), (None, None))[1] if cur is not None and issue is not None else None
        if s is not None and created is not None and created <= s[2] and ((rid or "") != (s[3] or "") or created != s[2]):
            out.append((key, cur, issue, s[2], s[3], s[4], "updated"))
            updated += 1
        else:
            out.append((key, cur, issue, created, rid, rate, "kept"))
    inserts = []
    for cur, issue, created, rid, rate in reduced:
        same_key = [t for t in target if cur is not None and issue is not None and t[1] == cur and t[2] == issue]
        matched = created is not None and any(t[3] is not None and t[3] <= created for t in same_key)
        if not matched and not (on_stale == "ignore" and same_key):
            inserts.append((cur, issue, created, rid, rate))
    return out, inserts


rate_row = st.tuples(
    st.sampled_from(["USD", "EUR", None]),
    st.sampled_from([1, 2]),
    st.one_of(st.none(), st.integers(1, 4)),
    st.sampled_from(["a", "b", "", None]),
    st.sampled_from([1.0, 2.0, None]),
)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(rate_row, max_size=6), st.lists(rate_row, max_size=8), st.sampled_from(["insert", "ignore"]))
def test_versioned_upsert_equals_model(spark, gold_rows, source_rows, on_stale):
    from decimal import Decimal

    from strata.functions.dates import instant_literal
    from strata.operators.upsert import versioned_rate_upsert

    utc = dt.timezone.utc

    def ts(n, hours=False):
        return None if n is None else dt.datetime(2024, 1, 1, n if hours else 0, 0 if hours else n, tzinfo=utc)

    def dec(x):
        return None if x is None else Decimal(str(x))

    silver = "IssueDate timestamp, IssueDateKey int, CreatedDate timestamp, CurrencyCode string, Id string, ExchangeRate decimal(18,6)"
    gold_schema = "ExchangeRateKey bigint, " + silver + ", DWHCreated timestamp, DWHUpdated timestamp"
    stamp = ts(1)
    target = [(i + 1, cur, issue, created, rid, rate) for i, (cur, issue, created, rid, rate) in enumerate(gold_rows)]
    gold = spark.createDataFrame(
        [(k, ts(issue, True), 1, ts(created), cur, rid, dec(rate), stamp, stamp) for k, cur, issue, created, rid, rate in target], gold_schema
    )
    src = spark.createDataFrame([(ts(issue, True), 1, ts(created), cur, rid, dec(rate)) for cur, issue, created, rid, rate in source_rows], silver)
    rows = versioned_rate_upsert(gold, src, instant_literal("2025-01-01T00:00:00Z"), on_stale).collect()

    def back(r):
        issue = r.IssueDate.hour if r.IssueDate is not None else None
        created = r.CreatedDate.minute if r.CreatedDate is not None else None
        rate = float(r.ExchangeRate) if r.ExchangeRate is not None else None
        return r.CurrencyCode, issue, created, r.Id, rate

    expected_existing, expected_inserts = model_rate_upsert(target, [(c, i, cr, rid, rt) for c, i, cr, rid, rt in source_rows], on_stale)
    existing = sorted((r.ExchangeRateKey, *back(r), r._change) for r in rows if r._change != "inserted")
    assert existing == sorted(expected_existing, key=lambda x: x[0])
    new = [r for r in rows if r._change == "inserted"]
    def key_of(x):
        return tuple((v is None, v) for v in x)

    assert sorted((back(r) for r in new), key=key_of) == sorted(expected_inserts, key=key_of)
    assert sorted(r.ExchangeRateKey for r in new) == list(range(len(target) + 1, len(target) + len(new) + 1))


def model_statistics_upsert(target, source):
    """Plain-Python statement of the composite-key upsert (rows: key, instrument, type, currency, value)."""
    def bkey(inst, typ, cur):
        return (inst, typ, cur or "")

    best = {}
    for inst, typ, cur, value in source:
        if inst is None or typ is None:
            continue
        rank = (value is not None, value if value is not None else 0, cur is not None, cur or "")
        k = bkey(inst, typ, cur)
        if k not in best or rank > best[k][0]:
            best[k] = (rank, (inst, typ, cur, value))
    existing = []
    for key, inst, typ, cur, value in target:
        hit = best.get(bkey(inst, typ, cur)) if inst is not None and typ is not None else None
        existing.append((key, inst, typ, hit[1][2], hit[1][3], "updated") if hit else (key, inst, typ, cur, value, "kept"))
    target_keys = {bkey(i, t, c) for _, i, t, c, _ in target if i is not None and t is not None}
    inserts = [v for k, (_, v) in best.items() if k not in target_keys] + [s for s in source if s[0] is None or s[1] is None]
    return existing, inserts


stats_row = st.tuples(st.sampled_from(["I", "J", None]), st.sampled_from(["T", None]), st.sampled_from(["USD", "", None]), st.sampled_from([1.0, 2.0, None]))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(stats_row, max_size=6), st.lists(stats_row, max_size=8))
def test_statistics_upsert_equals_model(spark, gold_rows, source_rows):
    from decimal import Decimal

    from strata.functions.dates import instant_literal
    from strata.operators.upsert import composite_statistics_upsert

    def dec(x):
        return None if x is None else Decimal(str(x))

    stamp = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    silver = "InstrumentId string, InstrumentKey bigint, YearFrom int, MonthFrom int, YearTo int, MonthTo int, Type string, Currency string, Value decimal(18,6)"
    gold_schema = "InstrumentStatisticsKey bigint, " + silver + ", CompositeBbgid string, DWHCreated timestamp, DWHUpdated timestamp"
    target = [(i + 1, inst, typ, cur, value) for i, (inst, typ, cur, value) in enumerate(gold_rows)]
    gold = spark.createDataFrame([(k, inst, 1, 2024, 1, 2024, 2, typ, cur, dec(v), "B", stamp, stamp) for k, inst, typ, cur, v in target], gold_schema)
    src = spark.createDataFrame([(inst, 1, 2024, 1, 2024, 2, typ, cur, dec(v)) for inst, typ, cur, v in source_rows], silver)
    rows = composite_statistics_upsert(gold, src, instant_literal("2025-01-01T00:00:00Z")).collect()

    def back(r):
        return r.InstrumentId, r.Type, r.Currency, float(r.Value) if r.Value is not None else None

    def order(x):
        return tuple((v is None, v) for v in x)

    expected_existing, expected_inserts = model_statistics_upsert(target, source_rows)
    existing = sorted(((r.InstrumentStatisticsKey, *back(r), r._change) for r in rows if r._change != "inserted"), key=order)
    assert existing == sorted(expected_existing, key=order)
    new = [r for r in rows if r._change == "inserted"]
    assert sorted((back(r) for r in new), key=order) == sorted(expected_inserts, key=order)
    assert sorted(r.InstrumentStatisticsKey for r in new) == list(range(len(target) + 1, len(target) + len(new) + 1))


instant = st.tuples(
    st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2060, 12, 31)),
    st.sampled_from(["", "Z", "+02:00", "-05:30", "+00:00"]),
    st.sampled_from(["seconds", "millis", "date"]),
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(instant, min_size=1, max_size=40))
def test_instant_parsing_equals_python(spark, values):
    from strata.functions.dates import date_key, parse_instant

    texts, expected = [], []
    for moment, zone, form in values:
        if form == "date":
            text = moment.strftime("%Y-%m-%d")
            aware = dt.datetime(moment.year, moment.month, moment.day, tzinfo=dt.timezone.utc)
        else:
            base = moment.strftime("%Y-%m-%dT%H:%M:%S") + (f".{moment.microsecond // 1000:03d}" if form == "millis" else "")
            text = base + zone
            aware = dt.datetime.fromisoformat(base.replace("Z", "") + (zone.replace("Z", "+00:00") or "+00:00"))
        texts.append((text,))
        expected.append(aware.astimezone(dt.timezone.utc))
    df = spark.createDataFrame(texts, "s string").select(parse_instant(F.col("s")).alias("t"))
    got = df.select("t", date_key(F.col("t")).alias("k")).collect()
    assert [r.t.replace(tzinfo=dt.timezone.utc) for r in got] == expected
    assert [r.k for r in got] == [int(e.strftime("%Y%m%d")) for e in expected]


period_row = st.tuples(st.sampled_from(["A", "b", "C ", None]), st.one_of(st.none(), st.integers(2021, 2024)), st.one_of(st.none(), st.integers(1, 12)))
