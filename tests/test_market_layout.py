"""Market data clustered for two filters, live keys from stored day summaries, and month-end snapshots."""

import calendar
import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from rowcompare import data_dir, normalize_rows

from strata.plans import market
from strata.sources.lake import Lake


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_searches_by_instrument_or_date_skip_most_rows(spark, scratch_dir, scale):
    table = market.cluster_market_data(spark, data_dir(scale), lake_root=f"{scratch_dir}/lake").cache()
    files = table.groupBy("FileNo").agg(F.count("*").alias("n"), *(f(c).alias(f"{name}_{c}") for c in ("InstrumentId", "MarketDate") for name, f in (("lo", F.min), ("hi", F.max)))).toPandas()
    assert sorted(files.FileNo) == list(range(1, len(files) + 1))
    for column in ("InstrumentId", "MarketDate"):
        values = [row[0] for row in table.select(column).distinct().collect() if row[0] is not None]
        read = [files.n[(files[f"lo_{column}"] <= value) & (files[f"hi_{column}"] >= value)].sum() for value in values]
        assert sum(read) / len(read) < 0.4 * files.n.sum()
    source = market.market_data(spark, data_dir(scale))
    assert table.drop("FileNo").exceptAll(source).count() == source.exceptAll(table.drop("FileNo")).count() == 0


def test_live_keys_are_close_and_new_days_use_stored_summaries(spark, scratch_dir):
    rows = market.market_data(spark, data_dir("sf0.01"))
    root, lake_root = f"{scratch_dir}/tables", f"{scratch_dir}/lake"
    early, late = rows.where("MarketDate < '2024-06-01'"), rows.where("MarketDate >= '2024-06-01' or MarketDate is null")
    early.write.parquet(f"{root}/market_data.parquet")
    market.live_market_keys(spark, root, lake_root)
    # Old rows are replaced by others: were they read again, their days would change.
    late.unionByName(early.limit(50)).write.parquet(f"{scratch_dir}/later/market_data.parquet")
    found = {row.MarketDate: row for row in market.live_market_keys(spark, f"{scratch_dir}/later", lake_root, resume=True).collect()}
    reports, instruments = {}, {}
    for instrument, provider, day in rows.select("InstrumentId", "ProviderKey", "MarketDate").where("MarketDate is not null").collect():
        reports.setdefault(day, []).append((instrument, provider))
    assert set(found) == set(reports)
    errors = []
    for day, row in found.items():
        recent = {pair for back in range(30) for pair in reports.get(day - dt.timedelta(days=back), ())}
        exact = len({pair for pair in recent if None not in pair}), len({pair[0] for pair in recent} - {None})
        errors += [abs(row.LiveKeys - exact[0]) / exact[0], abs(row.LiveInstruments - exact[1]) / exact[1]]
        assert row.Rows == len(reports[day])
    assert max(errors) < 0.05 and sorted(errors)[int(0.95 * len(errors))] < 0.02


def test_month_end_values_show_what_was_known(spark, scratch_dir):
    day = lambda text: dt.date.fromisoformat(text)
    rows = [("a", 1, "2024-01-05", 1.0), ("a", 1, "2024-01-09", None), ("a", 1, "2024-03-02", 3.0), ("a", 1, "2024-03-02", 3.0), ("b", 1, "2024-02-29", 4.0), ("a", 1, "2024-05-01", 5.0), (None, 1, "2024-04-01", 9.0)]
    table = spark.createDataFrame([(i, p, day(d), v) for i, p, d, v in rows], "InstrumentId string, ProviderKey long, MarketDate date, Price double")
    table.select("*", *(F.lit(None).cast("double").alias(c) for c in market.MEASURES[1:])).write.parquet(f"{scratch_dir}/market_data.parquet")
    found = market.month_end_market_values(spark, scratch_dir, f"{scratch_dir}/lake").select("MonthEnd", "InstrumentId", "Price", "PriceLastUpdate")
    expected = [
        ("2024-01-31", "a", 1.0, "2024-01-05"), ("2024-02-29", "a", 1.0, "2024-01-05"), ("2024-03-31", "a", None, None), ("2024-05-31", "a", 5.0, "2024-05-01"),
        ("2024-02-29", "b", 4.0, "2024-02-29"), ("2024-03-31", "b", 4.0, "2024-02-29"), ("2024-05-31", "b", 4.0, "2024-02-29"),
    ]
    assert normalize_rows(found.collect()) == normalize_rows(expected)


def test_month_end_values_equal_a_plain_search(spark, scratch_dir, monkeypatch):
    """Odd rows too: missing keys and dates, repeated rows, months without rows, and a far-off date."""
    pick = random.Random(5)
    days = [dt.date(2023, m, d) for m in (1, 2, 3, 7, 12) for d in (1, 15, 28)] + [dt.date(2031, 2, 28), None]
    rows = [(pick.choice(["a", "b", "", None]), pick.choice([1, 2, None]), pick.choice(days), *(pick.choice([None, None, 1.0, 2.0]) for _ in market.MEASURES)) for _ in range(120)]
    rows += rows[:10]
    schema = ", ".join(["InstrumentId string, ProviderKey long, MarketDate date", *(f"{c} double" for c in market.MEASURES)])
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/market_data.parquet")
    stored, publish = [], Lake.publish
    monkeypatch.setattr(Lake, "publish", lambda lake, frame, *others, **named: stored.append(frame) or publish(lake, frame, *others, **named))
    found = market.month_end_market_values(spark, scratch_dir, f"{scratch_dir}/lake")

    kept = [r for r in rows if None not in r[:3]]
    end = lambda day: day.replace(day=calendar.monthrange(day.year, day.month)[1])
    expected = []
    for month in {end(r[2]) for r in kept}:
        for key in {r[:2] for r in kept if r[2] <= month}:
            values = []
            for i in range(3, 3 + len(market.MEASURES)):
                reports = [(r[2], r[i]) for r in kept if r[:2] == key and r[2] <= month and r[i] is not None]
                newest = [(value, day) for day, value in reports if day == max(reports)[0]]
                values += newest[0] if len(newest) == 1 else (None, None)
            expected.append((month, *key, *values))
    assert normalize_rows(found.collect()) == normalize_rows(expected)
    plan = stored[0]._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(InstrumentId") == 2  # by key and month, then by key


def test_month_end_values_of_an_empty_table(spark, scratch_dir):
    schema = ", ".join(["InstrumentId string, ProviderKey long, MarketDate date", *(f"{c} double" for c in market.MEASURES)])
    spark.createDataFrame([(None, 1, dt.date(2024, 1, 1), *[1.0] * len(market.MEASURES))], schema).write.parquet(f"{scratch_dir}/market_data.parquet")
    assert market.month_end_market_values(spark, scratch_dir, f"{scratch_dir}/lake").count() == 0
