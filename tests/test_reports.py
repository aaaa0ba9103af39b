import pytest

from rowcompare import data_dir
from strata.plans import gateway

SCHEMA = "Row int, InstrumentId string, CompositeBbgid string, YearFrom int, MonthFrom int, YearTo int, MonthTo int, Type string, Value decimal(18,6), Currency string"


@pytest.fixture()
def stats(spark):
    rows = [
        (1, "A", "A", 2023, 1, 2023, 12),
        (2, "A", "A", 2023, 7, 2024, 6),
        (3, "A", "A", 2024, 7, 2024, 7),
        (4, "B", "B", 2023, 12, 2023, 12),
        (5, "C", "C", 2022, 7, 2022, 7),
    ]
    return spark.createDataFrame([(*r, "T", None, "USD") for r in rows], SCHEMA)


def rows_of(df):
    return sorted(r.Row for r in df.select("Row").collect()) if "Row" in df.columns else None


def test_latest_logged_request_is_answered(spark):
    root = data_dir("sf0.01")
    last = gateway.checked_requests(spark, root).where("_refused is null").join(gateway.run_log(spark, root).where("Status = 'Triggered'").select("RunId", "Timestamp"), "RunId")
    run = last.orderBy("Timestamp", "RunId", ascending=False).first()["RunId"]
    answer = gateway.latest_statistics_report(spark, root)
    expected = gateway.statistics_report_batch(spark, root).where(f"RunId = '{run}'").select(answer.columns)
    assert sorted(map(repr, answer.collect())) == sorted(map(repr, expected.collect()))
