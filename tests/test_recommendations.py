import datetime as dt

import pytest

from strata.operators.dimensions import resolve_codes
from strata.plans import recommendations as recs

DAY = dt.date(2024, 1, 1)


@pytest.fixture()
def tables(spark):
    facts = spark.createDataFrame(
        [("L1", "x", "n1", "i1", DAY, 9.0), ("L1", "x", "n1", "i1", DAY, 8.0), ("L2", "Y", "n2", "i2", DAY, 7.0), ("L1", "x", "n1", "i1", DAY, 1.0),
         ("L3", "Y", "n2", "i2", DAY, None)],
        "LoanId string, BorrowerKey string, LenderKey string, InstrumentId string, RecommendationDate date, PercentDeltaSGFto7VWAF double",
    )
    dims = {
        "borrowers": spark.createDataFrame([("X", "BX"), ("y", "by  "), ("Z", None)], "BorrowerKey string, BorrowerCode string"),
        "lenders": spark.createDataFrame([("n1", "LN1"), ("n2", "ln2")], "NonMinorLenderKey string, NonMinorLenderCode string"),
        "instruments": spark.createDataFrame(
            [("i1", "US1", "T1"), ("i2", "us1", "T2"), ("i3", None, "T1")], "InstrumentId string, Isin string, CompositeTicker string"
        ),
    }
    return facts, dims


def lists(**kw):
    return {k: kw.get(k) for k in ("borrower", "lender", "isin", "ticker")}


def test_top_n_rows_then_their_loans(tables):
    facts, dims = tables
    out = recs.rerate(facts, dims, 2, lists()).collect()
    assert [(r.LoanId, r.PercentDeltaSGFto7VWAF) for r in out] == [("L1", 9.0), ("L1", 8.0), ("L1", 1.0)]


def test_filters_come_after_the_cut(tables):
    facts, dims = tables
    assert recs.rerate(facts, dims, 2, lists(borrower="BY")).collect() == []
    out = recs.rerate(facts, dims, 3, lists(borrower=" by ,")).collect()
    assert [r.LoanId for r in out] == ["L2"]


def test_codes_resolve_ignoring_case_and_trailing_spaces(tables):
    _, dims = tables
    resolved = resolve_codes(dims, lists(borrower="bx,BX", isin="US1 ", ticker="t1"))
    rows = {k: sorted((r.Code, r.DimKey) for r in df.collect()) for k, df in resolved.items()}
    assert rows == {"borrower": [("BX", "X")], "isin": [("US1", "i1"), ("us1", "i2")], "ticker": [("T1", "i1"), ("T1", "i3")]}


def test_isin_and_ticker_filters_both_apply(tables):
    facts, dims = tables
    from strata.operators.dimensions import filter_by_dimensions

    out = filter_by_dimensions(facts, resolve_codes(dims, lists(isin="us1", ticker="T2"))).collect()
    assert sorted(r.LoanId for r in out) == ["L2", "L3"]
