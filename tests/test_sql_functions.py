"""The reports called from SQL give the rows of the jobs."""

import pytest
from rowcompare import data_dir, normalize_rows

from strata.plans import recommendations
from strata.sql import register_reports


@pytest.fixture(scope="module")
def root(spark):
    register_reports(spark, data_dir("sf0.001"))
    return data_dir("sf0.001")


def call(spark, function, *values):
    arguments = ", ".join("NULL" if value is None else repr(value) for value in values)
    return spark.sql(f"SELECT * FROM {function}({arguments})")


def test_rerate_report_equals_the_job(spark, root):
    codes = recommendations.leading_codes(spark, root)
    borrowers, isins = codes["borrowers"].lower(), codes["isins"]
    for top_n, *values in ((30, None, None, None, None), (5, borrowers, None, None, None), (200, borrowers, None, isins, " "), (30, None, "none", None, None)):
        register_reports(spark, root, top_n=top_n)
        expected = recommendations.rerate_report(spark, root, top_n, *values)
        assert normalize_rows(call(spark, "rerate_report", *values).collect()) == normalize_rows(expected.collect())
