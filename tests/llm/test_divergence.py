import random
from pathlib import Path

import duckdb
import numpy as np
import pytest

from strata.llm import divergence

SQL = (Path(divergence.__file__).parent / "source_divergence.sql").read_text()


def checked(spark, made, **options):
    """Rows of the audit, after comparing them with the SQL."""
    docs = spark.createDataFrame(made, "text string, lang string, source string, price int, term string")
    found = sorted(tuple(row) for row in divergence.audit(docs, **options).collect())
    documents = docs.toPandas()
    assert found == sorted(duckdb.sql(SQL).fetchall()) if len(documents) else not found
    return found


def made_up_rows(sources):
    rng = random.Random(3)
    terms = [a + b for a in "aBcdÉz" for b in ("x", "y", "ß", "Z", "q")]
    rows = []
    for i in range(900):
        lang = rng.choice(["en", "de", None])
        own = terms[: 8 + 5 * (i % 4)]
        rows.append((" 1,".join(rng.choices(own, k=rng.randint(0, 30))), lang, rng.choice([*sources, None]), i, "x"))
    return [*rows, (None, "en", "silent", 0, None), ("", "fr", "a", 0, None), ("once", "fr", "b", 0, None), ("once", "fr", None, 0, None)]


def test_audit_equals_its_sql(spark):
    found = checked(spark, made_up_rows("abcde"))
    assert {row[2] for row in found} == {"pair", "term"}
    assert ("fr", "", "pair", "a", 0, 1) in found
    assert sum(row[:3] == ("en", "silent", "pair") for row in found) == 6


def test_languages_with_more_sources_than_a_tile_holds(spark):
    checked(spark, made_up_rows([f"site{i}" for i in range(40)]), rows=8)


def test_one_source_and_no_documents(spark):
    assert checked(spark, [("word " * 3, "en", "a", 0, None)] * 40) == []
    assert checked(spark, []) == []


@pytest.mark.parametrize("shape", [(1, 0), (3, 5), (40, 70), (17, 300)])
def test_quadrants_equal_a_sum_over_all_cells(shape):
    rng = np.random.default_rng(4)
    empty = rng.integers(1, 100, shape[0])
    filled = rng.random(shape) < 0.3 * (np.arange(shape[1]) < shape[1] / 3)
    prices = np.where(filled, rng.integers(1, 10**9, shape), empty[:, None])
    whole = np.concatenate((prices, np.repeat(empty[:, None], 9, 1)), 1)
    expected = np.abs(whole[:, None] - whole[None]).sum(2)
    assert (divergence.quadrant_distances(prices, empty, filled, shape[1] + 9) == expected).all()
