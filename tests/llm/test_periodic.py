import hashlib
import random

import pytest
from pyspark.sql import functions as F

from strata.llm import periodic


def plain_runs(words):
    """Every maximal stretch of each period, kept if no smaller period fits it."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(24, 3 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def looping_text(rng):
    words = []
    while len(words) < rng.choice([30, 120, 400]):
        part = [rng.choice("abc") * rng.randint(1, 2) for _ in range(rng.choice([1, 2, 5, 8, 9, 16, 17, 33, 40]))]
        words += (part * rng.randint(1, 6))[: rng.randint(1, 200)]
    return words


def test_runs_equal_a_search_over_all_periods():
    rng, total = random.Random(5), 0
    for _ in range(400):
        words = [word.encode() for word in looping_text(rng)]
        expected = plain_runs(words)
        assert periodic.runs_of(words) == expected
        total += len(expected)
    assert total > 400


@pytest.mark.parametrize("period", [1, 7, 8, 16, 17, 32, 33, 500])
def test_shortest_run_of_a_period(period):
    loop = [str(i).encode() for i in range(period)]
    length = max(24, 3 * period)
    words = [b"before", *(loop * 24)[:length], b"after"]
    assert periodic.runs_of(words) == [(1, length, period)]
    assert periodic.runs_of(words[:length]) == []


def test_a_seed_that_recurs_within_the_period():
    block = [str(i).encode() for i in range(20)]
    loop = [*block, b"x", *block, b"y"]
    assert periodic.runs_of(loop * 4) == [(0, 168, 42)]


def test_a_very_long_loop():
    assert periodic.runs_of([b"a", b"b"] * 300_000) == [(0, 600_000, 2)]


def test_rows_with_and_without_runs(spark):
    loop = "so it\tgoes on\n" * 10
    rows = [(1, "Well, " + loop + "end"), (2, None), (3, ""), (4, "no loop here"), (4, "no loop here"), (None, loop)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("runs", F.lit("x")).withColumn("collapsed", F.lit(1))
    found = {(row.doc_id, row.collapsed): row.runs for row in periodic.collapse_runs(docs).collect()}
    assert found[1, "Well, so it goes on end"] == [(1, 40, 4)]
    assert found[None, "so it goes on"] == [(0, 40, 4)]
    assert found[2, ""] == found[3, ""] == found[4, "no loop here"] == []
    digests = {row.doc_id: row for row in periodic.run_digests(docs).collect()}
    assert digests[1][1:6] == (1, 1, 40, 4, 10_000)
    assert digests[1].runs_sha256 == hashlib.sha256(b"1,40,4\n").hexdigest()
    assert digests[2][1:] == (0, None, None, None, None, hashlib.sha256().hexdigest(), hashlib.sha256().hexdigest())
    assert periodic.run_digests(docs.where("false")).count() == 0


def test_the_most_repeated_run_is_told_without_rounding(spark):
    text = " ".join(["a b c"] * 9 + ["|"] + ["d"] * 27 + ["|"] + ["e"] * 27 + ["|"] + ["f g"] * 27)
    row = periodic.run_digests(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row[1:6] == (4, 28, 27, 1, 27_000)
