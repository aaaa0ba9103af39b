"""Stretches of a text that repeat with a fixed period, such as looping generator output.

A run of period ``q`` matches itself when shifted by ``q`` words.  The least
overlap that its length guarantees sets the length of the k-grams to index: a
k-gram then covers a whole period, so its next occurrence in the same document
lies exactly one smallest period further on.  Such pairs of occurrences are
extended in both directions along their diagonal, and a table of the furthest
word covered at each lag keeps a diagonal from being extended again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.tokens import mix, small_batches, span_hashes

#: A run has at least so many words ...
LEAST_WORDS = 24
#: ... and repeats its period at least so often.
LEAST_TURNS = 3
#: Least overlap of a run with itself among all periods of up to this many words.
_SEED = 16
_RUN = "struct<start: long, length: long, period: long>"


def _equal_words(left: np.ndarray, right: np.ndarray) -> int:
    """How many leading items are equal; compares ever longer slices, so short matches are cheap."""
    at, step, end = 0, 64, min(len(left), len(right))
    while at < end:
        other = np.flatnonzero(left[at : min(at + step, end)] != right[at : min(at + step, end)])
        if len(other):
            return at + int(other[0])
        at, step = at + step, 2 * step
    return end


def runs_of(words: list[bytes]) -> list[tuple[int, int, int]]:
    """All runs of the words as (start, length, period), by start and then period.

    Periods of up to 16 words share seeds of 16 words; each further doubling of
    the period doubles the seed.
    """
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(word, len(numbers)) for word in words), np.int64, len(words))
    hashes = mix(ids.astype(np.uint64) + np.uint64(1))
    found, covered = [], {}
    shortest, seed = 0, _SEED
    while len(ids) >= max(LEAST_WORDS, LEAST_TURNS * (shortest + 1)):
        begins = np.arange(len(ids) - seed + 1)
        grams = span_hashes(hashes, begins, begins + seed)
        order = np.argsort(grams, kind="stable")
        again = grams[order[1:]] == grams[order[:-1]]
        if not again.any():
            break  # longer seeds cannot repeat either
        at, lag = order[:-1][again], np.diff(order)[again]
        near = (lag > shortest) & (lag <= seed)
        order = np.lexsort((at[near], lag[near]))
        at, lag = at[near][order], lag[near][order]
        fresh = np.ones(len(at), bool)
        fresh[1:] = (np.diff(at) != 1) | (np.diff(lag) != 0)
        for start, period in zip(at[fresh].tolist(), lag[fresh].tolist(), strict=True):
            if start < covered.get(period, 0):
                continue
            end = start + _equal_words(ids[start:], ids[start + period :])
            start -= _equal_words(ids[:start][::-1], ids[period : start + period][::-1])
            covered[period] = end
            length = end - start + period
            if length >= max(LEAST_WORDS, LEAST_TURNS * period):
                found.append((start, length, period))
        shortest, seed = seed, 2 * seed
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapse_runs(documents: DataFrame) -> DataFrame:
    """Return (doc_id, runs, collapsed) for each row: its runs, and its text with one period of each run left.

    Words are separated by ASCII white space and compared exactly.  ``runs`` is
    ordered by start and period, in word numbers from 0.  ``collapsed`` joins
    the remaining words by single spaces.  Null and empty texts have no runs and
    an empty ``collapsed``; repeated rows are answered again.
    """
    def collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            runs, texts = [], []
            for text in batch["text"]:
                words = (text.as_py() or "").encode().split()
                runs.append(runs_of(words))
                if runs[-1]:
                    depth = np.zeros(len(words) + 1, np.int64)
                    for start, length, period in runs[-1]:
                        depth[start + period] += 1
                        depth[start + length] -= 1
                    words = [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]
                texts.append(b" ".join(words).decode())
            runs = [[dict(zip(("start", "length", "period"), run, strict=True)) for run in own] for own in runs]
            kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
            yield pa.record_batch([batch["doc_id"], pa.array(runs, kind), pa.array(texts, pa.string())], ["doc_id", "runs", "collapsed"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(collapsed, f"doc_id {kind}, runs array<{_RUN}>, collapsed string")


def run_digests(documents: DataFrame) -> DataFrame:
    """One row per document with its number of runs, its most repeated run, and SHA-256 digests of runs and collapsed text.

    The most repeated run has the greatest quotient of length and period; ties go
    to the smallest start, then period.  Without runs its columns are null.
    """
    turns = lambda a, b: F.signum(b["length"] * a["period"] - a["length"] * b["period"]).cast("int")  # exact: no quotients
    most = F.get(F.array_sort("runs", lambda a, b: F.when(turns(a, b) != 0, turns(a, b)).when(a["start"] != b["start"], F.signum(a["start"] - b["start"]).cast("int")).otherwise(F.signum(a["period"] - b["period"]).cast("int"))), F.lit(0))
    lines = F.array_join(F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))), "")
    rows = collapse_runs(documents).select("doc_id", F.size("runs").cast("long").alias("n_runs"), most.alias("most"), F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
    milli = F.expr("1000 * most.length div most.period")
    return rows.select("doc_id", "n_runs", "most.start", "most.length", "most.period", milli.alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
