"""Text quality from graded ratings, by ordinal cumulative-link regression.

One set of weights over hashed text features gives each text a position on a
scale; ordered thresholds cut the scale into grades.  The chance of grade k or
better is the logistic function of the position less the k-th threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tokens import mix, rows_of, small_batches, split_words, text_slices

#: About so many rated rows are drawn, by a hash of doc_id, to fit the model.
SAMPLE_ROWS = 20_000
FEATURES = 1 << 18
_PASSES, _GROUP, _RATE = 12, 64, 0.3


class Model(NamedTuple):
    weights: np.ndarray
    #: thresholds[k - 1] parts grade k from lower ones.
    thresholds: np.ndarray


def text_features(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (features, values) of each text: its words, and steps of a few measures of its form."""
    for start, end, data, offsets in text_slices(column):
        words = split_words(data, offsets, lower=True)
        row = rows_of(words.first)
        keys, times = np.unique((row.astype(np.uint64) << np.uint64(18)) | (words.hashes >> np.uint64(46)), return_counts=True)
        begins = np.searchsorted(keys, np.arange(end - start + 1, dtype=np.uint64) << np.uint64(18))
        distinct = np.diff(begins)
        upper, digit = (data >= 65) & (data <= 90), (data >= 48) & (data <= 57)
        mark = (data > 32) & (data < 128) & ~upper & ~digit & ~((data >= 97) & (data <= 122))
        sums = [np.concatenate(([0], np.cumsum(flag, dtype=np.int64))) for flag in (upper, digit, mark, data == 10)]
        size = np.maximum(np.diff(offsets), 1)
        count = np.maximum(np.diff(words.first), 1)
        measures = [np.minimum(np.sqrt((s[offsets[1:]] - s[offsets[:-1]]) / size) * 20, 20) for s in sums]
        measures += [distinct / count * 15, np.log2(count), np.minimum(size / count, 30)]
        steps = np.stack([np.round(measure).astype(np.uint64) + np.uint64(1000 * (i + 1)) for i, measure in enumerate(measures)], 1)
        forms = (mix(steps) >> np.uint64(46)).astype(np.int64)
        for i in range(end - start):
            own = slice(begins[i], begins[i + 1])
            values = np.log1p(times[own])
            values = values / max(np.sqrt((values**2).sum()), 1e-9)
            yield np.concatenate(((keys[own] & np.uint64(FEATURES - 1)).astype(np.int64), forms[i])), np.concatenate((values, np.full(len(forms[i]), 0.4)))


def fit_grades(features: list[np.ndarray], values: list[np.ndarray], grades: np.ndarray) -> Model:
    """Maximise the likelihood of grades 0, 1, ... by stochastic gradients with adaptive steps."""
    top = int(grades.max(initial=1))
    share = np.array([(grades >= k).mean() if len(grades) else 0.5 for k in range(1, top + 1)]).clip(0.001, 0.999)
    weights, moved = np.zeros(FEATURES), np.full(FEATURES, 1e-3)
    edges = np.concatenate(([-40.0], np.maximum.accumulate(-np.log(share / (1 - share))), [40.0]))
    random = np.random.default_rng(7)
    for turn in range(_PASSES):
        order = random.permutation(len(grades))
        for at in range(0, len(order), _GROUP):
            group = order[at : at + _GROUP]
            index, value = np.concatenate([features[i] for i in group]), np.concatenate([values[i] for i in group])
            member = np.repeat(np.arange(len(group)), [len(features[i]) for i in group])
            position = np.bincount(member, weights[index] * value, minlength=len(group))
            grade = grades[group]
            reach, beyond = (1 / (1 + np.exp(-np.clip(position - edges[grade + k], -40, 40))) for k in (0, 1))
            slope = 1 - reach - beyond
            used, where = np.unique(index, return_inverse=True)
            step = np.bincount(where, slope[member] * value) - 1e-4 * weights[used]
            moved[used] += step**2
            weights[used] += _RATE * step / np.sqrt(moved[used])
            within = np.maximum(reach - beyond, 1e-6)
            shift = np.bincount(grade + 1, beyond * (1 - beyond) / within, minlength=top + 2) - np.bincount(grade, reach * (1 - reach) / within, minlength=top + 2)
            edges[1:-1] += 0.02 / (1 + turn) * shift[1:-1] / len(group)
            edges[1:-1] = np.maximum.accumulate(edges[1:-1])
    return Model(weights.astype(np.float32), edges[1:-1])


def fit(documents: DataFrame, ratings: DataFrame, rows: int = SAMPLE_ROWS) -> Model:
    """Fit a model to ``ratings`` (doc_id, grade), with grades from 0 up.

    About ``rows`` rated documents are used if there are more.  Rows with a null
    are left out; of repeated ratings the lowest counts.
    """
    ratings = ratings.where("doc_id is not null and grade is not null").groupBy("doc_id").agg(F.min("grade").cast("int").alias("grade"))
    share = min(1.0, rows / max(ratings.count(), 1))
    drawn = F.broadcast(ratings.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            packed = [(index.astype(np.int32).tobytes(), value.astype(np.float32).tobytes()) for index, value in text_features(batch["text"])]
            yield pa.record_batch([batch["doc_id"], batch["grade"], *(pa.array([row[i] for row in packed], pa.binary()) for i in (0, 1))], ["doc_id", "grade", "features", "values"])

    sample = documents.where("text is not null").select("doc_id", "text").join(drawn, "doc_id")
    rated = sample.mapInArrow(features, "doc_id long, grade int, features binary, values binary").toArrow().sort_by("doc_id")
    read = lambda name, kind: [np.frombuffer(x.as_buffer(), kind) for x in rated[name]]
    return fit_grades(read("features", np.int32), read("values", np.float32), rated["grade"].to_numpy().astype(np.int64))


def grade(documents: DataFrame, model: Model) -> DataFrame:
    """Return (doc_id, expected_grade, at_least) for every row.

    ``at_least[k - 1]`` is the chance of grade k or better.  Texts without a
    letter or digit, null ones too, have grade 0 and no chance of a better one.
    """
    def graded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            position = np.array([model.weights[index] @ value for index, value in text_features(batch["text"])]).reshape(-1, 1)
            words = np.array([any(map(str.isalnum, text or "")) for text in batch["text"].to_pylist()]).reshape(-1, 1)
            chances = words / (1 + np.exp(-np.clip(position - model.thresholds, -40, 40)))
            yield pa.record_batch([batch["doc_id"], pa.array(chances.sum(1)), pa.array(list(chances), pa.list_(pa.float64()))], ["doc_id", "expected_grade", "at_least"])

    return documents.select("doc_id", "text").mapInArrow(graded, "doc_id long, expected_grade double, at_least array<double>")


def graded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The expected grade of every document: 0 poor, 1 well written but toxic, 2 good."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = fit(documents, labels.select("doc_id", (F.col("quality") * (2 - F.coalesce("toxic", F.lit(0)))).alias("grade")))
    grades = grade(documents, model)
    return grades.select("doc_id", "expected_grade", F.col("at_least")[0].alias("p_well_written"), F.element_at("at_least", -1).alias("p_good"), (F.col("at_least")[0] >= 0.5).alias("selected"))
