"""Language identification by n-gram filters with a bit for every language.

An n-gram is four consecutive bytes of a text, lower-cased for A-Z, with all
marks and digits read as a space.  It belongs to the languages in whose texts
it is about as frequent as anywhere.  A bit-sliced Bloom filter holds them: each
slot is a mask with one bit per language, and the masks of an n-gram's slots,
combined by AND, name all languages that contain it.  A text's n-grams are
counted by language, chance hits are taken off, and the highest count decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tokens import mix, small_batches, text_slices

#: An n-gram belongs to a language if it makes up so much of its text ...
LEAST_SHARE = 2e-6
#: ... and this part of its share in the language where it is most frequent.
LEAST_PART = 0.25
SLOTS = 1 << 20
_SIZE = 4
_SPACES = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.uint8)
UNKNOWN = "und"


class Filters(NamedTuple):
    """Masks of 64 languages per plane; ``chance`` is how often a foreign n-gram hits each language."""

    languages: list[str]
    masks: np.ndarray
    chance: np.ndarray


def _ngrams(data: np.ndarray) -> np.ndarray:
    data = _SPACES[data].astype(np.uint32)
    count = max(len(data) - _SIZE + 1, 0)
    return sum((data[i : i + count] << np.uint32(8 * i) for i in range(_SIZE)), np.zeros(count, np.uint32))


def _slots(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hashes = mix(grams.astype(np.uint64) + np.uint64(1))
    return (hashes >> np.uint64(44)).astype(np.int64), (hashes & np.uint64(SLOTS - 1)).astype(np.int64)


def fit(documents: DataFrame) -> Filters:
    """Count the n-grams of all rows (text, lang) whose lang is not null, and build the filters."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            langs = np.array(batch["lang"].to_pylist(), object)
            for lang in set(langs):
                for _, _, data, offsets in text_slices(batch["text"].filter(pa.array(langs == lang))):
                    grams = _ngrams(data)
                    seams = (offsets[1:-1, None] - np.arange(1, _SIZE)).ravel()  # where an n-gram would span two texts
                    grams, times = np.unique(np.delete(grams, np.unique(seams[(seams >= 0) & (seams < len(grams))])), return_counts=True)
                    if lang in totals:
                        both = np.concatenate((totals[lang][0], grams))
                        grams, where = np.unique(both, return_inverse=True)
                        times = np.bincount(where, np.concatenate((totals[lang][1], times))).astype(np.int64)
                    totals[lang] = grams, times
        for lang, (grams, times) in totals.items():
            yield pa.record_batch([pa.array([lang] * len(grams)), pa.array(grams.astype(np.int64)), pa.array(times.astype(np.int64))], ["lang", "gram", "times"])

    rows = documents.where("text is not null and lang is not null").select("text", "lang").mapInArrow(counted, "lang string, gram long, times long")
    counts = rows.groupBy("lang", "gram").agg(F.sum("times").alias("times"))
    table = counts.join(F.broadcast(rows.groupBy("lang").agg(F.sum("times").alias("total"))), "lang").select("lang", "gram", (F.col("times") / F.col("total")).alias("share"))
    # Shares add up to 1, so there are at most 1 / LEAST_SHARE rows for each language.
    typical = table.where(F.col("share") >= LEAST_SHARE).toPandas()
    languages = sorted(typical["lang"].unique())
    typical = typical[typical["share"] >= LEAST_PART * typical.groupby("gram")["share"].transform("max")]
    masks = np.zeros((-(-len(languages) // 64), SLOTS), np.uint64)
    chance = np.zeros(len(languages))
    for number, lang in enumerate(languages):
        own = np.zeros(SLOTS, bool)
        for slots in _slots(typical.loc[typical["lang"] == lang, "gram"].to_numpy(np.uint64)):
            own[slots] = True
        masks[number // 64] |= own.astype(np.uint64) << np.uint64(number % 64)
        chance[number] = own.mean() ** 2
    return Filters(languages, masks, chance)


def predict(documents: DataFrame, filters: Filters) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to each row, judged by its whole text.

    The score is the language's part of all corrected counts.  Null texts and
    texts without a letter are ``und`` with score 0.  Ties go to the language
    that is first by name; so do texts too short for an n-gram, with score 0.
    Columns of these names are replaced.
    """
    documents = documents.drop("lang_pred", "score")

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            names, scores = [], []
            for start, _, data, offsets in text_slices(batch["text"]):
                first, second = _slots(_ngrams(data))
                begin = np.minimum(offsets[:-1], len(first))
                end = np.maximum(np.minimum(offsets[1:] - _SIZE + 1, len(first)), begin)
                counts = np.zeros((len(begin), len(filters.languages)))
                for plane, masks in enumerate(filters.masks):
                    found = masks[first] & masks[second]
                    for number in range(64 * plane, min(64 * plane + 64, len(filters.languages))):
                        sums = np.concatenate(([0], np.cumsum((found >> np.uint64(number % 64)) & np.uint64(1), dtype=np.int64)))
                        counts[:, number] = sums[end] - sums[begin]
                corrected = np.maximum(counts - (end - begin)[:, None] * filters.chance, 0) / (1 - filters.chance)
                for i, own in enumerate(corrected):
                    text = batch["text"][start + i].as_py()
                    known = len(own) and any(map(str.isalpha, text or ""))
                    names.append(filters.languages[int(own.argmax())] if known else UNKNOWN)
                    scores.append(float(own.max() / own.sum()) if known and own.any() else 0.0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())], [*batch.schema.names, "lang_pred", "score"])

    schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in documents.schema)
    return documents.mapInArrow(predicted, f"{schema}, lang_pred string, score double")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them; the rest is held out."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    filters = fit(documents.where(~held_out))
    return predict(documents.select("doc_id", "text"), filters).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
