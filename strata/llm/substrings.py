"""Removal of passages that repeat across documents, found by recompression.

Words are symbols.  Each round names runs of one symbol, then pairs of a left
and a right symbol, by hashes of their parts, so that all tasks give equal parts
of texts equal names without exchanging a dictionary.  Inside a repeated
passage the symbols depend on the passage alone.  The function keeps track of
the words that each symbol depends on.

1. Every window of words is named by one such inner symbol with its context.
2. Only windows whose name occurs in several places are opened, that is,
   hashed as a whole and compared.
3. A word goes if an opened window that covers it also starts in a document
   with a smaller id.

Step 2 only saves work: windows without any inner symbol are named by all their
words, so no repeat is missed.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from strata.llm.shared import sized, stored
from strata.llm.tokens import mix, rows_of, small_batches, span_hashes, split_words, text_slices, windows

_COUNTS = StructType().add("n_words", "long").add("n_removed", "long").add("kept", "string").add("spans", ArrayType(IntegerType()))
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)


class _Symbols(NamedTuple):
    names: np.ndarray
    #: A symbol depends on the words ``low:high`` and on no others.
    low: np.ndarray
    high: np.ndarray
    #: The bounds of its text.
    start: np.ndarray
    end: np.ndarray

    def low_with_previous(self, at: np.ndarray) -> np.ndarray:
        """``low`` of the symbols before; before the first one of a text, a place outside the text."""
        before = np.maximum(at - 1, 0)
        return np.where((at > 0) & (self.start[before] == self.start[at]), self.low[before], self.start[at] - 1)

    def high_with_next(self, at: np.ndarray) -> np.ndarray:
        after = np.minimum(at + 1, len(self.names) - 1)
        return np.where((after > at) & (self.start[after] == self.start[at]), self.high[after], self.end[at] + 1)


def _runs(symbols: _Symbols) -> _Symbols:
    names, start = symbols.names, symbols.start
    heads = np.flatnonzero(np.concatenate(([True], (names[1:] != names[:-1]) | (start[1:] != start[:-1]))))
    tails = np.append(heads[1:], len(names)) - 1
    lengths = (tails - heads + 1).astype(np.uint64)
    named = np.where(lengths > 1, mix(names[heads] + lengths), names[heads])
    return _Symbols(named, symbols.low_with_previous(heads), symbols.high_with_next(tails), start[heads], symbols.end[heads])


def _pairs(symbols: _Symbols) -> _Symbols:
    names, start = symbols.names, symbols.start
    left = (names & np.uint64(1)) == 1
    joins = np.append(left[:-1] & ~left[1:] & (start[1:] == start[:-1]), False)
    stays = np.flatnonzero(~np.concatenate(([False], joins[:-1])))
    named = np.where(joins[stays], mix(names[stays] * np.uint64(3) + names[np.minimum(stays + 1, len(names) - 1)]), names[stays])
    low = np.where(left[stays], symbols.low[stays], symbols.low_with_previous(stays))
    high = np.where(left[stays], symbols.high_with_next(stays), symbols.high[stays])
    return _Symbols(named, low, high, start[stays], symbols.end[stays])


def window_names(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every window of ``size`` words: its name, its hash; then where each text's windows begin."""
    whole, begins = windows(words, first, size)
    if not len(whole):
        return whole, whole, begins
    position = np.arange(len(words))
    ends = np.repeat(first[1:], np.diff(first))
    symbols = _Symbols(words, position, position + 1, np.repeat(first[:-1], np.diff(first)), ends)
    for _ in range(max(1, int(math.log(size / 4, 3)))):
        symbols = _pairs(_runs(symbols))
    low, high = symbols.low, symbols.high
    fits = (high - low <= size) & (low >= symbols.start) & (high <= symbols.end)
    low, high = low[fits], high[fits]
    names = span_hashes(words, low, high)
    at = np.flatnonzero(position[: len(words) - size + 1] + size <= ends[: len(words) - size + 1])
    begin = np.searchsorted(low, at, side="left")
    end = np.searchsorted(high, at + size, side="right")
    lowest, result, width, count = names, np.full(len(at), _NONE), 1, end - begin
    while width <= size and len(lowest):
        use = (count >= width) & (count < 2 * width)
        result[use] = np.minimum(lowest[begin[use]], lowest[end[use] - width])
        lowest = np.minimum(lowest[:-width], lowest[width:]) if len(lowest) > width else lowest[:0]
        width *= 2
    return np.where(result == _NONE, whole, result), whole, begins


def remove_repeats(documents: DataFrame, size: int = 13) -> DataFrame:
    """Return (row, n_words, n_removed, kept, spans) for every row of ``documents``; ``row`` holds its columns.

    Words are split at ASCII white space.  A window is ``size`` consecutive
    words of one document; words covered by a window that also starts in a
    document with a smaller doc_id go.  ``kept`` joins the others by one space.
    ``spans`` has the first character and the end of each stretch that goes, for ``without_spans``.
    Null and empty texts have no words and an empty ``kept``.  Rows with one
    doc_id count as one document.  Rows without doc_id lose nothing and make no
    other row lose anything.
    """
    carried = F.struct(*(documents[name] for name in documents.columns if name != "text")).alias("row")
    rows = documents.select("doc_id", "text", F.xxhash64("text").alias("text_key"), carried)
    documents = rows.drop("row")
    key = ["doc_id", "text_key"]
    digests = stored(documents.where("doc_id is not null and text is not null").select(*key, F.md5("text").alias("digest")))
    copies = digests.groupBy("digest").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low != high")
    copies = sized(stored(digests.join(copies, "digest").where("doc_id > low").select(*key).distinct()))
    single = documents.where("doc_id is not null and text is not null").join(copies, key, "left_anti")

    shared = _shared_names(single, size).groupBy(*key).agg(F.collect_set("name").alias("names"))
    opened = stored(single.join(shared, key).mapInArrow(_opened(size), "doc_id long, text_key long, place int, hash long"))
    earliest = opened.groupBy("hash").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low != high").drop("high")
    earliest = sized(stored(earliest))  # stored, so that the join below can split a passage that very many documents share
    repeats = opened.join(earliest, "hash").where("doc_id > low").groupBy(*key).agg(F.sort_array(F.collect_set("place")).alias("places"))
    cuts = stored(repeats.mapInArrow(_cuts(size), "doc_id long, text_key long, cuts array<int>"))
    cuts = cuts.unionByName(copies.select(*key, F.array(F.lit(0), F.lit(-1)).alias("cuts")))
    cuts = sized(stored(cuts), "cuts")
    rows = rows.join(cuts, key, "left").select("row", "text", "cuts")
    kept = rows.mapInArrow(_without(size), StructType([*rows.schema.fields[:2], *_COUNTS.fields]))
    return kept.withColumn("row", F.col("row").withField("text", F.col("text"))).drop("text")


def _shared_names(documents: DataFrame, size: int) -> DataFrame:
    """Rows (doc_id, text_key, name) of window names that occur more than once.

    Sorting by name and document spreads a very common name over several tasks.
    Rows at the edge of a batch can't see their neighbour and count as shared,
    which opens a few windows in vain.
    """
    def names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            for start, end, data, offsets in text_slices(batch["text"]):
                words = split_words(data, offsets)
                found, _, begins = window_names(words.hashes, words.first, size)
                row = rows_of(begins)
                new = np.concatenate(([True], (found[1:] != found[:-1]) | (row[1:] != row[:-1])))[: len(found)]
                rows = pa.array(row[new] + start)
                yield pa.record_batch([batch["doc_id"].take(rows), batch["text_key"].take(rows), pa.array(found[new].view(np.int64))], ["doc_id", "text_key", "name"])

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            name = batch["name"].to_numpy(zero_copy_only=False)
            same = np.concatenate(([True], name[1:] == name[:-1], [True]))
            yield batch.filter(pa.array((same[1:] | same[:-1])[: len(name)]))

    schema = "doc_id long, text_key long, name long"
    return documents.mapInArrow(names, schema).repartitionByRange("name", "doc_id").sortWithinPartitions("name").mapInArrow(shared, schema)


def _opened(size: int):
    def windows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            for start, end, data, offsets in text_slices(batch["text"]):
                words = split_words(data, offsets)
                found, whole, begins = window_names(words.hashes, words.first, size)
                for i in range(end - start):
                    own = slice(begins[i], begins[i + 1])
                    places = np.flatnonzero(np.isin(found[own], batch["names"][start + i].values.to_numpy(zero_copy_only=False).view(np.uint64)))
                    if len(places):
                        row = pa.array(np.full(len(places), start + i))
                        yield pa.record_batch([batch["doc_id"].take(row), batch["text_key"].take(row), pa.array(places.astype(np.int32)), pa.array(whole[own][places].view(np.int64))], ["doc_id", "text_key", "place", "hash"])

    return windows_of


def _cuts(size: int):
    """Turn the sorted places of windows into the bounds of the stretches they cover."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cuts = []
            for places in batch["places"]:
                places = places.values.to_numpy(zero_copy_only=False)
                gap = np.flatnonzero(np.diff(places) > size)
                cuts.append(np.column_stack((places[np.append(0, gap + 1)], places[np.append(gap, len(places) - 1)] + size)).ravel())
            yield pa.record_batch([batch["doc_id"], batch["text_key"], pa.array(cuts, pa.list_(pa.int32()))], ["doc_id", "text_key", "cuts"])

    return merge


def _stretches(data: bytes, keep: np.ndarray) -> list[int]:
    """Where each run of words that are not kept begins and ends, in characters."""
    places = np.array([word.span() for word in re.finditer(rb"\S+", data)])
    edges = np.flatnonzero(np.diff(np.concatenate(([True], keep, [True]))))
    bounds = np.column_stack((places[edges[::2], 0], places[edges[1::2] - 1, 1])).ravel()
    return np.cumsum([len(data[begin:end].decode()) for begin, end in zip([0, *bounds[:-1]], bounds, strict=True)]).tolist()


def without_spans(text: Column, spans: Column) -> Column:
    """The text without the stretches that ``spans`` marks; all else stays as it is, white space too."""
    bounds = F.concat(F.array(F.lit(0)), spans, F.array(F.length(text)))
    parts = F.transform(F.sequence(F.lit(0), F.size(spans), F.lit(2)), lambda i: F.substr(text, bounds[i] + 1, bounds[i + 1] - bounds[i]))
    return F.array_join(parts, "")


def _without(size: int):
    """Cut the stretches out; an end of -1 stands for the whole text of a copy."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            counts, removed, kept, spans = [], [], [], []
            for text, cuts in zip(batch["text"], batch["cuts"], strict=True):
                data = text.as_buffer().to_pybytes() if text.is_valid else b""
                words = data.split()
                keep = np.ones(len(words), bool)
                if cuts.is_valid and len(words) >= size:
                    bounds = cuts.values.to_numpy(zero_copy_only=False)
                    for begin, end in zip(bounds[::2], bounds[1::2], strict=True):
                        keep[begin : None if end < 0 else end] = False
                counts.append(len(words))
                removed.append(len(words) - int(keep.sum()))
                kept.append(b" ".join(compress(words, keep) if removed[-1] else words))
                spans.append(_stretches(data, keep) if removed[-1] else [])
            yield pa.record_batch([batch["row"], batch["text"], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(spans, pa.list_(pa.int32()))], ["row", "text", *_COUNTS.names])

    return cut


def repeated_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document once words of repeated 13-word windows are gone, as a digest."""
    kept = remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"), size=13)
    return kept.select("row.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
