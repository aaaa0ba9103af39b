"""Benchmark items inside training documents, by BM25 search and an overlap check.

The benchmark is the index, every passage of every document is a query.  Scores
are scaled so that a passage with all words of an item scores 1 for it.  As in
block-max WAND, upper bounds rule out most work: a passage whose best case over
all items stays below the threshold is skipped; then blocks of items are
skipped by their own best case; only items of the remaining blocks are scored.
Items above the threshold are then compared with the passage word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tokens import rows_of, small_batches, split_words, text_slices, windows

#: Items of one index; a larger benchmark is searched index by index.
INDEX_ITEMS = 512
BLOCK_ITEMS = 16
#: Share of an item's BM25 weight that a passage must hold to be compared with it.
LEAST_SCORE = 0.6
#: Share of the question's five-word shingles, and of the answer's words, that must occur.
LEAST_OVERLAP = 0.8
SHINGLE = 5
_K1, _B = 1.2, 0.75


class Index(NamedTuple):
    item_ids: np.ndarray
    #: Sorted word hashes, the weight of each for each item, and its highest weight in each block.
    terms: np.ndarray
    weights: np.ndarray
    blocks: np.ndarray
    questions: list[np.ndarray]
    answers: list[np.ndarray]
    #: Words per shingle of each question: five, or all words of a shorter one.
    sizes: list[int]
    #: Words from one passage to the next; passages are twice as long, so that one holds any item whole.
    step: int


def _words(text: str) -> np.ndarray:
    return np.concatenate([split_words(data, offsets, lower=True).hashes for _, _, data, offsets in text_slices(pa.array([text]))])


def _shingles(words: np.ndarray, size: int) -> np.ndarray:
    return np.unique(windows(words, np.array([0, len(words)]), size)[0])


def question_and_answer(text: str) -> tuple[str, str]:
    """The last sentence is the answer; a single sentence is both."""
    body = text.rstrip()
    at = max(body[:-1].rfind(mark) for mark in ".?!\n")
    return (body[: at + 1], body[at + 1 :]) if at > 0 and body[: at + 1].strip() and body[at + 1 :].strip() else (body, body)


def build_index(items: list[tuple[int, str]]) -> Index:
    """Weigh the words of (item_id, text) pairs by BM25; items without words are left out."""
    bags = [(item, text, _words(text)) for item, text in items]
    bags = [bag for bag in bags if len(bag[2])]
    terms = np.unique(np.concatenate([words for _, _, words in bags])) if bags else np.zeros(0, np.uint64)
    counts = np.zeros((len(terms), len(bags)), np.float32)
    for i, (_, _, words) in enumerate(bags):
        np.add.at(counts[:, i], np.searchsorted(terms, words), 1)
    length = counts.sum(0)
    rarity = np.log(1 + (len(bags) - (found := (counts > 0).sum(1)) + 0.5) / (found + 0.5))
    weights = rarity[:, None] * counts * (_K1 + 1) / (counts + _K1 * (1 - _B + _B * length / max(length.mean() if len(bags) else 1, 1)))
    weights = (weights / np.maximum(weights.sum(0), 1e-9)).astype(np.float32)
    edges = np.arange(0, max(len(bags), 1), BLOCK_ITEMS)
    blocks = np.maximum.reduceat(weights, edges, axis=1) if len(bags) else np.zeros((0, 1), np.float32)
    parts = [tuple(map(_words, question_and_answer(text))) for _, text, _ in bags]
    sizes = [min(SHINGLE, len(question)) for question, _ in parts]
    return Index(
        np.array([item for item, _, _ in bags], np.int64), terms, weights, blocks,
        [_shingles(question, size) for (question, _), size in zip(parts, sizes, strict=True)], [np.unique(answer) for _, answer in parts], sizes, int(max(length, default=1)),
    )


def search(index: Index, words: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, float, float, float]]:
    """Yield (text, item, score, question overlap, answer overlap) of the items that the texts hold."""
    at = np.searchsorted(index.terms, words)
    known = np.flatnonzero(index.terms[np.minimum(at, len(index.terms) - 1)] == words)
    text = rows_of(first)[known]
    # The passages of a text are numbered from its first; every word lies in two of them.
    base = np.concatenate(([0], np.cumsum(np.diff(first) // index.step + 2)))
    passage = base[text] + (known - first[text]) // index.step
    pairs = np.unique(np.concatenate((passage, passage + 1)) * len(index.terms) + np.tile(at[known], 2))
    passage, term = pairs // len(index.terms), pairs % len(index.terms)
    best = np.bincount(passage, index.blocks.max(1)[term], minlength=base[-1])
    use = best[passage] >= LEAST_SCORE
    passage, term = passage[use], term[use]
    starts = np.flatnonzero(np.concatenate(([True], passage[1:] != passage[:-1]))) if len(passage) else np.zeros(0, int)
    bounds = np.add.reduceat(index.blocks[term], starts, axis=0) if len(starts) else np.zeros((0, 1))
    ends = np.append(starts[1:], len(passage))
    for which, block in zip(*np.nonzero(bounds >= LEAST_SCORE), strict=True):
        items = slice(block * BLOCK_ITEMS, (block + 1) * BLOCK_ITEMS)
        scores = index.weights[term[starts[which] : ends[which]], items].sum(0)
        for item in np.flatnonzero(scores >= LEAST_SCORE):
            number = passage[starts[which]]
            row = int(np.searchsorted(base, number, side="right")) - 1
            begin = first[row] + (number - base[row] - 1) * index.step
            own = words[max(begin, first[row]) : min(begin + 2 * index.step, first[row + 1])]
            question, answer = index.questions[items.start + item], index.answers[items.start + item]
            shingles = windows(own, np.array([0, len(own)]), index.sizes[items.start + item])[0]
            yield row, items.start + item, float(scores[item]), float(np.isin(question, shingles).mean()), float(np.isin(answer, own).mean())


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return (doc_id, item_id, score, question_overlap, answer_overlap), a row for each item that a document holds.

    Whole texts are searched, case-insensitively for A-Z.  Null and empty texts
    and items match nothing.  Repeated rows give repeated rows.  The benchmark
    is read in parts of ``INDEX_ITEMS`` items, so its size is not limited.
    """
    items = benchmark.where("item_id is not null and text is not null").select("item_id", "text").distinct()
    parts = -(-items.count() // INDEX_ITEMS)
    numbered = items.withColumn("part", F.pmod(F.xxhash64("item_id", "text"), F.lit(max(parts, 1))))
    schema = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"
    found = None
    for part in range(max(parts, 1)):
        index = build_index(sorted((row.item_id, row.text) for row in numbered.where(F.col("part") == part).collect()))
        leaks = documents.select("doc_id", "text").mapInArrow(_search_with(index), schema)
        found = leaks if found is None else found.unionByName(leaks)
    return found


def _search_with(index: Index):
    def leaks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            best: dict[tuple[int, int], tuple[float, float, float]] = {}
            for start, _, data, offsets in text_slices(batch["text"]) if len(index.terms) else ():
                words = split_words(data, offsets, lower=True)
                for row, item, *found in search(index, words.hashes, words.first):
                    if min(found[1:]) >= LEAST_OVERLAP:
                        best[start + row, item] = max(best.get((start + row, item), (0.0, 0.0, 0.0)), tuple(found))
            rows = [row for row, _ in best]
            columns = [pa.array([values[i] for values in best.values()], pa.float64()) for i in range(3)]
            yield pa.record_batch([batch["doc_id"].take(pa.array(rows, pa.int64())), pa.array(index.item_ids[[item for _, item in best]] if best else [], pa.int64()), *columns], ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

    return leaks


def leaked_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark item that a document contains."""
    return find_leaks(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
