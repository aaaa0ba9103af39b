"""Toxicity scores from a lexicon that also catches misspelled terms.

The lexicon is learned from labelled documents: whole words, and stems that
start several words.  It is held as a trie.  A Levenshtein automaton runs over
the trie: a state is the set of trie nodes that the letters so far can reach,
each with the edits spent.  States are computed when first met and then kept,
so most words cost one table lookup per letter and end early.

The words around a term tell quotation from abuse: a quoted or reported term
counts for little, one that addresses somebody counts for more.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.shared import stored
from strata.llm.tokens import small_batches

#: About so many labelled rows are drawn, by a hash of doc_id, to fit the model.
SAMPLE_ROWS = 50_000
#: A term is this many times likelier in toxic documents than in others.
LEAST_RATIO = 8.0
#: A term is in this many toxic documents; fewer do where there are few, but rare words are toxic by chance among many.
LEAST_DOCUMENTS = 8
#: A word that looks like a term is harmless if its share of toxic documents is less than this many times that of others.
HARMLESS_RATIO = 4.0
#: Words to either side of a term that make up its context.
CONTEXT = 6
QUOTES = "\"'`“”„«»‘’‹›"
PUNCTUATION = QUOTES + ".,;:!?()[]{}*_-–—…<>/\\|#@&%+=~^"
#: Words that report what others said, and words that address somebody (English, German, French, Spanish).
REPORTING = frozenset("said says called wrote quoted quote word term slur sagte nannte schrieb wort zitat dit écrit mot terme citation dijo llamó escribió palabra cita".split())
ADDRESSING = frozenset("you your you're u du dich dein ihr euch tu toi vous tú te usted ustedes".split())
#: At most so many words are remembered as harmless by a worker.
_REMEMBERED = 300_000
_STEM, _WORD = 0, 1


class Model(NamedTuple):
    """Terms with their weights, words that only look like terms, and the weights of the features."""

    stems: dict[str, float]
    words: dict[str, float]
    harmless: frozenset[str]
    weights: tuple[float, ...]


def edits_allowed(term: str) -> int:
    return 0 if len(term) < 5 else 1 if len(term) < 9 else 2


class Matcher:
    """Finds the heaviest term that a word spells, allowing for edits in whole words."""

    def __init__(self, stems: dict[str, float], words: dict[str, float]):
        self._next: list[dict[str, int]] = [{}]
        self._ends: dict[int, float] = {}
        self._stems: dict[int, float] = {}
        self._reach = [0]
        for kind, terms in ((_STEM, stems), (_WORD, words)):
            for term, weight in terms.items():
                node, allowed = 0, edits_allowed(term) if kind else 0
                for letter in term:
                    self._reach[node] = max(self._reach[node], allowed)
                    if letter not in self._next[node]:
                        self._next[node][letter] = len(self._next)
                        self._next.append({})
                        self._reach.append(0)
                    node = self._next[node][letter]
                self._reach[node] = max(self._reach[node], allowed)
                ends = self._ends if kind else self._stems
                ends[node] = max(weight, ends.get(node, 0.0))
        self._allowed = {node: edits_allowed(term) for term in words for node in [self._node(term)]}
        self._states: dict[frozenset, int] = {}
        self._sets: list[frozenset] = []
        self._moves: list[dict[str, int]] = []
        self._value: list[tuple[float, float]] = []
        self._start = self._state({(0, 0)})

    def _node(self, term: str) -> int:
        node = 0
        for letter in term:
            node = self._next[node][letter]
        return node

    def _state(self, reached: Iterable[tuple[int, int]]) -> int:
        best: dict[int, int] = {}
        todo = list(reached)
        while todo:
            node, edits = todo.pop()
            if edits > self._reach[node] or best.get(node, 9) <= edits:
                continue
            best[node] = edits
            todo += [(child, edits + 1) for child in self._next[node].values()]
        key = frozenset(best.items())
        if key not in self._states:
            self._states[key] = len(self._sets)
            self._sets.append(key)
            self._moves.append({})
            stem = max((self._stems[n] for n, e in key if e == 0 and n in self._stems), default=0.0)
            word = max((self._ends[n] * 0.8**e for n, e in key if n in self._ends and e <= self._allowed[n]), default=0.0)
            self._value.append((stem, word))
        return self._states[key]

    def weight(self, word: str) -> float:
        state, stem = self._start, 0.0
        for letter in word:
            moves = self._moves[state]
            if letter not in moves:
                reached = [(self._next[n][letter], e) for n, e in self._sets[state] if letter in self._next[n]]
                reached += [(n, e + 1) for n, e in self._sets[state]]
                reached += [(child, e + 1) for n, e in self._sets[state] for child in self._next[n].values()]
                moves[letter] = self._state(reached)
            state = moves[letter]
            stem = max(stem, self._value[state][0])
            if not self._sets[state]:
                return stem
        return max(stem, self._value[state][1])


def context_factor(words: list[str], at: int) -> float:
    """How much a term counts among the words around it."""
    before, after = words[max(0, at - CONTEXT) : at + 1], words[at : at + CONTEXT + 1]
    near = {word.strip(PUNCTUATION) for word in before + after}
    quoted = any(word[0] in QUOTES for word in before) and any(word.rstrip(".,;:!?")[-1:] in QUOTES for word in after if word.rstrip(".,;:!?"))
    if quoted or near & REPORTING:
        return 0.25
    return 1.5 if near & ADDRESSING else 1.0


def _features(model: Model):
    """A function from texts to rows of three features: all evidence, evidence by length, the heaviest term."""
    matcher = Matcher(model.stems, model.words)
    harmless: set[str] = set()
    terms: dict[str, float] = {}

    def features(texts: Iterable[str | None]) -> np.ndarray:
        rows = []
        for text in texts:
            words = (text or "").lower().split()
            distinct = set(words)
            for word in distinct - harmless:
                if word not in terms:
                    core = word.strip(PUNCTUATION)
                    if core and core not in model.harmless and (weight := matcher.weight(core)):
                        terms[word] = weight
                    else:
                        harmless.add(word)
            found = [(terms[word] * context_factor(words, at)) for at, word in enumerate(words) if word in terms] if not distinct <= harmless else []
            rows.append((np.log1p(sum(found)), np.log1p(100 * sum(found) / max(len(words), 20)), max(found, default=0.0)))
            if len(harmless) > _REMEMBERED:
                harmless.clear()
        return np.array(rows, float).reshape(-1, 3)

    return features


def _fit_logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    """Newton's method for logistic regression with a little shrinkage."""
    x = np.column_stack((np.ones(len(x)), x))
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - 0.1 * weights
        bend = (x.T * (p * (1 - p) + 1e-9)) @ x + 0.1 * np.eye(len(weights))
        weights += np.linalg.solve(bend, slope)
    return tuple(float(w) for w in weights)


def fit(documents: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> Model:
    """Learn a model from the texts of ``documents`` and the 0/1 marks ``toxic`` of ``labels``.

    About ``rows`` labelled documents are used if there are more.  Rows with a
    null in doc_id, text or toxic are left out; of repeated marks the highest
    counts.  Without toxic examples every score is 0.
    """
    marks = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg((F.max("toxic") > 0).cast("int").alias("toxic"))
    share = min(1.0, rows / max(labels.count(), 1))
    marks = F.broadcast(marks.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)))
    sample = stored(documents.where("text is not null").select("doc_id", "text").join(marks, "doc_id").select("text", "toxic").repartition(24))
    total = {row.toxic: row["count"] for row in sample.groupBy("toxic").count().collect()}
    toxic, clean = total.get(1, 0), total.get(0, 0)
    if not toxic:
        return Model({}, {}, frozenset(), (-30.0, 0.0, 0.0, 0.0))

    word = F.regexp_replace("word", r"^[\p{P}\p{S}]+|[\p{P}\p{S}]+$", "")
    words = sample.select("toxic", F.explode(F.array_distinct(F.split(F.lower("text"), r"\s+"))).alias("word")).select("toxic", word.alias("word")).where("length(word) between 3 and 40")
    counts = stored(words.groupBy("word").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")))
    starts = counts.select(F.explode(F.expr("transform(sequence(4, least(length(word), 10)), n -> substring(word, 1, n))")).alias("term"), "bad", "good").where("length(term) >= 4")
    starts = starts.groupBy("term").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).withColumn("kind", F.lit(_STEM))
    terms = starts.unionByName(counts.select(F.col("word").alias("term"), "bad", "good").withColumn("kind", F.lit(_WORD)))
    ratio = ((F.col("bad") + 0.5) / (toxic + 1)) / ((F.col("good") + 0.5) / (clean + 1))
    found = terms.where((F.col("bad") >= max(3, min(LEAST_DOCUMENTS, toxic // 100))) & (ratio >= LEAST_RATIO)).select("term", "kind", F.log(ratio).alias("weight")).collect()

    stems: dict[str, float] = {}
    for row in sorted((r for r in found if r.kind == _STEM), key=lambda r: (len(r.term), r.term)):
        if all(stems.get(row.term[:n], 0.0) < row.weight - 0.7 for n in range(4, len(row.term))):
            stems[row.term] = row.weight
    whole = {row.term: row.weight for row in found if row.kind == _WORD}
    matcher = Matcher({}, whole)

    def lookalikes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = [word for word in batch["word"].to_pylist() if word not in whole and matcher.weight(word)]
            yield pa.record_batch([pa.array(near, pa.string())], ["word"])

    seen = counts.where(F.col("bad") * clean < HARMLESS_RATIO * toxic * F.col("good")).select("word").mapInArrow(lookalikes, "word string")
    draft = Model(stems, whole, frozenset(row.word for row in seen.collect()), ())

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = _features(draft)
        for batch in small_batches(batches):
            yield pa.record_batch([batch["toxic"], *map(pa.array, features(batch["text"].to_pylist()).T)], ["toxic", "a", "b", "c"])

    table = np.array(sample.mapInArrow(measured, "toxic int, a double, b double, c double").collect(), float)
    return draft._replace(weights=_fit_logistic(table[:, 1:], table[:, 0]))


def score(documents: DataFrame, model: Model, column: str = "score") -> DataFrame:
    """Add a score (0 to 1) for the whole text of each row; null and empty texts get that of a text without terms.

    It replaces a ``column`` that the rows already have.
    """
    documents = documents.drop(column)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = _features(model)
        for batch in small_batches(batches):
            x = features(batch["text"].to_pylist())
            scores = 1 / (1 + np.exp(-np.clip(model.weights[0] + x @ np.array(model.weights[1:]), -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, column])

    schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in documents.schema)
    return documents.mapInArrow(scored, f"{schema}, `{column}` double")


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels; the rest is held out."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = fit(documents, spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out))
    return score(documents, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
