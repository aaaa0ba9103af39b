"""Groups of near-equal embeddings, by a small-world graph over landmarks.

A bounded sample of the vectors serves as landmarks, which a hierarchical
navigable small-world graph connects.  Every vector of the table is led by the
graph to its nearest landmarks, and vectors that share a landmark are compared.
So the work of a vector hardly grows with the table.  The graph is tried with
pairs at the very limit of being linked, and has fewer landmarks if too many of
them share none.  Cosines are verified in double precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, LongType, StructField, StructType

from strata.llm.components import connected_components
from strata.llm.shared import stored

#: There are so many landmarks for the square root of the number of vectors, up to a limit that is lower for long vectors.
LANDMARKS = 2
MOST_LANDMARKS = 2048
_SAMPLE_NUMBERS = 2**22
#: Landmarks that a vector hangs on, and the beam of the search for them.
HOMES = 6
REACH = 32
#: Landmarks with a higher cosine than this would divide a group of near copies, so one of them is left out.
APART = 0.9
#: Vectors with which the landmarks are tried.
TRIALS = 512
#: Tasks compare about so many vectors, and hold so many numbers of a crowded landmark's vectors at once.
TASK_ROWS = 100_000
LEAST_TASKS = 12
PART_NUMBERS = 2**20
NEIGHBOURS = 12
BEAM = 24
#: Queries of each round that the audit compares with the whole graph, and the recall it asks of every one.
AUDITED = 32
LEAST_RECALL = 0.99
_BLOCK = 256
#: Beams wider than this part of a graph give way to comparing with all of it.
_WIDE = 0.25
#: Cosines in single precision that are this near to the limit are taken again in double precision.
_DOUBT = 1e-5


def _spread(vectors: np.ndarray, near: np.ndarray, scores: np.ndarray, most: int) -> np.ndarray:
    """From candidates sorted by falling score, pick those closer to the vector than to any one picked before."""
    chosen = np.full((len(near), most), -1, np.int32)
    filled = np.zeros(len(near), np.int64)
    among = np.einsum("bid,bjd->bij", vectors[near], vectors[near])
    picked = np.zeros(near.shape, bool)
    for i in range(near.shape[1]):
        hidden = np.where(picked, among[:, i], -np.inf).max(1) > scores[:, i]
        take = np.flatnonzero((near[:, i] >= 0) & ~hidden & (filled < most))
        chosen[take, filled[take]] = near[take, i]
        picked[take, i] = True
        filled[take] += 1
    return chosen


class Graph:
    """A small-world graph of unit vectors with ever sparser layers on top."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        random = np.random.default_rng(len(vectors))
        height = np.minimum(random.exponential(1 / np.log(NEIGHBOURS), len(vectors)).astype(int), 8)
        order = np.argsort(-height, kind="stable")
        self.entry = order[0]
        self.layers: list[np.ndarray] = []
        for level in range(height[self.entry], -1, -1):
            links = np.full((len(vectors), NEIGHBOURS * (1 if level else 2)), -1, np.int32)
            self.layers.append(links)
            self._fill(links, order[: np.count_nonzero(height >= level)])

    def _fill(self, links: np.ndarray, members: np.ndarray) -> None:
        """Insert vectors in groups that double in size, each linked with those before it and with one another."""
        done = 1
        while done < len(members):
            group = members[done : done + min(done, _BLOCK)]
            found, scores = self.search(self.vectors[group], 2 * BEAM)
            own = self.vectors[group] @ self.vectors[group].T
            np.fill_diagonal(own, -np.inf)
            scores = np.concatenate((scores, own), 1)
            found = np.concatenate((found, np.broadcast_to(group, own.shape)), 1)
            self._link(links, group, found, scores)
            source, target = np.repeat(group, links.shape[1]), links[group].ravel()
            source, target = source[target >= 0], target[target >= 0]
            self._link_back(links, source, target)
            done += len(group)

    def _link(self, links: np.ndarray, at: np.ndarray, found: np.ndarray, scores: np.ndarray) -> None:
        best = np.argsort(-scores, axis=1)[:, : 3 * NEIGHBOURS]
        found, scores = np.take_along_axis(found, best, 1), np.take_along_axis(scores, best, 1)
        links[at] = _spread(self.vectors, np.where(np.isfinite(scores), found, -1), scores, links.shape[1])

    def _link_back(self, links: np.ndarray, source: np.ndarray, target: np.ndarray) -> None:
        score = np.einsum("id,id->i", self.vectors[source], self.vectors[target])
        order = np.lexsort((-score, target))
        source, target = source[order], target[order]
        heads = np.flatnonzero(np.concatenate(([True], target[1:] != target[:-1])))
        place = np.arange(len(target)) - np.repeat(heads, np.diff(np.append(heads, len(target))))
        new = np.full((len(heads), NEIGHBOURS), -1, np.int32)
        keep = place < NEIGHBOURS
        new[(np.cumsum(np.isin(np.arange(len(target)), heads)) - 1)[keep], place[keep]] = source[keep]
        at = target[heads]
        new[(new[:, :, None] == links[at][:, None, :]).any(2)] = -1
        found = np.concatenate((links[at], new), 1)
        scores = np.where(found >= 0, np.einsum("bid,bd->bi", self.vectors[found], self.vectors[at]), -np.inf)
        self._link(links, at, found, scores)

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The best vectors found for each query, and their cosines, best first; -1 where there are fewer."""
        start = np.full((len(queries), 1), self.entry, np.int32)
        for links in self.layers[:-1]:
            start = self._walk(links, queries, start, 4)[0]
        return self._walk(self.layers[-1], queries, start, beam)

    def _walk(self, links: np.ndarray, queries: np.ndarray, start: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        rows = np.arange(len(queries))
        seen = np.zeros((len(queries), len(self.vectors) + 1), bool)  # the last column stands for "none"
        seen[rows[:, None], start] = True
        scores = np.where(start >= 0, np.einsum("bid,bd->bi", self.vectors[start], queries), -np.inf).astype(np.float32)
        found, fresh = start, start >= 0
        result = np.full((len(queries), beam), -1, np.int32), np.full((len(queries), beam), -np.inf, np.float32)
        while len(rows):
            order = np.argsort(-np.where(fresh, scores, -np.inf), axis=1)[:, :3]
            take = np.take_along_axis(fresh, order, 1)
            np.put_along_axis(fresh, order, False, 1)
            nodes = np.where(take, np.take_along_axis(found, order, 1), -1)
            near = np.where(nodes[:, :, None] >= 0, links[nodes], -1).reshape(len(rows), -1)
            near = np.sort(near, 1)
            new = (near >= 0) & ~seen[rows[:, None], near]
            new[:, 1:] &= near[:, 1:] != near[:, :-1]
            seen[rows[:, None], near] = True
            more = np.where(new, np.einsum("bid,bd->bi", self.vectors[near], queries[rows]), -np.inf)
            found, scores, fresh = np.concatenate((found, near), 1), np.concatenate((scores, more), 1), np.concatenate((fresh, new), 1)
            best = np.argsort(-scores, axis=1)[:, :beam]
            found, scores, fresh = (np.take_along_axis(x, best, 1) for x in (found, scores, fresh))
            ended = ~fresh.any(1)
            if ended.any():
                width = found.shape[1]
                result[0][rows[ended], :width], result[1][rows[ended], :width] = np.where(np.isfinite(scores[ended]), found[ended], -1), scores[ended]
                rows, found, scores, fresh = rows[~ended], found[~ended], scores[~ended], fresh[~ended]
        return result


def linked(graph: Graph, queries: np.ndarray, least: float, beam: int) -> tuple[np.ndarray, np.ndarray, int]:
    """All (query, vector) pairs with a cosine of about ``least`` or more, and the beam to begin the next block with.

    A query ends in the first round that leaves its beam partly unlinked.  Some of those that end are audited in
    every round.  If one of them lacks links, the round is repeated with a wider beam.
    """
    size = len(graph.vectors)
    todo, rows, nodes = np.arange(len(queries)), [], []
    width = beam
    while len(todo) > AUDITED and width < _WIDE * size:
        found, scores = graph.search(queries[todo], width)
        hits = scores >= least
        full = hits.all(1)
        ended = np.flatnonzero(~full)
        sample = ended[:: max(1, len(ended) // AUDITED)]
        wanted = (queries[todo[sample]] @ graph.vectors.T >= least).sum(1)
        if (hits[sample].sum(1) < LEAST_RECALL * wanted).any():
            width *= 2
            beam = width if len(todo) == len(queries) else beam
            continue
        row, place = np.nonzero(hits & ~full[:, None])
        rows.append(todo[row])
        nodes.append(found[row, place])
        todo, width = todo[full], 4 * width
    if len(todo):
        row, node = np.nonzero(queries[todo] @ graph.vectors.T >= least)
        rows.append(todo[row])
        nodes.append(node)
    return np.concatenate(rows), np.concatenate(nodes), max(BEAM, beam // 2)


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Give the ends of all pairs, and all that share their labels, the smallest label among them."""
    while len(a):
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        label = label[label]
        differ = label[a] != label[b]
        a, b = a[differ], b[differ]
    while (label[label] != label).any():
        label = label[label]
    return label


def _apart(vectors: np.ndarray) -> Graph:
    """A graph over the vectors without those that have a cosine of ``APART`` with an earlier one that stays."""
    graph, beam, stays = Graph(vectors), BEAM, np.ones(len(vectors), bool)
    for at in range(0, len(vectors), _BLOCK):
        block = vectors[at : at + _BLOCK]
        row, node, beam = linked(graph, block, APART, beam)
        row, node = row[node < at + row], node[node < at + row]
        order = np.argsort(row, kind="stable")
        for i, near in enumerate(np.split(node[order], np.searchsorted(row[order], np.arange(1, len(block))))):
            stays[at + i] = not stays[near].any()
    return graph if stays.all() else Graph(vectors[stays])


def homes(graph: Graph, queries: np.ndarray) -> np.ndarray:
    """The landmarks that each query hangs on, nearest first; -1 where there are fewer."""
    found = [graph.search(queries[at : at + _BLOCK], REACH)[0][:, :HOMES] for at in range(0, len(queries), _BLOCK)]
    return np.concatenate(found)


def landmarks(vectors: np.ndarray, trials: np.ndarray, least: float) -> Graph:
    """A graph over as many of the vectors as let near-equal ones share a landmark.

    Each of ``trials`` gets a twin with a cosine of ``least``, off in the
    direction of another one.  The landmarks are halved until nearly all twins
    share one; a single landmark has everything compared.
    """
    aside = np.roll(trials, 1, 0)
    aside = aside - np.einsum("id,id->i", aside, trials)[:, None] * trials
    twins = least * trials + np.sqrt(1 - least**2) * aside / np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-9)
    while True:
        graph = _apart(vectors)
        if len(vectors) == 1 or not len(trials):
            return graph
        one, other = homes(graph, trials), homes(graph, twins.astype(np.float32))
        if ((one[:, :, None] == other[:, None, :]) & (one >= 0)[:, :, None]).any((1, 2)).mean() >= LEAST_RECALL:
            return graph
        vectors = vectors[: len(vectors) // 2]


def _units(column: pa.Array) -> np.ndarray:
    raw = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)
    raw /= np.abs(raw).max(1, keepdims=True)
    return raw / np.linalg.norm(raw, axis=1, keepdims=True)


def _by_length(rows: pa.RecordBatch | pa.Table) -> Iterator[tuple[int, pa.RecordBatch | pa.Table]]:
    lengths = pc.list_value_length(rows["vector"]).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths):
        yield int(length), rows.take(pa.array(np.flatnonzero(lengths == length)))


def _fit(classes: DataFrame, least: float) -> tuple[dict[int, Graph], int]:
    """Graphs over landmarks for each length of vector that a sample holds, and the number of ``classes``."""
    count, longest = classes.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not count:
        return {}, 0
    most = min(int(LANDMARKS * count**0.5), MOST_LANDMARKS, max(1, _SAMPLE_NUMBERS // longest))
    place = F.pmod(F.xxhash64("key", "key2", "id"), F.lit(count))
    sample = classes.select(place.alias("place"), "vector").where(F.col("place") < most + min(most, TRIALS)).toArrow()
    graphs = {}
    for length, rows in _by_length(sample.sort_by("place").combine_chunks()):
        unit = _units(rows["vector"].combine_chunks()).astype(np.float32)
        chosen = rows["place"].to_numpy() < most
        if chosen.any():
            graphs[length] = landmarks(unit[chosen], unit[~chosen], least)
    return graphs, count


def _hang(graphs: dict[int, Graph]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Add the landmarks of each vector; all vectors of a length without landmarks hang on one."""
    def hung(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, rows in _by_length(batch):
                found = np.full((rows.num_rows, HOMES), -1, np.int64)
                found[:, 0] = 0
                if length in graphs:
                    found[:] = homes(graphs[length], _units(rows["vector"]).astype(np.float32))
                cells = np.where(found >= 0, length * MOST_LANDMARKS + found, -1)
                cells = pa.ListArray.from_arrays(np.arange(0, cells.size + 1, HOMES, dtype=np.int32), cells.ravel())
                yield pa.record_batch([*rows.columns, cells], [*rows.schema.names, "cells"])

    return hung


def _share_lower(ours: np.ndarray, theirs: np.ndarray, cell: int) -> np.ndarray:
    """Whether each of our vectors shares a landmark before ``cell`` with each of theirs."""
    lower = np.unique(ours[(ours >= 0) & (ours < cell)])
    sides = []
    for cells in (ours, theirs):
        place = np.searchsorted(lower, cells)
        place[np.append(lower, -2)[place] != cells] = len(lower)
        side = np.zeros((len(cells), len(lower) + 1), np.float32)
        side[np.arange(len(cells))[:, None], place] = 1
        sides.append(side[:, :-1])
    return sides[0] @ sides[1].T > 0


class _Members:
    """Vectors that hang on one landmark, and what is known of their components."""

    def __init__(self, cell: int, stretches: list[tuple[np.ndarray, ...]], least: float):
        self.cell, self.least = cell, least
        self.rows = self.ids, self.weights, self.units, self.cells = tuple(np.concatenate(column) for column in zip(*stretches, strict=True))
        self.single = self.units.astype(np.float32)
        self.label = np.arange(len(self.ids))

    def answer(self, ids: np.ndarray, weights: np.ndarray, units: np.ndarray, cells: np.ndarray) -> Iterator[pa.RecordBatch]:
        """A link of each vector that has any here, and the number of those that no earlier landmark counts."""
        for at in range(0, len(ids), _BLOCK):
            block = units[at : at + _BLOCK]
            cosine = block.astype(np.float32) @ self.single.T
            hits = (cosine >= self.least - _DOUBT) & (ids[at : at + _BLOCK, None] != self.ids)
            row, node = np.flatnonzero(hits.any(1)), np.flatnonzero(hits.any(0))
            hits, cosine = hits[np.ix_(row, node)], cosine[np.ix_(row, node)]
            a, b = np.nonzero(hits & (cosine < self.least + _DOUBT))
            for i in range(0, len(a), 65536):
                x, y = a[i : i + 65536], b[i : i + 65536]
                hits[x, y] = np.einsum("id,id->i", block[row[x]], self.units[node[y]]) >= self.least
            row, hits = row[hits.any(1)], hits[hits.any(1)]
            if len(row):
                first = node[hits.argmax(1)]
                a, b = np.nonzero(hits & (self.label[node] != self.label[first][:, None]))
                self.label = _merge(self.label, first[a], node[b])
                hits &= ~_share_lower(cells[at + row], self.cells[node], self.cell)
                yield _links(ids[at + row], self.ids[first], hits @ self.weights[node].astype(np.float64))

    def joined(self) -> pa.RecordBatch:
        """Links that hold together the members of each component."""
        moved = np.flatnonzero(self.label != np.arange(len(self.label)))
        return _links(self.ids[moved], self.ids[self.label[moved]], None)


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[int, int], int, tuple[np.ndarray, ...]]]:
    """Cut batches where the landmark, its part or the role of the vectors changes."""
    for batch in batches:
        marks = np.stack([batch[name].to_numpy() for name in ("cell", "part", "role")], 1)
        cuts = np.flatnonzero((marks[1:] != marks[:-1]).any(1)) + 1
        for begin, end in zip([0, *cuts], [*cuts, len(marks)], strict=True):
            rows = batch.slice(begin, end - begin)
            cell, part, role = marks[begin].tolist()
            yield (cell, part), role, (rows["id"].to_numpy(), rows["weight"].to_numpy(), _units(rows["vector"]), rows["cells"].flatten().to_numpy().reshape(-1, HOMES))


def _compare(least: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Compare the vectors of each landmark's parts with one another, then with those of its other parts."""
    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (cell, _), group in groupby(_stretches(batches), itemgetter(0)):
            members = None
            for role, stretches in groupby(group, itemgetter(1)):
                if role == 0:
                    members = _Members(cell, [rows for *_, rows in stretches], least)
                    yield from members.answer(*members.rows)
                elif members:
                    for *_, rows in stretches:
                        yield from members.answer(*rows)
            if members:
                yield members.joined()

    return compared


def _links(ids: np.ndarray, others: np.ndarray, counts: np.ndarray | None) -> pa.RecordBatch:
    counts = np.zeros(len(ids)) if counts is None else counts
    return pa.record_batch([pa.array(ids), pa.array(others), pa.array(counts.astype(np.int64))], ["id", "other", "links"])


def near_equal(embeddings: DataFrame, least: float = 0.95) -> DataFrame:
    """Return (vec_id, n_links, component_id, kept) for every row of ``embeddings``.

    Vectors are linked if their cosine is ``least`` or more.  n_links counts the
    other vectors linked directly, component_id is the smallest vec_id reachable
    by links, and kept marks that vector.  Null, empty and zero vectors and
    those with a null or non-finite component link with nothing; so do rows
    without vec_id.  Vectors of different length are never linked.  Equal
    vectors are searched for once.
    """
    vector = F.col("embedding")
    if not isinstance(embeddings.schema["embedding"].dataType.elementType, FloatType):
        vector = vector.cast("array<double>")
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = stored(embeddings.select("vec_id", vector.alias("vector"), F.coalesce(usable & F.col("vec_id").isNotNull(), F.lit(False)).alias("usable"), F.xxhash64("embedding").alias("key"), F.hash("embedding").alias("key2")))
    key = ["key", "key2"]
    members = rows.where("usable").groupBy("vec_id", *key).agg(F.first("vector").alias("vector"))
    classes = stored(members.groupBy(*key).agg(F.min("vec_id").alias("id"), F.count("*").alias("weight"), F.first("vector").alias("vector")))

    graphs, count = _fit(classes, least)
    tasks = max(LEAST_TASKS, -(-count * HOMES // TASK_ROWS))
    vectors = classes.select("id", "weight", "vector").repartition(tasks)
    hung = stored(vectors.mapInArrow(_hang(graphs), StructType([*vectors.schema, StructField("cells", ArrayType(LongType()))])))
    placed = hung.select("*", F.explode("cells").alias("cell")).where("cell >= 0")
    parts = F.ceil(F.sum(F.size("vector").cast("long")) / PART_NUMBERS).alias("parts")
    crowded = placed.groupBy("cell").agg(parts).where("parts > 1")
    placed = placed.join(F.broadcast(crowded), "cell", "left").withColumn("parts", F.coalesce("parts", F.lit(1).cast("long")))
    placed = placed.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    role = (F.col("part") != F.pmod(F.xxhash64("id"), "parts")).cast("long").alias("role")
    dealt = placed.select("cell", "part", role, "id", "weight", "vector", "cells").repartition(tasks, "cell", "part").sortWithinPartitions("cell", "part", "role")
    links = stored(dealt.mapInArrow(_compare(least), "id long, other long, links long"))

    components = connected_components(links.select("id", "other"))
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    found = classes.select(*key, "id", "weight").join(counts, "id", "left").join(components, F.col("id") == F.col("node"), "left")
    found = found.select(*key, F.lit(True).alias("usable"), (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    result = rows.select("vec_id", "usable", *key).join(found, [*key, "usable"], "left")
    component = F.coalesce("component_id", "vec_id")
    return result.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more."""
    return near_equal(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
