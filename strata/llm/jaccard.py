"""Near-duplicate documents: an exact Jaccard join of word shingles by a token-group matrix.

1. Documents with equal shingle sets form one class, which takes part once.
2. Classes that share minimum hashes are compared with a few of their kind.
   This partitions similar documents into groups and finds most links.
3. Every class emits its rarest shingles, just enough that two linked classes
   must share several.  The matrix holds these shingles by group.  A class
   opens a group only if it shares enough of them with the group as a whole,
   which bounds its overlap with each member.
4. Opened members are compared exactly, and all links are united.

Steps 1 to 3 only save work; a link of two documents cannot be missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.shared import sized, stored
from strata.llm.tokens import mix, small_batches, split_words, text_slices, windows

#: Linked documents share at least so many of the shingles they emit.
MATCHES = 3
#: Minimum hashes per document; more of them leave less to the matrix.
MIN_HASHES = 4
#: Classes that each class is compared with for each of its minimum hashes.
HUBS = 3
#: Counters of the frequency sketch that orders shingles from rare to common.
SKETCH_SLOTS = 1 << 22
#: Shingles of a group that are stored and compared together; each set counts as 64 more.
BLOCK = 1 << 16
_WEIGHT = "n_shingles + 64"
_COLUMNS = 1 << 12
_PART = 1 << 16
_SEEDS = mix(np.arange(1, MIN_HASHES + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text of fewer words has one shingle, the whole text; one without words has none.
    """
    for start, end, data, offsets in text_slices(column):
        found = split_words(data, offsets, lower=True)
        hashes, begins = windows(found.hashes, found.first, words)
        for i in range(end - start):
            if begins[i] < begins[i + 1]:
                yield np.unique(hashes[begins[i] : begins[i + 1]])
            else:
                own = found.hashes[found.first[i] : found.first[i + 1]]
                yield windows(own, np.array([0, len(own)]), len(own))[0] if len(own) else own


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Return (doc_id, n_shingles, component_id) for every row of ``documents``.

    Texts are lower-cased (A-Z) and split at ASCII white space.  Documents are
    linked when ``percent`` or more per cent of their joint shingles of
    ``words`` words are common to both; component_id is the smallest doc_id
    reachable by links.  Null, empty and blank texts have no shingles and link
    with nothing.  Rows with one doc_id count as one document.  Rows without
    doc_id stay alone, with a null component_id.
    """
    documents = documents.select("doc_id", "text")
    profiles = stored(_profiles(documents, words))
    classes = stored(profiles.where("n_shingles > 0").groupBy("set_key", "n_shingles").agg(F.min("doc_id").alias("id"), F.first("lows").alias("lows")).where("id is not null"))

    alike = stored(_alike(classes, percent))
    links = stored(_linked(documents, alike, words, percent))
    linked, groups = connected_components(links).toDF("id", "component"), connected_components(alike).toDF("id", "grp")
    classes = stored(classes.drop("lows").join(linked, "id", "left").join(groups, "id", "left").withColumns({name: F.coalesce(name, "id") for name in ("component", "grp")}))
    opened = _linked_in_groups(documents, _emitted(documents, words, percent), classes, words, percent)
    copies = profiles.join(classes.select("set_key", "n_shingles", "id"), ["set_key", "n_shingles"]).where("doc_id != id").select(F.col("id").alias("a"), F.col("doc_id").alias("b"))
    components = connected_components(links.unionByName(opened).unionByName(copies))
    return (
        profiles.join(components, F.col("doc_id") == F.col("node"), "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    )


def keep_one(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates.

    Of several rows with one doc_id one stays.  Rows without doc_id all stay.
    """
    groups = stored(near_duplicates(documents, words, percent).where("doc_id is not null"))
    fate = groups.groupBy("doc_id").agg(F.count("*").alias("copies"), F.min("component_id").alias("component_id"))
    touched = stored(fate.where("copies > 1 or doc_id != component_id"))
    again = touched.where("doc_id = component_id").select("doc_id")
    single = documents.join(sized(touched.select("doc_id")), "doc_id", "left_anti")
    return single.unionByName(documents.join(sized(again), "doc_id", "left_semi").dropDuplicates(["doc_id"])).select(documents.columns)


def _profiles(documents: DataFrame, words: int) -> DataFrame:
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sizes, keys, lows = [], [], []
            for own in shingle_sets(batch["text"], words):
                sizes.append(len(own))
                keys.append(int(mix(own).sum(dtype=np.uint64)) if len(own) else 0)
                lows.append([int(mix(own * seed).min()) for seed in _SEEDS] if len(own) else [])
            yield pa.record_batch(
                [batch["doc_id"], pa.array(sizes, pa.int64()), _longs(keys), pa.ListArray.from_arrays(np.cumsum([0, *map(len, lows)], dtype=np.int32), _longs([x for low in lows for x in low]))],
                ["doc_id", "n_shingles", "set_key", "lows"],
            )

    return documents.mapInArrow(profile, "doc_id long, n_shingles long, set_key long, lows array<long>")


def _longs(values: list[int] | np.ndarray) -> pa.Array:
    return pa.array(np.asarray(values, np.uint64).view(np.int64))


def _alike(classes: DataFrame, percent: int) -> DataFrame:
    """Pairs of classes that share most minimum hashes.

    Each class meets ``HUBS`` classes drawn by hash from those that share one of
    its minimum hashes, so a large group of near copies holds together although
    its members are not all similar to one another.
    """
    lows = classes.select("id", F.posexplode("lows").alias("which", "low"))
    hubs = F.array(*(F.min_by("id", F.xxhash64("id", "which", F.lit(draw))) for draw in range(HUBS)))
    drawn = lows.groupBy("which", "low").agg(hubs.alias("hubs"), F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    met = lows.join(drawn, ["which", "low"]).select("id", F.explode(F.array_distinct("hubs")).alias("hub")).where("id != hub")
    pairs = met.select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct()
    sides = [classes.select(F.col("id").alias(x), F.col("lows").alias(f"{x}_lows"), F.col("n_shingles").alias(f"{x}_size")) for x in "ab"]
    agreeing = F.size(F.filter(F.zip_with("a_lows", "b_lows", lambda x, y: x == y), lambda same: same))
    fits = 100 * F.least("a_size", "b_size") >= percent * F.greatest("a_size", "b_size")
    return pairs.join(sides[0], "a").join(sides[1], "b").where(fits & (agreeing * 2 >= MIN_HASHES)).select("a", "b")


def _sets(documents: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """The shingle sets (id, shingles) of the documents named in the only column of ``wanted``."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            for i, own in enumerate(shingle_sets(batch["text"], words)):
                yield pa.record_batch([batch["doc_id"].slice(i, 1), pa.ListArray.from_arrays(np.array([0, len(own)], np.int32), _longs(own))], ["id", "shingles"])

    wanted = stored(wanted.distinct().toDF("doc_id"))
    return stored(documents.join(sized(wanted), "doc_id", "left_semi").mapInArrow(sets, "id long, shingles array<long>"))


def _similar(one: Column, other: Column, percent: int) -> Column:
    """Whether the sets share ``percent`` per cent of their union."""
    sizes = F.size(one) + F.size(other)
    return (100 * F.least(F.size(one), F.size(other)) >= percent * F.greatest(F.size(one), F.size(other))) & (
        (100 + percent) * F.size(F.array_intersect(one, other)) >= percent * sizes
    )


def _linked(documents: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose shingle sets are similar enough."""
    pairs = stored(pairs)
    found = _sets(documents, pairs.select("a").union(pairs.select("b")), words)
    both = pairs.join(found.toDF("a", "left_set"), "a").join(found.toDF("b", "right_set"), "b")
    return both.where(_similar(F.col("left_set"), F.col("right_set"), percent)).select("a", "b")


def _frequencies(documents: DataFrame, words: int) -> np.ndarray:
    """A sketch of fixed size: for each slot of shingle hashes, the scaled logarithm of its count."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SKETCH_SLOTS, np.uint32)
        for batch in small_batches(batches):
            for _, _, data, offsets in text_slices(batch["text"]):
                found = split_words(data, offsets, lower=True)
                slots, times = np.unique(_slots(windows(found.hashes, found.first, words)[0]), return_counts=True)
                counts[slots] += times.astype(np.uint32)
        for part in range(0, SKETCH_SLOTS, _PART):
            yield pa.record_batch([pa.array([part]), pa.array([counts[part : part + _PART].tobytes()])], ["part", "counts"])

    def add(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_PART, np.float64)
        for batch in batches:
            for counts in batch["counts"]:
                total += np.frombuffer(counts.as_buffer(), np.uint32)
        levels = np.minimum(np.round(6 * np.log2(1 + total)), 255).astype(np.uint8)
        yield pa.record_batch([pa.array([key[0].as_py()]), pa.array([levels.tobytes()])], ["part", "levels"])

    parts = documents.select("text").mapInArrow(count, "part long, counts binary").groupBy("part").applyInArrow(add, "part long, levels binary")
    levels = np.zeros(SKETCH_SLOTS, np.uint8)
    for part, own in parts.collect():
        levels[part : part + _PART] = np.frombuffer(own, np.uint8)
    return levels


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SKETCH_SLOTS.bit_length() + 1)).astype(np.int64)


def _emitted(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """Rows (shingle, set_key, n_shingles): of each set all but what every linked set must share, and ``MATCHES`` more."""
    levels = _frequencies(documents, words)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            shingles, keys, sizes = [], [], []
            for own in shingle_sets(batch["text"], words):
                if not (size := len(own)):
                    continue
                most = min(size, size - -(-percent * size // 100) + MATCHES)
                order = (levels[_slots(own)].astype(np.uint64) << np.uint64(56)) | (own >> np.uint64(8))
                shingles.append(own[order <= np.partition(order, most - 1)[most - 1]])
                keys.append(mix(own).sum(dtype=np.uint64))
                sizes.append(size)
            if sizes:
                times = [len(x) for x in shingles]
                yield pa.record_batch([_longs(np.concatenate(shingles)), _longs(np.repeat(np.array(keys, np.uint64), times)), pa.array(np.repeat(np.array(sizes), times))], ["shingle", "set_key", "n_shingles"])

    return documents.select("text").mapInArrow(emit, "shingle long, set_key long, n_shingles long")


def _linked_in_groups(documents: DataFrame, emitted: DataFrame, classes: DataFrame, words: int, percent: int) -> DataFrame:
    """Links that join further classes, found by opening groups of similar ones.

    ``classes`` has the group (grp) of each class, and the component that links
    have joined it to so far.  The sets of a group, and those of the classes
    that the bound lets open it, are packed into blocks of limited size.  Each
    task compares two blocks.  A large component has blocks of its own (its
    home), which are not compared with each other.  Links are returned between
    components.
    """
    spread = emitted.groupBy("shingle").agg(F.min("set_key").alias("low"), F.max("set_key").alias("high")).where("low != high").select("shingle")
    rows = stored(emitted.join(spread, "shingle").distinct().join(classes, ["set_key", "n_shingles"]).drop("set_key"))
    ends = [F.min("n_shingles").alias("least"), F.max("n_shingles").alias("most"), (F.min("component") != F.max("component")).alias("mixed")]
    matrix = rows.groupBy("shingle", "grp").agg(*ends).withColumnRenamed("grp", "other")
    fits = (100 * F.col("n_shingles") >= percent * F.col("least")) & (100 * F.col("most") >= percent * F.col("n_shingles"))
    needed = F.least(F.lit(MATCHES), F.ceil(F.col("n_shingles") * percent / 100))
    opened = rows.join(matrix, "shingle").where(fits & ((F.col("grp") > F.col("other")) | ((F.col("grp") == F.col("other")) & F.col("mixed"))))
    opened = opened.groupBy("id", "n_shingles", "other").agg(F.count("*").alias("shared")).where(F.col("shared") >= needed)
    opened = stored(opened.select("id", "other"))

    weights = classes.groupBy("component").agg(F.sum(F.expr(_WEIGHT)).alias("weight"))
    home = F.when(F.col("weight") > BLOCK, F.col("component").cast("string")).otherwise("")
    classes = stored(classes.join(weights, "component").select("id", "n_shingles", "component", "grp", home.alias("home")))
    openers = opened.join(classes.drop("grp"), "id")
    members = classes.withColumnRenamed("grp", "other").join(opened.select("other").distinct(), "other", "left_semi")
    sets = _sets(documents, openers.select("id").union(members.select("id")), words)
    sides = [_blocks(openers, sets, "a"), _blocks(members, sets, "b")]
    cells = sides[0].drop("a_sets").join(sides[1].drop("b_sets"), "other").where("a_home = '' or a_home != b_home")
    for name, side in zip("ab", sides):
        cells = cells.join(side, ["other", f"{name}_home", f"{name}_block"])

    def compare(cell: pa.Table) -> pa.Table:
        (a, a_sizes, a_sets), (b, b_sizes, b_sets) = (_unpacked(cell[name]) for name in ("a_sets", "b_sets"))
        common = _common(a_sets, a_sizes, b_sets, b_sizes)
        similar = 100 * common >= percent * (a_sizes[:, None] + b_sizes - common)
        one, other = np.nonzero(similar & (a[:, None] != b))
        found = np.unique(np.stack((a[one], b[other])), axis=1)
        return pa.table({"a": found[0], "b": found[1]})

    return cells.groupBy("other", "a_home", "a_block", "b_home", "b_block").applyInArrow(compare, "a long, b long")


def _blocks(rows: DataFrame, sets: DataFrame, name: str) -> DataFrame:
    """Pack the sets of the classes ``rows`` into blocks for each group (other) and home."""
    counts = rows.groupBy("other", "home").agg(F.ceil(F.sum(F.expr(_WEIGHT)) / BLOCK).alias("blocks"))
    placed = rows.join(counts, ["other", "home"]).withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    packed = placed.join(sets, "id").groupBy("other", "home", "block").agg(F.collect_list(F.struct("component", "shingles")))
    return stored(packed.toDF("other", f"{name}_home", f"{name}_block", f"{name}_sets"))


def _unpacked(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Components, set sizes and joined shingles of a block."""
    components, sets = column.combine_chunks().flatten().flatten()
    return components.to_numpy(), sets.value_lengths().to_numpy().astype(np.int64), sets.flatten().to_numpy()


def _common(a: np.ndarray, a_sizes: np.ndarray, b: np.ndarray, b_sizes: np.ndarray) -> np.ndarray:
    """Count the shingles that each set of one block shares with each set of another, as a product of matrices."""
    shared = np.intersect1d(a, b)
    total = np.zeros((len(a_sizes), len(b_sizes)), np.int64)
    if not len(shared):
        return total
    places = []
    for shingles, sizes in ((a, a_sizes), (b, b_sizes)):
        column = np.minimum(np.searchsorted(shared, shingles), len(shared) - 1)
        known = shared[column] == shingles
        places.append((np.repeat(np.arange(len(sizes)), sizes)[known], column[known], len(sizes)))
    for start in range(0, len(shared), _COLUMNS):
        one, other = (np.zeros((count, _COLUMNS), np.float32) for _, _, count in places)
        for matrix, (row, column, _) in zip((one, other), places):
            here = (column >= start) & (column < start + _COLUMNS)
            matrix[row[here], column[here] - start] = 1
        total += (one @ other.T).astype(np.int64)
    return total


def shingle_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), words=4, percent=85)
