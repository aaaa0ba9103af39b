"""How the sources of each language differ in their use of words.

The count matrix of a language has a row for each source and a column for each
frequent term, and most of it is zero.  It is cut into blocks that each fit a
task, and each block into quadrants by halving both sides.  All cells of a
quadrant without any count have the same price for a given source, so a pair of
sources gets its part there from the quadrant's width alone; only quadrants with
counts are walked down to their leaves, for both sources at once.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.shared import sized, stored
from strata.llm.tokens import small_batches

#: A term counts for a language if so many of its documents hold it.
LEAST_DOCUMENTS = 30
#: Terms reported for each source.
TOP_TERMS = 50
#: Added to every count.
_SMOOTHING = 5
_ROWS, _COLUMNS, _LEAF = 512, 4096, 16
#: Letters of ASCII in lower case and all bytes beyond it; the rest separates terms.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_HELD_TERMS = 1 << 20


def term_counts(documents: DataFrame) -> DataFrame:
    """Return (lang, source, term, times, docs): how often documents hold a term, and how many do; a group's counts lie in several rows."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times, docs = defaultdict(Counter), defaultdict(Counter)

        def held() -> Iterator[pa.RecordBatch]:
            for (lang, source), own in times.items():
                seen = docs[lang, source]
                columns = [pa.repeat(lang, len(own)), pa.repeat(source, len(own)), pa.array(own, pa.binary()).cast(pa.string())]
                yield pa.record_batch([*columns, pa.array(own.values(), pa.int64()), pa.array(map(seen.get, own), pa.int64())], ["lang", "source", "term", "times", "docs"])
            times.clear(), docs.clear()

        for batch in small_batches(batches):
            for lang, source, text in zip(*(batch[name].to_pylist() for name in ("lang", "source", "text")), strict=True):
                terms = text.encode().translate(_TERM_BYTES).split()
                times[lang, source].update(terms)
                docs[lang, source].update(set(terms))
            if sum(map(len, times.values())) > _HELD_TERMS:
                yield from held()
        yield from held()

    return documents.select("lang", "source", "text").mapInArrow(counted, "lang string, source string, term string, times long, docs long")


def price(times: Column, total: Column) -> Column:
    """1 + the whole part of 10^9 * (times + 5) / total, three digits at a time so that no product overflows."""
    whole, rest = F.lit(0).cast("long"), times + _SMOOTHING
    for factor in (1, 1000, 1000, 1000):
        rest = rest * factor
        whole, rest = whole * factor + F.call_function("div", rest, total), rest % total
    return whole + 1


def quadrant_distances(prices: np.ndarray, empty: np.ndarray, filled: np.ndarray, width: int) -> np.ndarray:
    """For each pair of rows, the sum of their absolute price differences over ``width`` columns.

    ``prices`` and ``filled`` hold the columns with counts; where ``filled`` is false, and in all
    further columns, a row has its ``empty`` price.
    """
    rows, columns = prices.shape
    gaps = np.abs(empty[:, None] - empty)
    total = gaps * (width - columns)
    side = _LEAF
    while side < max(rows, columns):
        side *= 2
    grid = np.zeros((side, side), bool)
    grid[:rows, :columns] = filled
    levels = {_LEAF: grid.reshape(side // _LEAF, _LEAF, side // _LEAF, _LEAF).any((1, 3))}
    size = _LEAF
    while size < side:
        below = levels[size]
        size *= 2
        levels[size] = below.reshape(len(below) // 2, 2, len(below) // 2, 2).any((1, 3))

    def walk(a: int, b: int, column: int, size: int) -> None:
        if max(a, b) >= rows or column >= columns or b < a:
            return
        own, other, across = slice(a, a + size), slice(b, b + size), slice(column, column + size)
        if not (levels[size][a // size, column // size] or levels[size][b // size, column // size]):
            total[own, other] += gaps[own, other] * (min(column + size, columns) - column)
        elif size == _LEAF:
            total[own, other] += np.abs(prices[own, None, across] - prices[None, other, across]).sum(2)
        else:
            half = size // 2
            for corner in np.ndindex(2, 2, 2):
                walk(a + corner[0] * half, b + corner[1] * half, column + corner[2] * half, half)

    walk(0, 0, 0, side)
    upper = np.triu(total, 1)
    return upper + upper.T


def _block_distances(block: pd.DataFrame) -> pd.DataFrame:
    """Distances within one block; rows without a term give the sources and their price for a count of zero."""
    lang, own, other = block.loc[block.index[0], ["lang", "own", "other"]]
    heads, cells = block[block["term"].isna()], block[block["term"].notna()]
    # The fullest rows and columns come first, which leaves whole quadrants empty.
    full = cells["source"].value_counts()
    heads = heads.assign(cells=heads["source"].map(full).fillna(0)).sort_values(["cells", "source"], ascending=[False, True])
    sources = pd.Index(heads["source"])
    terms = pd.Index(cells["term"].value_counts().index)
    empty = heads["price"].to_numpy(np.int64)
    prices = np.repeat(empty[:, None], len(terms), 1)
    filled = np.zeros(prices.shape, bool)
    at = sources.get_indexer(cells["source"]), terms.get_indexer(cells["term"])
    prices[at], filled[at] = cells["price"], True
    values = quadrant_distances(prices, empty, filled, int(heads["width"].iloc[0]))
    tiles = heads["tile"].to_numpy()
    first, second = np.nonzero((tiles[:, None] != tiles) | (own == other) & ~np.eye(len(tiles), dtype=bool))
    return pd.DataFrame({"lang": lang, "source": sources[first], "item": sources[second], "value": values[first, second]})


def source_distances(cells: DataFrame, groups: DataFrame, widths: DataFrame, rows: int = _ROWS) -> DataFrame:
    """Return (lang, source, item, value) for each two sources of a language: their summed price differences.

    ``cells`` has (lang, source, term, block, price) for counts above zero, ``groups``
    (lang, source, empty) with the price of a count of zero, and ``widths`` (lang, block,
    width) with the number of terms in each block of columns.  Beyond ``rows`` sources a
    language is cut into tiles of rows too, and each two tiles are compared apart.
    """
    sizes = groups.groupBy("lang").agg(F.ceil(F.count("*") / rows).cast("int").alias("tiles"))
    tile = F.pmod(F.xxhash64("source"), F.col("tiles")).cast("int")
    heads = groups.join(widths, "lang").select("lang", "source", F.lit(None).cast("string").alias("term"), "block", F.col("empty").alias("price"), "width")
    both = heads.unionByName(cells.select("lang", "source", "term", "block", "price", F.lit(None).cast("long").alias("width")))
    dealt = both.join(F.broadcast(sizes), "lang").withColumn("tile", tile).withColumn("with", F.explode(F.expr("sequence(0, tiles - 1)")))
    dealt = dealt.withColumns({"own": F.least("tile", "with"), "other": F.greatest("tile", "with")}).drop("with", "tiles")
    parts = dealt.groupBy("lang", "block", "own", "other").applyInPandas(_block_distances, "lang string, source string, item string, value long")
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def audit(documents: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS, rows: int = _ROWS) -> DataFrame:
    """Compare the word use of each (lang, source) group with the other sources of its language, and with the language.

    Rows are (lang, source, part, item, value, rank).  Part ``pair`` has every other
    source of the language by distance; part ``term`` the terms that the source uses
    more than its language does, by how much.  Terms are runs of letters, A-Z in lower
    case, found in ``least_documents`` documents of the language.  Null text, lang and
    source read as empty.  Sources without terms are compared too; if a language has no
    frequent term, all distances are 0.  Repeated rows count again.
    """
    docs = documents.select(*(F.coalesce(F.col(name), F.lit("")).alias(name) for name in ("lang", "source", "text")))
    # One shuffle serves both sums, as all counts of a language's term lie together.
    counts = term_counts(docs).repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("times").alias("times"), F.sum("docs").alias("docs"))
    of_term = Window.partitionBy("lang", "term")
    counts = counts.select("lang", "source", "term", "times", F.sum("docs").over(of_term).alias("docs"), F.sum("times").over(of_term).alias("overall"), (F.min("source").over(of_term) == F.col("source")).cast("long").alias("leads"))
    cells = stored(counts.where(F.col("docs") >= least_documents).drop("docs"))

    found = stored(cells.groupBy("lang", "source").agg(F.sum("times").alias("n"), F.sum("leads").alias("leads")))
    langs = found.groupBy("lang").agg(F.sum("leads").alias("terms"), F.sum("n").alias("lang_n"))
    groups = docs.select("lang", "source").distinct().join(found, ["lang", "source"], "left").join(langs, "lang", "left")
    smoothed = {"total": F.coalesce("n", F.lit(0)) + _SMOOTHING * F.col("terms"), "lang_total": F.col("lang_n") + _SMOOTHING * F.col("terms")}
    groups = stored(groups.select("lang", "source", "terms", *(total.alias(name) for name, total in smoothed.items())))
    block = F.pmod(F.xxhash64("term"), F.ceil(F.col("terms") / _COLUMNS)).cast("int").alias("block")
    cells = cells.join(sized(groups), ["lang", "source"])
    priced = cells.select("lang", "source", "term", block, price(F.col("times"), F.col("total")).alias("price"), price(F.col("overall"), F.col("lang_total")).alias("lang_price"))

    widths = stored(cells.groupBy("lang", block).agg(F.sum("leads").alias("width")))
    compared = groups.where("terms > 0").select("lang", "source", price(F.lit(0), F.col("total")).alias("empty"))
    silent = groups.where("terms is null").select("lang", "source")
    same = silent.join(silent.withColumnRenamed("source", "item"), "lang").where("source != item").withColumn("value", F.lit(0).cast("long"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = source_distances(priced, compared, widths, rows).unionByName(same).withColumn("rank", F.row_number().over(order))
    more = priced.where("price > lang_price").select("lang", "source", F.col("term").alias("item"), (F.col("price") - F.col("lang_price")).alias("value"))
    terms = more.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)
    return pairs.withColumn("part", F.lit("pair")).unionByName(terms.withColumn("part", F.lit("term"))).select("lang", "source", "part", "item", "value", "rank")


def source_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Differences between the sources of all documents."""
    return audit(spark.read.parquet(f"{sf_dir}/documents.parquet"))
