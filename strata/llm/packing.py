"""Batches of similar length under a token budget, with little padding.

A histogram of all lengths goes to the driver; its size depends on the longest
sequence only.  Dynamic programming finds the bucket lengths with the least
padding for the given number of buckets.  Batches are then filled bucket by
bucket, in shares of some fifty batches, so no task sees a whole bucket.
"""

from __future__ import annotations

import re
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.shared import stored

#: Tokens of a text where no tokenizer has counted them: words and single other marks.
TOKEN = r"\w+|[^\w\s]"
_SHARE = 50


def best_buckets(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """The bucket lengths that minimise padding for sorted distinct ``lengths`` that occur ``counts`` times."""
    if not len(lengths):
        return []
    rows = np.concatenate(([0], np.cumsum(counts)))
    tokens = np.concatenate(([0], np.cumsum(counts * lengths)))
    # padding[i, j]: that of the lengths i..j in one bucket
    padding = lengths[None, :] * (rows[None, 1:] - rows[:-1, None]) - (tokens[None, 1:] - tokens[:-1, None])
    padding = np.where(np.tri(len(lengths), k=-1, dtype=bool), np.inf, padding)
    least, choices = padding[0], []
    for _ in range(min(buckets, len(lengths)) - 1):
        total = np.concatenate(([0.0], least[:-1]))[:, None] + padding
        choices.append(total.argmin(0))
        least = total.min(0)
    at, chosen = len(lengths) - 1, []
    for choice in reversed(choices):
        chosen.append(int(lengths[at]))
        at = int(choice[at]) - 1
        if at < 0:
            return chosen[::-1]
    return [int(lengths[at]), *chosen[::-1]]


def pieces_of(text: str | None, longest: int) -> list[str] | None:
    """Cut a text before every ``longest``-th token; the pieces joined give the text."""
    if text is None:
        return None
    # Spark's \w and \s are ASCII too.
    starts = [token.start() for token in islice(re.finditer(TOKEN, text, re.ASCII), longest, None, longest)]
    return [text[begin:end] for begin, end in zip([0, *starts], [*starts, None], strict=True)]


def pack(documents: DataFrame, budget: int = 65_536, longest: int = 4_096, buckets: int = 12, step: int = 8) -> DataFrame:
    """Return a row for each sequence: (doc_id, piece, n_tokens, text, bucket, share, batch).

    Texts of over ``longest`` tokens give several pieces, and ``text`` is that of the piece.  Sequences are padded
    to ``bucket`` tokens.  Those with the same (bucket, share, batch) form a
    batch of at most ``budget`` tokens, padding included.  Lengths are compared
    in steps of ``step`` tokens.  Texts without tokens, null ones too, give no row.
    Repeated rows are packed again.
    """
    if longest > budget or longest % step:
        raise ValueError("longest must be a multiple of step and at most the budget")
    tokens = documents.select("doc_id", "text", F.regexp_count("text", F.lit(TOKEN)).alias("tokens")).where("tokens > 0")
    cut = F.udf(lambda text: pieces_of(text, longest), "array<string>")
    texts = F.coalesce(cut(F.when(F.col("tokens") > longest, F.col("text"))), F.array("text"))
    pieces = tokens.select("doc_id", "tokens", F.posexplode(texts).alias("piece", "text"))
    pieces = stored(pieces.select("doc_id", "piece", F.least(F.lit(longest), F.col("tokens") - F.col("piece") * longest).cast("int").alias("n_tokens"), "text"))
    padded = (F.ceil(F.col("n_tokens") / step) * step).cast("int")
    histogram = sorted(tuple(row) for row in pieces.groupBy(padded.alias("length")).count().collect())
    lengths, counts = np.array(histogram, np.int64).reshape(-1, 2).T
    bounds = best_buckets(lengths, counts, buckets) or [longest]

    sizes = np.bincount(np.searchsorted(bounds, lengths), counts, minlength=len(bounds))
    capacity = [budget // bound for bound in bounds]
    shares = [max(1, round(size / (_SHARE * fits))) for size, fits in zip(sizes, capacity, strict=True)]
    which = F.array_position(F.transform(F.array(*map(F.lit, bounds)), lambda bound: bound >= F.col("n_tokens")), True).cast("int")
    pick = lambda values: F.element_at(F.array(*map(F.lit, values)), F.col("which"))
    dealt = pieces.withColumn("which", which).select("*", pick(bounds).alias("bucket"), F.pmod(F.xxhash64("doc_id", "piece"), pick(shares)).cast("int").alias("share"))
    place = F.row_number().over(Window.partitionBy("bucket", "share").orderBy("doc_id", "piece"))
    return dealt.withColumn("batch", F.floor((place - 1) / pick(capacity)).cast("int")).drop("which")


def length_buckets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The batches of all documents."""
    return pack(spark.read.parquet(f"{sf_dir}/documents.parquet"))
