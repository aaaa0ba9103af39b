"""Fixity audit of archive copies by Merkle trees.

Records are hashed; the hashes of a range of file offsets, in order, give the
hash of that range, and ranges form larger ranges up to the whole file.  Two
copies of a file are compared from the top, and only ranges that differ are
opened, down to the damaged records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.shared import stored

#: Bytes of a file that the lowest ranges span, and ranges that form the next larger one.
RANGE_BYTES = 1 << 16
FANOUT = 16


def payload_digest(payload: Column) -> Column:
    """SHA-256 of a payload; null has a mark of its own."""
    return F.coalesce(F.sha2(payload.cast("binary"), 256), F.lit("null"))


def record_hashes(records: DataFrame) -> DataFrame:
    """Hash of the records at each place (file, offset), several of them in the order of their digests."""
    digest = F.col("digest") if "digest" in records.columns else payload_digest(F.col("payload"))
    hashes = records.where("file is not null and offset is not null").groupBy("file", "offset").agg(F.array_sort(F.collect_list(digest)).alias("all"))
    return hashes.select("file", "offset", F.array_join("all", " ").alias("hash"))


def ranges(nodes: DataFrame, width: int) -> DataFrame:
    """Hash the nodes (file, offset, hash) of each ``width`` bytes of a file into one."""
    start = F.floor(F.col("offset") / width) * width
    children = F.array_sort(F.collect_list(F.struct("offset", "hash")))
    joined = F.array_join(F.transform(children, lambda child: F.concat_ws(":", child["offset"], child["hash"])), " ")
    return nodes.groupBy("file", start.alias("offset")).agg(F.sha2(joined, 256).alias("hash"))


def audit(original: DataFrame, copy: DataFrame) -> DataFrame:
    """Return (file, offset, fault) of each place where ``copy`` differs from ``original``.

    Both have the columns (file, offset, payload), or ``digest`` as given by
    ``payload_digest`` in place of the payload, so that steps before the audit
    need not move payloads.  A fault is ``changed``, ``missing`` or ``extra``.
    Rows without file or offset are left out.
    """
    levels = [tuple(stored(record_hashes(records)) for records in (original, copy))]
    length = max(side.agg(F.max("offset")).first()[0] or 0 for side in levels[0]) + 1
    widths = [RANGE_BYTES]
    while widths[-1] < length:
        widths.append(widths[-1] * FANOUT)
    for width in widths:
        levels.append(tuple(stored(ranges(side, width)) for side in levels[-1]))

    differing = _differences(*levels.pop())
    while levels:
        width = widths.pop()
        opened = differing.select("file", F.col("offset").alias("range"))
        start = F.floor(F.col("offset") / width) * width
        below = (side.withColumn("range", start).join(opened, ["file", "range"], "left_semi").drop("range") for side in levels.pop())
        differing = stored(_differences(*below))
    return differing


def _differences(original: DataFrame, copy: DataFrame) -> DataFrame:
    both = original.withColumnRenamed("hash", "was").join(copy.withColumnRenamed("hash", "now"), ["file", "offset"], "full")
    fault = F.when(F.col("now").isNull(), "missing").when(F.col("was").isNull(), "extra").otherwise("changed")
    return both.where("not (was <=> now)").select("file", "offset", fault.alias("fault"))
