"""Steps that several jobs of this package take: stored intermediates and size-checked joins."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import checkpoint_dir

#: Tables of up to this many narrow rows are sent to every executor; such a row takes about 30 bytes there.
BROADCAST_ROWS = 1_000_000


def stored(rows: DataFrame) -> DataFrame:
    """Write rows once to the shared checkpoint folder and go on from there.

    Later steps then neither repeat the work nor depend on executors that held it.
    """
    spark = rows.sparkSession
    path = f"{checkpoint_dir(spark)}/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def sized(keys: DataFrame, array: str | None = None) -> DataFrame:
    """Mark a stored table of narrow rows for broadcast if it is small enough; else joins shuffle it.

    Its column ``array``, if any, may hold any number of values, each of which counts as a row.
    """
    rows = keys.count() if array is None else keys.agg(F.sum(1 + F.size(array))).first()[0] or 0
    return F.broadcast(keys) if rows <= BROADCAST_ROWS else keys
