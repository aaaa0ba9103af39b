"""As-of lookups: what was last known at a given time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def known_at(facts: DataFrame, asked: DataFrame, key: str, at: str) -> DataFrame:
    """For each distinct (key, at) of ``asked``, the columns of the last row of ``facts`` at or before it.

    ``facts`` holds at most one row for each key and time; where none is early
    enough, its columns are NULL.  Reduce both sides to days or months first: a
    key then has no more rows than the calendar, however often it occurs.
    """
    columns = [c for c in facts.columns if c not in (key, at)]
    marks = facts.select(key, at, F.struct(*columns).alias("_known"), F.lit(False).alias("_asked")).unionByName(
        asked.select(key, at).distinct().withColumn("_asked", F.lit(True)), allowMissingColumns=True
    )
    # The default frame of an ordered window takes in all rows of the same time.
    known = F.last("_known", ignorenulls=True).over(Window.partitionBy(key).orderBy(at))
    return marks.select(key, at, "_asked", known.alias("_known")).where("_asked").select(key, at, "_known.*")
