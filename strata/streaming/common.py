"""Shared plumbing for the file-stream jobs: sources, checkpoints and runs.

A stream reads new files of one table with a declared schema.  The table may
be one file or a folder of part files; the pattern selects either by name.  Progress is kept in a
checkpoint folder under the session's shared checkpoint directory, named
from the source so that each source has its own.  ``maxFileAge`` is raised so
files landing late, or carrying old modification times, are still read once.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from strata.session import checkpoint_dir

MAX_FILE_AGE = "3650d"


def stream_id(*parts: str) -> str:
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    glob: str | None = None,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    recursive: bool = False,
) -> DataFrame:
    reader = spark.readStream.format(fmt).schema(schema).option("maxFileAge", MAX_FILE_AGE).option("latestFirst", "false")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(f"{folder}/{glob}" if glob else folder)


def checkpoint_location(spark: SparkSession, job: str, ident: str) -> str:
    return f"{checkpoint_dir(spark)}/strata/{job}-{ident}"


def run_available(writer: DataStreamWriter, timeout_seconds: float | None = None) -> None:
    """Process everything available now, then stop (a scheduled incremental run)."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination(timeout_seconds)
    finally:
        if query.isActive:
            query.stop()
    if query.exception() is not None:
        raise query.exception()
