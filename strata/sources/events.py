"""Landed exchange-rate events.

Events land as Avro files under ``<root>/<partition>/yyyy/MM/dd/HH/``, each
record carrying the message ``Body``.  A catch-up run reads the pending hour
folders of every partition in one scan and tags each row with its file.  The
same rows are also kept as a table (``rate_events``: one row per message with
its ``FilePath``), which the jobs read directly; both shapes feed the same
decoding.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from strata.functions.dates import utc_instant
from strata.sources.lake import file_system

# Spark's built-in Avro source, addressed by class name.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def hour_folder(hour: dt.datetime) -> str:
    """``yyyy/MM/dd/HH`` of a UTC hour."""
    h = utc_instant(hour)
    return f"{h.year:04d}/{h.month:02d}/{h.day:02d}/{h.hour:02d}"


def existing_hour_folders(spark: SparkSession, root: str, hours: list[dt.datetime]) -> list[str]:
    """Folders ``<root>/<any partition>/<hour>`` that exist; absent hours are skipped."""
    found: list[str] = []
    for hour in hours:
        fs, pattern = file_system(spark, f"{root.rstrip('/')}/*/{hour_folder(hour)}")
        matches = fs.globStatus(pattern)
        if matches:
            found.extend(m.getPath().toString() for m in matches if m.isDirectory())
    return sorted(found)


# The message envelope every landed file carries; other envelope fields may come and go.
ENVELOPE_SCHEMA = StructType([StructField("Body", BinaryType())])


def read_event_hours(
    spark: SparkSession, root: str, hours: list[dt.datetime], schema: StructType | None = ENVELOPE_SCHEMA
) -> DataFrame | None:
    """One Avro scan over the existing pending folders, with each row's ``FilePath``.

    The declared envelope ``schema`` makes every folder read alike even when
    files differ in their other fields; ``schema=None`` takes the files' own.
    Returns None when no pending folder exists.
    """
    folders = existing_hour_folders(spark, root, hours)
    if not folders:
        return None
    reader = spark.read.format(AVRO_FORMAT).option("recursiveFileLookup", "true")
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(folders)
    return df.select("*", F.col("_metadata.file_path").alias("FilePath"))


def union_batches(frames: list[DataFrame]) -> DataFrame:
    """Union by column name, keeping duplicates and filling columns a batch lacks with NULL."""
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out
