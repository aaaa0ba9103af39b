"""Event ingest as a file stream, and the gold rate table kept current per micro-batch.

The catch-up batch job reads hour folders by checkpoint position, so a file
landing in an earlier hour is never read.  The file stream instead tracks
every file it has read in its checkpoint: each file is read once, wherever
it lands and whenever, across restarts.  Bronze rows are appended with the
file sink, whose commit log makes the append exactly-once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from strata.functions.dates import instant_literal
from strata.functions.payloads import flatten
from strata.operators.upsert import CHANGE, split_by_source_keys, versioned_rate_upsert
from strata.plans.rates import bronze_rows, conform, newest_versions, with_decoded
from strata.sources.events import AVRO_FORMAT, ENVELOPE_SCHEMA
from strata.sources.lake import Lake
from strata.sources.tables import read_table
from strata.streaming.common import checkpoint_location, file_stream, run_available, stream_id

# The landed-message table: one row per event message with its file path.
LANDED_SCHEMA = StructType(
    [
        StructField("SequenceNumber", LongType()),
        StructField("Offset", StringType()),
        StructField("EnqueuedTimeUtc", StringType()),
        StructField("FilePath", StringType()),
        StructField("Body", BinaryType()),
    ]
)

BRONZE_STREAM = "bronze_exchangerateevents_stream"
UNIQUE_STREAM = "bronze_exchangerateevents_unique"
GOLD_STREAM = "gold_snpexchangerate_stream"
SAMPLE_LOAD_NOW = "2025-01-02T00:05:07Z"


def landed_events_stream(spark: SparkSession, folder: str, glob: str | None = "rate_events*.parquet") -> DataFrame:
    """Landed-message files under ``folder`` as a stream (declared schema)."""
    return file_stream(spark, folder, LANDED_SCHEMA, glob=glob)


def avro_events_stream(spark: SparkSession, landing_root: str) -> DataFrame:
    """Avro event files anywhere below ``landing_root``, each row tagged with its file path."""
    stream = file_stream(spark, landing_root, ENVELOPE_SCHEMA, fmt=AVRO_FORMAT, recursive=True)
    return stream.select("Body", F.col("_metadata.file_path").alias("FilePath"))


def stream_to_bronze(spark: SparkSession, events: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Decode a landed-event stream into bronze rows appended at ``sink``; returns the sink table."""
    writer = bronze_rows(events).writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint).outputMode("append")
    run_available(writer)
    return spark.read.parquet(sink)


def stream_rate_events(spark: SparkSession, root: str, lake_root: str | None = None, glob: str = "rate_events*.parquet") -> DataFrame:
    """Ingest every landed event file once, late files included, into the bronze stream table."""
    lake = Lake(spark, lake_root)
    ident = stream_id(root, glob, lake.root)
    sink = f"{lake.table_dir(BRONZE_STREAM)}/{ident}"
    return stream_to_bronze(spark, landed_events_stream(spark, root, glob), sink, checkpoint_location(spark, "bronze-events", ident))


def stream_unique_rate_events(spark: SparkSession, root: str, lake_root: str | None = None, glob: str = "rate_events*.parquet") -> DataFrame:
    """Ingest every landed event once, however often and however late its body is delivered again.

    The bronze table itself tells which bodies are known, so the stream holds no
    state that grows, and no delivery is too late to be recognised.  Each batch
    adds its new events as a version of its own; a replayed batch adds nothing.
    """
    lake = Lake(spark, lake_root)
    ident = stream_id(root, glob, lake.root, "unique")
    table = f"{UNIQUE_STREAM}_{ident}"

    def add(batch: DataFrame, batch_id: int) -> None:
        bodies = batch.where(F.length("Body") > 0).select("Body", F.sha2("Body", 256).alias("BodyHash")).dropDuplicates(["BodyHash"]).persist()
        try:
            new, stored = bodies, lake.read_versions(table)
            if stored is not None:
                known, _ = split_by_source_keys(stored.select("BodyHash"), bodies, ["BodyHash"])
                new = bodies.join(known, "BodyHash", "left_anti")
            lake.add_version(with_decoded(new).select("BodyHash", "Body", *flatten(F.col("_decoded"))), table, batch_id)
        finally:
            bodies.unpersist()

    run_available(landed_events_stream(spark, root, glob).writeStream.foreachBatch(add).option("checkpointLocation", checkpoint_location(spark, "unique-events", ident)))
    stored = lake.read_versions(table)
    if stored is None:
        return with_decoded(spark.createDataFrame([], LANDED_SCHEMA)).select("Body", *flatten(F.col("_decoded")))
    return stored.drop("BodyHash")


def stream_gold_rate_upsert(
    spark: SparkSession,
    root: str,
    now=SAMPLE_LOAD_NOW,
    lake_root: str | None = None,
    glob: str = "rate_events*.parquet",
) -> DataFrame:
    """Keep a gold rate table current by upserting each micro-batch of decoded events.

    Each batch is decoded, reduced to the newest version per currency and
    issue time and upserted into the current gold version (the first batch
    starts from ``rate_gold``).  Versions are named by batch id, so a batch
    replayed after a failure is not applied twice.
    """
    lake = Lake(spark, lake_root)
    ident = stream_id(root, glob, lake.root, "gold")
    table = f"{GOLD_STREAM}_{ident}"
    stamp = instant_literal(now)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        target = lake.read(table) if lake.exists(table) else read_table(spark, root, "rate_gold")
        silver = newest_versions(conform(bronze_rows(batch))).persist()
        try:
            lake.publish_version(versioned_rate_upsert(target, silver, stamp).drop(CHANGE), table, batch_id)
        finally:
            silver.unpersist()

    writer = landed_events_stream(spark, root, glob).writeStream.foreachBatch(upsert).option(
        "checkpointLocation", checkpoint_location(spark, "gold-rates", ident)
    )
    run_available(writer)
    return lake.read(table) if lake.exists(table) else read_table(spark, root, "rate_gold")
