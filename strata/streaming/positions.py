"""The position extract kept current from a stream of exported documents.

Each export holds whole documents.  The extract keeps the newest export of
every document, whatever order the files arrive in.  Both tables are versioned
by the batch id, so a batch replayed after a failure is applied once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from strata.plans.positions import DOCUMENT_SCHEMA, POSITION_SCHEMA, is_readable, typed_documents
from strata.sources.lake import Lake
from strata.streaming.common import checkpoint_location, file_stream, run_available, stream_id

EXPORT_SCHEMA = StructType(
    [
        StructField("ExportSequence", LongType()),
        StructField("ExportFile", StringType()),
        StructField("ExportedAt", TimestampType()),
        StructField("Document", StringType()),
    ]
)
EXTRACT_STREAM = "positions_extract_stream"
UNREADABLE = "positions_unreadable"


def newest_documents(exports: DataFrame) -> DataFrame:
    """One row per document, (_id, exported, document): its newest export."""
    return exports.groupBy("_id").agg(F.max("exported").alias("exported"), F.max_by("document", "exported").alias("document"))


def positions_stream_extract(
    spark: SparkSession, root: str, lake_root: str | None = None, glob: str = "position_exports*.parquet"
) -> DataFrame:
    """Read the exports that arrived since the last run and return the whole extract.

    Documents that cannot be read are set aside with the export they came from.
    """
    lake = Lake(spark, lake_root)
    ident = stream_id(root, glob, lake.root, "positions")
    extract, unreadable = f"{EXTRACT_STREAM}_{ident}", f"{UNREADABLE}_{ident}"

    def update(batch: DataFrame, batch_id: int) -> None:
        readable = is_readable(F.col("Document"))
        aside = batch.where(~readable)
        parsed = batch.where(readable).select(
            F.struct("ExportedAt", "ExportSequence").alias("exported"), F.from_json("Document", DOCUMENT_SCHEMA).alias("document")
        )
        typed = typed_documents(parsed.select("exported", "document.*"), "exported")
        fresh = typed.select("_id", "exported", F.struct(*POSITION_SCHEMA.names).alias("document"))
        if lake.exists(extract):
            fresh = lake.read(extract).unionByName(fresh)
        lake.publish_version(newest_documents(fresh), extract, batch_id)
        lake.publish_version(lake.read(unreadable).unionByName(aside) if lake.exists(unreadable) else aside, unreadable, batch_id)

    writer = file_stream(spark, root, EXPORT_SCHEMA, glob=glob).writeStream.foreachBatch(update).option(
        "checkpointLocation", checkpoint_location(spark, "position-extract", ident)
    )
    run_available(writer)
    return lake.read(extract).select("document.*") if lake.exists(extract) else spark.createDataFrame([], POSITION_SCHEMA)
