"""Gold instrument statistics kept current from a stream of silver statistics files.

Each micro-batch of silver rows is upserted into the current gold version on
the eight-column business key (same rules as the batch load), and the result
is published as a version named by the batch id, so a batch replayed after a
failure is applied once.  The first batch starts from ``stats_gold``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType, IntegerType, LongType, StringType, StructField, StructType

from strata.functions.dates import instant_literal
from strata.operators.upsert import CHANGE, composite_statistics_upsert
from strata.sources.lake import Lake
from strata.sources.tables import read_table
from strata.streaming.common import checkpoint_location, file_stream, run_available, stream_id

SILVER_STATISTICS_SCHEMA = StructType(
    [
        StructField("InstrumentId", StringType()),
        StructField("InstrumentKey", LongType()),
        StructField("YearFrom", IntegerType()),
        StructField("MonthFrom", IntegerType()),
        StructField("YearTo", IntegerType()),
        StructField("MonthTo", IntegerType()),
        StructField("Type", StringType()),
        StructField("Currency", StringType()),
        StructField("Value", DecimalType(18, 6)),
    ]
)
GOLD_STREAM = "gold_factinstrumentstatistics_stream"
SAMPLE_LOAD_NOW = "2025-01-02T00:05:07Z"


def stream_statistics_upsert(
    spark: SparkSession,
    root: str,
    now=SAMPLE_LOAD_NOW,
    lake_root: str | None = None,
    glob: str = "stats_silver*.parquet",
) -> DataFrame:
    """Upsert each arriving batch of silver statistics into gold; returns the gold table."""
    lake = Lake(spark, lake_root)
    ident = stream_id(root, glob, lake.root, "statistics")
    table = f"{GOLD_STREAM}_{ident}"
    stamp = instant_literal(now)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        target = lake.read(table) if lake.exists(table) else read_table(spark, root, "stats_gold")
        silver = batch.persist()
        try:
            lake.publish_version(composite_statistics_upsert(target, silver, stamp).drop(CHANGE), table, batch_id)
        finally:
            silver.unpersist()

    writer = file_stream(spark, root, SILVER_STATISTICS_SCHEMA, glob=glob).writeStream.foreachBatch(upsert).option(
        "checkpointLocation", checkpoint_location(spark, "gold-statistics", ident)
    )
    run_available(writer)
    return lake.read(table) if lake.exists(table) else read_table(spark, root, "stats_gold")
