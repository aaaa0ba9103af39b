"""Load audit: one row per gold load, success or failure, the newest flagged per table.

The audit log is append-only.  ``IndLastUpdate`` is derived when the log is
read (1 for the newest row of each layer and table), so marking a new row as
the latest and clearing the flag on earlier rows is a single append rather
than a rewrite, and a crash can never leave two rows flagged.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from strata.functions.dates import date_key, instant_literal, time_key, utc_instant
from strata.operators.upsert import CHANGE
from strata.sources.lake import Buckets, Lake
from strata.sources.tables import read_table

AUDIT_TABLE = "load_audit"
ERROR_TEXT_LIMIT = 500

AUDIT_COLUMNS = [
    "Layer", "TableName", "LoadedAt", "UpdatedRows", "InsertedRows", "IndLastUpdate", "IndError", "ErrorMessage", "DateKey", "TimeKey",
]

_STORED_SCHEMA = StructType(
    [
        StructField("Layer", StringType()),
        StructField("TableName", StringType()),
        StructField("UpdatedRows", LongType()),
        StructField("InsertedRows", LongType()),
        StructField("IndError", IntegerType()),
        StructField("ErrorMessage", StringType()),
        StructField("LoadSeq", LongType()),
    ]
)


@dataclass
class LoadOutcome:
    path: str | None
    updated: int
    inserted: int
    audit: DataFrame


def audit_log(lake: Lake) -> DataFrame | None:
    """The audit log with ``IndLastUpdate`` derived per layer and table."""
    stored = lake.read_log(AUDIT_TABLE)
    if stored is None:
        return None
    newest = Window.partitionBy("Layer", "TableName").orderBy(F.col("LoadedAt").desc(), F.col("LoadSeq").desc())
    return stored.select(
        "Layer", "TableName", "LoadedAt", "UpdatedRows", "InsertedRows",
        F.when(F.row_number().over(newest) == 1, 1).otherwise(0).cast("int").alias("IndLastUpdate"),
        "IndError", "ErrorMessage", "DateKey", "TimeKey", "LoadSeq",
    )


def _append_audit(spark: SparkSession, lake: Lake, layer: str, table_name: str, now, updated: int, inserted: int, error: str | None) -> int:
    seq = time.time_ns()
    row = spark.createDataFrame(
        [(layer, table_name, updated, inserted, 1 if error is not None else 0, error, seq)], _STORED_SCHEMA
    )
    at = instant_literal(now)
    lake.append(
        row.select(
            "Layer", "TableName", at.alias("LoadedAt"), "UpdatedRows", "InsertedRows", "IndError", "ErrorMessage",
            date_key(at).alias("DateKey"), time_key(at).alias("TimeKey"), "LoadSeq",
        ),
        AUDIT_TABLE,
    )
    return seq


def audited_load(
    lake: Lake,
    table: str,
    changes: Callable[[], DataFrame],
    *,
    layer: str,
    table_name: str,
    now,
    tag: str | None = None,
    buckets: Buckets | None = None,
) -> LoadOutcome:
    """Publish what ``changes`` returns (minus ``_change``) as the new ``table`` and audit the load.

    The new version becomes current only if the whole write commits.  Updated
    and inserted counts are observed during the write itself.  ``changes`` is
    called here because building the rows already reads the sources, which can
    fail too; see ``audited`` for failures.
    """
    def load() -> tuple[str, int, int]:
        observation = Observation(f"load_{table}")
        counts = [F.count_if(F.col(CHANGE) == change).alias(change) for change in ("updated", "inserted")]
        path = lake.publish(changes().observe(observation, *counts).drop(CHANGE), table, tag=tag, buckets=buckets)
        return path, int(observation.get.get("updated", 0)), int(observation.get.get("inserted", 0))

    return audited(lake, load, layer=layer, table_name=table_name, now=now)


def audited(lake: Lake, load: Callable[[], tuple[str, int, int]], *, layer: str, table_name: str, now) -> LoadOutcome:
    """Run ``load``, which returns the path written and the rows updated and inserted, and audit it.

    On failure an audit row with zero counts, error flag 1 and the first 500
    characters of the error is appended, and the error is raised again.
    """
    spark = lake.spark
    utc_instant(now)
    try:
        path, updated, inserted = load()
    except Exception as err:
        _append_audit(spark, lake, layer, table_name, now, 0, 0, str(err)[:ERROR_TEXT_LIMIT])
        raise
    seq = _append_audit(spark, lake, layer, table_name, now, updated, inserted, None)
    row = audit_log(lake).where(F.col("LoadSeq") == seq).select(*AUDIT_COLUMNS)
    return LoadOutcome(path, updated, inserted, row)


def key_audit(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """One row of surrogate-key health: count, NULLs, distinct, range, repeated keys and gaps.

    Rows are first counted per key (a NULL key is one group), which combines
    map-side, then summarised in one aggregation.
    """
    per_key = df.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.lit(table_name).alias("TableName"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("Rows"),
        F.coalesce(F.sum(F.when(F.col("_k").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("NullKeys"),
        F.count("_k").alias("DistinctKeys"),
        F.min("_k").cast("bigint").alias("MinKey"),
        F.max("_k").cast("bigint").alias("MaxKey"),
        F.count_if(F.col("_k").isNotNull() & (F.col("_n") >= 2)).alias("Repeated"),
        F.coalesce(F.max("_k") - F.min("_k") + 1 - F.count("_k"), F.lit(0)).cast("bigint").alias("Gaps"),
    )


def surrogate_key_audit(spark: SparkSession, root: str) -> DataFrame:
    """Surrogate-key health of the gold rate and statistics tables after loads."""
    rates = key_audit(read_table(spark, root, "rate_gold", ["ExchangeRateKey"]), "rate_gold", "ExchangeRateKey")
    stats = key_audit(read_table(spark, root, "stats_gold", ["InstrumentStatisticsKey"]), "stats_gold", "InstrumentStatisticsKey")
    return rates.unionByName(stats)
