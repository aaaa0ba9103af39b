"""The per-run gateway summary kept current from a run-log stream.

Spark's streaming aggregation holds the state per run: the newest Triggered
row and the newest end row seen so far (copies of a row are identical, so a
maximum is exact and order of arrival does not matter).  In update mode each
micro-batch emits the runs it changed, whole, and they replace their rows in
the summary table.  The aggregation state and the summary versions are both
tied to the stream checkpoint, so a restart neither loses nor repeats a row.
An end row arriving before its start row gives a run with no start until
the start arrives.

Overdue runs are watched with a table of open runs instead.  A run leaves it
once its start and a timely end are known, whichever came first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.upsert import split_by_source_keys
from strata.plans.gateway import RUN_LOG_SCHEMA, SUMMARY_COLUMNS, run_states, summary_from_states
from strata.sources.lake import Lake
from strata.streaming.common import checkpoint_location, file_stream, run_available, stream_id

SUMMARY_TABLE = "run_summary_stream"
OPEN_RUNS_TABLE = "open_runs_stream"
OVERDUE_SECONDS = 30


def stream_run_summary(spark: SparkSession, root: str, lake_root: str | None = None, glob: str = "run_log*.parquet") -> DataFrame:
    """Run the run-log stream over what has arrived and return the summary table."""
    lake = Lake(spark, lake_root)
    ident = stream_id(root, glob, lake.root)
    table = f"{SUMMARY_TABLE}_{ident}"

    def upsert(changed: DataFrame, batch_id: int) -> None:
        fresh = summary_from_states(changed).persist()
        try:
            _publish(fresh, batch_id)
        finally:
            fresh.unpersist()

    def _publish(fresh: DataFrame, batch_id: int) -> None:
        if lake.exists(table):
            _, untouched = split_by_source_keys(lake.read(table), fresh, ["RunId"])
            if untouched is None:
                untouched = lake.read(table).join(fresh.select("RunId"), "RunId", "left_anti")
            fresh = untouched.unionByName(fresh)
        lake.publish_version(fresh.select(*SUMMARY_COLUMNS), table, batch_id)

    stream = file_stream(spark, root, RUN_LOG_SCHEMA, glob=glob)
    writer = run_states(stream).writeStream.outputMode("update").foreachBatch(upsert).option(
        "checkpointLocation", checkpoint_location(spark, "run-summary", ident)
    )
    run_available(writer)
    if not lake.exists(table):
        return spark.createDataFrame([], summary_from_states(run_states(spark.createDataFrame([], RUN_LOG_SCHEMA))).schema)
    return lake.read(table)


def open_runs(known: DataFrame | None, log: DataFrame, limit_seconds: float) -> DataFrame:
    """Runs without a timely end after more rows of the log: (RunId, start, EndedAt, Newest).

    The row without a RunId holds the newest time of the log so far.  An end
    whose start hasn't arrived stays too, as log rows come in any order.
    """
    start = F.when(F.col("Status") == "Triggered", F.struct("Timestamp", "Caller", "ActionId"))
    end = F.when(F.col("Status").isin("Success", "Failure"), F.col("Timestamp"))
    never = F.lit(None).cast("timestamp")
    rows = log.where("RunId is not null").select("RunId", start.alias("start"), end.alias("EndedAt"), never.alias("Newest"))
    newest = log.agg(F.max("Timestamp").alias("Newest")).select(F.lit(None).cast("string").alias("RunId"), F.lit(None).cast(rows.schema["start"].dataType).alias("start"), never.alias("EndedAt"), "Newest")
    rows = rows.unionByName(newest)
    if known is not None:
        rows = rows.unionByName(known)
    runs = rows.groupBy("RunId").agg(F.max("start").alias("start"), F.min("EndedAt").alias("EndedAt"), F.max("Newest").alias("Newest"))
    return runs.where(~F.coalesce(F.col("EndedAt") <= _due(limit_seconds), F.lit(False)))


def _due(limit_seconds: float):
    return F.col("start.Timestamp") + F.make_dt_interval(secs=F.lit(limit_seconds))


def stream_overdue_runs(
    spark: SparkSession, root: str, limit_seconds: float = OVERDUE_SECONDS, lake_root: str | None = None, glob: str = "run_log*.parquet"
) -> DataFrame:
    """Gateway runs that had no end within ``limit_seconds`` of their start, as far as the log has come."""
    lake = Lake(spark, lake_root)
    ident = stream_id(root, glob, lake.root, str(limit_seconds))
    table = f"{OPEN_RUNS_TABLE}_{ident}"

    def follow(batch: DataFrame, batch_id: int) -> None:
        known = lake.read(table) if lake.exists(table) else None
        lake.publish_version(open_runs(known, batch, limit_seconds), table, batch_id)

    stream = file_stream(spark, root, RUN_LOG_SCHEMA, glob=glob)
    run_available(stream.writeStream.foreachBatch(follow).option("checkpointLocation", checkpoint_location(spark, "overdue-runs", ident)))
    runs = lake.read(table) if lake.exists(table) else open_runs(None, spark.createDataFrame([], RUN_LOG_SCHEMA), limit_seconds)
    newest = runs.where("RunId is null").select(F.col("Newest").alias("now"))  # one row
    overdue = runs.where("start is not null").join(F.broadcast(newest), _due(limit_seconds) < F.col("now"))
    return overdue.select("RunId", "start.Caller", "start.ActionId", F.col("start.Timestamp").alias("StartedAt"))
