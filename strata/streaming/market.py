"""The latest-values table kept current from a market-data stream.

State per key and measure is the newest reporting position seen so far with
the number of reports there and their largest value: ``(date, n, v)``.  A
micro-batch is first reduced to the same shape (two aggregations, as in the
batch job), then merged with the state by a full outer join on the key:

- a strictly newer date replaces the state,
- an equal date adds the counts (so a same-day conflict across batches still
  blanks the value),
- an older date is ignored.

The merge is associative, so any batching and order of arrival gives the
batch job's result.  The state is a lake table versioned by batch id: a batch
replayed after a failure finds its version committed and is skipped, so no
report is counted twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType

from strata.operators.upsert import split_by_source_keys
from strata.plans.market import KEYS, MEASURES, ORDER
from strata.sources.lake import Lake
from strata.streaming.common import checkpoint_location, file_stream, run_available, stream_id

MARKET_SCHEMA = StructType(
    [StructField("InstrumentId", StringType()), StructField("ProviderKey", LongType()), StructField("MarketDate", DateType())]
    + [StructField(m, DoubleType()) for m in MEASURES]
)
STATE_TABLE = "latest_market_state"


def batch_positions(batch: DataFrame) -> DataFrame:
    """Per key and measure, the newest date in the batch with its report count and largest value."""
    per_day = batch.groupBy(*KEYS, ORDER).agg(
        *[F.count(c).alias(f"_n_{c}") for c in MEASURES], *[F.max(c).alias(f"_v_{c}") for c in MEASURES]
    )
    per_key = per_day.groupBy(*KEYS).agg(
        *[
            F.max(F.when(F.col(f"_n_{c}") > 0, F.struct(F.col(ORDER).alias("d"), F.col(f"_n_{c}").alias("n"), F.col(f"_v_{c}").alias("v")))).alias(c)
            for c in MEASURES
        ]
    )
    return per_key


def _merge_position(old: Column, new: Column) -> Column:
    """Merge two ``(d, n, v)`` positions of one measure (either may be NULL)."""
    same = old.getField("d").eqNullSafe(new.getField("d"))
    newer = new.getField("d").isNotNull() & (old.getField("d").isNull() | (new.getField("d") > old.getField("d")))
    summed = F.struct(
        old.getField("d").alias("d"),
        (old.getField("n") + new.getField("n")).alias("n"),
        F.greatest(old.getField("v"), new.getField("v")).alias("v"),
    )
    return F.when(new.isNull(), old).when(old.isNull(), new).when(same, summed).when(newer, new).otherwise(old)


def merge_state(state: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The new state: batch positions merged into the state rows of their keys.

    State rows of keys the batch does not hold are passed through untouched
    (a broadcast anti-join when the batch's key set is small); rows with a
    NULL key part always take the null-safe merge.
    """
    if state is None:
        return batch
    keyed = F.col(KEYS[0]).isNotNull() & F.col(KEYS[1]).isNotNull()
    touched, untouched = split_by_source_keys(state.where(keyed), batch.where(keyed), KEYS)
    merged = _merge_rows(touched.unionByName(state.where(~keyed)), batch)
    return merged if untouched is None else merged.unionByName(untouched)


def _merge_rows(state: DataFrame, batch: DataFrame) -> DataFrame:
    s = state.select(*[F.col(k).alias(f"_s_{k}") for k in KEYS], *[F.col(c).alias(f"_s_{c}") for c in MEASURES])
    cond = F.col("_s_InstrumentId").eqNullSafe(F.col("InstrumentId")) & F.col("_s_ProviderKey").eqNullSafe(F.col("ProviderKey"))
    joined = s.join(batch, cond, "full")
    keys = [F.coalesce(F.col(k), F.col(f"_s_{k}")).alias(k) for k in KEYS]
    return joined.select(*keys, *[_merge_position(F.col(f"_s_{c}"), F.col(c)).alias(c) for c in MEASURES])


def latest_from_state(state: DataFrame) -> DataFrame:
    """The latest-values table from the state: a value only where exactly one report holds the newest date."""
    present = F.col(KEYS[0]).isNotNull() & F.col(KEYS[1]).isNotNull()
    cols = [F.col(k) for k in KEYS]
    for c in MEASURES:
        won = present & (F.col(c).getField("n") == 1)
        cols.append(F.when(won, F.col(c).getField("v")).alias(c))
        cols.append(F.when(won, F.col(c).getField("d")).alias(f"{c}LastUpdate"))
    return state.select(*cols)


def stream_latest_market_values(
    spark: SparkSession,
    root: str,
    lake_root: str | None = None,
    glob: str = "market_data*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the market-data stream over what has arrived and return the latest-values table."""
    lake = Lake(spark, lake_root)
    ident = stream_id(root, glob, lake.root)
    table = f"{STATE_TABLE}_{ident}"

    def apply(batch: DataFrame, batch_id: int) -> None:
        positions = batch_positions(batch).persist()
        try:
            state = lake.read(table) if lake.exists(table) else None
            lake.publish_version(merge_state(state, positions), table, batch_id)
        finally:
            positions.unpersist()

    stream = file_stream(spark, root, MARKET_SCHEMA, glob=glob, max_files_per_trigger=max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_location(spark, "latest-market", ident)))
    if not lake.exists(table):
        return latest_from_state(spark.createDataFrame([], batch_positions(spark.createDataFrame([], MARKET_SCHEMA)).schema))
    return latest_from_state(lake.read(table))
