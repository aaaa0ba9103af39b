"""Exchange-rate jobs: event catch-up into bronze, silver rates, and the audited gold load.

Flow: pending hour folders (from the saved checkpoint to the hour after now)
-> bronze (decoded, flattened bodies, replaced per batch) -> silver (typed,
newest version per currency and issue time) -> gold (versioned upsert with
surrogate keys, published all-or-nothing and audited) -> next checkpoint.

The landed events are read from the ``rate_events`` table, one row per
message with its ``FilePath``; ``sources.events.read_event_hours`` reads the
same rows from Avro hour folders.  A pending hour is selected by the folder
part of the path, so only rows of those hours are decoded.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

from strata.functions.dates import (
    date_key,
    hour_floor,
    instant_literal,
    is_iso_instant,
    parse_instant,
    utc_date,
    utc_instant,
)
from strata.functions.paths import folder_hour, folder_parts, hour_folder_key
from strata.functions.payloads import BODY_FIELDS, body_text, decode_body, flatten, is_json_object
from strata.functions.text import TOKEN_STRIP
from strata.operators.keys import assign_dense_keys
from strata.operators.reconcile import reconcile, side_summary
from strata.operators.upsert import (
    CHANGE,
    RATE_KEY,
    change_counts,
    keyed_rate_inserts,
    rate_inserts,
    reduce_rate_source,
    rate_upsert_parts,
    stale_rates,
    versioned_rate_upsert,
)
from strata.plans.audit import audited, audited_load
from strata.sources.events import read_event_hours, union_batches
from strata.sources.lake import Buckets, Lake, buckets_of, file_count
from strata.sources.parts import PartedTable
from strata.sources.tables import lake_table_name, read_table, snapshot_name, table_path, warehouse_table_name

log = logging.getLogger(__name__)

EVENTS = "rate_events"
BRONZE_EVENTS = "bronze_exchangerateevents"
BRONZE_SNAPSHOT = "bronze_exchangerate"
SILVER = "silver_exchangerate"
SILVER_VALIDATED = "silver_exchangerate_validated"
QUARANTINE = "quarantine_exchangerateevents"
GOLD = "gold_snpexchangerate"
GOLD_MONTHLY = "gold_snpexchangerate_monthly"
GOLD_IGNORE_STALE = "gold_snpexchangerate_ignore_stale"
CHECKPOINTS = "ingest_checkpoint"
CATCH_UP_LOG = "event_catch_up_log"
GOLD_LAYER = "Gold"
GOLD_AUDIT_NAME = "MainWH.snpexchangerate"

# Sample run parameters: the saved checkpoint (date, hour) and the run time.
SAMPLE_CHECKPOINT_DATE = "2024-03-28"
SAMPLE_CHECKPOINT_HOUR = 20
SAMPLE_NOW = "2024-03-30T05:30:00Z"
SAMPLE_CATCH_UP_DATE = "2024-03-29"
SAMPLE_CATCH_UP_HOUR = 18
SAMPLE_CATCH_UP_NOW = "2024-03-30T01:30:00Z"
# Load time of the sample gold loads (00:05:07 gives the time key 507).
SAMPLE_LOAD_NOW = "2025-01-02T00:05:07Z"
# The rate versions that one window may hold: few enough for any task, and stretches stay few beside the rows.
VERSION_STRETCH = 100_000

BRONZE_SCHEMA = StructType(
    [
        StructField("IssueDate", StringType()),
        StructField("CreatedDate", StringType()),
        StructField("CurrencyCode", StringType()),
        StructField("Id", StringType()),
        StructField("ExchangeRate", DecimalType(18, 6)),
        StructField("YearEventFolder", StringType()),
        StructField("MonthEventFolder", StringType()),
        StructField("DayEventFolder", StringType()),
        StructField("HourEventFolder", StringType()),
    ]
)
GOLD_SCHEMA = (
    "ExchangeRateKey bigint, IssueDate timestamp, IssueDateKey int, CreatedDate timestamp, CurrencyCode string, "
    "Id string, ExchangeRate decimal(18,6), DWHCreated timestamp, DWHUpdated timestamp"
)
BRONZE_COLUMNS = [f.name for f in BRONZE_SCHEMA.fields]


# ---- pending hours -------------------------------------------------------


def pending_range(checkpoint_date, checkpoint_hour: int, now) -> tuple[dt.datetime, dt.datetime] | None:
    """First and last pending hour, or None when nothing is pending.

    From the checkpoint date at the checkpoint hour (inclusive) through now's
    date at ``min(23, hour(now) + 1)``; earlier days run to hour 23.
    """
    if not 0 <= int(checkpoint_hour) <= 23:
        raise ValueError("checkpoint hour must be 0-23")
    day = checkpoint_date if isinstance(checkpoint_date, dt.date) else dt.date.fromisoformat(str(checkpoint_date)[:10])
    moment = utc_instant(now)
    start = dt.datetime(day.year, day.month, day.day, int(checkpoint_hour), tzinfo=dt.timezone.utc)
    end = dt.datetime(moment.year, moment.month, moment.day, min(23, moment.hour + 1), tzinfo=dt.timezone.utc)
    if day > moment.date() or start > end:
        return None
    return start, end


def pending_hour_list(checkpoint_date, checkpoint_hour: int, now) -> list[dt.datetime]:
    rng = pending_range(checkpoint_date, checkpoint_hour, now)
    if rng is None:
        return []
    start, end = rng
    return [start + dt.timedelta(hours=i) for i in range(int((end - start).total_seconds() // 3600) + 1)]


def _hour_key(moment: dt.datetime) -> str:
    return f"{moment.year:04d}/{moment.month:02d}/{moment.day:02d}/{moment.hour:02d}"


def hour_frame(spark: SparkSession, start: dt.datetime, hours: int) -> DataFrame:
    """One row per hour from ``start``: ``HourStart`` and its padded folder strings."""
    ts = F.timestamp_seconds(F.lit(int(start.timestamp())) + F.col("id") * 3600)
    day = utc_date(ts)
    hour = F.pmod(F.floor(F.unix_seconds(ts) / 3600), 24)
    return spark.range(hours).select(
        F.lpad(F.year(day).cast("string"), 4, "0").alias("YearEventFolder"),
        F.lpad(F.month(day).cast("string"), 2, "0").alias("MonthEventFolder"),
        F.lpad(F.dayofmonth(day).cast("string"), 2, "0").alias("DayEventFolder"),
        F.lpad(hour.cast("string"), 2, "0").alias("HourEventFolder"),
        ts.alias("HourStart"),
    )


def hour_windows(hours: list[dt.datetime]) -> list[tuple[str, str, str, int, int]]:
    """Pending hours grouped per day: (year, month, day, first hour, hour count)."""
    windows: dict[tuple[str, str, str], list[int]] = {}
    for h in hours:
        windows.setdefault((f"{h.year:04d}", f"{h.month:02d}", f"{h.day:02d}"), []).append(h.hour)
    return [(y, m, d, min(hs), len(hs)) for (y, m, d), hs in sorted(windows.items())]


def events_in_hours(events: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Landed rows whose folder (any partition) is an hour from ``start`` to ``end``.

    Zero-padded ``yyyy/MM/dd/HH`` keys sort like the hours, so the contiguous
    pending range is one range predicate on the path's folder key.
    """
    key = hour_folder_key(F.col("FilePath"))
    return events.where((key >= _hour_key(start)) & (key <= _hour_key(end)) & folder_hour(F.col("FilePath")).isNotNull())


def pending_event_hours(
    spark: SparkSession,
    root: str,
    checkpoint_date=SAMPLE_CHECKPOINT_DATE,
    checkpoint_hour: int = SAMPLE_CHECKPOINT_HOUR,
    now=SAMPLE_NOW,
) -> DataFrame:
    """Hour folders a catch-up run must read, each with its count of landed files."""
    hours = pending_hour_list(checkpoint_date, checkpoint_hour, now)
    if not hours:
        return hour_frame(spark, dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc), 0).withColumn("Files", F.lit(0).cast("bigint"))
    start, end = hours[0], hours[-1]
    landed = events_in_hours(read_table(spark, root, EVENTS, ["FilePath"]), start, end)
    files = landed.groupBy(hour_folder_key(F.col("FilePath")).alias("_hour")).agg(F.count_distinct("FilePath").alias("Files"))
    frame = hour_frame(spark, start, len(hours))
    key = F.concat_ws("/", "YearEventFolder", "MonthEventFolder", "DayEventFolder", "HourEventFolder")
    return (
        frame.join(files, key == F.col("_hour"), "left")
        .select(*frame.columns, F.coalesce(F.col("Files"), F.lit(0)).cast("bigint").alias("Files"))
    )


def feed_windows(paths: DataFrame, checkpoints: DataFrame | None = None) -> DataFrame:
    """Unbroken runs of landed hours of each feed, from event paths (FilePath).

    A feed is a partition folder.  ``checkpoints`` (PartitionEventFolder,
    CheckpointHour) leaves out a feed's hours before its checkpoint.  Rows are
    first counted per hour, so what is ordered within a feed grows with time only.
    """
    landed = paths.select(
        folder_parts(F.col("FilePath"))["PartitionEventFolder"].alias("PartitionEventFolder"), folder_hour(F.col("FilePath")).alias("hour"), "FilePath"
    ).where("hour is not null")
    hours = landed.groupBy("PartitionEventFolder", "hour").agg(F.count("*").alias("rows"), F.count_distinct("FilePath").alias("files"))
    if checkpoints is not None:
        hours = hours.join(checkpoints, "PartitionEventFolder", "left").where("CheckpointHour is null or hour >= CheckpointHour")
    in_feed = Window.partitionBy("PartitionEventFolder")
    number = F.floor(F.unix_seconds("hour") / 3600)
    # Within a run the hour and its place in the feed grow alike.
    runs = hours.withColumn("run", number - F.row_number().over(in_feed.orderBy("hour"))).groupBy("PartitionEventFolder", "run").agg(
        F.min("hour").alias("FirstHour"), F.max("hour").alias("LastHour"),
        F.count("*").alias("Hours"), F.sum("rows").alias("Rows"), F.sum("files").alias("Files"),
    )
    before = F.lag("LastHour").over(in_feed.orderBy("FirstHour"))
    missing = F.floor((F.unix_seconds("FirstHour") - F.unix_seconds(before)) / 3600) - 1
    return runs.withColumn("MissingHours", missing).drop("run")


def pending_feed_windows(spark: SparkSession, root: str, checkpoints: dict[str, str] | None = None) -> DataFrame:
    """Unbroken runs of landed hours of every event feed since its own checkpoint, for one catch-up run over all feeds.

    ``checkpoints`` maps feeds to the hour that they start from, itself
    included; other feeds start from their first hour.
    """
    saved = [(feed, utc_instant(hour)) for feed, hour in (checkpoints or {}).items()]
    table = spark.createDataFrame(saved, "PartitionEventFolder string, CheckpointHour timestamp") if saved else None
    return feed_windows(read_table(spark, root, EVENTS, ["FilePath"]), table)


# ---- bronze, silver ------------------------------------------------------


def with_decoded(landed: DataFrame) -> DataFrame:
    """Add the parsed body (_decoded) in a step of its own, so that taking several fields doesn't parse it again."""
    return landed.withColumn("_decoded", decode_body(F.col("Body")))


def bronze_rows(landed: DataFrame) -> DataFrame:
    """Decoded and flattened bodies with the folder parts of each row's path."""
    parts = folder_parts(F.col("FilePath"))
    return with_decoded(landed).select(
        *flatten(F.col("_decoded"), BODY_FIELDS),
        *[parts[c].alias(c) for c in ("YearEventFolder", "MonthEventFolder", "DayEventFolder", "HourEventFolder")],
    )


def conform(decoded: DataFrame, *others: str) -> DataFrame:
    """Typed silver columns from decoded text: instants, the issue-date key, text kept as sent; ``others`` as they are."""
    issue = parse_instant(F.col("IssueDate"))
    return decoded.select(
        issue.alias("IssueDate"),
        F.when(issue.isNotNull(), date_key(issue)).alias("IssueDateKey"),
        parse_instant(F.col("CreatedDate")).alias("CreatedDate"),
        "CurrencyCode",
        "Id",
        "ExchangeRate",
        *others,
    )


def newest_versions(conformed: DataFrame) -> DataFrame:
    """One row per currency and issue time (NULL a value of its own): the newest version.

    Greatest ``CreatedDate`` (NULL lowest), then ``Id``, then rate.  A max
    over a struct is a plain aggregation, so repeated versions collapse
    map-side before the shuffle.
    """
    best = conformed.groupBy(*RATE_KEY).agg(F.max(F.struct("CreatedDate", "Id", "ExchangeRate", "IssueDateKey")).alias("_b"))
    return best.select(
        "IssueDate",
        F.col("_b.IssueDateKey").alias("IssueDateKey"),
        F.col("_b.CreatedDate").alias("CreatedDate"),
        "CurrencyCode",
        F.col("_b.Id").alias("Id"),
        F.col("_b.ExchangeRate").alias("ExchangeRate"),
    )


def ingest(spark: SparkSession, lake: Lake, landed: DataFrame, bronze_table: str = BRONZE_EVENTS) -> DataFrame:
    """Replace bronze with one batch of landed rows; an empty batch leaves bronze as it is."""
    if landed.isEmpty():
        return spark.createDataFrame([], BRONZE_SCHEMA)
    path = lake.publish(bronze_rows(landed), bronze_table)
    bronze = spark.read.parquet(path)
    log.info("bronze %s holds %d rows", bronze_table, bronze.count())
    return bronze


def ingest_rate_events(
    spark: SparkSession,
    root: str,
    checkpoint_date=SAMPLE_CHECKPOINT_DATE,
    checkpoint_hour: int = SAMPLE_CHECKPOINT_HOUR,
    now=SAMPLE_NOW,
    lake_root: str | None = None,
    landing_root: str | None = None,
) -> DataFrame:
    """Catch-up batch: decode the pending hours' events and replace the bronze table with them.

    With ``landing_root`` the pending Avro hour folders under it are read
    (absent hours skipped); otherwise the landed-message table under ``root``.
    """
    landed = pending_events(spark, root, checkpoint_date, checkpoint_hour, now, landing_root)
    if landed is None:
        return spark.createDataFrame([], BRONZE_SCHEMA)
    return ingest(spark, Lake(spark, lake_root), landed)


def pending_events(spark: SparkSession, root: str, checkpoint_date, checkpoint_hour: int, now, landing_root: str | None = None) -> DataFrame | None:
    """Landed rows of the pending hours, or None when no hour is pending or no folder exists."""
    rng = pending_range(checkpoint_date, checkpoint_hour, now)
    if rng is None:
        return None
    if landing_root is not None:
        return read_event_hours(spark, landing_root, pending_hour_list(checkpoint_date, checkpoint_hour, now))
    return events_in_hours(read_table(spark, root, EVENTS, ["FilePath", "Body"]), *rng)


def infer_body_paths(bodies: DataFrame) -> DataFrame:
    """Every leaf path of the JSON-object bodies with its JSON type and carrying-body count.

    Bodies are parsed to VARIANT and object levels are exploded one depth at a
    time, so the work stays distributed and the depth loop runs once per
    nesting level of the schema, not per row.
    """
    spark = bodies.sparkSession
    text = body_text(F.col("Body"))
    level = bodies.where(is_json_object(text)).select(F.lit("").alias("prefix"), F.try_parse_json(text).alias("v")).where(F.col("v").isNotNull())
    leaves = None
    cached = []
    try:
        while True:
            name = f"_strata_level_{id(level)}"
            level.createOrReplaceTempView(name)
            exploded = spark.sql(
                f"SELECT concat(x.prefix, e.key) AS path, e.value AS v, schema_of_variant(e.value) AS t "
                f"FROM {name} x, LATERAL variant_explode(x.v) e"
            ).persist()
            spark.catalog.dropTempView(name)
            cached.append(exploded)
            is_object = F.col("t").startswith("OBJECT")
            leaf = exploded.where(~is_object & (F.col("t") != "VOID")).select(
                "path",
                F.when(F.col("t") == "STRING", "string")
                .when(F.col("t") == "BOOLEAN", "boolean")
                .when(F.col("t").rlike("^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL|DOUBLE|FLOAT)"), "number")
                .when(F.col("t").startswith("ARRAY"), "array")
                .otherwise(F.lower("t"))
                .alias("json_type"),
            )
            leaves = leaf if leaves is None else leaves.unionByName(leaf)
            level = exploded.where(is_object).select(F.concat(F.col("path"), F.lit(".")).alias("prefix"), "v")
            if level.isEmpty():
                break
        types = F.collect_set("json_type")
        summary = leaves.groupBy(F.col("path").alias("Path")).agg(
            F.when(F.size(types) == 1, F.element_at(types, 1)).otherwise(F.lit("mixed")).alias("JsonType"),
            F.count(F.lit(1)).alias("Bodies"),
        )
        # One row per distinct leaf path: the size of the schema, not of the data.
        return spark.createDataFrame(summary.collect(), summary.schema)
    finally:
        for frame in cached:
            frame.unpersist()


def event_body_schema(spark: SparkSession, root: str) -> DataFrame:
    """Leaf paths of all event bodies, their JSON type and how many bodies carry each."""
    return infer_body_paths(read_table(spark, root, EVENTS, ["Body"]))


def ingest_rate_events_inferred(
    spark: SparkSession,
    root: str,
    checkpoint_date=SAMPLE_CHECKPOINT_DATE,
    checkpoint_hour: int = SAMPLE_CHECKPOINT_HOUR,
    now=SAMPLE_NOW,
    lake_root: str | None = None,
    landing_root: str | None = None,
) -> DataFrame:
    """Catch-up batch whose body fields and types are inferred from the batch's bodies.

    Each wanted leaf path that occurs in the batch is read with its inferred
    type (``mixed`` paths as text); a path no body carries becomes a NULL text
    column.  The batch then replaces the bronze table.
    """
    landed = pending_events(spark, root, checkpoint_date, checkpoint_hour, now, landing_root)
    if landed is None or landed.isEmpty():
        return spark.createDataFrame([], BRONZE_SCHEMA)
    inferred = {r.Path: r.JsonType for r in infer_body_paths(landed).where(F.col("Path").isin(list(BODY_FIELDS))).collect()}
    spark_type = {"string": "string", "number": "double", "boolean": "boolean"}
    v = F.try_parse_json(body_text(F.col("Body")))
    parts = folder_parts(F.col("FilePath"))
    cols = []
    for path, alias in BODY_FIELDS.items():
        if path in inferred:
            cols.append(F.try_variant_get(v, f"$.{path}", spark_type.get(inferred[path], "string")).alias(alias))
        else:
            cols.append(F.lit(None).cast("string").alias(alias))
    cols += [parts[c].alias(c) for c in ("YearEventFolder", "MonthEventFolder", "DayEventFolder", "HourEventFolder")]
    lake = Lake(spark, lake_root)
    path = lake.publish(landed.select(*cols), BRONZE_EVENTS + "_inferred")
    return spark.read.parquet(path)


def conform_rate_events(spark: SparkSession, root: str) -> DataFrame:
    """Every event as typed silver columns (instants in UTC, integer issue-date key)."""
    return conform(bronze_rows(read_table(spark, root, EVENTS, ["FilePath", "Body"])))


def dedupe_rate_events(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Silver rates from all events: the newest version per currency and issue time, written to silver."""
    silver = newest_versions(conform_rate_events(spark, root))
    path = Lake(spark, lake_root).publish(silver, SILVER)
    return spark.read.parquet(path)


def _blank(col: Column) -> Column:
    return col.isNull() | (F.btrim(col, F.lit(TOKEN_STRIP)) == "")


def rejection_reason(landed: DataFrame) -> DataFrame:
    """Landed rows with the first check each fails (NULL when valid) and their decoded columns."""
    text = body_text(F.col("Body"))
    flat = with_decoded(landed).select("SequenceNumber", "FilePath", is_json_object(text).alias("_object"), *flatten(F.col("_decoded"), BODY_FIELDS))
    reason = (
        F.when(~F.col("_object"), "body")
        .when(_blank(F.col("CurrencyCode")), "currency")
        .when(~is_iso_instant(F.col("IssueDate")), "issue_date")
        .when(~is_iso_instant(F.col("CreatedDate")), "created_date")
        .when(F.col("ExchangeRate").isNull(), "rate")
        .when(_blank(F.col("Id")), "id")
    )
    return flat.select("*", reason.alias("Reason")).drop("_object")


def quarantine_rate_events(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Split events that cannot become a silver rate into the quarantine table, with the first reason.

    Valid rows go on to the validated silver table (newest version per key).
    """
    checked = rejection_reason(read_table(spark, root, EVENTS, ["SequenceNumber", "FilePath", "Body"])).persist()
    try:
        lake = Lake(spark, lake_root)
        path = lake.publish(checked.where(F.col("Reason").isNotNull()).select("SequenceNumber", "FilePath", "Reason"), QUARANTINE)
        lake.publish(newest_versions(conform(checked.where(F.col("Reason").isNull()))), SILVER_VALIDATED)
    finally:
        checked.unpersist()
    return spark.read.parquet(path)


def event_folder_parts(spark: SparkSession, root: str) -> DataFrame:
    """Each landed event with its file and the partition, year, month, day and hour folders."""
    parts = folder_parts(F.col("FilePath"))
    return read_table(spark, root, EVENTS, ["SequenceNumber", "FilePath"]).select(
        "SequenceNumber", "FilePath", *[parts[c].alias(c) for c in parts]
    )


def event_hour_volume(spark: SparkSession, root: str) -> DataFrame:
    """Rows, files and unreadable bodies per partition and hour folder."""
    parts = folder_parts(F.col("FilePath"))
    events = read_table(spark, root, EVENTS, ["FilePath", "Body"])
    return events.groupBy(*[parts[c].alias(c) for c in parts]).agg(
        F.count(F.lit(1)).alias("Rows"),
        F.count_distinct("FilePath").alias("Files"),
        F.count_if(~is_json_object(body_text(F.col("Body")))).alias("Unreadable"),
    )


def late_rate_events(spark: SparkSession, root: str, lag_hours: int = 1) -> DataFrame:
    """Events whose folder hour starts more than ``lag_hours`` after the hour they were created in."""
    events = read_table(spark, root, EVENTS, ["SequenceNumber", "FilePath", "Body"])
    created = parse_instant(decode_body(F.col("Body")).getField("CreatedDate"))
    rows = events.select("SequenceNumber", "FilePath", created.alias("CreatedDate"), folder_hour(F.col("FilePath")).alias("FolderHour"))
    lag = F.floor((F.unix_seconds(F.col("FolderHour")) - F.unix_seconds(hour_floor(F.col("CreatedDate")))) / 3600).cast("bigint")
    return (
        rows.where(F.col("CreatedDate").isNotNull() & F.col("FolderHour").isNotNull())
        .select("*", lag.alias("LagHours"))
        .where(F.col("LagHours") > lag_hours)
    )


def redelivered_rate_events(spark: SparkSession, root: str) -> DataFrame:
    """Bodies delivered more than once: copies, distinct and extreme sequence numbers, and the Id."""
    events = read_table(spark, root, EVENTS, ["SequenceNumber", "Body"])
    grouped = events.where(F.col("Body").isNotNull() & (F.length("Body") > 0)).groupBy("Body").agg(
        F.count(F.lit(1)).alias("Copies"),
        F.count_distinct("SequenceNumber").alias("DistinctSequences"),
        F.min("SequenceNumber").alias("FirstSequence"),
        F.max("SequenceNumber").alias("LastSequence"),
    )
    return grouped.where(F.col("Copies") >= 2).select(
        "Body", decode_body(F.col("Body")).getField("Id").alias("Id"), "Copies", "DistinctSequences", "FirstSequence", "LastSequence"
    )


# ---- gold ----------------------------------------------------------------


def rate_tables(spark: SparkSession, root: str, env: str = "") -> tuple[DataFrame, DataFrame]:
    """The gold target and the silver source of a rate load in one environment."""
    return read_table(spark, root, "rate_gold", env=env), read_table(spark, root, snapshot_name("rate_snapshot", env))


def load_gold_rates(lake: Lake, target: DataFrame | None, source: DataFrame, now, on_stale: str = "insert", env: str = "", tag: str | None = None):
    """Upsert ``source`` into ``target``, publish it all-or-nothing as the environment's gold rates and audit the load.

    Without a target it's the current gold table, whose buckets are kept.
    """
    table = lake_table_name(GOLD, env)
    buckets = buckets_of(lake.current(table)) if target is None else None
    changes = lambda: versioned_rate_upsert(
        lake.read(table) if target is None else target, source, instant_literal(now), on_stale, buckets=buckets and buckets.count
    )
    name = warehouse_table_name("snpexchangerate", env)
    return audited_load(lake, table, changes, tag=tag, buckets=buckets, layer=GOLD_LAYER, table_name=name, now=now)


def bucketed_gold_rates(spark: SparkSession, root: str, buckets: int | None = None, lake_root: str | None = None) -> DataFrame:
    """Store gold rates bucketed by currency and issue time, as the gold table that later loads start from.

    Their upserts then join it without shuffling it, and write it bucketed again.
    The number of buckets follows the size of the table unless ``buckets`` sets it.
    """
    gold = read_table(spark, root, "rate_gold")
    layout = Buckets(tuple(RATE_KEY), buckets or file_count(spark, table_path(root, "rate_gold")))
    # A null adds nothing to the hash, so only rows without a key, which share few buckets, are spread over all tasks.
    spread = F.when(F.col("CurrencyCode").isNull() | F.col("IssueDate").isNull(), F.col("ExchangeRateKey"))
    lake = Lake(spark, lake_root)
    lake.publish(gold.repartition(layout.count, *RATE_KEY, spread), GOLD, buckets=layout)
    return lake.read(GOLD)


def upsert_exchange_rates(
    spark: SparkSession, root: str, now=SAMPLE_LOAD_NOW, lake_root: str | None = None, resume: bool = False, env: str = ""
) -> DataFrame:
    """Gold rates after the versioned upsert of the rate snapshot (older versions become extra rows).

    With ``resume`` the target is the gold table that the last load has left.
    ``env='sales'`` loads the copies of that environment and leaves all others alone.
    """
    target, source = rate_tables(spark, root, env)
    outcome = load_gold_rates(Lake(spark, lake_root), None if resume else target, source, now, env=env)
    return spark.read.parquet(outcome.path)


def upsert_exchange_rates_ignore_stale(spark: SparkSession, root: str, now=SAMPLE_LOAD_NOW, lake_root: str | None = None) -> DataFrame:
    """Gold rates after the upsert, dropping source rows older than the gold rows of their key."""
    target, source = rate_tables(spark, root)
    changes = versioned_rate_upsert(target, source, instant_literal(now), on_stale="ignore")
    path = Lake(spark, lake_root).publish(changes.drop("_change"), GOLD_IGNORE_STALE)
    return spark.read.parquet(path)


def issue_month(issue: Column) -> Column:
    """The UTC month of an instant as yyyyMM."""
    day = utc_date(issue)
    return (F.year(day) * 100 + F.month(day)).cast("int")


def monthly_gold_rate_load(spark: SparkSession, root: str, now=SAMPLE_LOAD_NOW, lake_root: str | None = None, resume: bool = False) -> DataFrame:
    """Upsert the rates of all landed events into gold rates stored by issue month, and report on every month.

    A rate and the gold rows that it can match are of one month, so only months
    that the events have rates for are read, and only those in which a row
    changes are written.  The table starts from the gold rates under ``root``;
    with ``resume`` it goes on from what the last load has left.
    """
    lake = Lake(spark, lake_root)
    table = PartedTable(lake, GOLD_MONTHLY, "IssueMonth", "ExchangeRateKey")
    month, at = issue_month(F.col("IssueDate")).alias("IssueMonth"), instant_literal(now)
    changes: dict[tuple[str, int | None], int] = {}

    def load() -> tuple[str, int, int]:
        parts = table.parts() if resume else {}
        parts = parts or table.write(read_table(spark, root, "rate_gold").withColumn("IssueMonth", month))
        silver = dedupe_rate_events(spark, root, lake_root)
        touched = [parts[row[0]] for row in silver.select(month).distinct().collect() if row[0] in parts]
        empty = spark.createDataFrame([], GOLD_SCHEMA)
        existing, inserts = rate_upsert_parts(table.read(touched) if touched else empty, silver, at)
        highest = max((part.max_key for part in parts.values() if part.max_key is not None), default=0)
        inserted = keyed_rate_inserts(inserts, max(highest, 0), at).withColumn(CHANGE, F.lit("inserted"))
        rows = existing.unionByName(inserted).withColumn("IssueMonth", month)
        counted = rows.where(F.col(CHANGE) != "kept").groupBy(CHANGE, "IssueMonth").count().collect()
        changes.update({(change, value): count for change, value, count in counted})
        if changes:
            months = spark.createDataFrame([(value,) for value in {value for _, value in changes}], "month int")
            changed = rows.join(F.broadcast(months), F.col("IssueMonth").eqNullSafe(F.col("month")), "left_semi")
            parts = parts | table.write(changed.drop(CHANGE))
        updated, added = (sum(count for (change, _), count in changes.items() if change == kind) for kind in ("updated", "inserted"))
        return table.commit(parts, empty), updated, added

    audited(lake, load, layer=GOLD_LAYER, table_name=f"{GOLD_AUDIT_NAME}_monthly", now=now)
    report = [(value, part.rows, *(changes.get((kind, value), 0) for kind in ("updated", "inserted"))) for value, part in table.parts().items()]
    months = spark.createDataFrame(report, "IssueMonth int, Rows bigint, UpdatedRows bigint, InsertedRows bigint")
    return months.withColumn("Rewritten", F.col("UpdatedRows") + F.col("InsertedRows") > 0)


def rate_upsert_counts(spark: SparkSession, root: str, now=SAMPLE_LOAD_NOW) -> DataFrame:
    """Gold rows a versioned rate upsert updates and source rows it inserts."""
    target, source = rate_tables(spark, root)
    return change_counts(*rate_upsert_parts(target, source, instant_literal(now)))


def audited_rate_load(spark: SparkSession, root: str, now=SAMPLE_LOAD_NOW, lake_root: str | None = None, env: str = "") -> DataFrame:
    """Run the rate upsert as one audited all-or-nothing load; returns the audit row it appended."""
    target, source = rate_tables(spark, root, env)
    return load_gold_rates(Lake(spark, lake_root), target, source, now, env=env).audit


def new_rate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Reduced source rates whose currency and issue time are absent from gold."""
    target, source = rate_tables(spark, root)
    return rate_inserts(target, source)


def stale_rate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Reduced source rates older than every gold row of their key."""
    target, source = rate_tables(spark, root)
    return stale_rates(target, source)


def ignored_rate_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Source rates the upsert leaves unchanged although their rate differs from gold.

    A matched gold row is only rewritten when its ``Id`` or version differs, so
    a correction that changes only the rate is ignored.  These are the reduced
    source rows matching a gold row on currency, issue time, version and ``Id``
    (NULL as '') with a different (or NULL-versus-value) rate.
    """
    target, source = rate_tables(spark, root)
    reduced = reduce_rate_source(source).where(
        F.col("CurrencyCode").isNotNull() & F.col("IssueDate").isNotNull() & F.col("CreatedDate").isNotNull()
    )
    gold = target.select(
        "ExchangeRateKey", *RATE_KEY, F.col("CreatedDate").alias("_g_created"), F.col("Id").alias("_g_id"), F.col("ExchangeRate").alias("GoldRate")
    )
    same_version = (F.col("_g_created") == F.col("CreatedDate")) & (F.coalesce(F.col("_g_id"), F.lit("")) == F.coalesce(F.col("Id"), F.lit("")))
    return (
        reduced.join(gold, RATE_KEY)
        .where(same_version & ~F.col("GoldRate").eqNullSafe(F.col("ExchangeRate")))
        .select("ExchangeRateKey", "CurrencyCode", "IssueDate", "CreatedDate", "Id", "GoldRate", F.col("ExchangeRate").alias("SourceRate"))
    )


def duplicate_gold_rate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Gold currency and issue times held by more than one row, with their surrogate keys."""
    gold = read_table(spark, root, "rate_gold", ["ExchangeRateKey", "CurrencyCode", "IssueDate", "CreatedDate"])
    grouped = gold.where(F.col("CurrencyCode").isNotNull() & F.col("IssueDate").isNotNull()).groupBy(*RATE_KEY).agg(
        F.count(F.lit(1)).alias("Rows"),
        F.sort_array(F.collect_list("ExchangeRateKey")).alias("Keys"),
        F.max("CreatedDate").alias("NewestCreated"),
    )
    return grouped.where(F.col("Rows") >= 2)


def reconcile_rate_tables(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct business keys and issue-date range of silver and gold rates."""
    target, source = rate_tables(spark, root)
    keys = [F.col(k) for k in RATE_KEY]
    names = ("Rows", "Keys", "MinIssueDate", "MaxIssueDate")
    issue = F.col("IssueDate")
    return reconcile(side_summary(source, "source", keys, issue, issue, names), side_summary(target, "target", keys, issue, issue, names))


def daily_closing_rates(spark: SparkSession, root: str) -> DataFrame:
    """One closing rate per currency and issue day: latest issue time, then latest version."""
    gold = read_table(spark, root, "rate_gold")
    rows = gold.where(F.col("CurrencyCode").isNotNull() & F.col("IssueDate").isNotNull() & F.col("ExchangeRate").isNotNull())
    best = rows.groupBy("CurrencyCode", "IssueDateKey").agg(
        F.max(F.struct("IssueDate", "CreatedDate", "ExchangeRateKey", "ExchangeRate")).alias("_b")
    )
    return best.select(
        "CurrencyCode", "IssueDateKey", F.col("_b.IssueDate").alias("IssueDate"),
        F.col("_b.ExchangeRate").alias("ExchangeRate"), F.col("_b.ExchangeRateKey").alias("ExchangeRateKey"),
    )


def load_rate_snapshot(spark: SparkSession, root: str, env: str = "", lake_root: str | None = None, files: int | None = None) -> DataFrame:
    """Fully reload the bronze rate table from the snapshot file, count it, then compact it.

    ``env='sales'`` (any case) reads ``Sales_rate_snapshot`` and writes
    ``sales_bronze_exchangerate``.  Rows, columns and types are kept as read.
    The number of files follows the size of the table unless ``files`` sets it.
    """
    snapshot = read_table(spark, root, snapshot_name("rate_snapshot", env))
    lake = Lake(spark, lake_root)
    table = lake_table_name(BRONZE_SNAPSHOT, env)
    path = lake.publish(snapshot, table)
    loaded = spark.read.parquet(path)
    log.info("bronze %s holds %d rows", table, loaded.count())
    compacted = lake.publish(loaded, table, files=files or file_count(spark, path), sort_by=["CurrencyCode", "IssueDate"])
    return spark.read.parquet(compacted)


def all_rate_versions(spark: SparkSession, root: str, env: str = "") -> DataFrame:
    """The rates of the snapshot and of every landed event, with the FilePath of the latter."""
    snapshot = read_table(spark, root, snapshot_name("rate_snapshot", env))
    events = read_table(spark, root, EVENTS, ["FilePath", "Body"], env=env)
    decoded = with_decoded(events).select("FilePath", *flatten(F.col("_decoded"), BODY_FIELDS))
    return union_batches([snapshot, conform(decoded, "FilePath")])


def rate_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every exchange rate, numbered, with the time during which it was valid.

    Versions are numbered over all rates at once and compared within stretches
    of that order, so a rate with very many of them is spread over several
    tasks.  Only what crosses from one stretch to the next is looked up, in
    tables with at most one row per stretch.
    """
    moment = [*RATE_KEY, "CreatedDate"]
    versions = all_rate_versions(spark, root).dropna(subset=moment).groupBy(*moment).agg(
        F.max(F.struct("Id", "ExchangeRate")).alias("best"), F.min("FilePath").alias("FirstFile")
    )
    places = assign_dense_keys(versions, "place", 0, [F.col(c) for c in ("CurrencyCode", "IssueDate", "CreatedDate")])
    numbered = places.withColumn("stretch", F.floor(F.col("place") / VERSION_STRETCH))
    starts = numbered.where(F.col("place") % VERSION_STRETCH == 0)
    onward = starts.select(*RATE_KEY, (F.col("stretch") - 1).alias("stretch"), F.col("CreatedDate").alias("onward"))
    crossing = F.broadcast(starts.select(*RATE_KEY).distinct())
    first = numbered.join(crossing, RATE_KEY, "left_semi").groupBy(*RATE_KEY).agg(F.min("place").alias("first"))
    within = Window.partitionBy(*RATE_KEY, "stretch").orderBy("place")
    compared = numbered.withColumns({"following": F.lead("CreatedDate").over(within), "nth": F.row_number().over(within)})
    return compared.join(F.broadcast(onward), [*RATE_KEY, "stretch"], "left").join(F.broadcast(first), RATE_KEY, "left").select(
        "CurrencyCode", "IssueDate", F.coalesce(F.col("place") - F.col("first") + 1, "nth").cast("int").alias("Version"),
        F.col("CreatedDate").alias("ValidFrom"), F.coalesce("following", "onward").alias("ValidTo"), "best.Id", "best.ExchangeRate", "FirstFile",
    )


def rebuild_gold_rates(spark: SparkSession, root: str, env: str = "", now=SAMPLE_LOAD_NOW, lake_root: str | None = None) -> DataFrame:
    """Build one environment's gold rates anew from the snapshot and every landed event.

    No earlier gold row survives.  Gold is replaced only if the whole run
    succeeds, and the load is audited either way.
    """
    lake, table = Lake(spark, lake_root), lake_table_name(GOLD, env)
    if not lake.exists(table):
        lake.create_empty(table, GOLD_SCHEMA)

    def rebuilt() -> DataFrame:
        order = [F.col("CurrencyCode").asc_nulls_first(), F.col("IssueDate").asc_nulls_first()]
        keyed = assign_dense_keys(newest_versions(all_rate_versions(spark, root, env)), "ExchangeRateKey", 0, order)
        at = instant_literal(now)
        stamped = keyed.withColumns({
            "IssueDateKey": F.when(F.col("IssueDate").isNotNull(), date_key(F.col("IssueDate"))), "DWHCreated": at, "DWHUpdated": at, CHANGE: F.lit("inserted"),
        })
        return stamped.select(*spark.createDataFrame([], GOLD_SCHEMA).columns, CHANGE)

    outcome = audited_load(lake, table, rebuilt, layer=GOLD_LAYER, table_name=warehouse_table_name("snpexchangerate", env), now=now)
    return spark.read.parquet(outcome.path)


# ---- end to end ----------------------------------------------------------


def hour_counts(events: DataFrame, start: dt.datetime, end: dt.datetime) -> dict[str, int]:
    """Landed rows per hour folder from ``start`` to ``end`` (one small row per hour)."""
    key = hour_folder_key(F.col("FilePath"))
    rows = events_in_hours(events, start, end).groupBy(key.alias("_hour")).count().collect()
    return {r["_hour"]: int(r["count"]) for r in rows}


def save_checkpoint(spark: SparkSession, lake: Lake, bronze_table: str, moment) -> None:
    """Append the next ingest checkpoint: the date and hour of ``moment``."""
    at = utc_instant(moment)
    row = spark.createDataFrame(
        [(bronze_table, at.date(), at.hour)], "BronzeTable string, DateEventLoaded date, HourEventFolder int"
    )
    lake.append(row.withColumn("SavedAt", F.current_timestamp()), CHECKPOINTS)


def saved_checkpoint(lake: Lake, bronze_table: str) -> tuple[dt.date, int] | None:
    """The most recently saved checkpoint (date, hour) of ``bronze_table``, or None."""
    log_df = lake.read_log(CHECKPOINTS)
    if log_df is None:
        return None
    row = (
        log_df.where(F.col("BronzeTable") == bronze_table)
        .orderBy(F.col("SavedAt").desc(), F.col("DateEventLoaded").desc(), F.col("HourEventFolder").desc())
        .select("DateEventLoaded", "HourEventFolder")
        .first()
    )
    return (row[0], row[1]) if row else None


def events_to_gold_rates(
    spark: SparkSession,
    root: str,
    checkpoint_date=SAMPLE_CHECKPOINT_DATE,
    checkpoint_hour: int = SAMPLE_CHECKPOINT_HOUR,
    now=SAMPLE_NOW,
    lake_root: str | None = None,
    resume: bool = False,
    landing_root: str | None = None,
) -> DataFrame:
    """Catch up pending hours, build silver, upsert gold with an audited load, then advance the checkpoint.

    With ``resume=True`` the start comes from the last saved checkpoint, and the
    target is the gold table of the last load, when there is one.  The
    checkpoint is saved after gold.  A gold version is named by the start and the
    time of its run, so if the same run is repeated after a stop between the two,
    it starts from the gold table that it had before.
    """
    lake = Lake(spark, lake_root)
    if resume:
        saved = saved_checkpoint(lake, BRONZE_EVENTS)
        if saved is not None:
            checkpoint_date, checkpoint_hour = saved
    checkpoint_date = dt.date.fromisoformat(str(checkpoint_date)[:10])
    landed = pending_events(spark, root, checkpoint_date, checkpoint_hour, now, landing_root)
    bronze = ingest(spark, lake, landed) if landed is not None else spark.createDataFrame([], BRONZE_SCHEMA)
    silver = newest_versions(conform(bronze))
    silver_path = lake.publish(silver, SILVER)
    tag = f"from{checkpoint_date:%Y%m%d}{int(checkpoint_hour):02d}until{utc_instant(now):%Y%m%d%H%M%S%f}"
    earlier = [path for path in lake.versions(GOLD) if f"-{tag}" not in path] if resume else []
    if earlier and earlier[-1] == lake.current(GOLD):
        target = None
    else:
        target = spark.read.parquet(earlier[-1]) if earlier else read_table(spark, root, "rate_gold")
    outcome = load_gold_rates(lake, target, spark.read.parquet(silver_path), now, tag=tag)
    save_checkpoint(spark, lake, BRONZE_EVENTS, now)
    return spark.read.parquet(outcome.path)


def catch_up_event_hours(
    spark: SparkSession,
    root: str,
    checkpoint_date=SAMPLE_CATCH_UP_DATE,
    checkpoint_hour: int = SAMPLE_CATCH_UP_HOUR,
    now=SAMPLE_CATCH_UP_NOW,
    lake_root: str | None = None,
    scope: str | None = None,
    landing_root: str | None = None,
) -> DataFrame:
    """Process pending hours one after another, saving the checkpoint after each.

    The log row of an hour is its checkpoint: a restarted run reads the log
    and resumes after the last hour it holds, so no hour is counted twice.
    With ``landing_root`` each hour's Avro folders are read on their own; from
    the landed-message table, the remaining hours are counted in one scan
    (their rows, one per hour, reach the driver) and then checkpointed in
    order.  Returns the log rows of this run's pending hours.
    """
    lake = Lake(spark, lake_root)
    hours = pending_hour_list(checkpoint_date, checkpoint_hour, now)
    scope = scope or f"{root.rstrip('/')}|{checkpoint_date}|{checkpoint_hour}|{utc_instant(now).isoformat()}"
    schema = "Scope string, Step int, HourStart timestamp, Rows bigint"
    done = lake.read_log(CATCH_UP_LOG)
    last = None
    if done is not None:
        last = done.where(F.col("Scope") == scope).agg(F.max("Step")).first()[0]
    todo = [(step, hour) for step, hour in enumerate(hours, start=1) if last is None or step > last]
    if todo:
        counts = hour_counts(read_table(spark, root, EVENTS, ["FilePath"]), todo[0][1], todo[-1][1]) if landing_root is None else None
        for step, hour in todo:
            if counts is not None:
                rows = counts.get(_hour_key(hour), 0)
            else:
                landed = read_event_hours(spark, landing_root, [hour])
                rows = landed.count() if landed is not None else 0
            lake.append(spark.createDataFrame([(scope, step, hour, rows)], schema), CATCH_UP_LOG)
    result = lake.read_log(CATCH_UP_LOG)
    if result is None:
        return spark.createDataFrame([], schema).drop("Scope")
    return result.where(F.col("Scope") == scope).select("Step", "HourStart", "Rows")
