"""Position-document extracts: look-back filters on nested audit dates, and their lake load.

Documents are exported position records with nested ``CreateAudit`` and
``UpdateAudit`` structs.  An incremental extract keeps documents changed
since ``now`` minus a look-back of whole 24-hour days (inclusive, no upper
bound); a full copy (``copy_type='full'`` in any case) looks back 10,000 days.
Cut-offs are literals, so the predicates reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from strata.functions.dates import cutoff, instant_literal, parse_instant, utc_date
from strata.functions.payloads import is_json_object
from strata.sources.lake import Lake
from strata.sources.tables import read_table

EXTRACT_TABLE = "positions_extract"
UNREADABLE_EXPORTS = "position_exports_unreadable"
HOLDING = ["InstrumentId", "MinorCodeEntityId", "Quantity"]
# Sample run time of the extracts (the exports run to the end of March 2024).
SAMPLE_NOW = "2024-03-31T12:00:00Z"
DEFAULT_DAYS = 3

AUDIT = StructType([StructField("Date", TimestampType()), StructField("UserName", StringType())])
POSITION_SCHEMA = StructType(
    [
        StructField("_id", StringType()),
        StructField("PositionId", StringType()),
        StructField("MinorCodeEntityId", StringType()),
        StructField("IsInternal", BooleanType()),
        StructField("InstrumentId", StringType()),
        StructField("Quantity", DoubleType()),
        StructField("CreateDate", TimestampType()),
        StructField("LastPortfolioUpdateDate", TimestampType()),
        StructField("CreateAudit", AUDIT),
        StructField("UpdateAudit", AUDIT),
        StructField("Tags", ArrayType(StringType())),
    ]
)


def positions(spark: SparkSession, root: str) -> DataFrame:
    """The position documents."""
    return read_table(spark, root, "positions")


def _since(now, days: int, copy_type: str | None):
    return instant_literal(cutoff(now, days, copy_type))


def created_since(docs: DataFrame, now, days: int = DEFAULT_DAYS, copy_type: str | None = None) -> DataFrame:
    return docs.where(F.col("CreateDate") >= _since(now, days, copy_type))


def portfolio_updated_since(docs: DataFrame, now, days: int = DEFAULT_DAYS, copy_type: str | None = None) -> DataFrame:
    return docs.where(F.col("LastPortfolioUpdateDate") >= _since(now, days, copy_type))


def changed_since(docs: DataFrame, now, days: int = DEFAULT_DAYS, copy_type: str | None = None) -> DataFrame:
    """Documents whose nested create or update date is within the look-back (NULL never matches)."""
    since = _since(now, days, copy_type)
    hit = F.coalesce(F.col("CreateAudit.Date") >= since, F.lit(False)) | F.coalesce(F.col("UpdateAudit.Date") >= since, F.lit(False))
    return docs.where(hit)


def positions_created_since(spark: SparkSession, root: str, now=SAMPLE_NOW, days: int = DEFAULT_DAYS, copy_type: str | None = None) -> DataFrame:
    """Positions created within the look-back, or all of them for a full copy."""
    return created_since(positions(spark, root), now, days, copy_type)


def positions_portfolio_updated_since(spark: SparkSession, root: str, now=SAMPLE_NOW, days: int = DEFAULT_DAYS, copy_type: str | None = None) -> DataFrame:
    """Positions whose portfolio was updated within the look-back."""
    return portfolio_updated_since(positions(spark, root), now, days, copy_type)


def positions_changed_since(spark: SparkSession, root: str, now=SAMPLE_NOW, days: int = DEFAULT_DAYS, copy_type: str | None = None) -> DataFrame:
    """Positions created or updated within the look-back, judged by the nested audit dates."""
    return changed_since(positions(spark, root), now, days, copy_type)


def blank_entity_positions(spark: SparkSession, root: str) -> DataFrame:
    """Documents whose minor-code entity is exactly the empty string."""
    return positions(spark, root).where(F.col("MinorCodeEntityId") == "")


def external_positions_with_id(spark: SparkSession, root: str) -> DataFrame:
    """Non-internal documents (``IsInternal`` false, not NULL) that carry a position id."""
    return positions(spark, root).where((F.col("IsInternal") == F.lit(False)) & F.col("PositionId").isNotNull())


def position_change_counts(spark: SparkSession, root: str) -> DataFrame:
    """Daily document creations and updates per entity (UTC days of the audit dates)."""
    docs = positions(spark, root)
    events = docs.select(
        "MinorCodeEntityId",
        F.explode(
            F.array(
                F.struct(F.lit("created").alias("Kind"), F.col("CreateAudit.Date").alias("At")),
                F.struct(F.lit("updated").alias("Kind"), F.col("UpdateAudit.Date").alias("At")),
            )
        ).alias("e"),
    ).where(F.col("e.At").isNotNull())
    return events.groupBy(utc_date(F.col("e.At")).alias("Day"), "MinorCodeEntityId", F.col("e.Kind").alias("Kind")).agg(
        F.count(F.lit(1)).alias("Count")
    )


def entity_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Long and short value of each entity's positions at the latest known price of their instruments.

    Positions are summed per entity and instrument before they meet the prices.
    """
    days = read_table(spark, root, "market_data", ["InstrumentId", "MarketDate", "Price"]).where("Price is not null")
    days = days.groupBy("InstrumentId", "MarketDate").agg(F.max("Price").alias("Price"))
    undated = F.lit(-(1 << 40))
    prices = days.groupBy("InstrumentId").agg(F.max_by("Price", F.coalesce(F.unix_date("MarketDate").cast("long"), undated)).alias("Price"))

    quantity = F.col("Quantity")
    held = read_table(spark, root, "positions", ["MinorCodeEntityId", "InstrumentId", "Quantity"]).groupBy("MinorCodeEntityId", "InstrumentId").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_if(quantity.isNull()).alias("uncounted"),
        F.sum(F.when(quantity > 0, quantity)).alias("long"),
        F.sum(F.when(quantity < 0, quantity)).alias("short"),
    )
    total = lambda side: F.coalesce(F.sum(F.col(side) * F.col("Price")), F.lit(0.0))
    return held.join(prices, "InstrumentId", "left").groupBy("MinorCodeEntityId").agg(
        F.sum("documents").alias("Positions"),
        F.count("InstrumentId").alias("Instruments"),
        F.sum(F.when(F.col("Price").isNull(), F.col("documents")).otherwise(F.col("uncounted"))).alias("Unpriced"),
        total("long").alias("LongValue"),
        total("short").alias("ShortValue"),
    )


# ---- exported documents --------------------------------------------------


#: The positions schema with dates as text, which takes in both forms of date.
DOCUMENT_SCHEMA = StructType(
    [
        StructField(f.name, StringType()) if isinstance(f.dataType, TimestampType)
        else StructField(f.name, StructType([StructField("Date", StringType()), StructField("UserName", StringType())])) if f.dataType == AUDIT
        else f
        for f in POSITION_SCHEMA.fields
    ]
)


def read_position_exports(spark: SparkSession, path: str) -> DataFrame:
    """Exported JSON position documents read with the declared positions schema."""
    return typed_documents(spark.read.schema(DOCUMENT_SCHEMA).option("mode", "PERMISSIVE").json(path))


def typed_documents(raw: DataFrame, *others: str) -> DataFrame:
    """Documents read with ``DOCUMENT_SCHEMA``, with instants for their dates; ``others`` as they are.

    Dates may be ISO instants or ``{"$date": …}`` wrappers; both give the same instant.
    """
    def instant(c: F.Column) -> F.Column:
        wrapped = F.get_json_object(c, "$.$date")
        return parse_instant(F.when(F.ltrim(c).startswith("{"), wrapped).otherwise(c))

    def audit(name: str) -> F.Column:
        return F.when(F.col(name).isNotNull(), F.struct(instant(F.col(f"{name}.Date")).alias("Date"), F.col(f"{name}.UserName").alias("UserName")))

    return raw.select(
        "_id", "PositionId", "MinorCodeEntityId", "IsInternal", "InstrumentId", "Quantity",
        instant(F.col("CreateDate")).alias("CreateDate"),
        instant(F.col("LastPortfolioUpdateDate")).alias("LastPortfolioUpdateDate"),
        audit("CreateAudit").alias("CreateAudit"),
        audit("UpdateAudit").alias("UpdateAudit"),
        "Tags",
        *others,
    )


def extract_positions_to_lake(
    spark: SparkSession,
    export_path: str,
    now=SAMPLE_NOW,
    days: int = DEFAULT_DAYS,
    copy_type: str | None = None,
    lake_root: str | None = None,
) -> DataFrame:
    """Replace the lake's position extract with the changed documents of the exports.

    A rerun with the same ``now`` publishes the same rows, so the job is
    idempotent.
    """
    extract = changed_since(read_position_exports(spark, export_path), now, days, copy_type)
    path = Lake(spark, lake_root).publish(extract, EXTRACT_TABLE)
    return spark.read.parquet(path)


def is_readable(document: Column) -> Column:
    """Whether the text is one JSON object whose _id is text."""
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json(document), "$._id", "variant"))
    return is_json_object(document) & F.coalesce(kind == "STRING", F.lit(False))


def position_history(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """The successive holdings of each exported document, with the time during which each applied.

    Exports that can't be read are set aside with the file they came from.
    """
    exports = read_table(spark, root, "position_exports")
    readable = is_readable(F.col("Document"))
    Lake(spark, lake_root).publish(exports.where(~readable), UNREADABLE_EXPORTS)
    parsed = exports.where(readable).select("ExportedAt", "ExportSequence", F.from_json("Document", DOCUMENT_SCHEMA).alias("document"))
    typed = parsed.select("ExportedAt", "ExportSequence", "document._id", F.struct(*(F.col("document")[name].alias(name) for name in HOLDING)).alias("holding"))
    exported = typed.groupBy("_id", "ExportedAt").agg(F.max_by("holding", "ExportSequence").alias("holding"))
    in_order = Window.partitionBy("_id").orderBy("ExportedAt")
    placed = exported.select("*", F.row_number().over(in_order).alias("place"), F.count("*").over(Window.partitionBy("_id")).alias("all"), F.lag("holding").over(in_order).alias("before"))
    changes = placed.where(~F.col("holding").eqNullSafe(F.col("before")))
    until = F.coalesce(F.lead("place").over(in_order), F.col("all") + 1)
    return changes.select("_id", F.col("ExportedAt").alias("ValidFrom"), F.lead("ExportedAt").over(in_order).alias("ValidTo"), "holding.*", (until - F.col("place")).alias("Exports"))
