"""Rerate recommendation reports over the recommendation fact and its dimensions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.asof import known_at
from strata.operators.dimensions import CODE_KINDS, filter_by_dimensions, resolve_codes
from strata.sources.tables import read_table

SCORE = "PercentDeltaSGFto7VWAF"
DEFAULT_TOP_N = 30
COLUMNS = ["LoanId", "BorrowerKey", "LenderKey", "InstrumentId", "RecommendationDate", SCORE]


def recommendations(spark: SparkSession, root: str, env: str = "") -> DataFrame:
    """The rerate recommendation fact of one environment."""
    return read_table(spark, root, "recommendations", COLUMNS, env=env)


def dimensions(spark: SparkSession, root: str, env: str = "") -> dict[str, DataFrame]:
    """The borrower, lender and instrument dimensions of one environment by name."""
    return {name: read_table(spark, root, name, env=env) for name in ("borrowers", "lenders", "instruments")}


def _lists(borrowers, lenders, isins, tickers) -> dict[str, str | None]:
    return {"borrower": borrowers, "lender": lenders, "isin": isins, "ticker": tickers}


def top_rows(recs: DataFrame, n: int) -> DataFrame:
    """The ``n`` highest-scoring rows (NULL lowest), ties by loan then date, ranked 1..n.

    ``orderBy().limit(n)`` plans as a per-partition top-n merged once, so only
    ``n`` rows per partition move; the rank is then numbered over those ``n``.
    """
    order = [F.col(SCORE).desc_nulls_last(), F.col("LoanId").asc_nulls_first(), F.col("RecommendationDate").asc_nulls_first()]
    top = recs.orderBy(*order).limit(int(n))
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("Rank"), *COLUMNS)


def top_rerate_rows(spark: SparkSession, root: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """The ``n`` recommendation rows with the largest rerate score."""
    return top_rows(recommendations(spark, root), n)


def resolve_dimension_codes(
    spark: SparkSession,
    root: str,
    borrowers: str | None = None,
    lenders: str | None = None,
    isins: str | None = None,
    tickers: str | None = None,
) -> DataFrame:
    """Dimension rows whose code matches a listed token: (Kind, Code as stored, DimKey)."""
    resolved = resolve_codes(dimensions(spark, root), _lists(borrowers, lenders, isins, tickers))
    if not resolved:
        return spark.createDataFrame([], "Kind string, Code string, DimKey string")
    return reduce(DataFrame.unionByName, resolved.values())


def recommendations_by_dimensions(
    spark: SparkSession,
    root: str,
    borrowers: str | None = None,
    lenders: str | None = None,
    isins: str | None = None,
    tickers: str | None = None,
) -> DataFrame:
    """Recommendation rows passing every supplied dimension filter; no list returns all rows."""
    resolved = resolve_codes(dimensions(spark, root), _lists(borrowers, lenders, isins, tickers))
    return filter_by_dimensions(recommendations(spark, root), resolved)


def rerate(recs: DataFrame, dims: dict[str, DataFrame], top_n: int, lists: dict[str, str | None]) -> DataFrame:
    """All rows of the loans holding the top-N rows, then the dimension filters, sorted."""
    top = recs.orderBy(F.col(SCORE).desc_nulls_last(), F.col("LoanId").asc_nulls_first()).limit(int(top_n))
    loans = F.broadcast(top.select("LoanId").distinct())
    rows = recs.join(loans, "LoanId", "left_semi")
    rows = filter_by_dimensions(rows, resolve_codes(dims, lists))
    return rows.select(*COLUMNS).orderBy("LoanId", "RecommendationDate", F.col(SCORE).desc())


def rerate_report(
    spark: SparkSession,
    root: str,
    top_n: int = DEFAULT_TOP_N,
    borrowers: str | None = None,
    lenders: str | None = None,
    isins: str | None = None,
    tickers: str | None = None,
    env: str = "",
) -> DataFrame:
    """Rows of the loans holding the global top-N scores, narrowed by optional code lists afterwards."""
    return rerate(recommendations(spark, root, env), dimensions(spark, root, env), top_n, _lists(borrowers, lenders, isins, tickers))


def recommendation_market_fees(spark: SparkSession, root: str) -> DataFrame:
    """Each recommendation beside the seven-day market fees reported last on or before its date."""
    fee = F.col("VWAF7Days")
    market = read_table(spark, root, "market_data", ["InstrumentId", "MarketDate", "VWAF7Days"]).where(fee.isNotNull() & F.col("MarketDate").isNotNull())
    days = market.groupBy("InstrumentId", F.col("MarketDate").alias("RecommendationDate")).agg(
        F.first("MarketDate").alias("FeeDate"), F.count(F.lit(1)).alias("Reports"), F.min(fee).alias("MinVWAF7Days"), F.max(fee).alias("MaxVWAF7Days")
    )
    recs = recommendations(spark, root)
    known = known_at(days, recs, "InstrumentId", "RecommendationDate")
    return recs.join(known, ["InstrumentId", "RecommendationDate"], "left").select(
        *COLUMNS, "FeeDate", F.coalesce("Reports", F.lit(0)).alias("Reports"), "MinVWAF7Days", "MaxVWAF7Days"
    )


# ---- the borrowers and instruments behind the highest scores ----


def leading_codes(spark: SparkSession, root: str, n: int = DEFAULT_TOP_N) -> dict[str, str]:
    """Comma lists of the borrower codes and ISINs behind the ``n`` highest-scoring rows."""
    top, dims = top_rerate_rows(spark, root, n), dimensions(spark, root)
    lists = {}
    for name, (_, dimension, code, key, fact_key) in zip(("borrowers", "isins"), (k for k in CODE_KINDS if k[0] in ("borrower", "isin"))):
        keys = [row[0] for row in top.select(fact_key).dropna().distinct().collect()]
        codes = dims[dimension].where(F.col(key).isin(keys) & F.col(code).isNotNull()).select(code).distinct()
        lists[name] = ",".join(sorted(row[0] for row in codes.collect()))
    return lists


def leading_dimension_codes(spark: SparkSession, root: str) -> DataFrame:
    """Dimension rows of the borrowers and instruments behind the highest scores."""
    return resolve_dimension_codes(spark, root, **leading_codes(spark, root))


def leading_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Every recommendation that pairs a borrower with an instrument behind the highest scores."""
    return recommendations_by_dimensions(spark, root, **leading_codes(spark, root))
