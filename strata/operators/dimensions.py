"""Dimension code lookups and star filters for the rerate recommendations.

Borrower, lender, ISIN and ticker code lists resolve to dimension keys; a fact
row passes a supplied filter when its key belongs to the resolved set.  Codes
and keys compare ignoring case and trailing spaces.  Each filter is a
semi-join, so a code matching several dimension rows never repeats a fact row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.text import fold_key, fold_token, split_list

# (kind, dimension, code column, key column, fact column)
CODE_KINDS = (
    ("borrower", "borrowers", "BorrowerCode", "BorrowerKey", "BorrowerKey"),
    ("lender", "lenders", "NonMinorLenderCode", "NonMinorLenderKey", "LenderKey"),
    ("isin", "instruments", "Isin", "InstrumentId", "InstrumentId"),
    ("ticker", "instruments", "CompositeTicker", "InstrumentId", "InstrumentId"),
)
# A resolved key set is broadcast only when it holds at most this many rows.
BROADCAST_KEY_LIMIT = 2_000_000


def resolve_codes(dimensions: dict[str, DataFrame], lists: dict[str, str | None]) -> dict[str, DataFrame]:
    """Per supplied kind, the matching dimension rows as (Kind, Code, DimKey).

    ``dimensions`` maps dimension names to DataFrames; ``lists`` maps kinds to
    comma lists.  Kinds whose list holds no token are left out.
    """
    out: dict[str, DataFrame] = {}
    for kind, dim, code, key, _ in CODE_KINDS:
        tokens = sorted({fold_token(t) for t in split_list(lists.get(kind))})
        if not tokens:
            continue
        out[kind] = (
            dimensions[dim]
            .where(fold_key(F.col(code)).isin(tokens))
            .select(F.lit(kind).alias("Kind"), F.col(code).alias("Code"), F.col(key).cast("string").alias("DimKey"))
        )
    return out


def keys_frame(resolved: DataFrame) -> DataFrame:
    """Distinct folded keys of a resolved set, broadcast when its size is within the limit."""
    keys = resolved.select(fold_key(F.col("DimKey")).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    return F.broadcast(keys) if keys.count() <= BROADCAST_KEY_LIMIT else keys


def filter_by_dimensions(fact: DataFrame, resolved: dict[str, DataFrame]) -> DataFrame:
    """Fact rows passing every supplied filter (AND across kinds)."""
    out = fact
    for kind, _, _, _, fact_col in CODE_KINDS:
        if kind in resolved:
            out = out.join(keys_frame(resolved[kind]), fold_key(F.col(fact_col)) == F.col("_k"), "left_semi")
    return out
