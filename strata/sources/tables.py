"""Reads of the warehouse's own tables and environment naming.

A table root is a folder holding one Parquet dataset per table,
``<root>/<name>.parquet``.  Environments are addressed in the two ways the
warehouse uses: a lower-case table prefix (``sales_<table>``) in the lake and
a ``<Env>WH`` schema in the reporting warehouse (blank means ``MainWH``).
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_IDENTIFIER = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None, env: str | None = None) -> DataFrame:
    """Scan one table; naming ``columns`` keeps the Parquet read schema narrow.

    ``env`` reads that environment's copy (``<env>_<name>``).
    """
    df = spark.read.parquet(table_path(root, lake_table_name(name, env)))
    return df.select(*columns) if columns else df


def read_catalog_table(spark: SparkSession, name: str, env: str | None = None, style: str = "lake") -> DataFrame:
    """A catalog table in an environment: ``style='lake'`` gives ``<env>_<name>``,
    ``style='warehouse'`` gives ``<Env>WH.<name>``."""
    if style not in ("lake", "warehouse"):
        raise ValueError("style must be 'lake' or 'warehouse'")
    return spark.table(lake_table_name(name, env) if style == "lake" else warehouse_table_name(name, env))


def _check_env(env: str | None) -> str:
    env = (env or "").strip()
    if env and not _IDENTIFIER.match(env):
        raise ValueError(f"environment name is not an identifier: {env!r}")
    return env


def lake_table_name(name: str, env: str | None = None) -> str:
    """Lake naming: ``<env>_<table>`` in lower case, or the bare name for no environment."""
    env = _check_env(env)
    return f"{env.lower()}_{name}" if env else name


def snapshot_name(name: str, env: str | None = None) -> str:
    """Snapshot files carry a capitalised environment prefix: ``Sales_<name>``."""
    env = _check_env(env)
    return f"{env.capitalize()}_{name}" if env else name


def warehouse_table_name(name: str, env: str | None = None) -> str:
    """Reporting-warehouse naming: ``<Env>WH.<table>``, ``MainWH`` when blank."""
    env = _check_env(env)
    schema = f"{env.capitalize()}WH" if env else "MainWH"
    return f"{schema}.{name}"
