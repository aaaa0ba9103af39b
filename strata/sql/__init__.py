"""The reports as SQL table functions, for users who write SQL only.

After ``register_reports(spark, root)`` a session can run, for example,
``SELECT * FROM statistics_report('BBG1, BBG2', '2023', NULL)`` or
``SELECT * FROM rerate_report(tickers => 'ABC')`` and join the
result like a table.  Lists and errors are those of the jobs of the same name.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import SparkSession

from strata.plans.recommendations import DEFAULT_TOP_N
from strata.sources.lake import columns_ddl
from strata.sources.tables import lake_table_name, read_table, table_path

#: In order of creation, as later functions call earlier ones.
FUNCTIONS = ["list_tokens", "list_years", "list_months", "statistics_report_strict", "rerate_report"]
_TABLES = ["stats_gold", "recommendations", "borrowers", "lenders", "instruments"]


def register_reports(spark: SparkSession, root: str, env: str = "", top_n: int = DEFAULT_TOP_N) -> None:
    """Create the report functions in this session, over one environment's tables under ``root``.

    ``top_n`` is the number of leading rows of the rerate report; SQL takes no limit from an argument.
    """
    names = {name: f"parquet.`{table_path(root, lake_table_name(name, env))}`" for name in _TABLES}
    names |= {f"{name}_columns": columns_ddl(read_table(spark, root, name, env=env)) for name in _TABLES[:2]}
    names["top_n"] = str(int(top_n))
    for function in FUNCTIONS:
        spark.sql(resources.files(__name__).joinpath(f"{function}.sql").read_text().format_map(names))
