"""End-to-end jobs.  Each public job takes a SparkSession and a table root."""

from importlib import resources


def check_sql(name: str) -> str:
    """DuckDB SQL that states independently what job ``name`` returns.

    The SQL reads the tables as views under their own names.  Tests compare
    each job with it; it plays no part in running the jobs.
    """
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def check_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
