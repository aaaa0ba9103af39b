"""Lake tables in parts, of which a load replaces only some.

Each value of the part column has a folder of its own.  A small table, the
manifest, names the current folder of every part.  New folders are written first
and count only once a manifest that names them is published, so a load changes
all of its parts or none, and the files of all other parts stay as they are.
Parts are meant for columns with few values, such as months.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.sources.lake import Lake, columns_ddl

_MANIFEST = "Part int, Folder string, Rows bigint, MaxKey bigint"
_NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Part:
    folder: str
    rows: int
    #: Highest value of the table's key column; None if it has none.
    max_key: int | None


class PartedTable:
    """A lake table stored by the values of ``column``, an int that only the folders hold."""

    def __init__(self, lake: Lake, name: str, column: str, key: str) -> None:
        self.lake, self.name, self.column, self.key = lake, name, column, key

    @property
    def manifest(self) -> str:
        return f"{self.name}_parts"

    def parts(self) -> dict[int | None, Part]:
        """The current parts by value; None holds the rows without a value."""
        if not self.lake.exists(self.manifest):
            return {}
        return {row.Part: Part(row.Folder, row.Rows, row.MaxKey) for row in self.lake.read(self.manifest).collect()}

    def read(self, parts: Iterable[Part]) -> DataFrame:
        return self.lake.spark.read.parquet(*(part.folder for part in parts))

    def write(self, rows: DataFrame) -> dict[int | None, Part]:
        """Write ``rows``, which carry the part column, as new parts; they don't count before ``commit``."""
        spark = self.lake.spark
        folder = self.lake.new_version_path(self.name)
        # Spark splits large parts among tasks and puts small ones together.
        rows.hint("rebalance", self.column).write.partitionBy(self.column).parquet(folder)
        written = spark.read.schema(f"{columns_ddl(rows.drop(self.column))}, {self.column} int").parquet(folder)
        sizes = written.groupBy(self.column).agg(F.count("*"), F.max(self.key)).collect()
        return {value: Part(f"{folder}/{self.column}={_NULL_FOLDER if value is None else value}", count, highest) for value, count, highest in sizes}

    def commit(self, parts: dict[int | None, Part], columns: DataFrame) -> str:
        """Make ``parts`` the whole table; ``columns`` is any DataFrame with its columns."""
        manifest = [(value, part.folder, part.rows, part.max_key) for value, part in parts.items()]
        version = self.lake.publish(self.lake.spark.createDataFrame(manifest, _MANIFEST).coalesce(1), self.manifest)
        try:
            self._register(parts, columns)
        except Exception:
            self.lake.withdraw(version)  # the manifest before it is current again
            raise
        return version

    def _register(self, parts: dict[int | None, Part], columns: DataFrame) -> None:
        """Name every part and its folder in the catalog, so that SQL reads only the parts that it needs."""
        spark, table = self.lake.spark, self.lake.catalog_name(self.name)
        spark.sql(f"DROP TABLE IF EXISTS {table}")  # external: its files stay
        spark.sql(f"CREATE TABLE {table} ({columns_ddl(columns)}, `{self.column}` int) USING parquet PARTITIONED BY (`{self.column}`) LOCATION '{self.lake.table_dir(self.name)}'")
        named = " ".join(f"PARTITION (`{self.column}` = {'NULL' if value is None else value}) LOCATION '{part.folder}'" for value, part in parts.items())
        if named:
            spark.sql(f"ALTER TABLE {table} ADD {named}")
