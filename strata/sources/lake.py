"""Versioned lake tables: all-or-nothing replacement on plain Parquet.

Each write of a table goes to a fresh version folder
``<root>/<table>/version-<millis>-<tag>``.  Spark's job commit writes the
``_SUCCESS`` marker only when every task has committed, so a failed or
interrupted write leaves a folder without it, and readers never see it: the
current version is the newest folder that carries the marker.  Replacing a
table is therefore atomic from a reader's view, and a failed load leaves the
previous version in place.  The table is also registered in the session
catalog, in database ``strata_lake`` (``CREATE TABLE … LOCATION`` then
``ALTER TABLE … SET LOCATION`` and ``REFRESH``), for SQL users.

Append-only logs (load audit, ingest checkpoints) are written with
``mode('append')`` into ``<root>/<table>/log``.

A version may be bucketed: rows with equal values of its bucket columns then lie
in files of one bucket, and joins on those columns read it without a shuffle.

One writer per table is assumed.  Old versions are kept; removing them is a
retention decision left to the operator.
"""

from __future__ import annotations

import math
import re
import threading
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from strata.session import warehouse_dir

_VERSION_PREFIX = "version-"
#: Size of the files that a compaction aims at.
TARGET_FILE_BYTES = 256 * 1024 * 1024
_BUCKETS = re.compile(r"-buckets([0-9]+)-(.+)$")
_last_stamp = 0
_stamp_lock = threading.Lock()


def _next_stamp() -> int:
    """Milliseconds since the epoch, strictly increasing within this process."""
    global _last_stamp
    with _stamp_lock:
        _last_stamp = max(int(time.time() * 1000), _last_stamp + 1)
        return _last_stamp


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system holding ``path`` and the path itself."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def file_count(spark: SparkSession, path: str, target_bytes: int = TARGET_FILE_BYTES) -> int:
    """How many files of ``target_bytes`` what lies under ``path`` would fill."""
    fs, p = file_system(spark, path)
    size = int(fs.getContentSummary(p).getLength()) if fs.exists(p) else 0
    return max(1, math.ceil(size / target_bytes))


@dataclass(frozen=True)
class Buckets:
    """Rows with equal values of ``columns`` lie in one of ``count`` buckets."""

    columns: tuple[str, ...]
    count: int

    def __str__(self) -> str:
        return f"buckets{self.count}-{'.'.join(self.columns)}"


def buckets_of(path: str) -> Buckets | None:
    """The buckets of a version, which its folder name states."""
    found = _BUCKETS.search(path)
    return Buckets(tuple(found[2].split(".")), int(found[1])) if found else None


def columns_ddl(df: DataFrame) -> str:
    return ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in df.schema)


class Lake:
    """A folder of versioned Parquet tables on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, root: str | None = None, database: str = "strata_lake"):
        self.spark = spark
        self.root = (root or warehouse_dir(spark) + "/strata_lake").rstrip("/")
        self.database = database

    # ---- locations -------------------------------------------------------
    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def log_dir(self, name: str) -> str:
        return f"{self.root}/{name}/log"

    def versions(self, name: str) -> list[str]:
        """Committed versions of ``name``, oldest first."""
        fs, base = file_system(self.spark, self.table_dir(name))
        if not fs.exists(base):
            return []
        found = []
        for status in fs.listStatus(base):
            child = status.getPath()
            if status.isDirectory() and child.getName().startswith(_VERSION_PREFIX):
                if fs.exists(self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(child, "_SUCCESS")):
                    found.append(child.toString())
        return sorted(found, key=lambda s: s.rsplit("/", 1)[-1])

    def current(self, name: str) -> str | None:
        versions = self.versions(name)
        return versions[-1] if versions else None

    def exists(self, name: str) -> bool:
        return self.current(name) is not None

    # ---- reads -----------------------------------------------------------
    def read(self, name: str) -> DataFrame:
        path = self.current(name)
        if path is None:
            raise FileNotFoundError(f"lake table {name!r} has no committed version under {self.root}")
        if buckets_of(path) is None:
            return self.spark.read.parquet(path)
        self.register(name, path)  # only the catalog tells Spark about buckets
        return self.spark.table(self.catalog_name(name))

    def read_log(self, name: str) -> DataFrame | None:
        fs, p = file_system(self.spark, self.log_dir(name))
        if not fs.exists(p):
            return None
        return self.spark.read.parquet(self.log_dir(name))

    # ---- writes ----------------------------------------------------------
    def new_version_path(self, name: str, tag: str | None = None) -> str:
        return f"{self.table_dir(name)}/{_VERSION_PREFIX}{_next_stamp():015d}-{tag or uuid.uuid4().hex[:12]}"

    def publish(
        self,
        df: DataFrame,
        name: str,
        *,
        files: int | None = None,
        sort_by: list[str] | None = None,
        tag: str | None = None,
        buckets: Buckets | None = None,
    ) -> str:
        """Write ``df`` as a new version of ``name`` and make it current.

        ``files`` and ``sort_by`` ask for that many files, each sorted, by
        range-partitioning on the sort columns (the compaction layout).
        ``buckets`` writes bucketed files; each task adds a file to every bucket that it has rows of.
        """
        out = df
        if sort_by:
            out = out.repartitionByRange(files, *sort_by) if files else out.repartitionByRange(*sort_by)
            out = out.sortWithinPartitions(*sort_by)
        elif files:
            out = out.repartition(files)
        path = self.new_version_path(name, tag)
        if buckets:
            path += f"-{buckets}"
            self._write_bucketed(out, path)
        else:
            out.write.mode("errorifexists").parquet(path)
        try:
            self.register(name, path)
        except Exception:
            # Without this the version just written would count as current although the load failed.
            self.withdraw(path)
            raise
        return path

    def withdraw(self, path: str) -> None:
        """Remove a version that this run has written."""
        fs, written = file_system(self.spark, path)
        fs.delete(written, True)

    def _write_bucketed(self, df: DataFrame, path: str) -> None:
        """Write through a catalog entry of its own, which is dropped again; the files stay."""
        entry = self.catalog_name(f"writing_{uuid.uuid4().hex}")
        self._create(entry, df, path)
        try:
            df.write.insertInto(entry)
        finally:
            self.spark.sql(f"DROP TABLE {entry}")

    def publish_version(self, df: DataFrame, name: str, version: int) -> str | None:
        """Idempotent publish under an explicit version number (stream batch ids).

        Returns None without writing when that version, or a later one, is
        already committed, so a replayed micro-batch is applied once.
        """
        path = self.add_version(df, name, version)
        if path is not None:
            try:
                self.register(name, path)
            except Exception:
                self.withdraw(path)  # the replayed batch writes it again
                raise
        return path

    def add_version(self, df: DataFrame, name: str, version: int) -> str | None:
        """Write as ``publish_version`` does, for a table that all its versions make up together (``read_versions``)."""
        latest = self.current(name)
        label = f"{version:015d}"
        if latest is not None and latest.rsplit("/", 1)[-1][len(_VERSION_PREFIX):] >= label:
            return None
        path = f"{self.table_dir(name)}/{_VERSION_PREFIX}{label}-{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").parquet(path)
        return path

    def read_versions(self, name: str) -> DataFrame | None:
        """The rows of all versions; None if there are none."""
        versions = self.versions(name)
        return self.spark.read.parquet(*versions) if versions else None

    def create_empty(self, name: str, schema) -> str:
        """Publish a typed empty version of ``name`` (a table that exists before its first load)."""
        return self.publish(self.spark.createDataFrame([], schema), name)

    def append(self, df: DataFrame, name: str) -> None:
        df.write.mode("append").parquet(self.log_dir(name))

    # ---- catalog ---------------------------------------------------------
    def catalog_name(self, name: str) -> str:
        return f"{self.database}.{name}"

    def register(self, name: str, path: str) -> None:
        """Point the catalog table at ``path`` and refresh cached file listings.

        If the columns or buckets have changed, the catalog entry is made anew.

        Tables live in their own database, so a temporary view of the same
        name elsewhere in the session cannot shadow them.
        """
        spark, qualified, layout = self.spark, self.catalog_name(name), str(buckets_of(path))
        stored = spark.read.parquet(path)
        if spark.catalog.tableExists(qualified):
            same = spark.sql(f"SHOW TBLPROPERTIES {qualified} ('layout')").first()["value"] == layout
            if same and spark.table(qualified).dtypes == stored.dtypes:
                spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{path}'")
                spark.catalog.refreshTable(qualified)
                return
            spark.sql(f"DROP TABLE {qualified}")  # the table is external: its files stay
        self._create(qualified, stored, path)

    def _create(self, qualified: str, df: DataFrame, path: str) -> None:
        buckets = buckets_of(path)
        clustered = f"CLUSTERED BY ({', '.join(buckets.columns)}) INTO {buckets.count} BUCKETS" if buckets else ""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}")
        self.spark.sql(f"CREATE TABLE {qualified} ({columns_ddl(df)}) USING parquet {clustered} LOCATION '{path}' TBLPROPERTIES ('layout' = '{buckets}')")
