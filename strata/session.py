"""Session helpers: a local session for tools and tests, and shared-folder lookups.

Jobs never create their own session; they take one.  The lake root and the
checkpoint folder are read from the session so that on a cluster both point
at shared storage (``spark.sql.warehouse.dir`` and ``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "strata") -> SparkSession:
    """A local session with UTC time, AQE on and the web UI off."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    When the session names none (a local test), it is always the same folder
    under the warehouse directory, so streams find their progress again.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    fallback = warehouse_dir(spark) + "/_checkpoints"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(fallback)
    return fallback


def warehouse_dir(spark: SparkSession) -> str:
    """The session's warehouse folder, where lake tables are written by default."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
