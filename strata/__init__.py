"""Layered warehouse jobs on Apache Spark.

``strata`` ingests exchange-rate events, snapshots and position documents,
reduces histories to the latest row per key or the latest known value per
column, applies audited upserts with dense surrogate keys, and answers
parameterised period and top-N reports.  Every job is a function from
DataFrames (or a table root) to a DataFrame; reads and writes sit at the edges.

Subpackages:

- ``sources``   table, event-folder, document and JDBC reads; versioned lake writes
- ``functions`` column expressions (instant parsing, list tokens, folder parts, JSON bodies)
- ``operators`` reusable DataFrame operators (latest values, dense keys, upserts, reports)
- ``plans``     the end-to-end jobs, each taking a SparkSession and a table root
- ``streaming`` Structured Streaming versions of the ingest and summary jobs
"""

__version__ = "0.1.0"
