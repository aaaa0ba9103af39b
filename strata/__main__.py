"""Run one job from the command line.

    python -m strata market.latest_market_values /data/warehouse
    python -m strata statistics.statistics_report /data/warehouse months=2023-11,2024-2 --out /data/reports/stats

The job is ``<module>.<function>`` from ``strata.plans`` (or ``strata.streaming``
with a ``streaming.`` prefix); ``name=value`` pairs become keyword arguments
(``none`` is None, digits are integers).  The result is written as Parquet to
``--out``, or its row count and first rows are printed.  Under ``spark-submit``
the submitted session is used; otherwise a local one.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def _value(text: str):
    if text.lower() == "none":
        return None
    return int(text) if text.lstrip("-").isdigit() else text


def _job(name: str):
    module, _, function = name.rpartition(".")
    package = "strata.streaming" if module.startswith("streaming.") else "strata.plans"
    module = module.removeprefix("streaming.")
    return getattr(importlib.import_module(f"{package}.{module}"), function)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m strata", description="Run one strata job.")
    parser.add_argument("job", help="module.function, e.g. market.latest_market_values")
    parser.add_argument("root", help="folder holding the tables (<root>/<table>.parquet)")
    parser.add_argument("params", nargs="*", help="name=value keyword arguments")
    parser.add_argument("--out", help="write the result here as Parquet")
    args = parser.parse_args(argv)
    kwargs = dict(p.split("=", 1) for p in args.params)
    spark = SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()
    result = _job(args.job)(spark, args.root, **{k: _value(v) for k, v in kwargs.items()})
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
        print(f"wrote {args.out}")
    else:
        print(f"{result.count()} rows")
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
