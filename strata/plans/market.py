"""Market-data jobs: latest and earliest values per measure, checks and layout.

``market_data`` holds sparse daily measures per instrument and provider, with
several, sometimes conflicting, reports per day.  The latest-values job
answers "what is the last known value of each measure, per instrument and
provider, and when was it reported?" and publishes it as a lake table.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.keys import running_total
from strata.operators.latest import latest_values, newest_day_conflicts, running_count
from strata.operators.reconcile import reconcile, side_summary
from strata.sources.lake import TARGET_FILE_BYTES, Lake, file_count
from strata.sources.tables import lake_table_name, read_table, table_path

log = logging.getLogger(__name__)

KEYS = ["InstrumentId", "ProviderKey"]
ORDER = "MarketDate"
# The nine sparse market measures, in table order.
MEASURES = [
    "Price",
    "BenchmarkFee",
    "VWAF",
    "VWAF1Day",
    "VWAF3Days",
    "VWAF7Days",
    "Utilisation",
    "ShortLoanValue",
    "SharesOutstanding",
]
LATEST_TABLE = "latest_market_data"
MARKET_TABLE = "market_data"
CLUSTERED_TABLE = "market_data_clustered"
DAY_SUMMARIES = "market_day_summaries"
MONTH_END_TABLE = "month_end_market_values"
LIVE_DAYS = 30
#: A sketch has 2^15 registers: its standard error is about 0.6 %.
SKETCH_BITS = 15


def market_data(spark: SparkSession, root: str, env: str = "") -> DataFrame:
    """The market-data table of one environment."""
    return read_table(spark, root, "market_data", env=env)


def compute_latest(md: DataFrame, ties: str = "null") -> DataFrame:
    return latest_values(md, KEYS, ORDER, MEASURES, descending=True, ties=ties)


def latest_market_values(spark: SparkSession, root: str, lake_root: str | None = None, env: str = "") -> DataFrame:
    """Replace the latest-values table, refresh it, reconcile it with its source and return it.

    One row per instrument and provider; a same-day conflict on the newest
    reporting day blanks that measure (see ``operators.latest``).  The source
    side of the reconcile (rows, date range) is observed while the table is
    written; its keys are counted in a pass of their own over the two key
    columns, so a key lost on the way shows.
    """
    observation = Observation("market_source")
    md = market_data(spark, root, env).observe(
        observation, F.count(F.lit(1)).alias("rows"), F.min(ORDER).alias("lo"), F.max(ORDER).alias("hi")
    )
    lake = Lake(spark, lake_root)
    target = spark.read.parquet(lake.publish(compute_latest(md), lake_table_name(LATEST_TABLE, env)))
    last_updates = [F.col(f"{c}LastUpdate") for c in MEASURES]
    summary = target.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(KEYS[0]).isNotNull() & F.col(KEYS[1]).isNotNull()).alias("keys"),
        F.min(F.least(*last_updates)).alias("lo"),
        F.max(F.greatest(*last_updates)).alias("hi"),
    ).first()
    # Spark skips the observation of a table that it knows to be empty.
    source = observation.get if summary["rows"] else {"rows": 0, "lo": None, "hi": None}
    keys = read_table(spark, root, MARKET_TABLE, KEYS, env=env).dropna().distinct().count()
    log.info("reconcile source: rows=%s keys=%s dates=%s..%s", source["rows"], keys, source["lo"], source["hi"])
    log.info("reconcile target: rows=%s keys=%s dates=%s..%s", summary["rows"], summary["keys"], summary["lo"], summary["hi"])
    if keys != summary["keys"]:
        log.warning("latest values hold %s keys, the market data %s", summary["keys"], keys)
    return target


def latest_market_values_max_ties(spark: SparkSession, root: str) -> DataFrame:
    """Latest values where a same-day conflict resolves to the largest reported value."""
    return compute_latest(market_data(spark, root), ties="max")


def earliest_market_values(spark: SparkSession, root: str) -> DataFrame:
    """First known value of each measure and the date it was first reported (NULL dates first)."""
    return latest_values(market_data(spark, root), KEYS, ORDER, MEASURES, descending=False, ties="null")


def reconcile_market(source: DataFrame, target: DataFrame) -> DataFrame:
    keys = [F.col(k) for k in KEYS]
    last_updates = [F.col(f"{c}LastUpdate") for c in MEASURES]
    return reconcile(
        side_summary(source, "source", keys, F.col(ORDER), F.col(ORDER)),
        side_summary(target, "target", keys, F.least(*last_updates), F.greatest(*last_updates)),
    )


def reconcile_latest_market(spark: SparkSession, root: str) -> DataFrame:
    """Rows, keys and date range of market data and of the latest values computed from it."""
    md = market_data(spark, root)
    return reconcile_market(md, compute_latest(md))


def running_measure_counts(spark: SparkSession, root: str, measure: str = "Price") -> DataFrame:
    """Each non-null report of one measure numbered newest first; same-day reports share a count."""
    if measure not in MEASURES:
        raise ValueError(f"unknown measure {measure!r}")
    return running_count(market_data(spark, root), KEYS, ORDER, measure)


def latest_value_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Key and measure pairs whose newest reporting day has two or more reports."""
    return newest_day_conflicts(market_data(spark, root), KEYS, ORDER, MEASURES)


def market_key_spine(spark: SparkSession, root: str) -> DataFrame:
    """Distinct instrument and provider pairs (NULLs kept) with row counts and date range."""
    return market_data(spark, root).groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("Rows"), F.min(ORDER).alias("FirstDate"), F.max(ORDER).alias("LastDate")
    )


def market_data_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per measure: rows, non-null count, keys reporting it, value range and date range.

    Aggregates per key first (so the hot instrument collapses map-side), then
    across keys, then unpivots the single summary row into nine rows.
    """
    md = market_data(spark, root)
    per_key = md.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(c).alias(f"_n_{c}") for c in MEASURES],
        *[F.min(c).alias(f"_lo_{c}") for c in MEASURES],
        *[F.max(c).alias(f"_hi_{c}") for c in MEASURES],
        *[F.min(F.when(F.col(c).isNotNull(), F.col(ORDER))).alias(f"_d0_{c}") for c in MEASURES],
        *[F.max(F.when(F.col(c).isNotNull(), F.col(ORDER))).alias(f"_d1_{c}") for c in MEASURES],
    )
    keyed = F.col(KEYS[0]).isNotNull() & F.col(KEYS[1]).isNotNull()
    total = per_key.agg(
        F.sum("_rows").alias("_rows"),
        *[F.sum(f"_n_{c}").alias(f"_n_{c}") for c in MEASURES],
        *[F.count_if(keyed & (F.col(f"_n_{c}") > 0)).alias(f"_k_{c}") for c in MEASURES],
        *[F.min(f"_lo_{c}").alias(f"_lo_{c}") for c in MEASURES],
        *[F.max(f"_hi_{c}").alias(f"_hi_{c}") for c in MEASURES],
        *[F.min(f"_d0_{c}").alias(f"_d0_{c}") for c in MEASURES],
        *[F.max(f"_d1_{c}").alias(f"_d1_{c}") for c in MEASURES],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("Measure"),
                F.coalesce(F.col("_rows"), F.lit(0)).cast("bigint").alias("Rows"),
                F.coalesce(F.col(f"_n_{c}"), F.lit(0)).cast("bigint").alias("NonNull"),
                F.col(f"_k_{c}").cast("bigint").alias("Keys"),
                F.col(f"_lo_{c}").alias("MinValue"),
                F.col(f"_hi_{c}").alias("MaxValue"),
                F.col(f"_d0_{c}").alias("FirstDate"),
                F.col(f"_d1_{c}").alias("LastDate"),
            )
            for c in MEASURES
        ]
    )
    return total.select(F.inline(rows))


def approx_market_key_count(spark: SparkSession, root: str, relative_sd: float = 0.01) -> DataFrame:
    """Per provider: exact rows and HyperLogLog++ estimates of distinct instruments and days."""
    return market_data(spark, root).groupBy("ProviderKey").agg(
        F.count(F.lit(1)).alias("Rows"),
        F.approx_count_distinct("InstrumentId", relative_sd).alias("ApproxKeys"),
        F.approx_count_distinct(ORDER, relative_sd).alias("ApproxDays"),
    )


def compact_market_data(spark: SparkSession, root: str, lake_root: str | None = None, target_file_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Rewrite market data as fewer files, each sorted by instrument, provider and date.

    The file count follows the input size (one file per ``target_file_bytes``);
    rows are range-partitioned on the sort key so files cover disjoint key
    ranges.  The new files become the table's current version, which is then
    read back.
    """
    files = file_count(spark, table_path(root, MARKET_TABLE), target_file_bytes)
    lake = Lake(spark, lake_root)
    lake.publish(market_data(spark, root), MARKET_TABLE, files=files, sort_by=[*KEYS, ORDER])
    return lake.read(MARKET_TABLE)


def _equal_shares(rows: DataFrame, column: str, shares: int, name: str) -> DataFrame:
    """Cut the values of ``column``, in order, into ``shares`` ranges of about equally many rows: (column, name)."""
    counts = rows.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("_n"))
    placed = running_total(counts, "_n", "_upto", column)
    share = F.floor((F.col("_upto") - F.col("_n") / 2) * shares / F.lit(rows.count() or 1))
    return placed.select(column, F.least(share, F.lit(shares - 1)).cast("int").alias(name))


def cluster_market_data(spark: SparkSession, root: str, lake_root: str | None = None, target_file_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Rewrite market data in a grid of files by instrument and date, and return it with the number of each row's file.

    Both columns are cut into equally many ranges with about as many rows each,
    and every file holds one range of both.  A search by either column then reads
    one row or column of the grid, by the least and greatest values that Parquet
    keeps of each file.  There are at least 16 files.
    """
    side = 4
    while side * side < file_count(spark, table_path(root, MARKET_TABLE), target_file_bytes):
        side *= 2
    market = market_data(spark, root)
    placed = market.join(_equal_shares(market, "InstrumentId", side, "_row"), "InstrumentId", "left").join(_equal_shares(market, ORDER, side, "_column"), ORDER, "left")
    cell = F.coalesce("_row", F.lit(0)) * side + F.coalesce("_column", F.lit(0))
    lake = Lake(spark, lake_root)
    lake.publish(placed.repartitionById(side * side, cell).sortWithinPartitions(*KEYS, ORDER).select(market.columns), CLUSTERED_TABLE)
    stored = lake.read(CLUSTERED_TABLE).withColumn("_file", F.col("_metadata.file_name"))
    numbers = stored.select("_file").distinct().withColumn("FileNo", F.row_number().over(Window.orderBy("_file")))
    return stored.join(F.broadcast(numbers), "_file").select("FileNo", *market.columns)


def day_summaries(market: DataFrame) -> DataFrame:
    """Rows of each market date, with sketches of the instrument-provider pairs and of the instruments that reported."""
    pair = F.when(F.col(KEYS[0]).isNotNull() & F.col(KEYS[1]).isNotNull(), F.xxhash64(*KEYS))
    instrument = F.when(F.col(KEYS[0]).isNotNull(), F.xxhash64(KEYS[0]))
    return market.where(F.col(ORDER).isNotNull()).groupBy(ORDER).agg(
        F.count("*").alias("Rows"), F.hll_sketch_agg(pair, SKETCH_BITS).alias("Keys"), F.hll_sketch_agg(instrument, SKETCH_BITS).alias("Instruments")
    )


def live_market_keys(spark: SparkSession, root: str, lake_root: str | None = None, resume: bool = False) -> DataFrame:
    """Estimate for each market date how many pairs and instruments reported in the 30 days up to it.

    One summary per day is stored.  With ``resume`` only rows after the last
    stored day are read, and older days enter by their summaries.
    """
    lake, market = Lake(spark, lake_root), market_data(spark, root).select(*KEYS, ORDER)
    if resume and lake.exists(DAY_SUMMARIES):
        stored = lake.read(DAY_SUMMARIES)
        last = stored.agg(F.max(ORDER)).first()[0]
        summaries = stored.unionByName(day_summaries(market if last is None else market.where(F.col(ORDER) > F.lit(last))))
    else:
        summaries = day_summaries(market)
    days = spark.read.parquet(lake.publish(summaries, DAY_SUMMARIES))
    counted = days.select(F.explode(F.sequence(ORDER, F.date_add(ORDER, LIVE_DAYS - 1))).alias(ORDER), "Keys", "Instruments")
    live = lambda sketch: F.hll_sketch_estimate(F.hll_union_agg(sketch))
    estimates = counted.groupBy(ORDER).agg(live("Keys").alias("LiveKeys"), live("Instruments").alias("LiveInstruments"))
    return days.select(ORDER, "Rows").join(estimates, ORDER)


def month_end_market_values(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """The latest known values of every instrument and provider as they stood at each month's end, also stored.

    A measure reported twice on its newest day is blank, until a later day has one
    report.  Rows are dealt out and sorted by key and month, and reduced to one per
    key and month where they lie.  Values are carried on between those rows; only
    then is each row repeated for the months without a new one.
    """
    market = market_data(spark, root).dropna(subset=[*KEYS, ORDER]).select(*KEYS, ORDER, F.last_day(ORDER).alias("MonthEnd"), *MEASURES)
    same_day = Window.partitionBy(*KEYS, "MonthEnd", ORDER)
    reports = market.repartition(*KEYS, "MonthEnd").select("*", *(F.count(c).over(same_day).alias(f"_n_{c}") for c in MEASURES))

    def newest(measure: str) -> Column:
        """The measure's last day of the month: its value and date, both null after a conflict."""
        once = F.col(f"_n_{measure}") == 1
        found = F.struct(F.when(once, F.col(measure)).alias("value"), F.when(once, F.col(ORDER)).alias("date"))
        return F.max_by(found, F.when(F.col(measure).isNotNull(), F.col(ORDER))).alias(measure)

    monthly = reports.groupBy(*KEYS, "MonthEnd").agg(*map(newest, MEASURES))
    ends = market.select("MonthEnd").distinct()  # one row per month of the calendar
    calendar = F.broadcast(ends.select("MonthEnd", F.row_number().over(Window.orderBy("MonthEnd")).alias("month"), F.count("*").over(Window.partitionBy()).cast("int").alias("months")))
    so_far = Window.partitionBy(*KEYS).orderBy("month")
    until = F.coalesce(F.lead("month").over(so_far) - 1, "months").alias("until")
    carried = monthly.join(calendar, "MonthEnd").select(*KEYS, "month", until, *(F.last(c, ignorenulls=True).over(so_far).alias(c) for c in MEASURES))
    every = carried.withColumn("month", F.explode(F.sequence("month", "until"))).join(calendar, "month")
    values = [column for c in MEASURES for column in (F.col(c)["value"].alias(c), F.col(c)["date"].alias(f"{c}LastUpdate"))]
    return spark.read.parquet(Lake(spark, lake_root).publish(every.select("MonthEnd", *KEYS, *values), MONTH_END_TABLE))
