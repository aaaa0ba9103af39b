"""Report gateway: the run log, per-run summaries, logged report runs and batch answers.

Every gateway call logs a ``Triggered`` row with its parameter text, then a
``Success`` row (rows returned, duration) or a ``Failure`` row (message).
The jobs here read that log back as data: parse the parameters, summarise
runs, and answer all logged statistics requests in one distributed job.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampType

from strata.functions.dates import instant_literal, utc_date
from strata.functions.params import ERROR_TEXT_LIMIT, PARAM_COUNT, PARAM_TEXT_LIMIT, format_parameters, logged_action, logged_param
from strata.operators import reports
from strata.operators.keys import running_total
from strata.sources.lake import Lake
from strata.sources.tables import read_table

RUN_LOG = "run_log"
RESULTS = "gateway_report_results"
STATISTICS_ACTION = 2
SAMPLE_NOW = "2024-05-01T09:00:00Z"
DEFAULT_SLOWEST = 20

RUN_LOG_SCHEMA = StructType(
    [
        StructField("RunId", StringType()),
        StructField("Caller", StringType()),
        StructField("ActionId", IntegerType()),
        StructField("Timestamp", TimestampType()),
        StructField("Status", StringType()),
        StructField("RunParameters", StringType()),
        StructField("ReturnedRows", IntegerType()),
        StructField("RunDurationMilliSeconds", IntegerType()),
        StructField("ErrMessage", StringType()),
    ]
)
SUMMARY_COLUMNS = ["RunId", "Caller", "ActionId", "StartedAt", "Outcome", "ReturnedRows", "RunDurationMilliSeconds", "ErrMessage"]


def run_log(spark: SparkSession, root: str) -> DataFrame:
    """The report-gateway run log."""
    return read_table(spark, root, RUN_LOG)


# ---- reading the log -----------------------------------------------------


def run_states(log: DataFrame, more_start: tuple[str, ...] = (), more_end: tuple[str, ...] = ()) -> DataFrame:
    """Per run its Triggered row (_t) and its Success or Failure row (_e), with more columns of each if asked for.

    Copies of a (RunId, Status) row are identical, so taking the maximum of a
    struct per status is exact; the aggregation combines map-side.
    """
    trig = F.col("Status") == "Triggered"
    end = F.col("Status").isin("Success", "Failure")
    return log.groupBy("RunId").agg(
        F.max(F.when(trig, F.struct("Timestamp", "Caller", "ActionId", *more_start))).alias("_t"),
        F.max(F.when(end, F.struct("Status", "ReturnedRows", "RunDurationMilliSeconds", "ErrMessage", "Caller", "ActionId", *more_end))).alias("_e"),
    )


def summary_from_states(states: DataFrame) -> DataFrame:
    """One row per run: start from the Triggered row, outcome from the Success or Failure row."""
    started = F.col("_t").isNotNull()
    return states.select(
        "RunId",
        F.when(started, F.col("_t.Caller")).otherwise(F.col("_e.Caller")).alias("Caller"),
        F.when(started, F.col("_t.ActionId")).otherwise(F.col("_e.ActionId")).alias("ActionId"),
        F.col("_t.Timestamp").alias("StartedAt"),
        F.col("_e.Status").alias("Outcome"),
        F.col("_e.ReturnedRows").alias("ReturnedRows"),
        F.col("_e.RunDurationMilliSeconds").alias("RunDurationMilliSeconds"),
        F.col("_e.ErrMessage").alias("ErrMessage"),
    )


def summarize_runs(log: DataFrame) -> DataFrame:
    return summary_from_states(run_states(log))


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per gateway run with caller, action, outcome, returned rows and duration."""
    return summarize_runs(run_log(spark, root))


def daily_run_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC start day and action: runs, successes, failures, unfinished, rows returned, slowest run."""
    runs = summarize_runs(run_log(spark, root)).where(F.col("StartedAt").isNotNull())
    return runs.groupBy(utc_date(F.col("StartedAt")).alias("Day"), "ActionId").agg(
        F.count(F.lit(1)).alias("Runs"),
        F.count_if(F.col("Outcome") == "Success").alias("Successes"),
        F.count_if(F.col("Outcome") == "Failure").alias("Failures"),
        F.count_if(F.col("Outcome").isNull()).alias("Unfinished"),
        F.coalesce(F.sum(F.when(F.col("Outcome") == "Success", F.col("ReturnedRows"))), F.lit(0)).cast("bigint").alias("ReturnedRows"),
        F.max("RunDurationMilliSeconds").alias("MaxDurationMs"),
    )


def slowest_report_runs(spark: SparkSession, root: str, n: int = DEFAULT_SLOWEST) -> DataFrame:
    """The ``n`` finished runs with the longest duration, ties by RunId, ranked 1..n."""
    runs = summarize_runs(run_log(spark, root)).where(F.col("RunDurationMilliSeconds").isNotNull())
    order = [F.col("RunDurationMilliSeconds").desc(), F.col("RunId").asc()]
    top = runs.orderBy(*order).limit(int(n))
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("Rank"), *SUMMARY_COLUMNS)


def parsed_parameters(log: DataFrame) -> DataFrame:
    return log.where(F.col("Status") == "Triggered").select(
        "RunId", "Caller", "Timestamp",
        logged_action(F.col("RunParameters")).alias("LoggedAction"),
        *[logged_param(F.col("RunParameters"), i).alias(f"Param{i}") for i in range(1, PARAM_COUNT + 1)],
    )


def run_parameters_parsed(spark: SparkSession, root: str) -> DataFrame:
    """Each Triggered row's parameter text split into its action id and sixteen parameters."""
    return parsed_parameters(run_log(spark, root))


def statistics_requests(log: DataFrame) -> DataFrame:
    """Logged statistics-report requests (one per run) with their first three parameters."""
    text = F.col("RunParameters")
    return (
        log.where((F.col("Status") == "Triggered") & (F.col("ActionId") == STATISTICS_ACTION))
        .dropDuplicates(["RunId"])
        .select("RunId", "Caller", *[logged_param(text, i).alias(f"Param{i}") for i in (1, 2, 3)])
    )


def checked_requests(spark: SparkSession, root: str) -> DataFrame:
    """Logged statistics requests with their refusal reason and period bounds."""
    return reports.request_checks(statistics_requests(run_log(spark, root)), "Param1", "Param2", "Param3")


def statistics_report_batch(spark: SparkSession, root: str) -> DataFrame:
    """Every accepted logged statistics request answered by the strict report, rows tagged with RunId."""
    stats = read_table(spark, root, "stats_gold")
    return reports.answer_requests(stats, checked_requests(spark, root), "RunId")


def statistics_request_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Rows and instruments of gold statistics that each logged request selects if every filter is optional."""
    stats = read_table(spark, root, "stats_gold", ["CompositeBbgid", "InstrumentId", "YearFrom", "MonthFrom"])
    return reports.request_sizes(stats, checked_requests(spark, root), "RunId")


def refused_report_requests(spark: SparkSession, root: str) -> DataFrame:
    """Logged statistics requests the strict report refuses: no ids, a bad year or a bad month."""
    return checked_requests(spark, root).where(F.col("_refused").isNotNull()).select("RunId", "Caller", F.col("_refused").alias("Reason"))


def report_request_tokens(spark: SparkSession, root: str) -> DataFrame:
    """One row per logged request, list kind and distinct stripped token, with parsed year and month."""
    return reports.request_tokens(statistics_requests(run_log(spark, root)), "RunId", "Param1", "Param2", "Param3")


def report_period_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Year and month bounds of each logged request whose year and month tokens are all valid."""
    checked = checked_requests(spark, root)
    return checked.where(F.col("_periods_valid")).select(
        "RunId", *[F.col(c).cast("int").alias(c) for c in ("MinYear", "MaxYear", "MinMonth", "MaxMonth")]
    )


# ---- running reports through the gateway ---------------------------------


@dataclass(frozen=True)
class Action:
    name: str
    accepted_params: int
    run: Callable[..., DataFrame]


def _strict_statistics(spark: SparkSession, root: str, ids=None, years=None, months=None) -> DataFrame:
    return reports.statistics_report_strict(read_table(spark, root, "stats_gold"), ids or "", years, months)


def _rerate(spark: SparkSession, root: str, top_n=None, borrowers=None, lenders=None, isins=None, tickers=None) -> DataFrame:
    from strata.plans.recommendations import DEFAULT_TOP_N, rerate_report

    return rerate_report(spark, root, int(top_n) if top_n not in (None, "") else DEFAULT_TOP_N, borrowers, lenders, isins, tickers)


def _rate_refresh(spark: SparkSession, root: str, table=None) -> DataFrame:
    from strata.plans.rates import upsert_exchange_rates

    return upsert_exchange_rates(spark, root)


# The action registry: action id -> report and the number of parameters it accepts.
REGISTRY: dict[int, Action] = {
    1: Action("rate_refresh", 1, _rate_refresh),
    2: Action("statistics_report_strict", 3, _strict_statistics),
    3: Action("rerate_report", 5, _rerate),
}


def _log_row(spark, run_id, caller, action_id, now, status, params_text, rows, duration, error) -> DataFrame:
    base = spark.createDataFrame(
        [(run_id, caller, action_id, status, params_text, rows, duration, error)],
        "RunId string, Caller string, ActionId int, Status string, RunParameters string, "
        "ReturnedRows int, RunDurationMilliSeconds int, ErrMessage string",
    )
    return base.select("RunId", "Caller", "ActionId", instant_literal(now).alias("Timestamp"), "Status", "RunParameters",
                       "ReturnedRows", "RunDurationMilliSeconds", "ErrMessage")


def run_logged_report(
    spark: SparkSession,
    root: str,
    action_id: int | None,
    caller: str,
    params: list[str | None],
    now,
    run_id: str | None = None,
    lake_root: str | None = None,
) -> DataFrame:
    """Run the registered report of ``action_id`` and log its start and outcome.

    ``Triggered`` is appended before the report runs; ``Success`` (rows
    returned, counted while the result is written) or ``Failure`` (0 rows, the
    message cut to 4,000 characters) after it finishes.  A report error is
    raised again after it is logged.  Returns the run's log rows.
    """
    lake = Lake(spark, lake_root)
    run_id = run_id or str(uuid.uuid4()).upper()
    text = format_parameters(action_id, params)
    lake.append(_log_row(spark, run_id, caller, action_id, now, "Triggered", text, None, None, None), RUN_LOG)
    started = time.monotonic()
    try:
        action = REGISTRY.get(action_id) if action_id is not None else None
        if action is None:
            raise ValueError(f"no report is registered for action {action_id!r}")
        report = action.run(spark, root, *list(params)[: action.accepted_params])
        observation = Observation(f"run_{run_id}")
        lake.publish(report.observe(observation, F.count(F.lit(1)).alias("rows")), f"{RESULTS}_{action.name}", tag=run_id.lower())
        rows = int(observation.get["rows"])
    except Exception as err:
        elapsed = int((time.monotonic() - started) * 1000)
        lake.append(_log_row(spark, run_id, caller, action_id, now, "Failure", text, 0, elapsed, str(err)[:ERROR_TEXT_LIMIT]), RUN_LOG)
        raise
    elapsed = int((time.monotonic() - started) * 1000)
    lake.append(_log_row(spark, run_id, caller, action_id, now, "Success", text, rows, elapsed, None), RUN_LOG)
    return lake.read_log(RUN_LOG).where(F.col("RunId") == run_id)


def latest_logged_call(log: DataFrame, action_ids: list[int], accepted_only: bool = True) -> tuple[int, list[str | None]] | None:
    """The most recent logged call of one of ``action_ids`` (parameters as logged).

    For statistics requests, only ones the strict report accepts are taken
    when ``accepted_only``.  One row reaches the driver.
    """
    calls = parsed_parameters(log.where(F.col("ActionId").isin(action_ids))).join(
        log.where(F.col("Status") == "Triggered").select("RunId", "ActionId").dropDuplicates(["RunId"]), "RunId"
    )
    if accepted_only:
        checked = reports.request_checks(calls, "Param1", "Param2", "Param3")
        calls = checked.where((F.col("ActionId") != STATISTICS_ACTION) | F.col("_refused").isNull())
    row = calls.orderBy(F.col("Timestamp").desc(), F.col("RunId").desc()).select(
        "ActionId", *[f"Param{i}" for i in range(1, PARAM_COUNT + 1)]
    ).first()
    if row is None:
        return None
    return row[0], list(row[1:])


def latest_statistics_report(spark: SparkSession, root: str) -> DataFrame:
    """The strict statistics report for the most recent request of the run log that it accepts.

    A log without such a request raises an error, as a request without IDs does.
    """
    latest = latest_logged_call(run_log(spark, root), [STATISTICS_ACTION])
    return _strict_statistics(spark, root, *(latest[1][:3] if latest else []))


def logged_statistics_report(
    spark: SparkSession,
    root: str,
    params: list[str | None] | None = None,
    caller: str = "strata_gateway",
    now=SAMPLE_NOW,
    run_id: str | None = None,
    lake_root: str | None = None,
) -> DataFrame:
    """Run the strict statistics report through the gateway and return the log rows written.

    Without ``params`` the most recent accepted statistics request of the run
    log is replayed.
    """
    if params is None:
        latest = latest_logged_call(run_log(spark, root), [STATISTICS_ACTION])
        params = latest[1] if latest else [None]
    return run_logged_report(spark, root, STATISTICS_ACTION, caller, params, now, run_id, lake_root)


def logged_report_any_action(
    spark: SparkSession,
    root: str,
    action_id: int | None = None,
    params: list[str | None] | None = None,
    caller: str = "strata_gateway",
    now=SAMPLE_NOW,
    run_id: str | None = None,
    lake_root: str | None = None,
) -> DataFrame:
    """Run whichever report the registry names for ``action_id`` and return the log rows written.

    Without an action the most recent logged call of a registered report
    action is replayed with its logged parameters.
    """
    if action_id is None:
        latest = latest_logged_call(run_log(spark, root), sorted(REGISTRY))
        if latest is None:
            raise ValueError("the run log holds no call of a registered action")
        action_id, logged = latest
        params = params if params is not None else logged
    return run_logged_report(spark, root, action_id, caller, params or [], now, run_id, lake_root)


def runs_in_progress(spark: SparkSession, root: str) -> DataFrame:
    """How many gateway runs are in progress from each instant at which one starts or ends."""
    at = F.col("Timestamp")
    runs = read_table(spark, root, RUN_LOG, ["RunId", "Timestamp", "Status"]).groupBy("RunId").agg(
        F.min(F.when(F.col("Status") == "Triggered", at)).alias("start"),
        F.min(F.when(F.col("Status").isin("Success", "Failure"), at)).alias("end"),
    )
    moments = runs.where("end > start").select(F.explode(F.create_map(F.lit(True), "start", F.lit(False), "end")).alias("starts", "Instant"))
    changes = moments.groupBy("Instant").agg(F.count_if("starts").alias("Started"), F.count_if(~F.col("starts")).alias("Ended"))
    return running_total(changes.withColumn("change", F.col("Started") - F.col("Ended")), "change", "InProgress", "Instant").drop("change")


def unserved_report_calls(spark: SparkSession, root: str) -> DataFrame:
    """Gateway calls that failed or never ended and haven't succeeded since, with their arguments as SQL text.

    A call is its parameter text.  The newest of its unserved runs stands for it.
    """
    states = run_states(run_log(spark, root), ("RunParameters",), ("Timestamp",)).where("_t is not null")
    text, started = F.col("call"), F.col("StartedAt")
    elapsed = F.unix_millis("_e.Timestamp") - F.unix_millis("_t.Timestamp")
    runs = summary_from_states(states).join(states.select("RunId", F.col("_t.RunParameters").alias("call"), elapsed.alias("ElapsedMs")), "RunId")
    served = runs.where("Outcome = 'Success'").groupBy("call").agg(F.max("StartedAt").alias("served"))
    unserved = runs.where("Outcome is distinct from 'Success'").join(served, "call", "left").where(F.col("served").isNull() | (started > F.col("served")))
    newest = F.max(F.struct("StartedAt", "RunId", "Caller", "ActionId", "Outcome", "ErrMessage", "ElapsedMs")).alias("run")
    calls = unserved.groupBy("call").agg(F.count("*").alias("Attempts"), newest)
    quoted = (F.concat(F.lit("'"), F.replace(logged_param(text, i), F.lit("'"), F.lit("''")), F.lit("'")) for i in range(1, PARAM_COUNT + 1))
    arguments = F.when(F.length(text) < PARAM_TEXT_LIMIT, F.concat_ws(", ", *(F.coalesce(value, F.lit("NULL")) for value in quoted)))
    columns = ["run.RunId", "run.Caller", "run.ActionId", "run.StartedAt", "run.Outcome", "run.ErrMessage"]
    return calls.select(*columns, "Attempts", "run.ElapsedMs", arguments.alias("Arguments"))
