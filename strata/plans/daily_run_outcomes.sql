-- Per UTC start day and action: runs, outcomes, rows returned by successes and the slowest duration.
WITH runs AS (
  SELECT r.RunId,
         CASE WHEN t.RunId IS NOT NULL THEN t.Caller ELSE e.Caller END AS Caller,
         CASE WHEN t.RunId IS NOT NULL THEN t.ActionId ELSE e.ActionId END AS ActionId,
         t."Timestamp" AS StartedAt, e.Status AS Outcome, e.ReturnedRows, e.RunDurationMilliSeconds, e.ErrMessage
  FROM (SELECT DISTINCT RunId FROM run_log) r
  LEFT JOIN (SELECT DISTINCT RunId, Caller, ActionId, "Timestamp" FROM run_log WHERE Status = 'Triggered') t ON t.RunId = r.RunId
  LEFT JOIN (SELECT DISTINCT RunId, Caller, ActionId, Status, ReturnedRows, RunDurationMilliSeconds, ErrMessage FROM run_log
             WHERE Status IN ('Success', 'Failure')) e ON e.RunId = r.RunId
)
SELECT (DATE '1970-01-01' + CAST(floor(epoch(StartedAt) / 86400) AS INTEGER)) AS Day, ActionId, count(*) AS Runs,
       count(*) FILTER (WHERE Outcome = 'Success') AS Successes, count(*) FILTER (WHERE Outcome = 'Failure') AS Failures,
       count(*) FILTER (WHERE Outcome IS NULL) AS Unfinished,
       CAST(coalesce(sum(ReturnedRows) FILTER (WHERE Outcome = 'Success'), 0) AS BIGINT) AS ReturnedRows,
       max(RunDurationMilliSeconds) AS MaxDurationMs
FROM runs WHERE StartedAt IS NOT NULL
GROUP BY ALL
