-- The 20 finished runs with the longest duration, ties by RunId.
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
SELECT CAST(row_number() OVER (ORDER BY RunDurationMilliSeconds DESC, RunId ASC) AS INTEGER) AS Rank, *
FROM runs WHERE RunDurationMilliSeconds IS NOT NULL
ORDER BY RunDurationMilliSeconds DESC, RunId ASC
LIMIT 20
