-- Runs without an end up to 30 seconds after their start, which the log has passed.
SELECT RunId, Caller, ActionId, "Timestamp" AS StartedAt
FROM run_log t
WHERE Status = 'Triggered' AND "Timestamp" + INTERVAL 30 SECOND < (SELECT max("Timestamp") FROM run_log)
  AND NOT EXISTS (SELECT 1 FROM run_log e WHERE e.RunId = t.RunId AND e.Status IN ('Success', 'Failure') AND e."Timestamp" <= t."Timestamp" + INTERVAL 30 SECOND)
