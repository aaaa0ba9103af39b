-- Gateway runs in progress from each instant at which one starts or ends.
WITH runs AS (
  SELECT RunId, min("Timestamp") FILTER (WHERE Status = 'Triggered') AS s, min("Timestamp") FILTER (WHERE Status IN ('Success', 'Failure')) AS e
  FROM run_log GROUP BY RunId
),
moments AS (
  SELECT s AS Instant, 1 AS started, 0 AS ended FROM runs WHERE e > s UNION ALL SELECT e, 0, 1 FROM runs WHERE e > s
),
changes AS (SELECT Instant, sum(started) AS Started, sum(ended) AS Ended FROM moments GROUP BY Instant)
SELECT Instant, Started, Ended, sum(Started - Ended) OVER (ORDER BY Instant) AS InProgress FROM changes
