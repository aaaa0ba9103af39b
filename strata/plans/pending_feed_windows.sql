-- Unbroken runs of landed hours per partition folder: a run starts where the hour before has no row.
WITH paths AS (
  SELECT FilePath, regexp_extract(FilePath, '^(.+)/([^/]+)/([0-9]{4})/([0-9]{2})/([0-9]{2})/([0-9]{2})/([^/]+)$', ['root', 'feed', 'y', 'm', 'd', 'h', 'file']) AS p
  FROM rate_events
), landed AS (
  SELECT FilePath, p.feed AS feed, try_cast(p.y || '-' || p.m || '-' || p.d || ' ' || p.h || ':00:00+00' AS TIMESTAMPTZ) AS hour
  FROM paths WHERE p.feed <> '' AND p.h < '24'
), hours AS (
  SELECT DISTINCT feed, hour FROM landed WHERE hour IS NOT NULL
), firsts AS (
  SELECT feed, hour AS FirstHour, lead(hour) OVER (PARTITION BY feed ORDER BY hour) AS next
  FROM hours h WHERE NOT EXISTS (SELECT 1 FROM hours b WHERE b.feed = h.feed AND b.hour = h.hour - INTERVAL 1 HOUR)
), runs AS (
  SELECT f.feed AS PartitionEventFolder, FirstHour, max(l.hour) AS LastHour, count(DISTINCT l.hour) AS Hours, count(*) AS "Rows", count(DISTINCT FilePath) AS Files
  FROM firsts f JOIN landed l ON l.feed = f.feed AND l.hour >= FirstHour AND (next IS NULL OR l.hour < next)
  GROUP BY ALL
)
SELECT *, CAST(epoch(FirstHour) - epoch(lag(LastHour) OVER (PARTITION BY PartitionEventFolder ORDER BY FirstHour)) AS BIGINT) // 3600 - 1 AS MissingHours
FROM runs
