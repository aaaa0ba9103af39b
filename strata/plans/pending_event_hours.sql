-- Hours from 2024-03-28 20:00 through 2024-03-30 06:00 UTC (checkpoint 2024-03-28 hour 20, now 2024-03-30 05:30), with landed files per hour.
WITH ev AS (
  SELECT SequenceNumber, FilePath, Body, try(decode(Body)) AS s FROM rate_events
),
dec AS (
  SELECT *, coalesce(CASE WHEN json_valid(s) THEN json_type(s) = 'OBJECT' END, false) AS obj FROM ev
),
flat AS (
  SELECT SequenceNumber, FilePath, Body, obj,
         CASE WHEN obj THEN json_extract_string(s, '$.Data.IssueDate') END AS IssueDate,
         CASE WHEN obj THEN json_extract_string(s, '$.CreatedDate') END AS CreatedDate,
         CASE WHEN obj THEN json_extract_string(s, '$.CurrencyCode') END AS CurrencyCode,
         CASE WHEN obj THEN json_extract_string(s, '$.Id') END AS Id,
         CASE WHEN obj THEN TRY_CAST(json_extract_string(s, '$.Data.ExchangeRate') AS DECIMAL(18,6)) END AS ExchangeRate,
         regexp_extract(coalesce(FilePath, ''), '^(.+)/([^/]+)/([0-9]{4})/([0-9]{2})/([0-9]{2})/([0-9]{2})/([^/]+)$', 2) AS PartitionEventFolder,
         regexp_extract(coalesce(FilePath, ''), '^(.+)/([^/]+)/([0-9]{4})/([0-9]{2})/([0-9]{2})/([0-9]{2})/([^/]+)$', 3) AS YearEventFolder,
         regexp_extract(coalesce(FilePath, ''), '^(.+)/([^/]+)/([0-9]{4})/([0-9]{2})/([0-9]{2})/([0-9]{2})/([^/]+)$', 4) AS MonthEventFolder,
         regexp_extract(coalesce(FilePath, ''), '^(.+)/([^/]+)/([0-9]{4})/([0-9]{2})/([0-9]{2})/([0-9]{2})/([^/]+)$', 5) AS DayEventFolder,
         regexp_extract(coalesce(FilePath, ''), '^(.+)/([^/]+)/([0-9]{4})/([0-9]{2})/([0-9]{2})/([0-9]{2})/([^/]+)$', 6) AS HourEventFolder
  FROM dec
),
hours AS (
  SELECT h FROM generate_series(TIMESTAMP '2024-03-28 20:00:00', TIMESTAMP '2024-03-30 06:00:00', INTERVAL 1 HOUR) t(h)
),
files AS (
  SELECT YearEventFolder || '/' || MonthEventFolder || '/' || DayEventFolder || '/' || HourEventFolder AS hk, count(DISTINCT FilePath) AS n FROM flat WHERE YearEventFolder <> '' GROUP BY 1
)
SELECT strftime(h, '%Y') AS YearEventFolder, strftime(h, '%m') AS MonthEventFolder, strftime(h, '%d') AS DayEventFolder,
       strftime(h, '%H') AS HourEventFolder, to_timestamp(epoch(h)) AS HourStart, coalesce(files.n, 0) AS Files
FROM hours LEFT JOIN files ON files.hk = strftime(h, '%Y/%m/%d/%H')
