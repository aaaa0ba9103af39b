-- Catch-up log from 2024-03-29 hour 18 with now 2024-03-30 01:30 UTC: each pending hour once, numbered, with its landed rows.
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
  SELECT h, row_number() OVER (ORDER BY h) AS step
  FROM generate_series(TIMESTAMP '2024-03-29 18:00:00', TIMESTAMP '2024-03-30 02:00:00', INTERVAL 1 HOUR) t(h)
),
counts AS (
  SELECT YearEventFolder || '/' || MonthEventFolder || '/' || DayEventFolder || '/' || HourEventFolder AS hk, count(*) AS n FROM flat WHERE YearEventFolder <> '' GROUP BY 1
)
SELECT CAST(step AS INTEGER) AS Step, to_timestamp(epoch(h)) AS HourStart, coalesce(counts.n, 0) AS Rows
FROM hours LEFT JOIN counts ON counts.hk = strftime(h, '%Y/%m/%d/%H')
