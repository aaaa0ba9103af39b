-- Each event with its file and the partition, year, month, day and hour folders ('' when the path does not match).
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
)
SELECT SequenceNumber, FilePath, PartitionEventFolder, YearEventFolder, MonthEventFolder, DayEventFolder, HourEventFolder FROM flat
