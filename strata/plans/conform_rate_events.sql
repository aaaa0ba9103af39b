-- Every event as typed silver columns: UTC instants and the yyyyMMdd issue-date key.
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
conformed AS (
  SELECT CASE WHEN regexp_matches(IssueDate, '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?(Z|[+-]\d{2}:\d{2})?$') THEN TRY_CAST(CASE WHEN regexp_matches(IssueDate, '^\d{4}-\d{2}-\d{2}$') THEN IssueDate || 'T00:00:00Z' WHEN regexp_matches(IssueDate, '(Z|[+-]\d{2}:\d{2})$') THEN IssueDate ELSE IssueDate || 'Z' END AS TIMESTAMPTZ) END AS IssueDate,
         CASE WHEN CASE WHEN regexp_matches(IssueDate, '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?(Z|[+-]\d{2}:\d{2})?$') THEN TRY_CAST(CASE WHEN regexp_matches(IssueDate, '^\d{4}-\d{2}-\d{2}$') THEN IssueDate || 'T00:00:00Z' WHEN regexp_matches(IssueDate, '(Z|[+-]\d{2}:\d{2})$') THEN IssueDate ELSE IssueDate || 'Z' END AS TIMESTAMPTZ) END IS NOT NULL THEN CAST(year((DATE '1970-01-01' + CAST(floor(epoch(CASE WHEN regexp_matches(IssueDate, '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?(Z|[+-]\d{2}:\d{2})?$') THEN TRY_CAST(CASE WHEN regexp_matches(IssueDate, '^\d{4}-\d{2}-\d{2}$') THEN IssueDate || 'T00:00:00Z' WHEN regexp_matches(IssueDate, '(Z|[+-]\d{2}:\d{2})$') THEN IssueDate ELSE IssueDate || 'Z' END AS TIMESTAMPTZ) END) / 86400) AS INTEGER))) * 10000 + month((DATE '1970-01-01' + CAST(floor(epoch(CASE WHEN regexp_matches(IssueDate, '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?(Z|[+-]\d{2}:\d{2})?$') THEN TRY_CAST(CASE WHEN regexp_matches(IssueDate, '^\d{4}-\d{2}-\d{2}$') THEN IssueDate || 'T00:00:00Z' WHEN regexp_matches(IssueDate, '(Z|[+-]\d{2}:\d{2})$') THEN IssueDate ELSE IssueDate || 'Z' END AS TIMESTAMPTZ) END) / 86400) AS INTEGER))) * 100 + day((DATE '1970-01-01' + CAST(floor(epoch(CASE WHEN regexp_matches(IssueDate, '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?(Z|[+-]\d{2}:\d{2})?$') THEN TRY_CAST(CASE WHEN regexp_matches(IssueDate, '^\d{4}-\d{2}-\d{2}$') THEN IssueDate || 'T00:00:00Z' WHEN regexp_matches(IssueDate, '(Z|[+-]\d{2}:\d{2})$') THEN IssueDate ELSE IssueDate || 'Z' END AS TIMESTAMPTZ) END) / 86400) AS INTEGER))) AS INTEGER) END AS IssueDateKey,
         CASE WHEN regexp_matches(CreatedDate, '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?(Z|[+-]\d{2}:\d{2})?$') THEN TRY_CAST(CASE WHEN regexp_matches(CreatedDate, '^\d{4}-\d{2}-\d{2}$') THEN CreatedDate || 'T00:00:00Z' WHEN regexp_matches(CreatedDate, '(Z|[+-]\d{2}:\d{2})$') THEN CreatedDate ELSE CreatedDate || 'Z' END AS TIMESTAMPTZ) END AS CreatedDate, CurrencyCode, Id, ExchangeRate
  FROM flat
)
SELECT * FROM conformed
