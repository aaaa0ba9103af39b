-- Gold after catching up hours 2024/03/28/20 .. 2024/03/30/06, deduplicating them to silver and upserting into rate_gold at 2024-03-30 05:30 UTC.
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
  FROM flat WHERE YearEventFolder <> '' AND (YearEventFolder || '/' || MonthEventFolder || '/' || DayEventFolder || '/' || HourEventFolder) BETWEEN '2024/03/28/20' AND '2024/03/30/06'
),
silver_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY CurrencyCode, IssueDate
                               ORDER BY CreatedDate DESC NULLS LAST, Id DESC NULLS LAST, ExchangeRate DESC NULLS LAST) AS srn
  FROM conformed
),
silver AS (SELECT IssueDate, IssueDateKey, CreatedDate, CurrencyCode, Id, ExchangeRate FROM silver_ranked WHERE srn = 1),
src_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY CurrencyCode, IssueDate
                               ORDER BY CreatedDate DESC, Id DESC NULLS LAST, ExchangeRate DESC NULLS LAST) AS rn
  FROM silver WHERE CurrencyCode IS NOT NULL AND IssueDate IS NOT NULL AND CreatedDate IS NOT NULL
),
src AS (
  SELECT IssueDate, IssueDateKey, CreatedDate, CurrencyCode, Id, ExchangeRate FROM src_ranked WHERE rn = 1
  UNION ALL
  SELECT IssueDate, IssueDateKey, CreatedDate, CurrencyCode, Id, ExchangeRate FROM silver
  WHERE CurrencyCode IS NULL OR IssueDate IS NULL OR CreatedDate IS NULL
),
upd AS (
  SELECT t.ExchangeRateKey, t.DWHCreated, t.DWHUpdated, t.IssueDate AS tI, t.IssueDateKey AS tK, t.CreatedDate AS tC, t.CurrencyCode AS tCur,
         t.Id AS tId, t.ExchangeRate AS tR,
         s.IssueDate AS sI, s.IssueDateKey AS sK, s.CreatedDate AS sC, s.Id AS sId, s.ExchangeRate AS sR,
         coalesce(s.CreatedDate IS NOT NULL AND t.CreatedDate <= s.CreatedDate
                  AND (coalesce(t.Id, '') <> coalesce(s.Id, '') OR t.CreatedDate <> s.CreatedDate), false) AS changed
  FROM rate_gold t
  LEFT JOIN src s ON s.CurrencyCode = t.CurrencyCode AND s.IssueDate = t.IssueDate AND s.CreatedDate IS NOT NULL
),
existing AS (
  SELECT ExchangeRateKey,
         CASE WHEN changed THEN sI ELSE tI END AS IssueDate, CASE WHEN changed THEN sK ELSE tK END AS IssueDateKey,
         CASE WHEN changed THEN sC ELSE tC END AS CreatedDate, tCur AS CurrencyCode,
         CASE WHEN changed THEN sId ELSE tId END AS Id, CASE WHEN changed THEN sR ELSE tR END AS ExchangeRate,
         DWHCreated, CASE WHEN changed THEN TIMESTAMPTZ '2024-03-30 05:30:00+00' ELSE DWHUpdated END AS DWHUpdated, changed
  FROM upd
),
ins AS (
  SELECT s.* FROM src s
  WHERE NOT EXISTS (SELECT 1 FROM rate_gold t WHERE t.CurrencyCode = s.CurrencyCode AND t.IssueDate = s.IssueDate AND t.CreatedDate <= s.CreatedDate)
),
base AS (SELECT coalesce(max(ExchangeRateKey), 0) AS b FROM rate_gold),
keyed AS (
  SELECT (SELECT b FROM base) + row_number() OVER (ORDER BY CurrencyCode ASC NULLS FIRST, IssueDate ASC NULLS FIRST, CreatedDate ASC NULLS FIRST,
                                                   Id ASC NULLS FIRST, ExchangeRate ASC NULLS FIRST) AS ExchangeRateKey, *
  FROM ins
)
SELECT ExchangeRateKey, IssueDate, IssueDateKey, CreatedDate, CurrencyCode, Id, ExchangeRate, DWHCreated, DWHUpdated FROM existing
UNION ALL
SELECT CAST(ExchangeRateKey AS BIGINT), IssueDate, IssueDateKey, CreatedDate, CurrencyCode, Id, ExchangeRate, TIMESTAMPTZ '2024-03-30 05:30:00+00', TIMESTAMPTZ '2024-03-30 05:30:00+00' FROM keyed
