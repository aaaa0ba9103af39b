-- The audit row of the rate load at 2025-01-02 00:05:07 UTC: counts of the versioned upsert, flagged as the latest.
WITH src_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY CurrencyCode, IssueDate
                               ORDER BY CreatedDate DESC, Id DESC NULLS LAST, ExchangeRate DESC NULLS LAST) AS rn
  FROM rate_snapshot WHERE CurrencyCode IS NOT NULL AND IssueDate IS NOT NULL AND CreatedDate IS NOT NULL
),
src AS (
  SELECT IssueDate, IssueDateKey, CreatedDate, CurrencyCode, Id, ExchangeRate FROM src_ranked WHERE rn = 1
  UNION ALL
  SELECT IssueDate, IssueDateKey, CreatedDate, CurrencyCode, Id, ExchangeRate FROM rate_snapshot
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
         DWHCreated, CASE WHEN changed THEN TIMESTAMPTZ '2025-01-02 00:05:07+00' ELSE DWHUpdated END AS DWHUpdated, changed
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
),
counts AS (SELECT (SELECT count(*) FROM existing WHERE changed) AS u, (SELECT count(*) FROM ins) AS i)
SELECT 'Gold' AS Layer, 'MainWH.snpexchangerate' AS TableName, TIMESTAMPTZ '2025-01-02 00:05:07+00' AS LoadedAt, CAST(u AS BIGINT) AS UpdatedRows,
       CAST(i AS BIGINT) AS InsertedRows, CAST(1 AS INTEGER) AS IndLastUpdate, CAST(0 AS INTEGER) AS IndError,
       CAST(NULL AS VARCHAR) AS ErrorMessage, CAST(20250102 AS INTEGER) AS DateKey, CAST(507 AS INTEGER) AS TimeKey
FROM counts
