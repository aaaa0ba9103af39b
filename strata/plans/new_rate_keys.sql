-- Reduced source rates whose currency and issue time are absent from gold (rows with a NULL key part always).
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
)
SELECT * FROM src s
WHERE s.CurrencyCode IS NULL OR s.IssueDate IS NULL
   OR NOT EXISTS (SELECT 1 FROM rate_gold t WHERE t.CurrencyCode = s.CurrencyCode AND t.IssueDate = s.IssueDate)
