-- Reduced source rates whose key exists in gold but with no gold version at or before theirs.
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
SELECT s.CurrencyCode, s.IssueDate, s.CreatedDate, s.Id,
       (SELECT max(t.CreatedDate) FROM rate_gold t WHERE t.CurrencyCode = s.CurrencyCode AND t.IssueDate = s.IssueDate) AS GoldNewest
FROM src s
WHERE s.CurrencyCode IS NOT NULL AND s.IssueDate IS NOT NULL AND s.CreatedDate IS NOT NULL
  AND EXISTS (SELECT 1 FROM rate_gold t WHERE t.CurrencyCode = s.CurrencyCode AND t.IssueDate = s.IssueDate)
  AND NOT EXISTS (SELECT 1 FROM rate_gold t WHERE t.CurrencyCode = s.CurrencyCode AND t.IssueDate = s.IssueDate AND t.CreatedDate <= s.CreatedDate)
