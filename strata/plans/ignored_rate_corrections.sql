-- Reduced source rates matching a gold row on currency, issue time, version and Id (NULL as '') but carrying a different rate.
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
SELECT t.ExchangeRateKey, s.CurrencyCode, s.IssueDate, s.CreatedDate, s.Id, t.ExchangeRate AS GoldRate, s.ExchangeRate AS SourceRate
FROM src s JOIN rate_gold t ON t.CurrencyCode = s.CurrencyCode AND t.IssueDate = s.IssueDate
WHERE s.CreatedDate IS NOT NULL AND t.CreatedDate = s.CreatedDate AND coalesce(t.Id, '') = coalesce(s.Id, '')
  AND t.ExchangeRate IS DISTINCT FROM s.ExchangeRate
