-- One closing rate per currency and issue day: the latest issue time, then the latest version, then the highest key.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY CurrencyCode, IssueDateKey
                               ORDER BY IssueDate DESC, CreatedDate DESC NULLS LAST, ExchangeRateKey DESC NULLS LAST) AS rn
  FROM rate_gold
  WHERE CurrencyCode IS NOT NULL AND IssueDate IS NOT NULL AND ExchangeRate IS NOT NULL
)
SELECT CurrencyCode, IssueDateKey, IssueDate, ExchangeRate, ExchangeRateKey FROM ranked WHERE rn = 1
