-- Gold currency and issue times held by two or more rows.
SELECT CurrencyCode, IssueDate, count(*) AS Rows, list_sort(list(ExchangeRateKey)) AS Keys, max(CreatedDate) AS NewestCreated
FROM rate_gold
WHERE CurrencyCode IS NOT NULL AND IssueDate IS NOT NULL
GROUP BY CurrencyCode, IssueDate
HAVING count(*) >= 2
