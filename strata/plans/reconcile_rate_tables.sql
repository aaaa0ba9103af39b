-- Rows, distinct business keys and issue-date range of silver (rate_snapshot) and gold (rate_gold).
SELECT 'source' AS Side, count(*) AS Rows,
       (SELECT count(*) FROM (SELECT DISTINCT CurrencyCode, IssueDate FROM rate_snapshot WHERE CurrencyCode IS NOT NULL AND IssueDate IS NOT NULL)) AS Keys,
       min(IssueDate) AS MinIssueDate, max(IssueDate) AS MaxIssueDate
FROM rate_snapshot
UNION ALL
SELECT 'target', count(*),
       (SELECT count(*) FROM (SELECT DISTINCT CurrencyCode, IssueDate FROM rate_gold WHERE CurrencyCode IS NOT NULL AND IssueDate IS NOT NULL)),
       min(IssueDate), max(IssueDate)
FROM rate_gold
