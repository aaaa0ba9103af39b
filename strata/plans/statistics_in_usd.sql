-- Gold statistics divided by the last valid rate issued before the end of their period.
WITH ends AS (
  SELECT InstrumentStatisticsKey AS k, Currency AS c, make_date(YearTo, MonthTo, 1) + INTERVAL 1 MONTH AS until
  FROM stats_gold WHERE MonthTo BETWEEN 1 AND 12 AND Currency NOT IN ('', 'USD')
),
best AS (
  SELECT k, IssueDate, ExchangeRate,
         row_number() OVER (PARTITION BY k ORDER BY IssueDate DESC, CreatedDate DESC NULLS LAST, ExchangeRateKey DESC) AS n
  FROM ends JOIN rate_gold ON CurrencyCode = c AND IssueDate < until WHERE ExchangeRate > 0
),
rated AS (
  SELECT s.*, b.IssueDate AS RateIssueDate, CASE WHEN Currency = 'USD' THEN CAST(1 AS DECIMAL(18,6)) ELSE b.ExchangeRate END AS Rate
  FROM stats_gold s LEFT JOIN best b ON b.k = s.InstrumentStatisticsKey AND b.n = 1
)
SELECT InstrumentStatisticsKey, InstrumentId, Type, Currency, Value, RateIssueDate, Rate AS ExchangeRate,
       CAST(Value AS DOUBLE) / CAST(Rate AS DOUBLE) AS ValueUsd
FROM rated
