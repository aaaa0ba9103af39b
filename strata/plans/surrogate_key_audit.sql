-- Surrogate-key health of the two gold tables.
SELECT 'rate_gold' AS TableName, count(*) AS Rows, count(*) FILTER (WHERE ExchangeRateKey IS NULL) AS NullKeys,
       count(DISTINCT ExchangeRateKey) AS DistinctKeys, min(ExchangeRateKey) AS MinKey, max(ExchangeRateKey) AS MaxKey,
       (SELECT count(*) FROM (SELECT ExchangeRateKey FROM rate_gold WHERE ExchangeRateKey IS NOT NULL GROUP BY ExchangeRateKey HAVING count(*) >= 2)) AS Repeated,
       coalesce(max(ExchangeRateKey) - min(ExchangeRateKey) + 1 - count(DISTINCT ExchangeRateKey), 0) AS Gaps
FROM rate_gold
UNION ALL
SELECT 'stats_gold' AS TableName, count(*) AS Rows, count(*) FILTER (WHERE InstrumentStatisticsKey IS NULL) AS NullKeys,
       count(DISTINCT InstrumentStatisticsKey) AS DistinctKeys, min(InstrumentStatisticsKey) AS MinKey, max(InstrumentStatisticsKey) AS MaxKey,
       (SELECT count(*) FROM (SELECT InstrumentStatisticsKey FROM stats_gold WHERE InstrumentStatisticsKey IS NOT NULL GROUP BY InstrumentStatisticsKey HAVING count(*) >= 2)) AS Repeated,
       coalesce(max(InstrumentStatisticsKey) - min(InstrumentStatisticsKey) + 1 - count(DISTINCT InstrumentStatisticsKey), 0) AS Gaps
FROM stats_gold
