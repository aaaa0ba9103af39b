-- Completeness profile: one row per measure.
SELECT 'Price' AS Measure,
       (SELECT count(*) FROM market_data) AS Rows,
       count(Price) AS NonNull,
       (SELECT count(*) FROM (SELECT DISTINCT InstrumentId, ProviderKey FROM market_data
                              WHERE Price IS NOT NULL AND InstrumentId IS NOT NULL AND ProviderKey IS NOT NULL)) AS Keys,
       min(Price) AS MinValue, max(Price) AS MaxValue,
       min(CASE WHEN Price IS NOT NULL THEN MarketDate END) AS FirstDate,
       max(CASE WHEN Price IS NOT NULL THEN MarketDate END) AS LastDate
FROM market_data
UNION ALL
SELECT 'BenchmarkFee' AS Measure,
       (SELECT count(*) FROM market_data) AS Rows,
       count(BenchmarkFee) AS NonNull,
       (SELECT count(*) FROM (SELECT DISTINCT InstrumentId, ProviderKey FROM market_data
                              WHERE BenchmarkFee IS NOT NULL AND InstrumentId IS NOT NULL AND ProviderKey IS NOT NULL)) AS Keys,
       min(BenchmarkFee) AS MinValue, max(BenchmarkFee) AS MaxValue,
       min(CASE WHEN BenchmarkFee IS NOT NULL THEN MarketDate END) AS FirstDate,
       max(CASE WHEN BenchmarkFee IS NOT NULL THEN MarketDate END) AS LastDate
FROM market_data
UNION ALL
SELECT 'VWAF' AS Measure,
       (SELECT count(*) FROM market_data) AS Rows,
       count(VWAF) AS NonNull,
       (SELECT count(*) FROM (SELECT DISTINCT InstrumentId, ProviderKey FROM market_data
                              WHERE VWAF IS NOT NULL AND InstrumentId IS NOT NULL AND ProviderKey IS NOT NULL)) AS Keys,
       min(VWAF) AS MinValue, max(VWAF) AS MaxValue,
       min(CASE WHEN VWAF IS NOT NULL THEN MarketDate END) AS FirstDate,
       max(CASE WHEN VWAF IS NOT NULL THEN MarketDate END) AS LastDate
FROM market_data
UNION ALL
SELECT 'VWAF1Day' AS Measure,
       (SELECT count(*) FROM market_data) AS Rows,
       count(VWAF1Day) AS NonNull,
       (SELECT count(*) FROM (SELECT DISTINCT InstrumentId, ProviderKey FROM market_data
                              WHERE VWAF1Day IS NOT NULL AND InstrumentId IS NOT NULL AND ProviderKey IS NOT NULL)) AS Keys,
       min(VWAF1Day) AS MinValue, max(VWAF1Day) AS MaxValue,
       min(CASE WHEN VWAF1Day IS NOT NULL THEN MarketDate END) AS FirstDate,
       max(CASE WHEN VWAF1Day IS NOT NULL THEN MarketDate END) AS LastDate
FROM market_data
UNION ALL
SELECT 'VWAF3Days' AS Measure,
       (SELECT count(*) FROM market_data) AS Rows,
       count(VWAF3Days) AS NonNull,
       (SELECT count(*) FROM (SELECT DISTINCT InstrumentId, ProviderKey FROM market_data
                              WHERE VWAF3Days IS NOT NULL AND InstrumentId IS NOT NULL AND ProviderKey IS NOT NULL)) AS Keys,
       min(VWAF3Days) AS MinValue, max(VWAF3Days) AS MaxValue,
       min(CASE WHEN VWAF3Days IS NOT NULL THEN MarketDate END) AS FirstDate,
       max(CASE WHEN VWAF3Days IS NOT NULL THEN MarketDate END) AS LastDate
FROM market_data
UNION ALL
SELECT 'VWAF7Days' AS Measure,
       (SELECT count(*) FROM market_data) AS Rows,
       count(VWAF7Days) AS NonNull,
       (SELECT count(*) FROM (SELECT DISTINCT InstrumentId, ProviderKey FROM market_data
                              WHERE VWAF7Days IS NOT NULL AND InstrumentId IS NOT NULL AND ProviderKey IS NOT NULL)) AS Keys,
       min(VWAF7Days) AS MinValue, max(VWAF7Days) AS MaxValue,
       min(CASE WHEN VWAF7Days IS NOT NULL THEN MarketDate END) AS FirstDate,
       max(CASE WHEN VWAF7Days IS NOT NULL THEN MarketDate END) AS LastDate
FROM market_data
UNION ALL
SELECT 'Utilisation' AS Measure,
       (SELECT count(*) FROM market_data) AS Rows,
       count(Utilisation) AS NonNull,
       (SELECT count(*) FROM (SELECT DISTINCT InstrumentId, ProviderKey FROM market_data
                              WHERE Utilisation IS NOT NULL AND InstrumentId IS NOT NULL AND ProviderKey IS NOT NULL)) AS Keys,
       min(Utilisation) AS MinValue, max(Utilisation) AS MaxValue,
       min(CASE WHEN Utilisation IS NOT NULL THEN MarketDate END) AS FirstDate,
       max(CASE WHEN Utilisation IS NOT NULL THEN MarketDate END) AS LastDate
FROM market_data
UNION ALL
SELECT 'ShortLoanValue' AS Measure,
       (SELECT count(*) FROM market_data) AS Rows,
       count(ShortLoanValue) AS NonNull,
       (SELECT count(*) FROM (SELECT DISTINCT InstrumentId, ProviderKey FROM market_data
                              WHERE ShortLoanValue IS NOT NULL AND InstrumentId IS NOT NULL AND ProviderKey IS NOT NULL)) AS Keys,
       min(ShortLoanValue) AS MinValue, max(ShortLoanValue) AS MaxValue,
       min(CASE WHEN ShortLoanValue IS NOT NULL THEN MarketDate END) AS FirstDate,
       max(CASE WHEN ShortLoanValue IS NOT NULL THEN MarketDate END) AS LastDate
FROM market_data
UNION ALL
SELECT 'SharesOutstanding' AS Measure,
       (SELECT count(*) FROM market_data) AS Rows,
       count(SharesOutstanding) AS NonNull,
       (SELECT count(*) FROM (SELECT DISTINCT InstrumentId, ProviderKey FROM market_data
                              WHERE SharesOutstanding IS NOT NULL AND InstrumentId IS NOT NULL AND ProviderKey IS NOT NULL)) AS Keys,
       min(SharesOutstanding) AS MinValue, max(SharesOutstanding) AS MaxValue,
       min(CASE WHEN SharesOutstanding IS NOT NULL THEN MarketDate END) AS FirstDate,
       max(CASE WHEN SharesOutstanding IS NOT NULL THEN MarketDate END) AS LastDate
FROM market_data
