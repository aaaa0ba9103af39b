-- Key and measure pairs whose newest non-null reporting day carries two or more reports.
SELECT InstrumentId, ProviderKey, 'Price' AS Measure, MarketDate, count(*) AS Reports,
       count(DISTINCT Price) AS DistinctValues, min(Price) AS MinValue, max(Price) AS MaxValue
FROM market_data d
WHERE Price IS NOT NULL AND InstrumentId IS NOT NULL AND ProviderKey IS NOT NULL
  AND MarketDate = (SELECT max(MarketDate) FROM market_data x
                    WHERE x.InstrumentId = d.InstrumentId AND x.ProviderKey = d.ProviderKey AND x.Price IS NOT NULL)
GROUP BY InstrumentId, ProviderKey, MarketDate
HAVING count(*) >= 2
UNION ALL
SELECT InstrumentId, ProviderKey, 'BenchmarkFee' AS Measure, MarketDate, count(*) AS Reports,
       count(DISTINCT BenchmarkFee) AS DistinctValues, min(BenchmarkFee) AS MinValue, max(BenchmarkFee) AS MaxValue
FROM market_data d
WHERE BenchmarkFee IS NOT NULL AND InstrumentId IS NOT NULL AND ProviderKey IS NOT NULL
  AND MarketDate = (SELECT max(MarketDate) FROM market_data x
                    WHERE x.InstrumentId = d.InstrumentId AND x.ProviderKey = d.ProviderKey AND x.BenchmarkFee IS NOT NULL)
GROUP BY InstrumentId, ProviderKey, MarketDate
HAVING count(*) >= 2
UNION ALL
SELECT InstrumentId, ProviderKey, 'VWAF' AS Measure, MarketDate, count(*) AS Reports,
       count(DISTINCT VWAF) AS DistinctValues, min(VWAF) AS MinValue, max(VWAF) AS MaxValue
FROM market_data d
WHERE VWAF IS NOT NULL AND InstrumentId IS NOT NULL AND ProviderKey IS NOT NULL
  AND MarketDate = (SELECT max(MarketDate) FROM market_data x
                    WHERE x.InstrumentId = d.InstrumentId AND x.ProviderKey = d.ProviderKey AND x.VWAF IS NOT NULL)
GROUP BY InstrumentId, ProviderKey, MarketDate
HAVING count(*) >= 2
UNION ALL
SELECT InstrumentId, ProviderKey, 'VWAF1Day' AS Measure, MarketDate, count(*) AS Reports,
       count(DISTINCT VWAF1Day) AS DistinctValues, min(VWAF1Day) AS MinValue, max(VWAF1Day) AS MaxValue
FROM market_data d
WHERE VWAF1Day IS NOT NULL AND InstrumentId IS NOT NULL AND ProviderKey IS NOT NULL
  AND MarketDate = (SELECT max(MarketDate) FROM market_data x
                    WHERE x.InstrumentId = d.InstrumentId AND x.ProviderKey = d.ProviderKey AND x.VWAF1Day IS NOT NULL)
GROUP BY InstrumentId, ProviderKey, MarketDate
HAVING count(*) >= 2
UNION ALL
SELECT InstrumentId, ProviderKey, 'VWAF3Days' AS Measure, MarketDate, count(*) AS Reports,
       count(DISTINCT VWAF3Days) AS DistinctValues, min(VWAF3Days) AS MinValue, max(VWAF3Days) AS MaxValue
FROM market_data d
WHERE VWAF3Days IS NOT NULL AND InstrumentId IS NOT NULL AND ProviderKey IS NOT NULL
  AND MarketDate = (SELECT max(MarketDate) FROM market_data x
                    WHERE x.InstrumentId = d.InstrumentId AND x.ProviderKey = d.ProviderKey AND x.VWAF3Days IS NOT NULL)
GROUP BY InstrumentId, ProviderKey, MarketDate
HAVING count(*) >= 2
UNION ALL
SELECT InstrumentId, ProviderKey, 'VWAF7Days' AS Measure, MarketDate, count(*) AS Reports,
       count(DISTINCT VWAF7Days) AS DistinctValues, min(VWAF7Days) AS MinValue, max(VWAF7Days) AS MaxValue
FROM market_data d
WHERE VWAF7Days IS NOT NULL AND InstrumentId IS NOT NULL AND ProviderKey IS NOT NULL
  AND MarketDate = (SELECT max(MarketDate) FROM market_data x
                    WHERE x.InstrumentId = d.InstrumentId AND x.ProviderKey = d.ProviderKey AND x.VWAF7Days IS NOT NULL)
GROUP BY InstrumentId, ProviderKey, MarketDate
HAVING count(*) >= 2
UNION ALL
SELECT InstrumentId, ProviderKey, 'Utilisation' AS Measure, MarketDate, count(*) AS Reports,
       count(DISTINCT Utilisation) AS DistinctValues, min(Utilisation) AS MinValue, max(Utilisation) AS MaxValue
FROM market_data d
WHERE Utilisation IS NOT NULL AND InstrumentId IS NOT NULL AND ProviderKey IS NOT NULL
  AND MarketDate = (SELECT max(MarketDate) FROM market_data x
                    WHERE x.InstrumentId = d.InstrumentId AND x.ProviderKey = d.ProviderKey AND x.Utilisation IS NOT NULL)
GROUP BY InstrumentId, ProviderKey, MarketDate
HAVING count(*) >= 2
UNION ALL
SELECT InstrumentId, ProviderKey, 'ShortLoanValue' AS Measure, MarketDate, count(*) AS Reports,
       count(DISTINCT ShortLoanValue) AS DistinctValues, min(ShortLoanValue) AS MinValue, max(ShortLoanValue) AS MaxValue
FROM market_data d
WHERE ShortLoanValue IS NOT NULL AND InstrumentId IS NOT NULL AND ProviderKey IS NOT NULL
  AND MarketDate = (SELECT max(MarketDate) FROM market_data x
                    WHERE x.InstrumentId = d.InstrumentId AND x.ProviderKey = d.ProviderKey AND x.ShortLoanValue IS NOT NULL)
GROUP BY InstrumentId, ProviderKey, MarketDate
HAVING count(*) >= 2
UNION ALL
SELECT InstrumentId, ProviderKey, 'SharesOutstanding' AS Measure, MarketDate, count(*) AS Reports,
       count(DISTINCT SharesOutstanding) AS DistinctValues, min(SharesOutstanding) AS MinValue, max(SharesOutstanding) AS MaxValue
FROM market_data d
WHERE SharesOutstanding IS NOT NULL AND InstrumentId IS NOT NULL AND ProviderKey IS NOT NULL
  AND MarketDate = (SELECT max(MarketDate) FROM market_data x
                    WHERE x.InstrumentId = d.InstrumentId AND x.ProviderKey = d.ProviderKey AND x.SharesOutstanding IS NOT NULL)
GROUP BY InstrumentId, ProviderKey, MarketDate
HAVING count(*) >= 2
