-- Price reports per key numbered newest first; reports on the same date share the count of all reports at or after it.
SELECT m.InstrumentId, m.ProviderKey, m.MarketDate, m.Price AS Value,
       (SELECT count(*) FROM market_data o
        WHERE o.InstrumentId = m.InstrumentId AND o.ProviderKey = m.ProviderKey AND o.Price IS NOT NULL
          AND (m.MarketDate IS NULL OR (o.MarketDate IS NOT NULL AND o.MarketDate >= m.MarketDate))) AS RunningCount
FROM market_data m
WHERE m.Price IS NOT NULL AND m.InstrumentId IS NOT NULL AND m.ProviderKey IS NOT NULL
