-- Distinct instrument and provider pairs, NULLs kept, with row counts and market-date range.
SELECT InstrumentId, ProviderKey, count(*) AS Rows, min(MarketDate) AS FirstDate, max(MarketDate) AS LastDate
FROM market_data
GROUP BY InstrumentId, ProviderKey
