-- Earliest non-null value per measure (NULL dates first); a tie gives NULL.
WITH keys AS (SELECT DISTINCT InstrumentId, ProviderKey FROM market_data),
m_Price AS (
  SELECT InstrumentId, ProviderKey, MarketDate, count(*) AS n, max(Price) AS v,
         row_number() OVER (PARTITION BY InstrumentId, ProviderKey ORDER BY MarketDate ASC NULLS FIRST) AS rk
  FROM market_data
  WHERE Price IS NOT NULL AND InstrumentId IS NOT NULL AND ProviderKey IS NOT NULL
  GROUP BY InstrumentId, ProviderKey, MarketDate
),
m_BenchmarkFee AS (
  SELECT InstrumentId, ProviderKey, MarketDate, count(*) AS n, max(BenchmarkFee) AS v,
         row_number() OVER (PARTITION BY InstrumentId, ProviderKey ORDER BY MarketDate ASC NULLS FIRST) AS rk
  FROM market_data
  WHERE BenchmarkFee IS NOT NULL AND InstrumentId IS NOT NULL AND ProviderKey IS NOT NULL
  GROUP BY InstrumentId, ProviderKey, MarketDate
),
m_VWAF AS (
  SELECT InstrumentId, ProviderKey, MarketDate, count(*) AS n, max(VWAF) AS v,
         row_number() OVER (PARTITION BY InstrumentId, ProviderKey ORDER BY MarketDate ASC NULLS FIRST) AS rk
  FROM market_data
  WHERE VWAF IS NOT NULL AND InstrumentId IS NOT NULL AND ProviderKey IS NOT NULL
  GROUP BY InstrumentId, ProviderKey, MarketDate
),
m_VWAF1Day AS (
  SELECT InstrumentId, ProviderKey, MarketDate, count(*) AS n, max(VWAF1Day) AS v,
         row_number() OVER (PARTITION BY InstrumentId, ProviderKey ORDER BY MarketDate ASC NULLS FIRST) AS rk
  FROM market_data
  WHERE VWAF1Day IS NOT NULL AND InstrumentId IS NOT NULL AND ProviderKey IS NOT NULL
  GROUP BY InstrumentId, ProviderKey, MarketDate
),
m_VWAF3Days AS (
  SELECT InstrumentId, ProviderKey, MarketDate, count(*) AS n, max(VWAF3Days) AS v,
         row_number() OVER (PARTITION BY InstrumentId, ProviderKey ORDER BY MarketDate ASC NULLS FIRST) AS rk
  FROM market_data
  WHERE VWAF3Days IS NOT NULL AND InstrumentId IS NOT NULL AND ProviderKey IS NOT NULL
  GROUP BY InstrumentId, ProviderKey, MarketDate
),
m_VWAF7Days AS (
  SELECT InstrumentId, ProviderKey, MarketDate, count(*) AS n, max(VWAF7Days) AS v,
         row_number() OVER (PARTITION BY InstrumentId, ProviderKey ORDER BY MarketDate ASC NULLS FIRST) AS rk
  FROM market_data
  WHERE VWAF7Days IS NOT NULL AND InstrumentId IS NOT NULL AND ProviderKey IS NOT NULL
  GROUP BY InstrumentId, ProviderKey, MarketDate
),
m_Utilisation AS (
  SELECT InstrumentId, ProviderKey, MarketDate, count(*) AS n, max(Utilisation) AS v,
         row_number() OVER (PARTITION BY InstrumentId, ProviderKey ORDER BY MarketDate ASC NULLS FIRST) AS rk
  FROM market_data
  WHERE Utilisation IS NOT NULL AND InstrumentId IS NOT NULL AND ProviderKey IS NOT NULL
  GROUP BY InstrumentId, ProviderKey, MarketDate
),
m_ShortLoanValue AS (
  SELECT InstrumentId, ProviderKey, MarketDate, count(*) AS n, max(ShortLoanValue) AS v,
         row_number() OVER (PARTITION BY InstrumentId, ProviderKey ORDER BY MarketDate ASC NULLS FIRST) AS rk
  FROM market_data
  WHERE ShortLoanValue IS NOT NULL AND InstrumentId IS NOT NULL AND ProviderKey IS NOT NULL
  GROUP BY InstrumentId, ProviderKey, MarketDate
),
m_SharesOutstanding AS (
  SELECT InstrumentId, ProviderKey, MarketDate, count(*) AS n, max(SharesOutstanding) AS v,
         row_number() OVER (PARTITION BY InstrumentId, ProviderKey ORDER BY MarketDate ASC NULLS FIRST) AS rk
  FROM market_data
  WHERE SharesOutstanding IS NOT NULL AND InstrumentId IS NOT NULL AND ProviderKey IS NOT NULL
  GROUP BY InstrumentId, ProviderKey, MarketDate
)
SELECT k.InstrumentId,
       k.ProviderKey,
       CASE WHEN m_Price.n = 1 THEN m_Price.v END AS Price,
       CASE WHEN m_Price.n = 1 THEN m_Price.MarketDate END AS PriceLastUpdate,
       CASE WHEN m_BenchmarkFee.n = 1 THEN m_BenchmarkFee.v END AS BenchmarkFee,
       CASE WHEN m_BenchmarkFee.n = 1 THEN m_BenchmarkFee.MarketDate END AS BenchmarkFeeLastUpdate,
       CASE WHEN m_VWAF.n = 1 THEN m_VWAF.v END AS VWAF,
       CASE WHEN m_VWAF.n = 1 THEN m_VWAF.MarketDate END AS VWAFLastUpdate,
       CASE WHEN m_VWAF1Day.n = 1 THEN m_VWAF1Day.v END AS VWAF1Day,
       CASE WHEN m_VWAF1Day.n = 1 THEN m_VWAF1Day.MarketDate END AS VWAF1DayLastUpdate,
       CASE WHEN m_VWAF3Days.n = 1 THEN m_VWAF3Days.v END AS VWAF3Days,
       CASE WHEN m_VWAF3Days.n = 1 THEN m_VWAF3Days.MarketDate END AS VWAF3DaysLastUpdate,
       CASE WHEN m_VWAF7Days.n = 1 THEN m_VWAF7Days.v END AS VWAF7Days,
       CASE WHEN m_VWAF7Days.n = 1 THEN m_VWAF7Days.MarketDate END AS VWAF7DaysLastUpdate,
       CASE WHEN m_Utilisation.n = 1 THEN m_Utilisation.v END AS Utilisation,
       CASE WHEN m_Utilisation.n = 1 THEN m_Utilisation.MarketDate END AS UtilisationLastUpdate,
       CASE WHEN m_ShortLoanValue.n = 1 THEN m_ShortLoanValue.v END AS ShortLoanValue,
       CASE WHEN m_ShortLoanValue.n = 1 THEN m_ShortLoanValue.MarketDate END AS ShortLoanValueLastUpdate,
       CASE WHEN m_SharesOutstanding.n = 1 THEN m_SharesOutstanding.v END AS SharesOutstanding,
       CASE WHEN m_SharesOutstanding.n = 1 THEN m_SharesOutstanding.MarketDate END AS SharesOutstandingLastUpdate
FROM keys k
LEFT JOIN m_Price ON m_Price.InstrumentId = k.InstrumentId AND m_Price.ProviderKey = k.ProviderKey AND m_Price.rk = 1
LEFT JOIN m_BenchmarkFee ON m_BenchmarkFee.InstrumentId = k.InstrumentId AND m_BenchmarkFee.ProviderKey = k.ProviderKey AND m_BenchmarkFee.rk = 1
LEFT JOIN m_VWAF ON m_VWAF.InstrumentId = k.InstrumentId AND m_VWAF.ProviderKey = k.ProviderKey AND m_VWAF.rk = 1
LEFT JOIN m_VWAF1Day ON m_VWAF1Day.InstrumentId = k.InstrumentId AND m_VWAF1Day.ProviderKey = k.ProviderKey AND m_VWAF1Day.rk = 1
LEFT JOIN m_VWAF3Days ON m_VWAF3Days.InstrumentId = k.InstrumentId AND m_VWAF3Days.ProviderKey = k.ProviderKey AND m_VWAF3Days.rk = 1
LEFT JOIN m_VWAF7Days ON m_VWAF7Days.InstrumentId = k.InstrumentId AND m_VWAF7Days.ProviderKey = k.ProviderKey AND m_VWAF7Days.rk = 1
LEFT JOIN m_Utilisation ON m_Utilisation.InstrumentId = k.InstrumentId AND m_Utilisation.ProviderKey = k.ProviderKey AND m_Utilisation.rk = 1
LEFT JOIN m_ShortLoanValue ON m_ShortLoanValue.InstrumentId = k.InstrumentId AND m_ShortLoanValue.ProviderKey = k.ProviderKey AND m_ShortLoanValue.rk = 1
LEFT JOIN m_SharesOutstanding ON m_SharesOutstanding.InstrumentId = k.InstrumentId AND m_SharesOutstanding.ProviderKey = k.ProviderKey AND m_SharesOutstanding.rk = 1
