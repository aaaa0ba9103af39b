-- Monthly mean of three market measures per instrument, all providers together.
WITH measures AS (
  SELECT InstrumentId, MarketDate, 'UtilisationAvg' AS Type, Utilisation AS Value FROM market_data
  UNION ALL SELECT InstrumentId, MarketDate, 'FeeAvg', BenchmarkFee FROM market_data
  UNION ALL SELECT InstrumentId, MarketDate, 'VWAFAvg', VWAF FROM market_data
),
means AS (
  SELECT InstrumentId, year(MarketDate) AS y, month(MarketDate) AS m, Type, avg(Value) AS Value
  FROM measures WHERE InstrumentId IS NOT NULL AND MarketDate IS NOT NULL AND Value IS NOT NULL GROUP BY ALL
)
SELECT s.InstrumentId, i.InstrumentKey, y AS YearFrom, m AS MonthFrom, y AS YearTo, m AS MonthTo, Type, CAST(NULL AS VARCHAR) AS Currency, Value
FROM means s LEFT JOIN instruments i ON i.InstrumentId = s.InstrumentId
