-- Gold statistics after upserting the monthly means of market measures at 2025-01-02 00:05:07 UTC.
WITH measures AS (
  SELECT InstrumentId, MarketDate, 'UtilisationAvg' AS Type, Utilisation AS Value FROM market_data
  UNION ALL SELECT InstrumentId, MarketDate, 'FeeAvg', BenchmarkFee FROM market_data
  UNION ALL SELECT InstrumentId, MarketDate, 'VWAFAvg', VWAF FROM market_data
),
means AS (
  SELECT InstrumentId, year(MarketDate) AS y, month(MarketDate) AS m, Type, avg(Value) AS Value
  FROM measures WHERE InstrumentId IS NOT NULL AND MarketDate IS NOT NULL AND Value IS NOT NULL GROUP BY ALL
),
silver AS (
  SELECT s.InstrumentId, i.InstrumentKey, y AS YearFrom, m AS MonthFrom, y AS YearTo, m AS MonthTo, Type, CAST(NULL AS VARCHAR) AS Currency, TRY_CAST(Value AS DECIMAL(18,6)) AS Value
  FROM means s LEFT JOIN instruments i ON i.InstrumentId = s.InstrumentId
),
src_ranked AS (
  SELECT *, coalesce(Currency, '') AS ck,
         row_number() OVER (PARTITION BY InstrumentId, InstrumentKey, YearFrom, MonthFrom, YearTo, MonthTo, Type, coalesce(Currency, '') ORDER BY Value DESC NULLS LAST, Currency DESC NULLS LAST) AS rn
  FROM silver WHERE InstrumentId IS NOT NULL AND InstrumentKey IS NOT NULL AND YearFrom IS NOT NULL AND MonthFrom IS NOT NULL AND YearTo IS NOT NULL AND MonthTo IS NOT NULL AND Type IS NOT NULL
),
src AS (
  SELECT InstrumentId, InstrumentKey, YearFrom, MonthFrom, YearTo, MonthTo, Type, Currency, Value FROM src_ranked WHERE rn = 1
  UNION ALL
  SELECT InstrumentId, InstrumentKey, YearFrom, MonthFrom, YearTo, MonthTo, Type, Currency, Value FROM silver WHERE InstrumentId IS NULL OR InstrumentKey IS NULL OR YearFrom IS NULL OR MonthFrom IS NULL OR YearTo IS NULL OR MonthTo IS NULL OR Type IS NULL
),
ins AS (
  SELECT s.* FROM src s
  WHERE NOT EXISTS (SELECT 1 FROM stats_gold t WHERE t.InstrumentId = s.InstrumentId AND t.InstrumentKey = s.InstrumentKey AND t.YearFrom = s.YearFrom AND t.MonthFrom = s.MonthFrom AND t.YearTo = s.YearTo AND t.MonthTo = s.MonthTo AND t.Type = s.Type AND coalesce(t.Currency, '') = coalesce(s.Currency, ''))
),
base AS (SELECT coalesce(max(InstrumentStatisticsKey), 0) AS b FROM stats_gold),
keyed AS (
  SELECT (SELECT b FROM base) + row_number() OVER (ORDER BY InstrumentId ASC NULLS FIRST, InstrumentKey ASC NULLS FIRST, YearFrom ASC NULLS FIRST, MonthFrom ASC NULLS FIRST, YearTo ASC NULLS FIRST, MonthTo ASC NULLS FIRST, Type ASC NULLS FIRST, Currency ASC NULLS FIRST, Value ASC NULLS FIRST) AS InstrumentStatisticsKey, *
  FROM ins
),
matched AS (
  SELECT t.*, s.Currency AS sCur, s.Value AS sVal, s.InstrumentId IS NOT NULL AS hit
  FROM stats_gold t
  LEFT JOIN (SELECT * FROM src WHERE InstrumentId IS NOT NULL AND InstrumentKey IS NOT NULL AND YearFrom IS NOT NULL AND MonthFrom IS NOT NULL AND YearTo IS NOT NULL AND MonthTo IS NOT NULL AND Type IS NOT NULL) s ON t.InstrumentId = s.InstrumentId AND t.InstrumentKey = s.InstrumentKey AND t.YearFrom = s.YearFrom AND t.MonthFrom = s.MonthFrom AND t.YearTo = s.YearTo AND t.MonthTo = s.MonthTo AND t.Type = s.Type AND coalesce(t.Currency, '') = coalesce(s.Currency, '')
)
SELECT InstrumentStatisticsKey, InstrumentId, InstrumentKey, YearFrom, MonthFrom, YearTo, MonthTo, Type, CASE WHEN hit THEN sCur ELSE Currency END AS Currency, CASE WHEN hit THEN sVal ELSE Value END AS Value,
       CompositeBbgid, DWHCreated, CASE WHEN hit THEN TIMESTAMPTZ '2025-01-02 00:05:07+00' ELSE DWHUpdated END AS DWHUpdated
FROM matched
UNION ALL
SELECT CAST(InstrumentStatisticsKey AS BIGINT), InstrumentId, InstrumentKey, YearFrom, MonthFrom, YearTo, MonthTo, Type, Currency, Value, CAST(NULL AS VARCHAR), TIMESTAMPTZ '2025-01-02 00:05:07+00', TIMESTAMPTZ '2025-01-02 00:05:07+00' FROM keyed
