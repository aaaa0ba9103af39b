-- The audit row of the statistics load at 2025-01-02 00:05:07 UTC.
WITH src_ranked AS (
  SELECT *, coalesce(Currency, '') AS ck,
         row_number() OVER (PARTITION BY InstrumentId, InstrumentKey, YearFrom, MonthFrom, YearTo, MonthTo, Type, coalesce(Currency, '') ORDER BY Value DESC NULLS LAST, Currency DESC NULLS LAST) AS rn
  FROM stats_silver WHERE InstrumentId IS NOT NULL AND InstrumentKey IS NOT NULL AND YearFrom IS NOT NULL AND MonthFrom IS NOT NULL AND YearTo IS NOT NULL AND MonthTo IS NOT NULL AND Type IS NOT NULL
),
src AS (
  SELECT InstrumentId, InstrumentKey, YearFrom, MonthFrom, YearTo, MonthTo, Type, Currency, Value FROM src_ranked WHERE rn = 1
  UNION ALL
  SELECT InstrumentId, InstrumentKey, YearFrom, MonthFrom, YearTo, MonthTo, Type, Currency, Value FROM stats_silver WHERE InstrumentId IS NULL OR InstrumentKey IS NULL OR YearFrom IS NULL OR MonthFrom IS NULL OR YearTo IS NULL OR MonthTo IS NULL OR Type IS NULL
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
),
counts AS (SELECT (SELECT count(*) FROM matched WHERE hit) AS u, (SELECT count(*) FROM ins) AS i)
SELECT 'Gold' AS Layer, 'MainWH.factinstrumentstatistics' AS TableName, TIMESTAMPTZ '2025-01-02 00:05:07+00' AS LoadedAt, CAST(u AS BIGINT) AS UpdatedRows,
       CAST(i AS BIGINT) AS InsertedRows, CAST(1 AS INTEGER) AS IndLastUpdate, CAST(0 AS INTEGER) AS IndError,
       CAST(NULL AS VARCHAR) AS ErrorMessage, CAST(20250102 AS INTEGER) AS DateKey, CAST(507 AS INTEGER) AS TimeKey
FROM counts
