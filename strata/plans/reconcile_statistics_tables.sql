-- Rows, distinct business keys and period range of silver and gold statistics.
SELECT 'source' AS Side, count(*) AS Rows,
       (SELECT count(*) FROM (SELECT DISTINCT InstrumentId, InstrumentKey, YearFrom, MonthFrom, YearTo, MonthTo, Type, coalesce(Currency, '') FROM stats_silver WHERE InstrumentId IS NOT NULL AND InstrumentKey IS NOT NULL AND YearFrom IS NOT NULL AND MonthFrom IS NOT NULL AND YearTo IS NOT NULL AND MonthTo IS NOT NULL AND Type IS NOT NULL)) AS Keys,
       CAST(min(YearFrom * 100 + MonthFrom) AS INTEGER) AS MinStart, CAST(max(YearTo * 100 + MonthTo) AS INTEGER) AS MaxEnd
FROM stats_silver
UNION ALL
SELECT 'target' AS Side, count(*) AS Rows,
       (SELECT count(*) FROM (SELECT DISTINCT InstrumentId, InstrumentKey, YearFrom, MonthFrom, YearTo, MonthTo, Type, coalesce(Currency, '') FROM stats_gold WHERE InstrumentId IS NOT NULL AND InstrumentKey IS NOT NULL AND YearFrom IS NOT NULL AND MonthFrom IS NOT NULL AND YearTo IS NOT NULL AND MonthTo IS NOT NULL AND Type IS NOT NULL)) AS Keys,
       CAST(min(YearFrom * 100 + MonthFrom) AS INTEGER) AS MinStart, CAST(max(YearTo * 100 + MonthTo) AS INTEGER) AS MaxEnd
FROM stats_gold
