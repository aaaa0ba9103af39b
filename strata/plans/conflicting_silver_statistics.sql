-- Silver business keys delivered two or more times.
SELECT InstrumentId, InstrumentKey, YearFrom, MonthFrom, YearTo, MonthTo, Type, coalesce(Currency, '') AS Currency, count(*) AS Rows, count(DISTINCT Value) AS DistinctValues, max(Value) AS KeptValue
FROM stats_silver WHERE InstrumentId IS NOT NULL AND InstrumentKey IS NOT NULL AND YearFrom IS NOT NULL AND MonthFrom IS NOT NULL AND YearTo IS NOT NULL AND MonthTo IS NOT NULL AND Type IS NOT NULL
GROUP BY InstrumentId, InstrumentKey, YearFrom, MonthFrom, YearTo, MonthTo, Type, coalesce(Currency, '')
HAVING count(*) >= 2
