-- Gold and silver rows sharing the business key (NULL and '' currencies equal), every pair.
SELECT g.InstrumentStatisticsKey, g.InstrumentId, g.InstrumentKey, g.YearFrom, g.MonthFrom, g.YearTo, g.MonthTo, g.Type, g.Currency AS TargetCurrency, s.Currency AS SourceCurrency,
       g.Value AS TargetValue, s.Value AS SourceValue
FROM stats_gold g JOIN stats_silver s ON g.InstrumentId = s.InstrumentId AND g.InstrumentKey = s.InstrumentKey AND g.YearFrom = s.YearFrom AND g.MonthFrom = s.MonthFrom AND g.YearTo = s.YearTo AND g.MonthTo = s.MonthTo AND g.Type = s.Type AND coalesce(g.Currency, '') = coalesce(s.Currency, '')
