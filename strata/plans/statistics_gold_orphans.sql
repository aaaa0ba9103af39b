-- Gold rows with an unknown instrument, a NULL instrument key, or a key differing from the dimension.
SELECT g.InstrumentStatisticsKey, g.InstrumentId, g.InstrumentKey, i.InstrumentKey AS DimInstrumentKey,
       CASE WHEN i.InstrumentId IS NULL THEN 'unknown_instrument' WHEN g.InstrumentKey IS NULL THEN 'null_key' ELSE 'key_mismatch' END AS Problem
FROM stats_gold g LEFT JOIN instruments i ON i.InstrumentId = g.InstrumentId
WHERE i.InstrumentId IS NULL OR g.InstrumentKey IS NULL OR g.InstrumentKey IS DISTINCT FROM i.InstrumentKey
