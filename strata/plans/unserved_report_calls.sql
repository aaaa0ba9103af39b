-- The newest run of each call that neither succeeded nor was followed by a success.
WITH runs AS (
  SELECT t.RunId, t.Caller, t.ActionId, t."Timestamp" AS StartedAt, t.RunParameters AS c, e.Status AS Outcome, e.ErrMessage,
         epoch_ms(e."Timestamp") - epoch_ms(t."Timestamp") AS ElapsedMs
  FROM (SELECT DISTINCT * FROM run_log WHERE Status = 'Triggered') t
  LEFT JOIN (SELECT DISTINCT * FROM run_log WHERE Status IN ('Success', 'Failure')) e ON e.RunId = t.RunId
), unserved AS (
  SELECT *, count(*) OVER (PARTITION BY c) AS Attempts, row_number() OVER (PARTITION BY c ORDER BY StartedAt DESC, RunId DESC) AS n
  FROM runs r
  WHERE Outcome IS DISTINCT FROM 'Success' AND NOT EXISTS (SELECT 1 FROM runs s WHERE s.c = r.c AND s.Outcome = 'Success' AND s.StartedAt >= r.StartedAt)
)
SELECT RunId, Caller, ActionId, StartedAt, Outcome, ErrMessage, Attempts, ElapsedMs,
  CASE WHEN length(c) < 8000 THEN
    coalesce('''' || replace(CASE WHEN strpos(c, '@param1: ') > 0 THEN nullif(regexp_extract(c, '(?s)@param1: (.*?)(?:  \|\|  |\z)', 1), 'NULL') END, '''', '''''') || '''', 'NULL') || ', ' ||
    coalesce('''' || replace(CASE WHEN strpos(c, '@param2: ') > 0 THEN nullif(regexp_extract(c, '(?s)@param2: (.*?)(?:  \|\|  |\z)', 1), 'NULL') END, '''', '''''') || '''', 'NULL') || ', ' ||
    coalesce('''' || replace(CASE WHEN strpos(c, '@param3: ') > 0 THEN nullif(regexp_extract(c, '(?s)@param3: (.*?)(?:  \|\|  |\z)', 1), 'NULL') END, '''', '''''') || '''', 'NULL') || ', ' ||
    coalesce('''' || replace(CASE WHEN strpos(c, '@param4: ') > 0 THEN nullif(regexp_extract(c, '(?s)@param4: (.*?)(?:  \|\|  |\z)', 1), 'NULL') END, '''', '''''') || '''', 'NULL') || ', ' ||
    coalesce('''' || replace(CASE WHEN strpos(c, '@param5: ') > 0 THEN nullif(regexp_extract(c, '(?s)@param5: (.*?)(?:  \|\|  |\z)', 1), 'NULL') END, '''', '''''') || '''', 'NULL') || ', ' ||
    coalesce('''' || replace(CASE WHEN strpos(c, '@param6: ') > 0 THEN nullif(regexp_extract(c, '(?s)@param6: (.*?)(?:  \|\|  |\z)', 1), 'NULL') END, '''', '''''') || '''', 'NULL') || ', ' ||
    coalesce('''' || replace(CASE WHEN strpos(c, '@param7: ') > 0 THEN nullif(regexp_extract(c, '(?s)@param7: (.*?)(?:  \|\|  |\z)', 1), 'NULL') END, '''', '''''') || '''', 'NULL') || ', ' ||
    coalesce('''' || replace(CASE WHEN strpos(c, '@param8: ') > 0 THEN nullif(regexp_extract(c, '(?s)@param8: (.*?)(?:  \|\|  |\z)', 1), 'NULL') END, '''', '''''') || '''', 'NULL') || ', ' ||
    coalesce('''' || replace(CASE WHEN strpos(c, '@param9: ') > 0 THEN nullif(regexp_extract(c, '(?s)@param9: (.*?)(?:  \|\|  |\z)', 1), 'NULL') END, '''', '''''') || '''', 'NULL') || ', ' ||
    coalesce('''' || replace(CASE WHEN strpos(c, '@param10: ') > 0 THEN nullif(regexp_extract(c, '(?s)@param10: (.*?)(?:  \|\|  |\z)', 1), 'NULL') END, '''', '''''') || '''', 'NULL') || ', ' ||
    coalesce('''' || replace(CASE WHEN strpos(c, '@param11: ') > 0 THEN nullif(regexp_extract(c, '(?s)@param11: (.*?)(?:  \|\|  |\z)', 1), 'NULL') END, '''', '''''') || '''', 'NULL') || ', ' ||
    coalesce('''' || replace(CASE WHEN strpos(c, '@param12: ') > 0 THEN nullif(regexp_extract(c, '(?s)@param12: (.*?)(?:  \|\|  |\z)', 1), 'NULL') END, '''', '''''') || '''', 'NULL') || ', ' ||
    coalesce('''' || replace(CASE WHEN strpos(c, '@param13: ') > 0 THEN nullif(regexp_extract(c, '(?s)@param13: (.*?)(?:  \|\|  |\z)', 1), 'NULL') END, '''', '''''') || '''', 'NULL') || ', ' ||
    coalesce('''' || replace(CASE WHEN strpos(c, '@param14: ') > 0 THEN nullif(regexp_extract(c, '(?s)@param14: (.*?)(?:  \|\|  |\z)', 1), 'NULL') END, '''', '''''') || '''', 'NULL') || ', ' ||
    coalesce('''' || replace(CASE WHEN strpos(c, '@param15: ') > 0 THEN nullif(regexp_extract(c, '(?s)@param15: (.*?)(?:  \|\|  |\z)', 1), 'NULL') END, '''', '''''') || '''', 'NULL') || ', ' ||
    coalesce('''' || replace(CASE WHEN strpos(c, '@param16: ') > 0 THEN nullif(regexp_extract(c, '(?s)@param16: (.*?)(?:  \|\|  |\z)', 1), 'NULL') END, '''', '''''') || '''', 'NULL')
  END AS Arguments
FROM unserved WHERE n = 1
