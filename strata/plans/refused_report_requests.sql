-- Logged statistics requests the strict report refuses, with the first reason.
WITH req AS (
  SELECT DISTINCT RunId, Caller, CASE WHEN strpos(RunParameters, '@param1: ') > 0 THEN nullif(regexp_extract(RunParameters, '(?s)@param1: (.*?)(?:  \|\|  |\z)', 1), 'NULL') END AS p1, CASE WHEN strpos(RunParameters, '@param2: ') > 0 THEN nullif(regexp_extract(RunParameters, '(?s)@param2: (.*?)(?:  \|\|  |\z)', 1), 'NULL') END AS p2, CASE WHEN strpos(RunParameters, '@param3: ') > 0 THEN nullif(regexp_extract(RunParameters, '(?s)@param3: (.*?)(?:  \|\|  |\z)', 1), 'NULL') END AS p3
  FROM run_log WHERE Status = 'Triggered' AND ActionId = 2
),
tok AS (
  SELECT RunId, 'id' AS Kind, trim(t, ' ' || chr(9) || chr(13) || chr(10)) AS Value FROM req, unnest(string_split(coalesce(p1, ''), ',')) u(t)
  UNION
  SELECT RunId, 'year', trim(t, ' ' || chr(9) || chr(13) || chr(10)) FROM req, unnest(string_split(coalesce(p2, ''), ',')) u(t)
  UNION
  SELECT RunId, 'month', trim(t, ' ' || chr(9) || chr(13) || chr(10)) FROM req, unnest(string_split(coalesce(p3, ''), ',')) u(t)
),
tokens AS (
  SELECT RunId, Kind, Value,
         CASE WHEN Kind = 'year' AND regexp_full_match(Value, '[+-]?[0-9]+') THEN CAST(greatest(-2147483648, least(2147483647, CAST(Value AS DOUBLE))) AS INTEGER)
              WHEN Kind = 'month' AND regexp_full_match(Value, '[0-9]{4}-[0-9]{1,2}') AND CAST(split_part(Value, '-', 2) AS INTEGER) BETWEEN 1 AND 12
              THEN CAST(split_part(Value, '-', 1) AS INTEGER) END AS Year,
         CASE WHEN Kind = 'month' AND regexp_full_match(Value, '[0-9]{4}-[0-9]{1,2}') AND CAST(split_part(Value, '-', 2) AS INTEGER) BETWEEN 1 AND 12
              THEN CAST(split_part(Value, '-', 2) AS INTEGER) END AS Month
  FROM tok WHERE Value <> ''
),
checked AS (
  SELECT r.RunId, r.Caller,
         CASE WHEN NOT EXISTS (SELECT 1 FROM tokens t WHERE t.RunId = r.RunId AND t.Kind = 'id') THEN 'ids'
              WHEN EXISTS (SELECT 1 FROM tokens t WHERE t.RunId = r.RunId AND t.Kind = 'year' AND t.Year IS NULL) THEN 'years'
              WHEN EXISTS (SELECT 1 FROM tokens t WHERE t.RunId = r.RunId AND t.Kind = 'month' AND t.Year IS NULL) THEN 'months' END AS Reason,
         (SELECT min(Year) FROM tokens t WHERE t.RunId = r.RunId AND t.Kind IN ('year', 'month')) AS MinYear,
         (SELECT max(Year) FROM tokens t WHERE t.RunId = r.RunId AND t.Kind IN ('year', 'month')) AS MaxYear,
         (SELECT min(Month) FROM tokens t WHERE t.RunId = r.RunId AND t.Kind = 'month') AS MinMonth,
         (SELECT max(Month) FROM tokens t WHERE t.RunId = r.RunId AND t.Kind = 'month') AS MaxMonth
  FROM req r
)
SELECT RunId, Caller, Reason FROM checked WHERE Reason IS NOT NULL
