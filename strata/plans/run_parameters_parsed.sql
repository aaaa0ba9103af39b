-- Each Triggered row's parameter text split into its action and sixteen parameters.
SELECT RunId, Caller, "Timestamp",
       CASE WHEN starts_with(RunParameters, 'ActionId:') THEN regexp_extract(RunParameters, '(?s)^ActionId:(.*?)(?:  \|\|  |\z)', 1) END AS LoggedAction,
       CASE WHEN strpos(RunParameters, '@param1: ') > 0 THEN nullif(regexp_extract(RunParameters, '(?s)@param1: (.*?)(?:  \|\|  |\z)', 1), 'NULL') END AS Param1,
       CASE WHEN strpos(RunParameters, '@param2: ') > 0 THEN nullif(regexp_extract(RunParameters, '(?s)@param2: (.*?)(?:  \|\|  |\z)', 1), 'NULL') END AS Param2,
       CASE WHEN strpos(RunParameters, '@param3: ') > 0 THEN nullif(regexp_extract(RunParameters, '(?s)@param3: (.*?)(?:  \|\|  |\z)', 1), 'NULL') END AS Param3,
       CASE WHEN strpos(RunParameters, '@param4: ') > 0 THEN nullif(regexp_extract(RunParameters, '(?s)@param4: (.*?)(?:  \|\|  |\z)', 1), 'NULL') END AS Param4,
       CASE WHEN strpos(RunParameters, '@param5: ') > 0 THEN nullif(regexp_extract(RunParameters, '(?s)@param5: (.*?)(?:  \|\|  |\z)', 1), 'NULL') END AS Param5,
       CASE WHEN strpos(RunParameters, '@param6: ') > 0 THEN nullif(regexp_extract(RunParameters, '(?s)@param6: (.*?)(?:  \|\|  |\z)', 1), 'NULL') END AS Param6,
       CASE WHEN strpos(RunParameters, '@param7: ') > 0 THEN nullif(regexp_extract(RunParameters, '(?s)@param7: (.*?)(?:  \|\|  |\z)', 1), 'NULL') END AS Param7,
       CASE WHEN strpos(RunParameters, '@param8: ') > 0 THEN nullif(regexp_extract(RunParameters, '(?s)@param8: (.*?)(?:  \|\|  |\z)', 1), 'NULL') END AS Param8,
       CASE WHEN strpos(RunParameters, '@param9: ') > 0 THEN nullif(regexp_extract(RunParameters, '(?s)@param9: (.*?)(?:  \|\|  |\z)', 1), 'NULL') END AS Param9,
       CASE WHEN strpos(RunParameters, '@param10: ') > 0 THEN nullif(regexp_extract(RunParameters, '(?s)@param10: (.*?)(?:  \|\|  |\z)', 1), 'NULL') END AS Param10,
       CASE WHEN strpos(RunParameters, '@param11: ') > 0 THEN nullif(regexp_extract(RunParameters, '(?s)@param11: (.*?)(?:  \|\|  |\z)', 1), 'NULL') END AS Param11,
       CASE WHEN strpos(RunParameters, '@param12: ') > 0 THEN nullif(regexp_extract(RunParameters, '(?s)@param12: (.*?)(?:  \|\|  |\z)', 1), 'NULL') END AS Param12,
       CASE WHEN strpos(RunParameters, '@param13: ') > 0 THEN nullif(regexp_extract(RunParameters, '(?s)@param13: (.*?)(?:  \|\|  |\z)', 1), 'NULL') END AS Param13,
       CASE WHEN strpos(RunParameters, '@param14: ') > 0 THEN nullif(regexp_extract(RunParameters, '(?s)@param14: (.*?)(?:  \|\|  |\z)', 1), 'NULL') END AS Param14,
       CASE WHEN strpos(RunParameters, '@param15: ') > 0 THEN nullif(regexp_extract(RunParameters, '(?s)@param15: (.*?)(?:  \|\|  |\z)', 1), 'NULL') END AS Param15,
       CASE WHEN strpos(RunParameters, '@param16: ') > 0 THEN nullif(regexp_extract(RunParameters, '(?s)@param16: (.*?)(?:  \|\|  |\z)', 1), 'NULL') END AS Param16
FROM run_log WHERE Status = 'Triggered'
