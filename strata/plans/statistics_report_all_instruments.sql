-- Strict report for every Bloomberg ID of the instruments dimension (case and trailing spaces ignored), years 2023-2024, periods starting and ending inside.
SELECT g.CompositeBbgid AS InstrumentId, g.YearFrom, g.MonthFrom, g.Type, g.Value, g.Currency, g.YearTo, g.MonthTo
FROM stats_gold g
WHERE lower(rtrim(g.CompositeBbgid)) IN (SELECT lower(rtrim(trim(CompositeBbgid, ' ' || chr(9) || chr(13) || chr(10)))) FROM instruments WHERE trim(CompositeBbgid, ' ' || chr(9) || chr(13) || chr(10)) <> '')
  AND g.YearFrom BETWEEN 2023 AND 2024 AND g.YearTo BETWEEN 2023 AND 2024
ORDER BY 1, 2, 3, 7, 8, 4
