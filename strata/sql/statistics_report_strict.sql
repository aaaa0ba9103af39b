CREATE OR REPLACE TEMPORARY FUNCTION statistics_report_strict(bbg_ids STRING, years STRING DEFAULT NULL, months STRING DEFAULT NULL)
RETURNS TABLE (InstrumentId STRING, YearFrom INT, MonthFrom INT, Type STRING, Value DECIMAL(18,6), Currency STRING, YearTo INT, MonthTo INT)
COMMENT 'Gold statistics of the listed Bloomberg IDs whose period starts and ends within the listed years and months; an ID is required.'
RETURN WITH ids AS (
  SELECT CASE WHEN count(*) = 0 THEN CAST(raise_error('the report needs at least one instrument id') AS ARRAY<STRING>) ELSE collect_set(lower(rtrim(id))) END AS ids
  FROM (SELECT list_tokens(statistics_report_strict.bbg_ids) AS list) LATERAL VIEW explode(list) t AS id
), in_years AS (
  SELECT min(year) AS lo, max(year) AS hi FROM (SELECT concat(list_years(statistics_report_strict.years), list_months(statistics_report_strict.months).year) AS list) LATERAL VIEW explode(list) t AS year
), in_months AS (
  SELECT min(month) AS lo, max(month) AS hi FROM (SELECT list_months(statistics_report_strict.months).month AS list) LATERAL VIEW explode(list) t AS month
)
SELECT CompositeBbgid, YearFrom, MonthFrom, Type, Value, Currency, YearTo, MonthTo FROM {stats_gold}
WHERE array_contains((SELECT ids FROM ids), lower(rtrim(CompositeBbgid)))
  AND ((SELECT lo FROM in_years) IS NULL
       OR YearFrom BETWEEN (SELECT lo FROM in_years) AND (SELECT hi FROM in_years) AND YearTo BETWEEN (SELECT lo FROM in_years) AND (SELECT hi FROM in_years))
  AND ((SELECT lo FROM in_months) IS NULL
       OR MonthFrom BETWEEN (SELECT lo FROM in_months) AND (SELECT hi FROM in_months) AND MonthTo BETWEEN (SELECT lo FROM in_months) AND (SELECT hi FROM in_months))
