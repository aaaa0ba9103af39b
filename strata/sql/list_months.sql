CREATE OR REPLACE TEMPORARY FUNCTION list_months(list STRING)
RETURNS ARRAY<STRUCT<year: INT, month: INT>>
COMMENT 'Months of a comma list, written yyyy-M or yyyy-MM; any other token is an error.'
RETURN transform(list_tokens(list), t -> CASE
  WHEN t RLIKE '^[0-9]{{4}}-(0?[1-9]|1[0-2])$' THEN named_struct('year', CAST(substring(t, 1, 4) AS INT), 'month', CAST(substring(t, 6) AS INT))
  ELSE CAST(raise_error(concat('month is not yyyy-M or yyyy-MM with month 1-12: ', t)) AS STRUCT<year: INT, month: INT>) END)
