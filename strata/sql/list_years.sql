CREATE OR REPLACE TEMPORARY FUNCTION list_years(list STRING)
RETURNS ARRAY<INT>
COMMENT 'Years of a comma list; any other token is an error. Years beyond 32 bits count as the nearest one.'
RETURN transform(list_tokens(list), t -> CASE
  WHEN t RLIKE '^[+-]?[0-9]+$' THEN CAST(greatest(-2147483648D, least(2147483647D, CAST(t AS DOUBLE))) AS INT)
  ELSE CAST(raise_error(concat('year is not an integer: ', t)) AS INT) END)
