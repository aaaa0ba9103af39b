CREATE OR REPLACE TEMPORARY FUNCTION list_tokens(list STRING)
RETURNS ARRAY<STRING>
COMMENT 'Tokens of a comma list without the space around them; blank ones are dropped.'
RETURN filter(transform(split(coalesce(list, ''), ','), t -> btrim(t, ' \t\r\n')), t -> t <> '')
