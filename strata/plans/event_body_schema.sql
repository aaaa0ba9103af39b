-- Leaf paths of the JSON-object bodies (nested objects joined by '.', up to three levels), their JSON type and carrying-body count.
WITH ev AS (
  SELECT SequenceNumber, FilePath, Body, try(decode(Body)) AS s FROM rate_events
),
dec AS (
  SELECT *, coalesce(CASE WHEN json_valid(s) THEN json_type(s) = 'OBJECT' END, false) AS obj FROM ev
),
flat AS (
  SELECT SequenceNumber, FilePath, Body, obj,
         CASE WHEN obj THEN json_extract_string(s, '$.Data.IssueDate') END AS IssueDate,
         CASE WHEN obj THEN json_extract_string(s, '$.CreatedDate') END AS CreatedDate,
         CASE WHEN obj THEN json_extract_string(s, '$.CurrencyCode') END AS CurrencyCode,
         CASE WHEN obj THEN json_extract_string(s, '$.Id') END AS Id,
         CASE WHEN obj THEN TRY_CAST(json_extract_string(s, '$.Data.ExchangeRate') AS DECIMAL(18,6)) END AS ExchangeRate,
         regexp_extract(coalesce(FilePath, ''), '^(.+)/([^/]+)/([0-9]{4})/([0-9]{2})/([0-9]{2})/([0-9]{2})/([^/]+)$', 2) AS PartitionEventFolder,
         regexp_extract(coalesce(FilePath, ''), '^(.+)/([^/]+)/([0-9]{4})/([0-9]{2})/([0-9]{2})/([0-9]{2})/([^/]+)$', 3) AS YearEventFolder,
         regexp_extract(coalesce(FilePath, ''), '^(.+)/([^/]+)/([0-9]{4})/([0-9]{2})/([0-9]{2})/([0-9]{2})/([^/]+)$', 4) AS MonthEventFolder,
         regexp_extract(coalesce(FilePath, ''), '^(.+)/([^/]+)/([0-9]{4})/([0-9]{2})/([0-9]{2})/([0-9]{2})/([^/]+)$', 5) AS DayEventFolder,
         regexp_extract(coalesce(FilePath, ''), '^(.+)/([^/]+)/([0-9]{4})/([0-9]{2})/([0-9]{2})/([0-9]{2})/([^/]+)$', 6) AS HourEventFolder
  FROM dec
),
l1 AS (
  SELECT SequenceNumber, s, k AS path, json_extract(s, '$."' || k || '"') AS v FROM dec, unnest(json_keys(s)) u(k) WHERE obj
),
l2 AS (
  SELECT SequenceNumber, s, path || '.' || k AS path, json_extract(v, '$."' || k || '"') AS v FROM l1, unnest(json_keys(v)) u(k) WHERE json_type(v) = 'OBJECT'
),
l3 AS (
  SELECT SequenceNumber, s, path || '.' || k AS path, json_extract(v, '$."' || k || '"') AS v FROM l2, unnest(json_keys(v)) u(k) WHERE json_type(v) = 'OBJECT'
),
leaves AS (
  SELECT path, CASE json_type(v) WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS t
  FROM (SELECT * FROM l1 UNION ALL SELECT * FROM l2 UNION ALL SELECT * FROM l3)
  WHERE json_type(v) NOT IN ('OBJECT', 'NULL')
)
SELECT path AS Path, CASE WHEN count(DISTINCT t) = 1 THEN min(t) ELSE 'mixed' END AS JsonType, count(*) AS Bodies
FROM leaves GROUP BY path
