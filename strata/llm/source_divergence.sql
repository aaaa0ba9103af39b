WITH docs AS (
  SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source, coalesce(text, '') AS text FROM documents
), words AS (
  SELECT doc, lang, source, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
), kept AS (
  SELECT lang, term, count(*) AS overall FROM words GROUP BY ALL HAVING count(DISTINCT doc) >= 30
), groups AS (
  SELECT DISTINCT lang, source FROM docs
), cells AS (
  SELECT lang, source, term, overall, count(doc) AS times
  FROM groups JOIN kept USING (lang) LEFT JOIN words USING (lang, source, term) GROUP BY ALL
), priced AS (
  SELECT lang, source, term, times,
    1 + (1000000000::HUGEINT * (times + 5)) // (sum(times) OVER own + 5 * count(*) OVER own) AS p,
    1 + (1000000000::HUGEINT * (overall + 5)) // (sum(overall) OVER own + 5 * count(*) OVER own) AS q
  FROM cells WINDOW own AS (PARTITION BY lang, source)
), results AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(sum(abs(x.p - y.p)), 0) AS value
  FROM groups a JOIN groups b ON a.lang = b.lang AND a.source != b.source
  LEFT JOIN priced x ON x.lang = a.lang AND x.source = a.source
  LEFT JOIN priced y ON y.lang = b.lang AND y.source = b.source AND y.term = x.term
  GROUP BY ALL
  UNION ALL
  SELECT lang, source, 'term', term, p - q FROM priced WHERE times > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank
FROM results QUALIFY part = 'pair' OR rank <= 50
