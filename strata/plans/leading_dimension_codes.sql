-- Dimension rows of the borrowers and ISINs behind the 30 highest scores.
WITH top AS (
  SELECT BorrowerKey, InstrumentId FROM recommendations
  ORDER BY PercentDeltaSGFto7VWAF DESC NULLS LAST, LoanId ASC NULLS FIRST, RecommendationDate ASC NULLS FIRST LIMIT 30
),
codes AS (
  SELECT 'borrower' AS Kind, lower(rtrim(BorrowerCode, ' ')) AS c FROM borrowers WHERE BorrowerKey IN (SELECT BorrowerKey FROM top)
  UNION SELECT 'isin', lower(rtrim(Isin, ' ')) FROM instruments WHERE InstrumentId IN (SELECT InstrumentId FROM top)
),
dims AS (
  SELECT 'borrower' AS Kind, BorrowerCode AS Code, CAST(BorrowerKey AS VARCHAR) AS DimKey FROM borrowers
  UNION ALL SELECT 'isin', Isin, CAST(InstrumentId AS VARCHAR) FROM instruments
),
resolved AS (SELECT * FROM dims WHERE (Kind, lower(rtrim(Code, ' '))) IN (SELECT (Kind, c) FROM codes WHERE c <> ''))
SELECT Kind, Code, DimKey FROM resolved
