-- Every row of the loans holding the 30 highest-scoring rows (no dimension filters), sorted by loan, date, score descending.
WITH top AS (
  SELECT LoanId FROM recommendations ORDER BY PercentDeltaSGFto7VWAF DESC NULLS LAST, LoanId ASC NULLS FIRST LIMIT 30
)
SELECT LoanId, BorrowerKey, LenderKey, InstrumentId, RecommendationDate, PercentDeltaSGFto7VWAF
FROM recommendations WHERE LoanId IN (SELECT LoanId FROM top)
ORDER BY LoanId, RecommendationDate, PercentDeltaSGFto7VWAF DESC
