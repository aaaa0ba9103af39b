-- The 30 highest-scoring recommendation rows (NULL lowest), ties by loan then date.
SELECT CAST(row_number() OVER (ORDER BY PercentDeltaSGFto7VWAF DESC NULLS LAST, LoanId ASC NULLS FIRST, RecommendationDate ASC NULLS FIRST) AS INTEGER) AS Rank,
       LoanId, BorrowerKey, LenderKey, InstrumentId, RecommendationDate, PercentDeltaSGFto7VWAF
FROM recommendations
ORDER BY PercentDeltaSGFto7VWAF DESC NULLS LAST, LoanId ASC NULLS FIRST, RecommendationDate ASC NULLS FIRST
LIMIT 30
