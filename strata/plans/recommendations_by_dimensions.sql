-- With no code list supplied, every recommendation row.
SELECT LoanId, BorrowerKey, LenderKey, InstrumentId, RecommendationDate, PercentDeltaSGFto7VWAF FROM recommendations
