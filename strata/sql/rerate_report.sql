CREATE OR REPLACE TEMPORARY FUNCTION rerate_report(
  borrowers STRING DEFAULT NULL, lenders STRING DEFAULT NULL, isins STRING DEFAULT NULL, tickers STRING DEFAULT NULL)
RETURNS TABLE (LoanId STRING, BorrowerKey STRING, LenderKey STRING, InstrumentId STRING, RecommendationDate DATE, PercentDeltaSGFto7VWAF DOUBLE)
COMMENT 'All recommendations of the loans that hold the highest scores, narrowed by optional code lists.'
RETURN WITH top AS (
  SELECT LoanId FROM {recommendations} ORDER BY PercentDeltaSGFto7VWAF DESC NULLS LAST, LoanId NULLS FIRST LIMIT {top_n}
), codes AS (
  SELECT 'borrower' AS kind, lower(rtrim(code)) AS code FROM (SELECT list_tokens(rerate_report.borrowers) AS list) LATERAL VIEW explode(list) t AS code
  UNION SELECT 'lender', lower(rtrim(code)) FROM (SELECT list_tokens(rerate_report.lenders) AS list) LATERAL VIEW explode(list) t AS code
  UNION SELECT 'isin', lower(rtrim(code)) FROM (SELECT list_tokens(rerate_report.isins) AS list) LATERAL VIEW explode(list) t AS code
  UNION SELECT 'ticker', lower(rtrim(code)) FROM (SELECT list_tokens(rerate_report.tickers) AS list) LATERAL VIEW explode(list) t AS code
), coded AS (
  SELECT 'borrower' AS kind, BorrowerCode AS code, BorrowerKey AS id FROM {borrowers}
  UNION ALL SELECT 'lender', NonMinorLenderCode, NonMinorLenderKey FROM {lenders}
  UNION ALL SELECT 'isin', Isin, InstrumentId FROM {instruments}
  UNION ALL SELECT 'ticker', CompositeTicker, InstrumentId FROM {instruments}
), wanted AS (
  SELECT codes.kind, lower(rtrim(id)) AS id FROM coded JOIN codes ON codes.kind = coded.kind AND codes.code = lower(rtrim(coded.code))
), rows AS (
  SELECT LoanId, BorrowerKey, LenderKey, InstrumentId, RecommendationDate, PercentDeltaSGFto7VWAF FROM {recommendations} WHERE LoanId IN (SELECT LoanId FROM top)
)
SELECT * FROM rows
WHERE (size(list_tokens(rerate_report.borrowers)) = 0 OR lower(rtrim(BorrowerKey)) IN (SELECT id FROM wanted WHERE kind = 'borrower'))
  AND (size(list_tokens(rerate_report.lenders)) = 0 OR lower(rtrim(LenderKey)) IN (SELECT id FROM wanted WHERE kind = 'lender'))
  AND (size(list_tokens(rerate_report.isins)) = 0 OR lower(rtrim(InstrumentId)) IN (SELECT id FROM wanted WHERE kind = 'isin'))
  AND (size(list_tokens(rerate_report.tickers)) = 0 OR lower(rtrim(InstrumentId)) IN (SELECT id FROM wanted WHERE kind = 'ticker'))
