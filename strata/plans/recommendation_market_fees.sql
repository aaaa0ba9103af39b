-- Seven-day market fees of the newest day on or before each recommendation.
WITH days AS (
  SELECT InstrumentId, MarketDate, count(*) AS Reports, min(VWAF7Days) AS lo, max(VWAF7Days) AS hi
  FROM market_data WHERE VWAF7Days IS NOT NULL AND MarketDate IS NOT NULL GROUP BY ALL
)
SELECT r.LoanId, r.BorrowerKey, r.LenderKey, r.InstrumentId, r.RecommendationDate, r.PercentDeltaSGFto7VWAF,
       d.MarketDate AS FeeDate, coalesce(d.Reports, 0) AS Reports, d.lo AS MinVWAF7Days, d.hi AS MaxVWAF7Days
FROM recommendations r ASOF LEFT JOIN days d ON d.InstrumentId = r.InstrumentId AND d.MarketDate <= r.RecommendationDate
