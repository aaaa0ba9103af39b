-- Per month and key, each measure's only value on its newest day so far; two reports on that day blank it.
WITH rows_ AS (
  SELECT * FROM market_data WHERE InstrumentId IS NOT NULL AND ProviderKey IS NOT NULL AND MarketDate IS NOT NULL
), months AS (
  SELECT DISTINCT last_day(MarketDate) AS MonthEnd FROM rows_
), keys AS (
  SELECT MonthEnd, InstrumentId, ProviderKey FROM months JOIN rows_ ON MarketDate <= MonthEnd GROUP BY ALL
), reports AS (
  UNPIVOT (SELECT InstrumentId, ProviderKey, MarketDate, Price, BenchmarkFee, VWAF, VWAF1Day, VWAF3Days, VWAF7Days, Utilisation, ShortLoanValue, SharesOutstanding FROM rows_) ON Price, BenchmarkFee, VWAF, VWAF1Day, VWAF3Days, VWAF7Days, Utilisation, ShortLoanValue, SharesOutstanding INTO NAME measure VALUE value
), days AS (
  SELECT InstrumentId, ProviderKey, measure, MarketDate, CASE WHEN count(*) = 1 THEN max(value) END AS value, count(*) = 1 AS once FROM reports GROUP BY ALL
), newest AS (
  SELECT MonthEnd, InstrumentId, ProviderKey, measure, max_by({'v': value, 'd': CASE WHEN once THEN MarketDate END}, MarketDate) AS x
  FROM months JOIN days ON MarketDate <= MonthEnd GROUP BY ALL
)
SELECT MonthEnd, InstrumentId, ProviderKey,
       max(x.v) FILTER (measure = 'Price') AS Price, max(x.d) FILTER (measure = 'Price') AS PriceLastUpdate,
       max(x.v) FILTER (measure = 'BenchmarkFee') AS BenchmarkFee, max(x.d) FILTER (measure = 'BenchmarkFee') AS BenchmarkFeeLastUpdate,
       max(x.v) FILTER (measure = 'VWAF') AS VWAF, max(x.d) FILTER (measure = 'VWAF') AS VWAFLastUpdate,
       max(x.v) FILTER (measure = 'VWAF1Day') AS VWAF1Day, max(x.d) FILTER (measure = 'VWAF1Day') AS VWAF1DayLastUpdate,
       max(x.v) FILTER (measure = 'VWAF3Days') AS VWAF3Days, max(x.d) FILTER (measure = 'VWAF3Days') AS VWAF3DaysLastUpdate,
       max(x.v) FILTER (measure = 'VWAF7Days') AS VWAF7Days, max(x.d) FILTER (measure = 'VWAF7Days') AS VWAF7DaysLastUpdate,
       max(x.v) FILTER (measure = 'Utilisation') AS Utilisation, max(x.d) FILTER (measure = 'Utilisation') AS UtilisationLastUpdate,
       max(x.v) FILTER (measure = 'ShortLoanValue') AS ShortLoanValue, max(x.d) FILTER (measure = 'ShortLoanValue') AS ShortLoanValueLastUpdate,
       max(x.v) FILTER (measure = 'SharesOutstanding') AS SharesOutstanding, max(x.d) FILTER (measure = 'SharesOutstanding') AS SharesOutstandingLastUpdate
FROM keys LEFT JOIN newest USING (MonthEnd, InstrumentId, ProviderKey) GROUP BY ALL
