-- Long and short value per entity at each instrument's greatest price on its newest priced day.
WITH priced AS (
  SELECT InstrumentId, Price, row_number() OVER (PARTITION BY InstrumentId ORDER BY MarketDate DESC NULLS LAST, Price DESC) AS n
  FROM market_data WHERE Price IS NOT NULL
),
held AS (
  SELECT p.*, m.Price FROM positions p LEFT JOIN priced m ON m.InstrumentId = p.InstrumentId AND m.n = 1
)
SELECT MinorCodeEntityId, count(*) AS Positions, count(DISTINCT InstrumentId) AS Instruments,
       count(*) FILTER (WHERE Quantity IS NULL OR Price IS NULL) AS Unpriced,
       coalesce(sum(Quantity * Price) FILTER (WHERE Quantity > 0), 0) AS LongValue,
       coalesce(sum(Quantity * Price) FILTER (WHERE Quantity < 0), 0) AS ShortValue
FROM held GROUP BY MinorCodeEntityId
