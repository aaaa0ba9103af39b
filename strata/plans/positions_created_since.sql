-- Positions created at or after 2024-03-28 12:00 UTC (now 2024-03-31 12:00, three days).
SELECT _id, PositionId, MinorCodeEntityId, IsInternal, InstrumentId, Quantity, CreateDate, LastPortfolioUpdateDate, CreateAudit, UpdateAudit, Tags FROM positions WHERE CreateDate >= TIMESTAMPTZ '2024-03-28 12:00:00+00'
