-- Positions whose portfolio was updated at or after 2024-03-28 12:00 UTC.
SELECT _id, PositionId, MinorCodeEntityId, IsInternal, InstrumentId, Quantity, CreateDate, LastPortfolioUpdateDate, CreateAudit, UpdateAudit, Tags FROM positions WHERE LastPortfolioUpdateDate >= TIMESTAMPTZ '2024-03-28 12:00:00+00'
