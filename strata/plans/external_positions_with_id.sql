-- Non-internal positions with a position id.
SELECT _id, PositionId, MinorCodeEntityId, IsInternal, InstrumentId, Quantity, CreateDate, LastPortfolioUpdateDate, CreateAudit, UpdateAudit, Tags FROM positions WHERE IsInternal = false AND PositionId IS NOT NULL
