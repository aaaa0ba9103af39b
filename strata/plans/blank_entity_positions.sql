-- Positions whose minor-code entity is exactly ''.
SELECT _id, PositionId, MinorCodeEntityId, IsInternal, InstrumentId, Quantity, CreateDate, LastPortfolioUpdateDate, CreateAudit, UpdateAudit, Tags FROM positions WHERE MinorCodeEntityId = ''
