-- Positions whose nested create or update date is at or after 2024-03-28 12:00 UTC.
SELECT _id, PositionId, MinorCodeEntityId, IsInternal, InstrumentId, Quantity, CreateDate, LastPortfolioUpdateDate, CreateAudit, UpdateAudit, Tags FROM positions WHERE coalesce(CreateAudit.Date >= TIMESTAMPTZ '2024-03-28 12:00:00+00', false) OR coalesce(UpdateAudit.Date >= TIMESTAMPTZ '2024-03-28 12:00:00+00', false)
