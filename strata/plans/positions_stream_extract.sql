-- The newest readable export of each position document.
WITH readable AS (
  SELECT ExportedAt, ExportSequence, CAST(Document AS JSON) AS d FROM position_exports
  WHERE json_valid(Document) AND coalesce(json_type(CASE WHEN json_valid(Document) THEN Document END, '$._id') = 'VARCHAR', false)
),
newest AS (
  SELECT d, row_number() OVER (PARTITION BY d->>'$._id' ORDER BY ExportedAt DESC, ExportSequence DESC) AS n FROM readable
)
SELECT d->>'$._id' AS _id, d->>'$.PositionId' AS PositionId, d->>'$.MinorCodeEntityId' AS MinorCodeEntityId,
       CAST(d->>'$.IsInternal' AS BOOLEAN) AS IsInternal, d->>'$.InstrumentId' AS InstrumentId, CAST(d->>'$.Quantity' AS DOUBLE) AS Quantity,
       CAST(coalesce(d->'$.CreateDate'->>'$."$date"', d->>'$.CreateDate') AS TIMESTAMPTZ) AS CreateDate,
       CAST(coalesce(d->'$.LastPortfolioUpdateDate'->>'$."$date"', d->>'$.LastPortfolioUpdateDate') AS TIMESTAMPTZ) AS LastPortfolioUpdateDate,
       CASE WHEN json_type(d, '$.CreateAudit') = 'OBJECT' THEN {'Date': CAST(coalesce(d->'$.CreateAudit.Date'->>'$."$date"', d->>'$.CreateAudit.Date') AS TIMESTAMPTZ),
            'UserName': d->>'$.CreateAudit.UserName'} END AS CreateAudit,
       CASE WHEN json_type(d, '$.UpdateAudit') = 'OBJECT' THEN {'Date': CAST(coalesce(d->'$.UpdateAudit.Date'->>'$."$date"', d->>'$.UpdateAudit.Date') AS TIMESTAMPTZ),
            'UserName': d->>'$.UpdateAudit.UserName'} END AS UpdateAudit,
       CAST(d->'$.Tags' AS VARCHAR[]) AS Tags
FROM newest WHERE n = 1
