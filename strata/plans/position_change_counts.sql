-- Daily creations and updates per entity, by the UTC day of the nested audit dates.
SELECT Day, MinorCodeEntityId, Kind, count(*) AS Count FROM (
  SELECT (DATE '1970-01-01' + CAST(floor(epoch(CreateAudit.Date) / 86400) AS INTEGER)) AS Day, MinorCodeEntityId, 'created' AS Kind FROM positions WHERE CreateAudit.Date IS NOT NULL
  UNION ALL
  SELECT (DATE '1970-01-01' + CAST(floor(epoch(UpdateAudit.Date) / 86400) AS INTEGER)), MinorCodeEntityId, 'updated' FROM positions WHERE UpdateAudit.Date IS NOT NULL
) GROUP BY ALL
