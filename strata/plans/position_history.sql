-- Neighbouring exports of a document with the same holding, as one row from the first of them to the next change.
WITH readable AS (
  SELECT ExportedAt, ExportSequence, CAST(Document AS JSON) AS d FROM position_exports
  WHERE json_valid(Document) AND coalesce(json_type(CASE WHEN json_valid(Document) THEN Document END, '$._id') = 'VARCHAR', false)
),
exported AS (
  SELECT d->>'$._id' AS _id, ExportedAt, d->>'$.InstrumentId' AS InstrumentId, d->>'$.MinorCodeEntityId' AS MinorCodeEntityId, CAST(d->>'$.Quantity' AS DOUBLE) AS Quantity
  FROM readable QUALIFY row_number() OVER (PARTITION BY d->>'$._id', ExportedAt ORDER BY ExportSequence DESC) = 1
), marked AS (
  SELECT *, CASE WHEN row_number() OVER w > 1 AND InstrumentId IS NOT DISTINCT FROM lag(InstrumentId) OVER w AND MinorCodeEntityId IS NOT DISTINCT FROM lag(MinorCodeEntityId) OVER w
                  AND Quantity IS NOT DISTINCT FROM lag(Quantity) OVER w THEN 0 ELSE 1 END AS starts
  FROM exported WINDOW w AS (PARTITION BY _id ORDER BY ExportedAt)
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY _id ORDER BY ExportedAt) AS holding FROM marked
), spans AS (
  SELECT _id, holding, min(ExportedAt) AS ValidFrom, InstrumentId, MinorCodeEntityId, Quantity, count(*) AS Exports FROM numbered GROUP BY ALL
)
SELECT _id, ValidFrom, lead(ValidFrom) OVER (PARTITION BY _id ORDER BY ValidFrom) AS ValidTo, InstrumentId, MinorCodeEntityId, Quantity, Exports FROM spans
