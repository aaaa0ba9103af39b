-- A full reload keeps every snapshot row, columns and types unchanged.
SELECT * FROM rate_snapshot
