-- The gold rates, rewritten but unchanged.
SELECT * FROM rate_gold
