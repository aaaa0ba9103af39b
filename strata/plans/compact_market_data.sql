-- Compaction keeps every row: the rewritten table equals market_data as a multiset.
SELECT * FROM market_data
