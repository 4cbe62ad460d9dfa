-- Snapshot rows whose country is exactly 'ireland'.
SELECT * FROM gold_history WHERE country = 'ireland'
