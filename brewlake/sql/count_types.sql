-- Distinct brewery types per published snapshot, null counted as one type.
SELECT run_id, (count(DISTINCT brewery_type) + max(CASE WHEN brewery_type IS NULL THEN 1 ELSE 0 END))::BIGINT AS type_count
FROM gold_history GROUP BY run_id
