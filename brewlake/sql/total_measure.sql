-- Summed brewery count per published snapshot, null read as 0.
SELECT run_id, coalesce(sum(coalesce(brewery_count, 0)), 0)::BIGINT AS brewery_total FROM gold_history GROUP BY run_id
