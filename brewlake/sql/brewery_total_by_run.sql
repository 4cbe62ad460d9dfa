-- Directory size per run: published totals and landed silver row counts.
{silver}
SELECT run_id, 'gold_history' AS source, coalesce(sum(coalesce(brewery_count, 0)), 0)::BIGINT AS brewery_total FROM gold_history GROUP BY run_id
UNION ALL
SELECT r.run_id, 'bronze', (SELECT count(*) FROM silver s WHERE s.run_id = r.run_id)::BIGINT FROM (SELECT DISTINCT run_id FROM bronze_lines) r
