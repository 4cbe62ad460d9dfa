-- Per snapshot: totals by brewery type, null and '' joining 'unknown', ranked by total then bucket.
WITH t AS (
  SELECT run_id, coalesce(nullif(brewery_type, ''), 'unknown') AS bucket, sum(coalesce(brewery_count, 0))::BIGINT AS brewery_count
  FROM gold_history GROUP BY ALL
)
SELECT run_id, bucket, brewery_count,
       row_number() OVER (PARTITION BY run_id ORDER BY brewery_count DESC, bucket ASC)::INTEGER AS pos
FROM t
