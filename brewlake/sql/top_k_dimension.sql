-- Per snapshot: the 15 states with the largest totals, null and '' joining 'unknown'.
WITH t AS (
  SELECT run_id, coalesce(nullif(state, ''), 'unknown') AS bucket, sum(coalesce(brewery_count, 0))::BIGINT AS brewery_count
  FROM gold_history GROUP BY ALL
), r AS (
  SELECT run_id, bucket, brewery_count,
         row_number() OVER (PARTITION BY run_id ORDER BY brewery_count DESC, bucket ASC)::INTEGER AS pos FROM t
)
SELECT * FROM r WHERE pos <= 15
