-- Rows of the newest successful published snapshot whose run id is well formed.
{last}, cand AS (
  SELECT DISTINCT g.run_id FROM gold_history g JOIN last l ON g.run_id = l.run_id AND l.status = 'SUCCESS'
  WHERE regexp_full_match(g.run_id, '[0-9]{8}T[0-9]{6}Z') AND try_strptime(g.run_id, '%Y%m%dT%H%M%SZ') IS NOT NULL
)
SELECT * FROM gold_history WHERE run_id = (SELECT max(run_id) FROM cand)
