-- Shared CTE prefix: the newest successful well-formed snapshot, its country choices and option rows.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY finished_at DESC, (status = 'SUCCESS') DESC) AS rn FROM run_log
), cand AS (
  SELECT DISTINCT g.run_id FROM gold_history g JOIN ranked l ON g.run_id = l.run_id AND l.rn = 1 AND l.status = 'SUCCESS'
  WHERE regexp_full_match(g.run_id, '[0-9]{8}T[0-9]{6}Z') AND try_strptime(g.run_id, '%Y%m%dT%H%M%SZ') IS NOT NULL
), snap AS (
  SELECT country, state, city, brewery_type, brewery_count FROM gold_history WHERE run_id = (SELECT max(run_id) FROM cand)
), choices AS (
  SELECT DISTINCT regexp_replace(country, '^[\t\n\v\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS country
  FROM snap WHERE country IS NOT NULL AND country <> ''
), opts AS (
  SELECT NULL::VARCHAR AS country_option WHERE EXISTS (SELECT 1 FROM snap) UNION ALL SELECT country FROM choices
), tagged AS (
  SELECT NULL::VARCHAR AS country_option, * FROM snap
  UNION ALL SELECT s.country AS country_option, s.* FROM snap s WHERE s.country IN (SELECT country FROM choices)
)
