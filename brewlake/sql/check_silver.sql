-- Per landed run: the three silver gate rules with observed values.
{silver}, src AS (
  SELECT r.run_id, (SELECT count(*) FROM raw WHERE raw.run_id = r.run_id) AS source_rows,
         (SELECT count(*) FROM silver s WHERE s.run_id = r.run_id) AS silver_rows,
         (SELECT count(*) FROM silver s WHERE s.run_id = r.run_id AND coalesce(trim(s.id, ' '), '') = '') AS blank_ids
  FROM (SELECT DISTINCT run_id FROM bronze_lines) r
)
SELECT run_id, 1 AS seq, 'silver_not_empty' AS rule, 'error' AS severity, silver_rows::BIGINT AS observed, source_rows > 0 AND silver_rows > 0 AS passed FROM src
UNION ALL SELECT run_id, 2, 'no_blank_ids', 'error', blank_ids::BIGINT, blank_ids = 0 FROM src
UNION ALL SELECT run_id, 3, 'not_more_than_source', 'error', silver_rows::BIGINT, silver_rows <= source_rows FROM src
