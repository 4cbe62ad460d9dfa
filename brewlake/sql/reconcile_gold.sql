-- Per landed run: the gold gate rules (not empty, total equals silver rows) and the location warning.
{silver}, gold AS (
  SELECT run_id, country, state, city, brewery_type, count(*) AS brewery_count FROM silver GROUP BY ALL
), m AS (
  SELECT r.run_id, (SELECT count(*) FROM gold g WHERE g.run_id = r.run_id) AS gold_rows,
    (SELECT coalesce(sum(brewery_count), 0) FROM gold g WHERE g.run_id = r.run_id) AS total,
    (SELECT count(*) FROM silver s WHERE s.run_id = r.run_id) AS silver_rows,
    (SELECT count(DISTINCT concat_ws('||', country, state, city)) FROM gold g WHERE g.run_id = r.run_id) AS locs
  FROM (SELECT DISTINCT run_id FROM bronze_lines) r
)
SELECT run_id, 1 AS seq, 'gold_not_empty' AS rule, 'error' AS severity, gold_rows::BIGINT AS observed, gold_rows > 0 AS passed FROM m
UNION ALL SELECT run_id, 2, 'total_matches_silver', 'error', total::BIGINT, total = silver_rows FROM m
UNION ALL SELECT run_id, 3, 'has_location', 'warning', locs::BIGINT, locs > 0 FROM m
