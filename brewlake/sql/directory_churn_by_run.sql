-- Per consecutive pair of well-formed landed runs: ids added, removed and changed.
{silver}, runs AS (
  SELECT run_id, lag(run_id) OVER (ORDER BY run_id) AS previous_run_id FROM (SELECT DISTINCT run_id FROM bronze_lines)
  WHERE regexp_full_match(run_id, '[0-9]{8}T[0-9]{6}Z') AND try_strptime(run_id, '%Y%m%dT%H%M%SZ') IS NOT NULL
), pairs AS (SELECT * FROM runs WHERE previous_run_id IS NOT NULL),
s AS (SELECT * FROM silver WHERE id IS NOT NULL),
cur AS (SELECT p.run_id, p.previous_run_id, s.* EXCLUDE (run_id) FROM pairs p JOIN s ON s.run_id = p.run_id),
prv AS (SELECT p.run_id, p.previous_run_id, s.* EXCLUDE (run_id) FROM pairs p JOIN s ON s.run_id = p.previous_run_id),
d AS (
  SELECT coalesce(c.run_id, v.run_id) AS run_id, coalesce(c.previous_run_id, v.previous_run_id) AS previous_run_id,
    CASE WHEN v.id IS NULL THEN 'added' WHEN c.id IS NULL THEN 'removed' ELSE 'changed' END AS change_kind
  FROM cur c FULL OUTER JOIN prv v ON c.run_id = v.run_id AND c.id = v.id
  WHERE v.id IS NULL OR c.id IS NULL OR
    (c.name, c.brewery_type, c.city, c.state, c.state_province, c.country, c.latitude, c.longitude, c.website_url, c.is_closed,
     c.city_partition, c.state_partition, c.country_partition) IS DISTINCT FROM
    (v.name, v.brewery_type, v.city, v.state, v.state_province, v.country, v.latitude, v.longitude, v.website_url, v.is_closed,
     v.city_partition, v.state_partition, v.country_partition)
)
SELECT run_id, previous_run_id, count(*) FILTER (WHERE change_kind = 'added')::BIGINT AS added,
       count(*) FILTER (WHERE change_kind = 'removed')::BIGINT AS removed,
       count(*) FILTER (WHERE change_kind = 'changed')::BIGINT AS changed
FROM d GROUP BY ALL
