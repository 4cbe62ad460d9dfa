-- Per landed run: gold rows, summed count, distinct non-null types, distinct '||'-joined locations.
{silver}, gold AS (
  SELECT run_id, country, state, city, brewery_type, count(*) AS brewery_count FROM silver GROUP BY ALL
)
SELECT r.run_id, count(g.run_id)::BIGINT AS row_count, coalesce(sum(g.brewery_count), 0)::BIGINT AS aggregated_brewery_count,
  count(DISTINCT g.brewery_type)::BIGINT AS brewery_type_count,
  count(DISTINCT CASE WHEN g.run_id IS NOT NULL THEN concat_ws('||', g.country, g.state, g.city) END)::BIGINT AS location_count
FROM (SELECT DISTINCT run_id FROM bronze_lines) r LEFT JOIN gold g USING (run_id)
GROUP BY r.run_id
