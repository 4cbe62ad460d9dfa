-- Per landed run: silver rows and blank-value counts (blank = null or '' after trimming spaces).
{silver}
SELECT r.run_id,
  count(s.run_id)::BIGINT AS row_count,
  count(*) FILTER (WHERE s.run_id IS NOT NULL AND coalesce(trim(s.id, ' '), '') = '')::BIGINT AS null_id_count,
  count(*) FILTER (WHERE s.run_id IS NOT NULL AND coalesce(trim(s.name, ' '), '') = '')::BIGINT AS null_name_count,
  count(*) FILTER (WHERE s.run_id IS NOT NULL AND coalesce(trim(s.country, ' '), '') = '')::BIGINT AS null_country_count,
  count(*) FILTER (WHERE s.run_id IS NOT NULL AND coalesce(trim(s.brewery_type, ' '), '') = '')::BIGINT AS null_brewery_type_count,
  count(*) FILTER (WHERE s.run_id IS NOT NULL AND coalesce(trim(s.city, ' '), '') = '' AND coalesce(trim(s.state, ' '), '') = ''
                   AND coalesce(trim(s.country, ' '), '') = '')::BIGINT AS records_without_location_count
FROM (SELECT DISTINCT run_id FROM bronze_lines) r LEFT JOIN silver s USING (run_id)
GROUP BY r.run_id
