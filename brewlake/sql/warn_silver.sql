-- Per landed run: duplicate ids removed and the four silver warning counts.
{silver}, m AS (
  SELECT r.run_id,
    (SELECT count(*) FROM raw WHERE raw.run_id = r.run_id) - (SELECT count(*) FROM silver s WHERE s.run_id = r.run_id) AS dup,
    (SELECT count(*) FROM silver s WHERE s.run_id = r.run_id AND coalesce(trim(s.city, ' '), '') = ''
       AND coalesce(trim(s.state, ' '), '') = '' AND coalesce(trim(s.country, ' '), '') = '') AS loc,
    (SELECT count(*) FROM silver s WHERE s.run_id = r.run_id AND coalesce(trim(s.country, ' '), '') = '') AS ctry,
    (SELECT count(*) FROM silver s WHERE s.run_id = r.run_id AND coalesce(trim(s.name, ' '), '') = '') AS nm,
    (SELECT count(*) FROM silver s WHERE s.run_id = r.run_id AND coalesce(trim(s.brewery_type, ' '), '') = '') AS typ
  FROM (SELECT DISTINCT run_id FROM bronze_lines) r
)
SELECT run_id, dup::BIGINT AS duplicate_ids_removed, loc::BIGINT AS missing_location, ctry::BIGINT AS missing_country,
       nm::BIGINT AS missing_name, typ::BIGINT AS missing_type,
       ((loc > 0)::INT + (ctry > 0)::INT + (nm > 0)::INT + (typ > 0)::INT)::INTEGER AS warning_count
FROM m
