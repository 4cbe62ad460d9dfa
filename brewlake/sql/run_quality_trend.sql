-- Per well-formed landed run in id order: raw records, silver rows, duplicates, blanks, size change.
{silver}, m AS (
  SELECT r.run_id,
    (SELECT count(*) FROM raw WHERE raw.run_id = r.run_id) AS raw_records,
    (SELECT count(*) FROM silver s WHERE s.run_id = r.run_id) AS silver_rows,
    (SELECT count(*) FROM silver s WHERE s.run_id = r.run_id AND coalesce(trim(s.name, ' '), '') = '') AS blank_names,
    (SELECT count(*) FROM silver s WHERE s.run_id = r.run_id AND coalesce(trim(s.country, ' '), '') = '') AS blank_countries,
    (SELECT count(*) FROM silver s WHERE s.run_id = r.run_id AND coalesce(trim(s.brewery_type, ' '), '') = '') AS blank_types,
    (SELECT count(*) FROM silver s WHERE s.run_id = r.run_id AND coalesce(trim(s.city, ' '), '') = ''
       AND coalesce(trim(s.state, ' '), '') = '' AND coalesce(trim(s.country, ' '), '') = '') AS no_location
  FROM (SELECT DISTINCT run_id FROM bronze_lines) r
  WHERE regexp_full_match(r.run_id, '[0-9]{8}T[0-9]{6}Z') AND try_strptime(r.run_id, '%Y%m%dT%H%M%SZ') IS NOT NULL
)
SELECT run_id, raw_records::BIGINT AS raw_records, silver_rows::BIGINT AS silver_rows,
  (raw_records - silver_rows)::BIGINT AS duplicate_ids_removed, blank_names::BIGINT AS blank_names,
  blank_countries::BIGINT AS blank_countries, blank_types::BIGINT AS blank_types, no_location::BIGINT AS no_location,
  lag(run_id) OVER (ORDER BY run_id) AS previous_run_id,
  (silver_rows - lag(silver_rows) OVER (ORDER BY run_id))::BIGINT AS silver_rows_change
FROM m
