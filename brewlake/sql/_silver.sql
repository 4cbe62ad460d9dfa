-- Shared CTE prefix for queries built on silver (DuckDB). Not a query by itself.
WITH lines AS (
  SELECT run_id, ingestion_date, file_name, line_no, payload,
         CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload::JSON) = 'OBJECT' THEN payload::JSON END END AS j
  FROM bronze_lines
  WHERE regexp_matches(payload, '[^\t\n\v\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]')
), raw AS (
  SELECT run_id, ingestion_date, file_name, line_no,
         json_extract_string(j, '$.id') AS id, json_extract_string(j, '$.name') AS name,
         json_extract_string(j, '$.brewery_type') AS brewery_type, json_extract_string(j, '$.city') AS city,
         json_extract_string(j, '$.state_province') AS state_province, json_extract_string(j, '$.country') AS country,
         json_extract_string(j, '$.state') AS state,
         json_extract_string(j, '$.latitude') AS latitude, json_extract_string(j, '$.longitude') AS longitude,
         json_extract_string(j, '$.website_url') AS website_url,
         CASE WHEN json_type(j, '$.is_closed') = 'BOOLEAN' THEN json_extract(j, '$.is_closed')::BOOLEAN END AS is_closed
  FROM lines
), firsts AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, id ORDER BY ingestion_date, file_name, line_no) AS rn FROM raw
), silver AS (
  SELECT run_id, id, name, state_province, latitude, longitude, website_url, is_closed,
         coalesce(nullif(regexp_replace(lower(trim(city, ' ')), '[ \t\n\v\f\r]+', '_', 'g'), ''), 'unknown') AS city_partition,
         lower(trim(brewery_type, ' ')) AS brewery_type, lower(trim(city, ' ')) AS city,
         lower(trim(coalesce(state, state_province), ' ')) AS state, lower(trim(country, ' ')) AS country,
         coalesce(nullif(regexp_replace(lower(trim(country, ' ')), '[ \t\n\v\f\r]+', '_', 'g'), ''), 'unknown') AS country_partition,
         coalesce(nullif(regexp_replace(lower(trim(coalesce(state, state_province), ' ')), '[ \t\n\v\f\r]+', '_', 'g'), ''), 'unknown') AS state_partition
  FROM firsts WHERE rn = 1
)
