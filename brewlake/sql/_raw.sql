-- Shared CTE prefix: landed lines parsed into raw fields with their line identity (DuckDB).
WITH lines AS (
  SELECT run_id, ingestion_date, file_name, line_no, payload,
         CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload::JSON) = 'OBJECT' THEN payload::JSON END END AS j
  FROM bronze_lines
  WHERE regexp_matches(payload, '[^\t\n\v\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]')
), raw AS (
  SELECT run_id, ingestion_date, file_name, line_no, j,
    json_extract_string(j, '$.id') AS id, json_extract_string(j, '$.name') AS name,
    json_extract_string(j, '$.brewery_type') AS brewery_type, json_extract_string(j, '$.city') AS city,
    json_extract_string(j, '$.state_province') AS state_province, json_extract_string(j, '$.country') AS country,
    json_extract_string(j, '$.state') AS state
  FROM lines
)
