-- Non-blank landed lines that are not a JSON object or lack a usable id, with the first reason.
WITH l AS (
  SELECT *, coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false) AS is_object
  FROM bronze_lines
  WHERE regexp_matches(payload, '[^\t\n\v\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]')
), r AS (
  SELECT *, CASE WHEN NOT is_object THEN 'not_object'
    WHEN NOT list_contains(json_keys(CASE WHEN is_object THEN payload END), 'id') THEN 'id_absent'
    WHEN json_type(CASE WHEN is_object THEN payload END, '$.id') = 'NULL' THEN 'id_null'
    WHEN json_type(CASE WHEN is_object THEN payload END, '$.id') = 'VARCHAR'
         AND NOT regexp_matches(json_extract_string(CASE WHEN is_object THEN payload END, '$.id'), '[^\t\n\v\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]') THEN 'id_blank'
  END AS reason FROM l
)
SELECT run_id, ingestion_date, file_name, line_no, reason, payload FROM r WHERE reason IS NOT NULL
