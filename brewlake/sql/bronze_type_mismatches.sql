-- Per run and raw field: lines whose value is present, not null and of the wrong JSON type.
WITH o AS (
  SELECT run_id, payload::JSON AS j FROM bronze_lines
  WHERE coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false)
), f AS (
  SELECT run_id, unnest(['id', 'name', 'brewery_type', 'address_1', 'address_2', 'address_3', 'city', 'state_province',
    'postal_code', 'country', 'longitude', 'latitude', 'phone', 'website_url', 'state', 'street', 'is_closed']) AS field, j FROM o
), t AS (SELECT run_id, field, json_type(j, '$."' || field || '"') AS kind FROM f)
SELECT run_id, field, count(*)::BIGINT AS line_count FROM t
WHERE kind IS NOT NULL AND kind <> 'NULL' AND ((field = 'is_closed' AND kind <> 'BOOLEAN') OR (field <> 'is_closed' AND kind <> 'VARCHAR'))
GROUP BY ALL
