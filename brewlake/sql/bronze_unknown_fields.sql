-- Per run: top-level fields outside the 17 raw fields, with the lines carrying them.
WITH k AS (
  SELECT run_id, unnest(list_distinct(json_keys(payload))) AS field
  FROM bronze_lines WHERE coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false)
)
SELECT run_id, field, count(*)::BIGINT AS line_count FROM k
WHERE field NOT IN ('id', 'name', 'brewery_type', 'address_1', 'address_2', 'address_3', 'city', 'state_province',
  'postal_code', 'country', 'longitude', 'latitude', 'phone', 'website_url', 'state', 'street', 'is_closed')
GROUP BY ALL
