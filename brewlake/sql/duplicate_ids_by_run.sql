-- Ids with more than one raw record in a run: copies and distinct versions of the 17 fields.
{raw}, v AS (
  SELECT run_id, id, (id, name, brewery_type, json_extract_string(j, '$.address_1'), json_extract_string(j, '$.address_2'),
    json_extract_string(j, '$.address_3'), city, state_province, json_extract_string(j, '$.postal_code'), country,
    json_extract_string(j, '$.longitude'), json_extract_string(j, '$.latitude'), json_extract_string(j, '$.phone'),
    json_extract_string(j, '$.website_url'), state, json_extract_string(j, '$.street'),
    CASE WHEN json_type(j, '$.is_closed') = 'BOOLEAN' THEN json_extract(j, '$.is_closed')::BOOLEAN END) AS version
  FROM raw
)
SELECT run_id, id, count(*)::BIGINT AS copies, count(DISTINCT version)::BIGINT AS versions FROM v
GROUP BY run_id, id HAVING count(*) > 1
