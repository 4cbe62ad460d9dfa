-- Per filter option of the latest snapshot: total, distinct types (null one type), distinct locations.
{snapshot}, k AS (
  SELECT country_option, coalesce(sum(coalesce(brewery_count, 0)), 0)::BIGINT AS brewery_total,
    (count(DISTINCT brewery_type) + max(CASE WHEN brewery_type IS NULL THEN 1 ELSE 0 END))::BIGINT AS type_count,
    count(DISTINCT (country, state, city))::BIGINT AS location_count
  FROM tagged GROUP BY country_option
)
SELECT o.country_option, coalesce(k.brewery_total, 0)::BIGINT AS brewery_total, coalesce(k.type_count, 0)::BIGINT AS type_count,
       coalesce(k.location_count, 0)::BIGINT AS location_count
FROM opts o LEFT JOIN k ON o.country_option IS NOT DISTINCT FROM k.country_option
