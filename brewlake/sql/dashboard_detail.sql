-- Per filter option of the latest snapshot: rows in detail-view order.
{snapshot}
SELECT country_option,
  row_number() OVER (PARTITION BY country_option ORDER BY coalesce(brewery_count, 0) DESC,
    coalesce(country, ''), coalesce(state, ''), coalesce(city, ''), coalesce(brewery_type, ''),
    country NULLS FIRST, state NULLS FIRST, city NULLS FIRST, brewery_type NULLS FIRST)::INTEGER AS pos,
  country, state, city, brewery_type, brewery_count
FROM tagged
