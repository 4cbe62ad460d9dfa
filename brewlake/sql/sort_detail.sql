-- Per snapshot: rows in detail-view order (count desc, dims with null as '', then raw dims nulls first).
SELECT run_id, country, state, city, brewery_type, brewery_count,
  row_number() OVER (PARTITION BY run_id ORDER BY coalesce(brewery_count, 0) DESC,
    coalesce(country, ''), coalesce(state, ''), coalesce(city, ''), coalesce(brewery_type, ''),
    country NULLS FIRST, state NULLS FIRST, city NULLS FIRST, brewery_type NULLS FIRST)::INTEGER AS pos
FROM gold_history
