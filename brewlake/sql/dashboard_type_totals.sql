-- Per filter option of the latest snapshot: totals by type ranked by total then type.
{snapshot}, t AS (
  SELECT country_option, coalesce(nullif(brewery_type, ''), 'unknown') AS brewery_type,
         sum(coalesce(brewery_count, 0))::BIGINT AS brewery_count FROM tagged GROUP BY ALL
)
SELECT country_option, brewery_type, brewery_count,
       row_number() OVER (PARTITION BY country_option ORDER BY brewery_count DESC, brewery_type)::INTEGER AS pos FROM t
