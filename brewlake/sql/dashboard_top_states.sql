-- Per filter option of the latest snapshot: the 15 states with the largest totals.
{snapshot}, t AS (
  SELECT country_option, coalesce(nullif(state, ''), 'unknown') AS state,
         sum(coalesce(brewery_count, 0))::BIGINT AS brewery_count FROM tagged GROUP BY ALL
), r AS (
  SELECT country_option, state, brewery_count,
         row_number() OVER (PARTITION BY country_option ORDER BY brewery_count DESC, state)::INTEGER AS pos FROM t
)
SELECT * FROM r WHERE pos <= 15
