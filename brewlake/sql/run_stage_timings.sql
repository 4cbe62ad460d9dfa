-- Per stage over the current successful records: runs, total, mean and max seconds.
{last}, st AS (
  SELECT unnest(map_keys(stage_timings_seconds)) AS stage, unnest(map_values(stage_timings_seconds)) AS seconds
  FROM last WHERE status = 'SUCCESS'
)
SELECT stage, count(*)::BIGINT AS runs, sum(seconds) AS total_seconds, avg(seconds) AS mean_seconds, max(seconds) AS max_seconds
FROM st GROUP BY stage
