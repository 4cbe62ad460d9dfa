-- Per feed and UTC hour of request time: attempts, failed attempts and failed pages, rows logged twice once.
WITH r AS (SELECT DISTINCT ON (response_id) * FROM api_pages)
SELECT feed, date_trunc('hour', requested_at) AS window_start, date_trunc('hour', requested_at) + INTERVAL 1 HOUR AS window_end,
       count(*)::BIGINT AS attempts, count(*) FILTER (WHERE error IS NOT NULL)::BIGINT AS failed_attempts,
       count(DISTINCT CASE WHEN error IS NOT NULL THEN (run_id, page) END)::BIGINT AS failed_pages
FROM r GROUP BY ALL
