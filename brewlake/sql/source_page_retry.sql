-- Per requested page: its outcome under the three-attempt rule.
WITH r AS (SELECT DISTINCT ON (response_id) * FROM api_pages WHERE attempt BETWEEN 1 AND 3),
p AS (
  SELECT run_id, feed, page, min(attempt) FILTER (WHERE error IS NULL) AS ok_attempt, count(*) AS n FROM r GROUP BY ALL
), pick AS (
  SELECT p.*, (SELECT count(*) FROM r WHERE r.run_id = p.run_id AND r.feed = p.feed AND r.page = p.page
                AND r.attempt <= coalesce(p.ok_attempt, 3)) AS attempts FROM p
), res AS (
  SELECT pick.*, r.status_code, r.body, r.error,
         row_number() OVER (PARTITION BY pick.run_id, pick.feed, pick.page
                            ORDER BY (r.attempt = pick.ok_attempt) DESC, r.attempt DESC) AS rn
  FROM pick JOIN r USING (run_id, feed, page)
  WHERE (pick.ok_attempt IS NOT NULL AND r.attempt = pick.ok_attempt AND r.error IS NULL)
     OR (pick.ok_attempt IS NULL AND r.error IS NOT NULL)
)
SELECT run_id, feed, page, attempts::INTEGER AS attempts, ok_attempt IS NOT NULL AS succeeded, status_code, body,
       CASE WHEN ok_attempt IS NULL THEN error END AS error,
       (CASE WHEN attempts >= 2 THEN 2 ELSE 0 END + CASE WHEN attempts >= 3 THEN 4 ELSE 0 END)::INTEGER AS backoff_seconds
FROM res WHERE rn = 1
