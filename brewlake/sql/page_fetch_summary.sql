-- Per run and feed: paging status, stop page, pages and records kept, attempts and failures.
WITH r AS (SELECT DISTINCT ON (response_id) * FROM api_pages),
a AS (SELECT * FROM r WHERE attempt BETWEEN 1 AND 3),
okp AS (SELECT run_id, feed, page, min(attempt) FILTER (WHERE error IS NULL) AS ok_attempt FROM a GROUP BY ALL),
res AS (
  SELECT o.run_id, o.feed, o.page, o.ok_attempt IS NOT NULL AS succeeded,
    (SELECT min(body) FROM a WHERE a.run_id = o.run_id AND a.feed = o.feed AND a.page = o.page AND a.attempt = o.ok_attempt AND a.error IS NULL) AS body
  FROM okp o
), pg AS (
  SELECT *, succeeded AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'ARRAY' AS is_array FROM res
), pg2 AS (
  SELECT *, is_array AND json_array_length(body) = 0 AS is_empty,
    CASE WHEN is_array THEN json_array_length(body) ELSE 0 END AS n FROM pg
), st AS (
  SELECT run_id, feed, min(page) FILTER (WHERE is_empty) AS stop_page FROM pg2 GROUP BY ALL
), bad AS (
  SELECT p.run_id, p.feed, min(p.page) AS bad_page FROM pg2 p JOIN st USING (run_id, feed)
  WHERE (st.stop_page IS NULL OR p.page < st.stop_page) AND NOT p.is_array GROUP BY ALL
), f AS (
  SELECT st.run_id, st.feed, st.stop_page,
    CASE WHEN b.bad_page IS NOT NULL THEN CASE WHEN (SELECT succeeded FROM pg2 WHERE pg2.run_id = st.run_id AND pg2.feed = st.feed AND pg2.page = b.bad_page) THEN 'bad_body' ELSE 'failed_page' END
         WHEN st.stop_page IS NULL THEN 'no_end' ELSE 'ok' END AS status
  FROM st LEFT JOIN bad b USING (run_id, feed)
)
SELECT f.run_id, f.feed, f.status, f.stop_page::INTEGER AS stop_page,
  (SELECT count(DISTINCT page) FROM pg2 WHERE pg2.run_id = f.run_id AND pg2.feed = f.feed AND (f.stop_page IS NULL OR page < f.stop_page))::BIGINT AS pages_kept,
  CASE WHEN f.status = 'ok' THEN (SELECT coalesce(sum(n), 0) FROM pg2 WHERE pg2.run_id = f.run_id AND pg2.feed = f.feed AND page < f.stop_page) ELSE 0 END::BIGINT AS records,
  (SELECT count(*) FROM r WHERE r.run_id = f.run_id AND r.feed = f.feed)::BIGINT AS attempts,
  (SELECT count(*) FROM r WHERE r.run_id = f.run_id AND r.feed = f.feed AND r.error IS NOT NULL)::BIGINT AS failed_attempts,
  (SELECT count(DISTINCT page) FROM pg2 WHERE pg2.run_id = f.run_id AND pg2.feed = f.feed AND page > f.stop_page)::BIGINT AS pages_after_stop
FROM f
