-- Outages of each feed: longest stretches of failed attempts in order of request.
WITH attempts AS (
    SELECT DISTINCT feed, requested_at, response_id, error IS NOT NULL AS failed FROM api_pages
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY feed ORDER BY requested_at, response_id)
            - row_number() OVER (PARTITION BY feed, failed ORDER BY requested_at, response_id) AS stretch,
        lead(requested_at) OVER (PARTITION BY feed ORDER BY requested_at, response_id) AS next_at
    FROM attempts
)
SELECT feed, arg_min(response_id, (requested_at, response_id)) AS first_response_id, min(requested_at) AS started_at,
    max(requested_at) AS last_failed_at,
    nullif(arg_max(coalesce(next_at, 'infinity'), (requested_at, response_id)), 'infinity') AS recovered_at, count(*) AS failed_attempts
FROM numbered WHERE failed GROUP BY feed, stretch
