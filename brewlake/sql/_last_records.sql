-- Shared CTE prefix: each run id's current record (latest finished_at, SUCCESS winning ties).
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY finished_at DESC, (status = 'SUCCESS') DESC) AS rn,
         count(*) OVER (PARTITION BY run_id) AS records
  FROM run_log
), last AS (SELECT * FROM ranked WHERE rn = 1)
