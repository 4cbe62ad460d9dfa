-- Per run-log row: the id and date a run started at started_at would carry, and whether it matches.
SELECT run_id, started_at, strftime(started_at AT TIME ZONE 'UTC', '%Y%m%dT%H%M%SZ') AS lineage_run_id,
       strftime(started_at AT TIME ZONE 'UTC', '%Y%m%d') AS lineage_date,
       coalesce(strftime(started_at AT TIME ZONE 'UTC', '%Y%m%dT%H%M%SZ') = run_id, false) AS id_matches
FROM run_log
