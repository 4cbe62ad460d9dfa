-- One current record per run id with its error and record count.
{last}
SELECT run_id, status, started_at, finished_at, duration_seconds, error.type AS error_type, error.message AS error_message,
       records::BIGINT AS records
FROM last
