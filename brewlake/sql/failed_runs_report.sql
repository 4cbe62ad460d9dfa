-- Runs whose current record failed, with the error, stages reached and data left behind.
{last}
SELECT run_id, error.type AS error_type, error.message AS error_message,
       coalesce(cardinality(stage_timings_seconds), 0)::INTEGER AS stages_reached, records::BIGINT AS records,
       run_id IN (SELECT run_id FROM bronze_lines) AS has_bronze, run_id IN (SELECT run_id FROM gold_history) AS has_gold
FROM last WHERE status = 'FAILED'
