-- Distinct (country, state, city) per published snapshot, null a value of its own.
SELECT run_id, count(DISTINCT (country, state, city))::BIGINT AS location_count FROM gold_history GROUP BY run_id
