-- Warnings and figures of successful runs beside those of the run before.
WITH runs AS (
  SELECT run_id, started_at, quality.silver AS silver, quality.gold AS gold,
    coalesce(list_filter(quality.warnings, lambda w: w IS NOT NULL), []) AS warnings
  FROM run_reports WHERE status = 'SUCCESS'
), paired AS (
  SELECT *, lag(run_id) OVER o AS previous_run_id, lag(silver) OVER o AS silver_before, lag(gold) OVER o AS gold_before,
    coalesce(list_transform(lag(warnings) OVER o, lambda w: regexp_replace(w, '^[0-9]+ *', '')), []) AS known
  FROM runs WINDOW o AS (ORDER BY started_at, run_id)
)
SELECT run_id, started_at, previous_run_id, warnings,
  list_filter(warnings, lambda w: NOT list_contains(known, regexp_replace(w, '^[0-9]+ *', ''))) AS new_warnings, silver, gold,
  CASE WHEN silver IS NOT NULL THEN map_from_entries(list_transform(map_entries(silver), lambda e: {'key': e.key, 'value': e.value - silver_before[e.key]})) END AS silver_change,
  CASE WHEN gold IS NOT NULL THEN map_from_entries(list_transform(map_entries(gold), lambda e: {'key': e.key, 'value': e.value - gold_before[e.key]})) END AS gold_change
FROM paired
