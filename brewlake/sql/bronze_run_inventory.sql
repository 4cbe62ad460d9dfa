-- Per landed run: files, lines, blank and unparsable lines, raw records, dates and late lines.
WITH l AS (
  SELECT *, NOT regexp_matches(payload, '[^\t\n\v\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]') AS blank,
         min(ingestion_date) OVER (PARTITION BY run_id) AS first_date
  FROM bronze_lines
)
SELECT run_id, count(DISTINCT (ingestion_date, file_name))::BIGINT AS files, count(*)::BIGINT AS line_count,
  count(*) FILTER (WHERE blank)::BIGINT AS blank_lines,
  count(*) FILTER (WHERE NOT blank AND NOT coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false))::BIGINT AS unparsable_lines,
  count(*) FILTER (WHERE NOT blank)::BIGINT AS raw_records,
  count(DISTINCT ingestion_date)::BIGINT AS ingestion_dates,
  count(*) FILTER (WHERE ingestion_date > first_date)::BIGINT AS late_lines
FROM l GROUP BY run_id
