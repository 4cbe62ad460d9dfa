-- Per snapshot: distinct countries without null and '', stripped of Unicode padding, ranked.
WITH v AS (
  SELECT DISTINCT run_id,
    regexp_replace(country, '^[\t\n\v\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS country
  FROM gold_history WHERE country IS NOT NULL AND country <> ''
)
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY country)::INTEGER AS pos, country FROM v
