-- Per raw record: blankness of id, name and the cleaned type and location, and no location at all.
{raw}, f AS (
  SELECT run_id, ingestion_date, file_name, line_no,
    coalesce(trim(id, ' '), '') = '' AS id_blank, coalesce(trim(name, ' '), '') = '' AS name_blank,
    coalesce(trim(brewery_type, ' '), '') = '' AS type_blank, coalesce(trim(city, ' '), '') = '' AS city_blank,
    coalesce(trim(coalesce(state, state_province), ' '), '') = '' AS state_blank, coalesce(trim(country, ' '), '') = '' AS country_blank
  FROM raw
)
SELECT *, city_blank AND state_blank AND country_blank AS no_location FROM f
