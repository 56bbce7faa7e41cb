WITH described AS (
  SELECT 'biochar_production' AS sheet, column_name, row_number() OVER () AS place
  FROM (DESCRIBE biochar_production)
  UNION ALL
  SELECT 'bag_production', column_name, row_number() OVER () FROM (DESCRIBE bag_production)
  UNION ALL
  SELECT 'biochar_application', column_name, row_number() OVER () FROM (DESCRIBE biochar_application)
  UNION ALL
  SELECT 'bag_application', column_name, row_number() OVER () FROM (DESCRIBE bag_application)
)
SELECT sheet, column_name, (place - 1)::INTEGER AS column_position,
       CASE WHEN column_name = 'entry_time' THEN 'time'
            WHEN column_name = 'application_date' THEN 'date'
            WHEN column_name = 'number_of_bags' THEN 'count'
            WHEN regexp_matches(column_name, 'amount|weight|pct|co2e|ch4|spc|margin|emission|temp_')
            THEN 'number' ELSE 'text' END AS kind
FROM described
WHERE column_name NOT IN ('row_id', 'landed_at')
