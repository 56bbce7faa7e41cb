WITH figures AS (
  SELECT 'biochar_production' AS sheet, row_id, field, activity_id AS id, cell
  FROM biochar_production UNPIVOT (cell FOR field IN (co2e_persistent, co2e_100, spc))
  UNION ALL
  SELECT 'bag_production', row_id, field, bag_id, cell
  FROM bag_production UNPIVOT (cell FOR field IN (weight, co2e_persistent, co2e_100, spc))
)
SELECT sheet, row_id, field, coalesce(id, '') AS record_id, cell AS original_value,
       as_number(cell) AS parsed_value
FROM figures
WHERE parsed_value < 0
