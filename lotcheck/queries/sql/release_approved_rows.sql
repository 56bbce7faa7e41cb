WITH verdicts AS (
  SELECT sheet, anomaly_type, record_id, arg_max(lower(stripped(resolution)), queue_row) AS verdict
  FROM queue_merge_decisions
  WHERE lower(stripped(resolution)) IN ('approved', 'rejected', 'corrected')
  GROUP BY ALL
), approved AS (
  SELECT sheet, record_id, list_sort(list(DISTINCT type_number)) AS types
  FROM found LEFT JOIN verdicts USING (sheet, anomaly_type, record_id)
  WHERE is_flagged AND type_number <> 9 AND record_id <> ''
  GROUP BY ALL
  HAVING count(*) = count(*) FILTER (verdict = 'approved')
), weights(sheet, row_id, kg) AS (
  SELECT 'biochar_production', row_id, biochar_amount_kg FROM biochar_production
  UNION ALL SELECT 'bag_production', row_id, weight FROM bag_production
  UNION ALL SELECT 'biochar_application', row_id, total_weight FROM biochar_application
  UNION ALL SELECT 'bag_application', row_id, bag_weight FROM bag_application
)
SELECT sheet, row_id, record_id, types IS NOT NULL AS released,
       coalesce(types, []) AS approved_types, as_number(kg) AS weight_kg
FROM sheet_rows JOIN weights USING (sheet, row_id) LEFT JOIN approved USING (sheet, record_id)
LEFT JOIN excluded_rows USING (sheet, row_id, record_id)
WHERE released OR own_types IS NULL
