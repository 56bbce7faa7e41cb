WITH dated(sheet, row_id, moment, kg) AS (
  SELECT 'biochar_production', row_id, batch_date, biochar_amount_kg FROM batch_figures
  UNION ALL SELECT 'bag_production', row_id, entry_time, weight FROM cleaned_bags
  UNION ALL SELECT 'biochar_application', row_id, entry_time, total_weight FROM cleaned_applications
  UNION ALL SELECT 'bag_application', row_id, entry_time, bag_weight FROM cleaned_applied_bags
)
SELECT sheet, coalesce(strftime(moment, '%Y-%m'), 'undated') AS record_month, row_id, kg FROM dated
