WITH raised(rule, sheet, row_id, field, type_number, record_id, original_value, is_flagged) AS (
  SELECT 'comma_decimals', 'bag_production', row_id, 'weight', 1, record_id, original_value,
         repaired_weight IS NULL
  FROM comma_decimals
  UNION ALL
  SELECT 'negative_values', sheet, row_id, field, 2, record_id, original_value, true
  FROM negative_values
  UNION ALL
  SELECT 'missing_required', sheet, row_id, field, 3, record_id, '', true FROM missing_required
  UNION ALL
  SELECT 'duplicate_bags', 'bag_production', row_id, 'bag_id', 4, bag_id, bag_id, true
  FROM duplicate_bags
  UNION ALL
  SELECT 'future_entries', sheet, row_id, 'entry_time', 5, record_id, original_value, true
  FROM future_entries
  UNION ALL
  SELECT 'future_applications', 'biochar_application', row_id, 'application_date', 5, record_id,
         original_value, true
  FROM future_applications
  UNION ALL
  SELECT 'application_date_gaps', 'biochar_application', row_id, 'application_date', 5, record_id,
         e.application_date, true
  FROM application_date_gaps JOIN biochar_application AS e USING (row_id)
  UNION ALL
  SELECT 'invalid_application_types', 'biochar_application', row_id, 'application_type', 6,
         record_id, original_value, true
  FROM invalid_application_types
  UNION ALL
  SELECT 'orphan_bags', 'bag_application', row_id, 'bag_id', 7, bag_id, bag_id, true
  FROM orphan_bags
  UNION ALL
  SELECT 'weight_discrepancies', 'bag_application', row_id, 'bag_weight', 8, bag_id, bag_weight, true
  FROM bag_application SEMI JOIN weight_discrepancies USING (row_id)
  UNION ALL
  SELECT 'batch_total_mismatches', 'bag_production', row_id, 'biochar_amount_kg vs sum(bag weights)',
         9, record_id, 'bags_sum=' || round(bags_sum, 2)::VARCHAR, true
  FROM batch_total_mismatches
  UNION ALL
  SELECT 'reused_bags', 'bag_application', row_id, 'bag_id / application_id', 10, bag_id, bag_id, true
  FROM reused_bags
)
SELECT *, 'TYPE ' || type_number AS anomaly_type,
       if(is_flagged, 'FLAGGED → VALIDATION_QUEUE', 'AUTO-FIXED → CLEANED') AS action,
       if(type_number = 9, 'biochar_production', sheet) AS row_sheet
FROM raised
