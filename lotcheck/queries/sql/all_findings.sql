SELECT rule, sheet, row_id, field, anomaly_type, record_id, original_value, action,
       (SELECT run_date + INTERVAL 7 HOUR FROM settings) AS detected_at
FROM found
