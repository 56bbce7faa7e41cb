SELECT sheet, anomaly_type, record_id, field, original_value, action
FROM found
WHERE type_number IN (1, 2, 3, 5, 6)
