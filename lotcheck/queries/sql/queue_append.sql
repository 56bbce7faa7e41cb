SELECT queue_row, sheet, anomaly_type, record_id, field, original_value, action, detected_at,
       reviewed_by, resolution, resolved_at
FROM validation_queue
UNION ALL
SELECT NULL, sheet, anomaly_type, record_id, field, original_value, action, '2025-12-31 07:00:00',
       '', '', ''
FROM unseen_findings
