SELECT coalesce(sheet, '') AS sheet, coalesce(anomaly_type, '') AS anomaly_type,
       coalesce(record_id, '') AS record_id, queue_row
FROM validation_queue
