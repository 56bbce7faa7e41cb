SELECT * FROM found ANTI JOIN queue_keys USING (sheet, anomaly_type, record_id)
