WITH winners AS (
  SELECT queue_row, reviewed_by, lower(stripped(resolution)) AS verdict, decided_at
  FROM review_decisions AS d
  JOIN queue_keys AS k ON k.sheet = coalesce(d.sheet, '')
    AND k.anomaly_type = coalesce(d.anomaly_type, '') AND k.record_id = coalesce(d.record_id, '')
  WHERE verdict IN ('approved', 'rejected', 'corrected')
  QUALIFY row_number() OVER (PARTITION BY queue_row ORDER BY decided_at DESC, decision_id DESC) = 1
)
SELECT queue_row, sheet, anomaly_type, record_id, field, original_value, action, detected_at,
       if(verdict IS NULL, q.reviewed_by, w.reviewed_by) AS reviewed_by,
       coalesce(verdict, resolution) AS resolution,
       coalesce(strftime(decided_at, '%Y-%m-%d %H:%M:%S'), resolved_at) AS resolved_at,
       verdict IS NOT NULL AS decided
FROM validation_queue AS q LEFT JOIN winners AS w USING (queue_row)
