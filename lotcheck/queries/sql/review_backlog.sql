WITH entries AS (
  SELECT k.sheet, k.anomaly_type, lower(stripped(resolution)) AS verdict,
         coalesce(verdict NOT IN ('approved', 'rejected', 'corrected'), true) AS is_open,
         as_date(detected_at) AS detected_on,
         EXISTS (SELECT 1 FROM found AS f WHERE f.sheet = k.sheet
                 AND f.anomaly_type = k.anomaly_type AND f.record_id = k.record_id) AS is_current
  FROM validation_queue JOIN queue_keys AS k USING (queue_row)
  WHERE action = 'FLAGGED → VALIDATION_QUEUE'
)
SELECT sheet, anomaly_type, count(*) AS entries,
       count(*) FILTER (verdict = 'approved') AS approved,
       count(*) FILTER (verdict = 'rejected') AS rejected,
       count(*) FILTER (verdict = 'corrected') AS corrected,
       count(*) FILTER (is_open) AS open_entries,
       count(*) FILTER (is_open AND NOT is_current) AS stale_entries,
       min(detected_on) FILTER (is_open) AS oldest_open
FROM entries
GROUP BY sheet, anomaly_type
