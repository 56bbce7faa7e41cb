WITH moments AS (
  SELECT sheet, anomaly_type, record_id, false AS is_after FROM queue_keys
  UNION ALL
  SELECT sheet, anomaly_type, record_id, true FROM found
)
SELECT sheet, anomaly_type, count(*) FILTER (NOT is_after) AS rows_before,
       0::BIGINT AS rows_after_reset, count(*) FILTER (is_after) AS rows_after_run,
       count(DISTINCT record_id) FILTER (is_after) AS keys_after_run
FROM moments
GROUP BY sheet, anomaly_type
