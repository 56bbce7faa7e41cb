WITH filed AS (
  SELECT anomaly_type, array_to_string(list(sheet ORDER BY sheet_order)[1:2], ', ') AS sheets
  FROM (SELECT DISTINCT anomaly_type, sheet FROM found) JOIN sheet_names USING (sheet)
  GROUP BY anomaly_type
)
SELECT anomaly_type, count(*) AS findings, count(*) FILTER (NOT is_flagged) AS auto_fixed,
       count(*) FILTER (is_flagged) AS flagged, count(DISTINCT record_id) AS records, sheets,
       auto_fixed > 0 AS has_auto_fix, auto_fixed = 0 AND findings >= 5 AS highlight
FROM found JOIN filed USING (anomaly_type)
GROUP BY anomaly_type, sheets
