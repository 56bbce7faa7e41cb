WITH per_type AS (SELECT anomaly_type, count(*) AS flagged FROM found WHERE is_flagged GROUP BY ALL)
SELECT coalesce(anomaly_type, '') AS anomaly_type, coalesce(flagged, 0) AS findings,
       newly_queued, auto_fixed, needs_review
FROM run_totals LEFT JOIN per_type ON true
WHERE newly_queued > 0
