SELECT TIMESTAMP '2025-12-31 07:00:00' AS run_timestamp, count(*) AS findings,
       count(*) FILTER (NOT is_flagged) AS auto_fixed, count(*) FILTER (is_flagged) AS needs_review,
       (SELECT count(*) FROM unseen_findings) AS newly_queued,
       count(DISTINCT anomaly_type) AS anomaly_types
FROM found
