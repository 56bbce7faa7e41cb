SELECT sheet AS sheet_processed, TIMESTAMP '2025-12-31 07:00:00' AS run_timestamp,
       rows_in AS total_rows_input, rows_in AS rows_written, count(rule) AS anomalies_detected,
       count(*) FILTER (NOT is_flagged) AS auto_fixed,
       count(*) FILTER (is_flagged) AS flagged_for_review,
       coalesce(string_agg(DISTINCT anomaly_type, ', ' ORDER BY anomaly_type), '')
         AS anomaly_types_found,
       'SUCCESS' AS status, '' AS error_message
FROM cleaning_yield LEFT JOIN found USING (sheet)
GROUP BY sheet, rows_in
