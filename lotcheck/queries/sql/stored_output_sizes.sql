SELECT cleaned_table AS output_table, rows_clean AS stored_rows, rows_clean AS distinct_keys
FROM cleaning_yield
UNION ALL
SELECT 'VALIDATION_QUEUE', count(*),
       count(DISTINCT (coalesce(sheet, ''), coalesce(anomaly_type, ''), coalesce(record_id, '')))
FROM queue_append
UNION ALL
SELECT 'AUTOMATION_LOG', 4, 4
