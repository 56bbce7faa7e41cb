SELECT sheet AS sheet_processed, TIMESTAMP '2025-12-31 07:00:00' AS run_timestamp,
       rows_in AS records_in, rows_clean AS records_clean,
       count(*) FILTER (is_flagged) AS records_flagged,
       count(*) FILTER (type_number = 1) AS errors_comma_decimal,
       count(*) FILTER (type_number = 2) AS errors_negative,
       count(*) FILTER (type_number = 3) AS errors_missing_critical,
       count(*) FILTER (type_number = 4) AS errors_duplicate_bag,
       count(*) FILTER (type_number = 7) AS errors_orphan_bag,
       count(*) FILTER (type_number = 8) AS errors_weight_discrepancy,
       count(*) FILTER (type_number = 5) AS errors_future_date,
       count(*) FILTER (type_number = 6) AS errors_invalid_category,
       coalesce(CASE max(type_number) WHEN 9 THEN 'TYPE 9 batch sum mismatch: '
                                      WHEN 10 THEN 'TYPE 10 bag multi-application: ' END
                || count(*) FILTER (type_number >= 9) || ' finding(s)', '') AS notes
FROM cleaning_yield LEFT JOIN found USING (sheet)
GROUP BY sheet, rows_in, rows_clean
