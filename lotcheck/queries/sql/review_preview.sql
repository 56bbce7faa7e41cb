SELECT (row_number() OVER (ORDER BY type_number, sheet_order, row_id, field, rule))::INTEGER
         AS row_position,
       anomaly_type, sheet, row_id, record_id, field, original_value,
       greatest(count(*) OVER () - 10, 0) AS remaining
FROM found JOIN sheet_names USING (sheet)
WHERE is_flagged
QUALIFY row_position <= 10
