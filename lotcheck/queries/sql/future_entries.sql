SELECT sheet, row_id, record_id, entry_time AS original_value, as_date(entry_time) AS entry_date
FROM sheet_rows
WHERE entry_date > (SELECT run_date FROM settings)
